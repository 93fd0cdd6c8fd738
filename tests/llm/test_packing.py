"""Tests for packing plans against bounds and known optima, and for exact round trips of packed sequences."""

import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peershelf.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from peershelf.llm.packing_plan import best_fit_decreasing, plan_packing
from peershelf.llm.queries import packed_pieces
from tests.compare import assert_same_rows, values
from tests.llm.made_up import prose

small_or_huge_counts = st.integers(1, 30) | st.integers(1, 10**10)


def count(runs) -> int:
    return sum(run.n_sequences for run in runs)


def assert_gapless(packed_pdf, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (sorted_pdf.offset == end_offsets - sorted_pdf.length).all() and (
        end_offsets <= capacity
    ).all()
    assert sorted_pdf.sequence_id.unique().tolist() == list(
        range(sorted_pdf.sequence_id.nunique())
    )


@given(
    st.dictionaries(st.integers(1, 60), small_or_huge_counts),
    st.floats(0, 0.6),
    st.integers(1, 40),
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_plan_packs_each_piece_once_within_capacity(piece_counts, share, n_groups):
    packed_counts = Counter()
    for run in plan_packing(
        np.array([piece_counts.get(length, 0) for length in range(61)]),
        [(share, n_groups)],
    ):
        assert (
            run.n_sequences > 0
            and 0
            <= run.room
            == 60 - sum(length * n_pieces for length, n_pieces in run.contents)
            < 60
        )
        for length, n_pieces in run.contents:
            packed_counts[length] += n_pieces * run.n_sequences
    assert packed_counts == piece_counts


def test_plan_reaches_optimum_where_best_fit_decreasing_does_not():
    histogram = np.zeros(1001, np.int64)
    histogram[[510, 270, 260, 230]] = 6000, 6000, 6000, 12_000
    assert count(best_fit_decreasing([], histogram)) == 11_000
    assert count(plan_packing(histogram)) == 9000


@given(st.lists(st.integers(1, 30), min_size=1, max_size=7))
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_plan_is_within_one_sequence_of_brute_force_optimum(lengths):
    def count_next_fit_sequences(ordered_lengths) -> int:
        n_sequences, remaining = 0, 0
        for length in ordered_lengths:
            n_sequences, remaining = (
                (n_sequences, remaining - length)
                if length <= remaining
                else (n_sequences + 1, 30 - length)
            )
        return n_sequences

    min_sequences = min(map(count_next_fit_sequences, set(permutations(lengths))))
    assert (
        min_sequences
        <= count(plan_packing(np.bincount(lengths, minlength=31)))
        <= min_sequences + 1
    )


def test_packs_billions_of_pieces_close_to_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 100_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 100_000
    assert count(plan_packing(histogram)) < 1.001 * (histogram @ np.arange(2049)) / 2048


def test_packed_pieces_are_complete_and_near_optimal(
    spark, data_dir, corpus_sql, plain_ids
):
    expected = []
    for row in corpus_sql("FROM documents").to_pylist():
        ids = np.array([*plain_ids(row["text"]), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (row["doc_id"], piece, start, len(chunk), zlib.crc32(chunk))
            )
    packed_pdf = packed_pieces(spark, data_dir).toPandas()
    assert sorted(
        packed_pdf[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
            False
        )
    ) == sorted(expected)
    assert_gapless(packed_pdf, 2048)
    assert (
        packed_pdf.sequence_id.nunique() <= 1.005 * packed_pdf.length.sum() / 2048 + 1
    )


def test_sequences_round_trip_edge_case_rows_and_long_documents(corpus, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, prose(20_000, 1)),
        (6, "a " * 63),
    ]
    rows += [(i, "the same length") for i in range(10, 400)]
    packed_df = pack_pieces(
        tokenize_into_pieces(corpus(rows), capacity=64), capacity=64
    )
    assembled = values(assemble_sequences(packed_df), "sequence_id", "ids")
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in assembled
    }
    assert_gapless(packed_df.toPandas(), 64)

    restored, expected = {}, {}
    for doc_id, _, sequence_id, offset, length in values(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored.setdefault(doc_id, []).extend(
            sequences[sequence_id][offset : offset + length]
        )
    for doc_id, text in rows:
        expected.setdefault(doc_id, []).extend([*plain_ids(text), 0])
    assert restored == expected
    assert values(packed_df.where("doc_id = 6"), "length") == [64]


def test_packing_is_independent_of_partitioning(corpus):
    docs_df = corpus([prose(seed % 7, seed) for seed in range(200)])
    assert_same_rows(
        *(
            pack_pieces(tokenize_into_pieces(df, 32), 32)
            for df in (docs_df, docs_df.repartition(5))
        )
    )


def test_preserves_input_columns_that_collide_with_internal_names(corpus):
    extra_columns = ["rank", "bucket", "times", "row"]
    pieces_df = tokenize_into_pieces(corpus(["a", "b c"])).selectExpr(
        "*", *(f"'mine' AS {name}" for name in [*extra_columns, "offset"])
    )
    packed_df = pack_pieces(pieces_df)
    assert packed_df.columns == [*pieces_df.columns[:-1], "sequence_id", "offset"]
    assert values(packed_df, *extra_columns, "sequence_id") == [(*["mine"] * 4, 0)] * 2


def test_handles_empty_corpus_and_rejects_oversized_pieces(corpus):
    assert pack_pieces(tokenize_into_pieces(corpus([]))).isEmpty()
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_pieces(tokenize_into_pieces(corpus([prose(9, 1)])), capacity=4)
