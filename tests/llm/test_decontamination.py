"""Tests for the FM-index and benchmark decontamination, checked against brute-force scans."""

import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peershelf.llm import decontamination, equivalent_sql
from peershelf.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    remove_spans,
    search_shard,
    window_blocks,
)
from peershelf.llm.fm_index import FMIndex, build_suffix_array
from peershelf.llm.queries import benchmark_overlap
from tests.compare import assert_same_rows, values
from tests.llm.made_up import to_binary_array, prose

small_texts = st.lists(
    st.none() | st.text("aAb É,\n\0", max_size=40), min_size=1, max_size=6
)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ngram_matches(
    text: str | None, items: list[str | None], ngram_size: int
) -> tuple[set[int], set[str]]:
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        length = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions |= set(range(start, start + length))
                matched_item_ids.add(str(item_id))
    return matched_positions, matched_item_ids


def make_benchmark_table(benchmark: list[str | None]) -> pa.Table:
    return pa.table(
        {
            "item_id": [str(item_id) for item_id in range(len(benchmark))],
            "text": to_binary_array(benchmark),
        }
    )


@pytest.fixture
def items(frame):
    return lambda rows: frame("item_id bigint, text string", rows)


@given(st.lists(st.integers(1, 3), max_size=80))
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(small_texts, small_texts, st.integers(1, 4), st.sampled_from([1, 30, 1000]))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_search_shard_matches_brute_force(texts, benchmark, ngram_size, block_bytes):
    blocks = window_blocks(make_benchmark_table(benchmark), ngram_size, block_bytes)
    for text, result in zip(
        texts, pa.table(search_shard(to_binary_array(texts), *blocks)).to_pylist()
    ):
        matched_positions = [
            pos
            for span in result["spans"]
            for pos in range(span["first_word"], span["end_word"])
        ]
        expected_positions, expected_item_ids = reference_ngram_matches(
            text, benchmark, ngram_size
        )
        assert result["n_words"] == len(words_of(text))
        assert (matched_positions, set(result["item_ids"])) == (
            sorted(expected_positions),
            expected_item_ids,
        )
        assert len(result["spans"]) == sum(
            pos - 1 not in expected_positions for pos in expected_positions
        )


def test_index_is_built_once_for_all_blocks(monkeypatch):
    monkeypatch.setattr(decontamination, "FMIndex", index_spy := Mock(wraps=FMIndex))
    benchmark = [prose(30, seed) for seed in range(40)]
    blocks = window_blocks(make_benchmark_table(benchmark), 10, block_bytes=500)
    result = search_shard(
        to_binary_array(
            [f"{benchmark[39]} {benchmark[0]}", prose(30, 99), benchmark[17]]
        ),
        *blocks,
    )
    assert len(blocks) > 10 and index_spy.call_count == 1
    assert result["item_ids"].to_pylist() == [["0", "39"], [], ["17"]]
    assert [
        [span["end_word"] for span in spans] for spans in result["spans"].to_pylist()
    ] == [[60], [], [30]]


def test_benchmark_overlap_matches_reference_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql(equivalent_sql.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, data_dir), expected)


def test_spans_are_independent_of_block_and_shard_size(corpus, items):
    words = prose(60, 1).split()
    benchmark = items(
        [
            (item_id, " ".join(words[start : start + 12]))
            for item_id, start in [(9, 0), (10, 8), (2, 40)]
        ]
    )
    docs = corpus([" ".join(words), prose(30, 2)])
    baseline = find_overlaps(docs, benchmark)
    assert values(baseline, "doc_id", "n_hit", "item_ids", "spans.end_word") == [
        (0, 32, ["10", "2", "9"], [20, 52]),
        (1, 0, [], []),
    ]
    for sizes in (
        {"shard_bytes": 1, "block_bytes": 1},
        {"shard_bytes": 1, "pass_bytes": 1},
    ):
        assert sorted(find_overlaps(docs, benchmark, **sizes).collect()) == sorted(
            baseline.collect()
        )


def test_handles_nulls_duplicates_and_very_long_text(corpus, items):
    long_text = f"{prose(400_000, 3)} short ITEM"
    docs = corpus(
        [
            (1, None),
            (2, ""),
            (None, "a short item"),
            *[(4, "nameless")] * 2,
            (4, "fine"),
            (5, long_text),
        ]
    )
    benchmark = items(
        [
            (7, "Short, item!"),
            (7, "short item"),
            (None, "nameless"),
            (8, None),
            (9, " ... "),
        ]
    )
    assert values(
        find_overlaps(docs, benchmark), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (None, 3, 2, ["7"]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (4, 1, 0, []),
        (4, 1, 1, []),
        (5, 400_002, 2, ["7"]),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert values(clean_docs, "doc_id", "text", "spans") == [
        (1, None, "mine"),
        (2, "", "mine"),
        (4, "fine", "mine"),
    ]


def test_remove_spans_preserves_surrounding_text(corpus, items):
    docs = corpus(
        ["Ça va: Two, words! Très bien.\ntwo words", "clean", None]
    ).selectExpr("*", "0L AS n_chars")
    clean_docs = remove_spans(docs, items([(1, "two words")]))
    assert clean_docs.columns == docs.columns
    assert values(clean_docs, "doc_id", "text", "n_chars") == [
        (0, "Ça va: ! Très bien.\n", 20),
        (1, "clean", 5),
        (2, None, None),
    ]


def test_handles_empty_tables(corpus, items):
    assert values(
        find_overlaps(corpus(["some text"]), items([])), "n_words", "n_hit"
    ) == [(2, 0)]
    assert drop_contaminated(corpus([]), items([(1, "some text")])).isEmpty()
