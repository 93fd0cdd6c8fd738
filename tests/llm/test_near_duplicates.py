"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from peershelf import tuning
from peershelf.llm import equivalent_sql, near_duplicates
from peershelf.llm.list_merging import whole_tiles
from peershelf.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from peershelf.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from peershelf.llm.queries import near_duplicate_groups
from tests.compare import assert_same_rows, values
from tests.llm.made_up import to_binary_array, replace_random_words, prose

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def reference_duplicate_groups(texts: list[str]) -> list[tuple[int, int, int]]:
    shingles = [set(zip(text.split(), text.split()[1:])) for text in texts]
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if group_ids[i] != group_ids[j] and 5 * len(
            shingles[i] & shingles[j]
        ) >= 4 * len(shingles[i] | shingles[j]):
            min_id, max_id = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def test_minhash_collisions_are_binomial_and_exceed_threshold():
    word_lists = [prose(101, seed, 10**9).split() for seed in range(3000)]
    overlapping_texts = [
        [" ".join(words[window]) for words in word_lists]
        for window in (slice(0, 91), slice(10, 101))
    ]
    left_signatures, right_signatures = (
        compute_signatures(compute_shingle_sets(to_binary_array(texts), 2), 64)
        for texts in overlapping_texts
    )
    collisions = (left_signatures == right_signatures).sum(axis=1)
    assert (collisions.mean(), collisions.std()) == pytest.approx(
        (64 * 0.8, (64 * 0.8 * 0.2) ** 0.5), abs=0.2
    )
    assert BIGRAM_SIMILARITY.min_collisions == 34 < collisions.min()


def test_tiles_are_not_split_across_batches():
    batches = [
        pa.record_batch({"tile": tiles})
        for tiles in ([1, 1], [1], [2], [2, 3, 4], [4, 4])
    ]
    assert [batch["tile"].to_pylist() for batch in whole_tiles(iter(batches))] == [
        [1, 1, 1],
        [2, 2, 3],
        [4, 4, 4],
    ]


def test_near_duplicate_groups_match_equivalent_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql(equivalent_sql.NEAR_DUPLICATE_GROUPS_SQL)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    "tiling",
    [{}, {"short_list": 2, "block_shingles": 8000}],
    ids=["default", "small tiles"],
)
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    corpus, tiling, monkeypatch
):
    if tiling:
        monkeypatch.setitem(tuning.DEFAULTS, "broadcastRows", 0)
    original = prose(120, 0)
    passage = prose(80, 1)
    words = prose(700, 2).split()
    texts = [replace_random_words(original, seed % 14, seed) for seed in range(300)]
    texts += [f"{passage} {prose(5 + seed % 40, seed)}" for seed in range(300, 450)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 600, 10)]
    texts += [replace_random_words(text, 1, 7) for text in texts[:40]] + [
        original
    ] * 250
    np.random.default_rng(0).shuffle(texts)
    groups_df = group_near_duplicates(corpus(texts), BIGRAM_SIMILARITY, **tiling)
    assert values(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_duplicate_groups(texts)


def test_scales_linearly_for_pages_sharing_a_template(corpus, monkeypatch):
    count_collisions = near_duplicates._count_collisions
    metrics = []

    def count_collisions_spy(tiles_df, similarity):
        candidates_df = count_collisions(tiles_df, similarity)
        metrics.append(
            [
                tiles_df.count(),
                *candidates_df.selectExpr("count(*)", "sum(size(partners))").first(),
            ]
        )
        return candidates_df

    monkeypatch.setattr(near_duplicates, "_count_collisions", count_collisions_spy)
    for n_pages in (2000, 4000):
        pages = [f"{prose(170, 0)} {prose(30, seed)}" for seed in range(1, n_pages)]
        groups_df = group_near_duplicates(
            corpus([*pages, f"{pages[7][:-100]} {prose(17, n_pages)}"]),
            BIGRAM_SIMILARITY,
        )
        assert values(groups_df.filter("NOT kept"), "doc_id", "component_id") == [
            (n_pages - 1, 7)
        ]
    assert (np.array(metrics[1]) <= 3 * np.array(metrics[0])).all() and metrics[1][
        2
    ] < 4000


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(corpus):
    texts = [
        "a b c d e f",
        "A b\tc d\n e",
        "p q r s t",
        "p q r s",
        "one",
        " ONE ",
        "one one",
        "É",
        "é",
    ]
    assert values(
        group_near_duplicates(corpus(texts), BIGRAM_SIMILARITY),
        "doc_id",
        "n_shingles",
        "component_id",
    ) == [
        (0, 5, 0),
        (1, 4, 0),
        (2, 4, 2),
        (3, 3, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
    ]


def test_keeps_one_row_per_group_for_edge_case_rows_and_long_texts(corpus):
    long_text = prose(450_000, 1)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (None, "copy"),
        (9, "copy"),
        (None, "alone"),
        (8, long_text),
        (7, f"x {long_text}"),
    ]
    docs_df = corpus([*rows, (4, "twice"), (4, "twice"), (4, "other"), (5, "twice")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "left(text, 1)", "kept") == [
        (doc_id, first_char, "mine")
        for doc_id, first_char in [
            (None, "a"),
            (1, None),
            (2, None),
            (3, " "),
            (4, "o"),
            (4, "t"),
            (7, "x"),
            (9, "c"),
        ]
    ]


def test_handles_empty_corpus_and_rejects_invalid_config(corpus):
    assert drop_near_duplicates(corpus([])).isEmpty()
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(percent=10, coordinates=8)
