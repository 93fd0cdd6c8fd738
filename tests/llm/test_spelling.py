"""Test spelling variants against a brute-force pairwise comparison. All words are synthetic."""

from collections import Counter
from random import Random

import pytest

from peershelf.llm.spelling import group_variants, with_trie_paths, extract_words
from peershelf.sources.scratch import Scratch
from tests.compare import values

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(shorter) + 1 == len(longer) and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(
    counts: Counter, min_length: int, min_count: int, ratio: int
) -> list[tuple]:
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in vocab if is_one_edit_apart(word, other)]
        for word in vocab
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-vocab[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if vocab[form] >= ratio * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            vocab.get(corrections.get(w)),
        )
        for w, n in vocab.items()
    )


def make_dense_vocabulary(n_words: int) -> Counter:
    """Generate word counts over a small alphabet that includes a non-BMP character.

    The alphabet is small so that most words have one-edit neighbours and runs of repeated letters.
    """
    rng = Random(4)
    words = (
        "".join(rng.choices("aaé￠𝔷", k=rng.randint(1, 7))) for _ in range(n_words)
    )
    return Counter({word: 2 ** rng.randint(0, 6) for word in words})


@pytest.fixture(scope="module")
def sliced_spark(spark):
    """Return a session with AQE coalescing disabled, so small inputs still span several range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_variants_match_brute_force(frame, sliced_spark):
    counts = make_dense_vocabulary(900)
    occurrences_df = frame(
        "word string",
        [(word,) for word in [*counts.elements(), None, None, "", ""]],
        sliced_spark,
    )
    expected = brute_force_corrections(counts, 1, 2, 2)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert (
        values(
            group_variants(occurrences_df, min_length=1, min_count=2, ratio=2), *COLUMNS
        )
        == expected
    )


def test_trie_node_ids_are_unique_and_contiguous(frame, sliced_spark):
    words_df = frame(
        "word_id bigint, word string",
        enumerate(make_dense_vocabulary(300)),
        sliced_spark,
    )
    with Scratch(sliced_spark, "trie") as scratch:
        paths = with_trie_paths(words_df, scratch).collect()
    for column, step in [("prefixes", 1), ("suffixes", -1)]:
        nodes = {
            (node_id, row.word[::step][:depth])
            for row in paths
            for depth, node_id in enumerate(row[column])
        }
        assert sorted(node_id for node_id, _ in nodes) == list(
            range(len({affix for _, affix in nodes}))
        )
    assert [row.word for row in sorted(paths, key=lambda row: row.place)] == sorted(
        row.word for row in paths
    )


def test_handles_edge_case_documents_ties_and_long_words(corpus):
    long_word = "ab" * 5000
    texts = [
        "Colour,COLOUR;colour",
        "colors coloré " * 2,
        "colours",
        "ÉCOLES écoles",
        f"{long_word} " * 2 + long_word[1:],
    ]
    docs_df = corpus(
        [*texts, None, "", "1234567 short", (None, "colorx"), (2, "colours")]
    ).selectExpr("*", "0 AS word")
    assert values(
        group_variants(extract_words(docs_df), min_count=1, ratio=2), *COLUMNS
    ) == [
        (long_word, None, long_word, 2, 1, None),
        (long_word[1:], long_word, long_word, 1, 1, 2),
        ("colors", None, "colors", 2, 3, None),
        ("colorx", "colors", "colors", 1, 2, 2),
        ("coloré", None, "coloré", 2, 2, None),
        ("colour", None, "colour", 3, 1, None),
        ("colours", None, "colours", 2, 2, None),
        ("Écoles", None, "Écoles", 1, 1, None),
        ("écoles", None, "écoles", 1, 1, None),
    ]


def test_empty_input_returns_no_rows_and_invalid_ratio_raises(corpus):
    occurrences_df = extract_words(corpus([]))
    variants_df = group_variants(occurrences_df)
    assert variants_df.columns == COLUMNS and variants_df.isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        group_variants(occurrences_df, ratio=1)
