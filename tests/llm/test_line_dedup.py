"""Tests for the minimal perfect hash and for common line removal with a broadcast or distributed index."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from peershelf.llm import equivalent_sql
from peershelf.llm.corpus import read_table
from peershelf.llm.line_dedup import (
    build_line_index,
    remove_common_lines,
    strip_common_lines,
)
from peershelf.llm.perfect_hash import CountTable
from peershelf.llm.queries import common_lines
from tests.compare import assert_same_rows, values

parametrize_join_strategy = pytest.mark.parametrize(
    "way", [{}, {"broadcast_bytes": -1}], ids=["broadcast", "distributed"]
)


@pytest.mark.parametrize(("n_keys", "most"), [(1, 2), (2, 300), (50_000, 2**40)])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(n_keys, most):
    rng = np.random.default_rng(n_keys)
    keys, unknown_keys = rng.integers(2**64, size=(2, n_keys, 2), dtype=np.uint64)
    keys[:, 0] = keys[0, 0]
    counts = rng.integers(1, most, n_keys, endpoint=True)
    serialized = CountTable.build(keys, counts)
    table = CountTable(**serialized)

    assert sorted(table.slots(keys)) == list(range(n_keys))
    assert table.counts(keys).tolist() == counts.tolist()
    assert not table.counts(unknown_keys).any()
    assert 8 * len(serialized["level_bits"]) < 3.5 * n_keys + 64


def test_common_lines_match_equivalent_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql(equivalent_sql.COMMON_LINES_SQL)
    assert any(expected["n_dropped"].to_pylist())
    assert_same_rows(common_lines(spark, data_dir), expected)


def test_lookup_across_replicated_shards_matches_broadcast_lookup(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    index = build_line_index(docs_df, shard_lines=20)
    assert index.n_shards > 20
    distributed_df = strip_common_lines(
        docs_df, index=index, broadcast_bytes=0, task_probes=100
    )
    assert_same_rows(distributed_df, strip_common_lines(docs_df))


@parametrize_join_strategy
def test_keys_ignore_ascii_case_and_padding_and_count_once_per_document(corpus, way):
    texts = [
        "Menu\n\nown\nown\nown",
        " MENU\t\r\n \nÉ\npair",
        "menu\nmenu",
        "pair\né\né\n\nmenu\u00a0",
        "é\n",
    ]
    assert values(
        strip_common_lines(corpus(texts), 3, **way),
        "doc_id",
        "n_lines",
        "n_dropped",
        "text",
    ) == [
        (0, 5, 1, "\nown\nown\nown"),
        (1, 4, 1, " \nÉ\npair"),
        (2, 2, 2, ""),
        (3, 5, 0, texts[3]),
        (4, 2, 0, "é\n"),
    ]


@parametrize_join_strategy
def test_preserves_columns_for_edge_case_rows_and_long_text(corpus, way):
    long_text = "\n".join(f"line {i}\nsame" for i in range(150_000))
    docs_df = corpus(
        [
            (1, None),
            (2, ""),
            (None, "same\na"),
            (4, "twice"),
            (4, "twice"),
            (4, "b"),
            (5, long_text),
        ]
    )
    cleaned_df = remove_common_lines(docs_df.selectExpr("*", "0 AS n_chars"), 2, **way)
    assert cleaned_df.dtypes == [*docs_df.dtypes, ("n_chars", "int")]
    texts = [
        (None, "a"),
        (1, None),
        (2, ""),
        (4, ""),
        (4, ""),
        (4, "b"),
        (5, long_text.replace("\nsame", "")),
    ]
    expected = [
        (doc_id, text, None if text is None else len(text), "mine")
        for doc_id, text in texts
    ]
    assert values(cleaned_df, "doc_id", "text", "n_chars", "n_lines") == expected


@parametrize_join_strategy
def test_drops_only_emptied_documents_and_evaluates_udf_once(corpus, way, capsys):
    texts = ["menu", " \nMENU\n\t", "menu\nown", "menu\n\u00a0", None, "", " \n "]
    cleaned_df = remove_common_lines(corpus(texts), 3, drop_emptied=True, **way)
    cleaned_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert cleaned_df.dtypes == corpus(texts).dtypes
    assert values(cleaned_df, "doc_id", "text") == [
        (2, "own"),
        (3, "\u00a0"),
        (4, None),
        (5, ""),
        (6, " \n "),
    ]


@parametrize_join_strategy
def test_handles_empty_corpus_and_empty_index(corpus, way):
    assert remove_common_lines(corpus([]), **way).isEmpty()
    assert values(strip_common_lines(corpus(["a\n\nb"]), 1, **way), "n_dropped") == [2]


@parametrize_join_strategy
def test_line_removal_matches_reference_implementation(corpus, way):
    def normalize_line(line: str) -> str:
        return line.strip().lower()

    def generate_line() -> str:
        return rng.choice(["{}", " {}\r", "\t{}", "", "Line {}", "line {}"]).format(
            int(rng.paretovariate(0.4))
        )

    rng = Random(8)
    docs = [[generate_line() for _ in range(rng.randint(1, 9))] for _ in range(400)]
    doc_frequency = Counter(
        key for lines in docs for key in set(map(normalize_line, lines)) if key
    )
    cleaned_docs = [
        [line for line in lines if doc_frequency[normalize_line(line)] < 10]
        for lines in docs
    ]
    expected = [
        (doc_id, len(docs[doc_id]) - len(lines), "\n".join(lines))
        for doc_id, lines in enumerate(cleaned_docs)
    ]
    stripped_df = strip_common_lines(corpus(map("\n".join, docs)), **way)
    assert values(stripped_df, "doc_id", "n_dropped", "text") == expected
