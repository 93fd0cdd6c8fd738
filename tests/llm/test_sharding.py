"""Tests for Hilbert curve properties, shard balance and data skipping."""

import zlib
from itertools import product

import numpy as np
import pytest

from peershelf.llm.queries import hilbert_shards
from peershelf.llm.sharding import (
    compute_shard_ranges,
    with_hilbert_index,
    with_shards,
    write_shards,
)
from tests.compare import assert_same_rows, values


def assert_contiguous_curve_ranges(sharded_pdf) -> None:
    sorted_pdf = sharded_pdf.sort_values(["shard", "slot"])
    assert (sorted_pdf.slot == sorted_pdf.groupby("shard").cumcount()).all()
    assert sorted_pdf.curve_index.is_monotonic_increasing


@pytest.mark.parametrize(("axes", "bits"), [("x", 3), ("xy", 1), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(frame, axes, bits):
    grid_df = frame(
        ", ".join(f"{axis} int" for axis in axes),
        product(range(2**bits), repeat=len(axes)),
    )
    indexed_df = with_hilbert_index(
        grid_df.selectExpr("*", f"array({', '.join(axes)}) AS cell"), list(axes), bits
    )
    indexes, cells = zip(*values(indexed_df, "curve_index", "cell"))
    assert list(indexes) == list(range(2 ** (bits * len(axes))))
    assert (np.abs(np.diff(cells, axis=0)).sum(axis=1) == 1).all()


def test_hilbert_shards_distributes_all_documents_evenly(spark, data_dir, corpus_sql):
    report_df = hilbert_shards(spark, data_dir)
    report_pdf = report_df.toPandas()
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in corpus_sql("FROM documents").to_pylist()
    ]
    assert values(report_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    ]
    assert (
        sorted(set(report_pdf.shard)) == list(range(16))
        and np.ptp(report_pdf.shard.value_counts()) <= 1
    )
    assert set(report_pdf.law) == {"rows"} and report_pdf.grown_shard.isna().all()
    assert_contiguous_curve_ranges(report_pdf)


def reference_hilbert_index(x: int, y: int, bits: int) -> int:
    """Compute the 2D Hilbert index by recursing into the quadrant that contains the cell."""
    if not bits:
        return 0
    half = 1 << bits - 1
    quadrant = [[0, 1], [3, 2]][x // half][y // half]
    x = x % half
    y = y % half
    transformed = [(y, x), (x, y), (x, y), (half - 1 - y, half - 1 - x)][quadrant]
    return quadrant * half**2 + reference_hilbert_index(*transformed, bits - 1)


def test_shards_match_reference_implementation(frame):
    columns = np.random.default_rng(3).geometric([[0.3], [0.01]], (2, 500))
    cells = [
        [
            8 * ((column < value).sum() + (column <= value).sum()) // 500
            for value in column
        ]
        for column in columns
    ]
    order = sorted(
        range(500),
        key=lambda row: reference_hilbert_index(cells[0][row], cells[1][row], 4),
    )
    docs_df = frame(
        "doc_id bigint, x bigint, y bigint", zip(range(500), *columns.tolist())
    )
    actual = values(
        with_shards(docs_df, ["x", "y"], 7, bits=4), "shard", "slot", "doc_id"
    )
    assert [(shard, doc_id) for shard, _, doc_id in actual] == [
        (7 * rank // 500, row) for rank, row in enumerate(order)
    ]


def test_hilbert_shards_treats_null_text_as_empty(spark, corpus, tmp_path):
    docs_df = corpus([None, "", "é"]).selectExpr(
        "doc_id", "text", "string(NULL) AS lang", "'web' AS source"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(0, 1, 0), (1, 1, 0), (2, 3, zlib.crc32("é".encode()))]
    assert (
        values(hilbert_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32")
        == expected
    )


def test_filter_on_any_dimension_skips_most_written_shards(spark, tmp_path):
    skewed_expr = "exp(pmod(hash(id), 1000) / 50) AS x"
    string_expr = "string(hash(id, 1)) AS y"
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", skewed_expr, string_expr)
    sharded_df = with_shards(docs_df, ["x", "y"], 64)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    assert_same_rows(stored_df, with_shards(docs_df.repartition(3), ["x", "y"], 64))
    for condition in ("100 BETWEEN min_x AND max_x", "'15' BETWEEN min_y AND max_y"):
        assert (
            0
            < compute_shard_ranges(stored_df, ["x", "y"]).where(condition).count()
            <= 20
        )


def test_shard_weights_are_balanced_with_skewed_key(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 999, id, 0) AS source", "nullif(id % 100, 7) AS size"
    )
    sharded_pdf = with_shards(docs_df, ["source"], 7, weight="size").toPandas()
    assert (
        np.ptp(sharded_pdf["size"].fillna(1).clip(1).groupby(sharded_pdf.shard).sum())
        < 200
    )
    assert_contiguous_curve_ranges(sharded_pdf)


def test_edge_case_rows_keep_their_columns_and_get_unique_slots(corpus):
    docs_df = corpus(
        [(1, None), (2, ""), (None, "b"), (4, "a"), (4, "a"), (5, "c" * 3_000_000)]
    )
    enriched_df = docs_df.selectExpr(
        "*", "length(text) AS total", "string(NULL) AS lang", "'old' AS shard"
    )
    sharded_df = with_shards(enriched_df, ["total", "lang"], 4)
    assert sharded_df.columns == [
        *docs_df.columns,
        "total",
        "lang",
        "curve_index",
        "shard",
        "slot",
    ]
    assert values(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
    ]
    assert values(sharded_df, "doc_id", "weight", "row") == values(
        docs_df, "doc_id", "weight", "row"
    )
    assert set(values(with_shards(enriched_df, ["total"], 16), "slot")) == {0}
    assert with_shards(corpus([]), ["text"], 4).isEmpty()
