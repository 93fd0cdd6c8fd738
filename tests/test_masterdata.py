"""Tests for master data cleaning, deduplication, latest-version selection and input validation."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peershelf.plans.flow import Outputs
from peershelf.plans.masterdata import queries
from peershelf.sources.schemas import SchemaError
from tests.compare import values
from tests.made_up import SMALL_CHAIN_TABLES, make_pos_line, write_warehouse


def test_item_master_removes_only_ascii_spaces_and_prefers_non_null_names(
    spark, tmp_path
):
    catalog = [
        {"item_id": " 1 0", "item_name": None, "line_id": "01", "business_unit": "1"},
        {
            "item_id": "10",
            "item_name": " a b\t　",
            "line_id": " 39",
            "business_unit": " 1",
        },
        {"item_id": "11", "item_name": "other unit", "business_unit": "01"},
        {"item_id": " ", "item_name": "no code", "business_unit": "1"},
    ]
    input_dir = write_warehouse(tmp_path, item_catalog=catalog)
    assert values(
        queries.item_master(spark, input_dir), "item_id", "item_name", "line_id"
    ) == [("10", "ab\t　", "39")]
    assert values(
        queries.item_master(spark, input_dir, compact_names=False), "item_name"
    ) == ["a b\t　"]


def test_store_history_splits_into_latest_and_superseded_versions(spark, tmp_path):
    open_date = date(2020, 1, 1)
    close_date = date(2020, 6, 1)
    versions = [
        ("undated", None, close_date),
        ("closed", open_date, close_date),
        ("open", open_date, None),
        ("open", open_date, None),
    ]
    history = [
        dict(zip(("store_name", "open_date", "close_date"), version), store_id="V1")
        for version in versions
    ]
    input_dir = write_warehouse(tmp_path, store_history=history)

    assert values(queries.store_latest(spark, input_dir), "store_name") == ["open"]
    superseded_df = queries.store_superseded(spark, input_dir)
    assert values(superseded_df, "version_rank", "store_name") == [
        (2, "open"),
        (3, "closed"),
        (4, "undated"),
    ]
    lifespan_df = queries.store_lifespan(spark, input_dir)
    assert values(lifespan_df, "store_name", "open_date", "close_date") == [
        ("undated", None, None)
    ]


def test_latest_price_preserves_nulls_and_writes_superseded_versions(spark, tmp_path):
    versions = [
        (9.0, 1.0, None),
        (5.0, 2.0, datetime(2021, 1, 1)),
        (6.0, None, datetime(2021, 1, 1)),
    ]
    detail = [
        dict(zip(("price", "cost", "inserted_at"), version), item_id="milk")
        for version in versions
    ]
    output_dir = str(tmp_path / "out")
    prices_df = queries.price_latest(
        spark, write_warehouse(tmp_path, item_detail=detail), output_dir=output_dir
    )

    assert values(prices_df, "region_id", "price", "cost", "margin") == [
        (None, 6.0, None, None)
    ]
    assert values(Outputs(spark, output_dir).read("price_superseded"), "price") == [
        5.0,
        9.0,
    ]


def test_item_reclassified_later_is_not_new(spark, tmp_path):
    class_dates = [
        ("again", date(2021, 4, 20)),
        ("again", date(2021, 5, 2)),
        ("new", date(2021, 4, 30)),
        ("undated", None),
    ]
    input_dir = write_warehouse(
        tmp_path,
        item_status=[
            {"item_id": item_id, "class_date": day} for item_id, day in class_dates
        ],
    )
    output_dir = str(tmp_path / "out")
    statuses_df = queries.item_status_latest(spark, input_dir, output_dir=output_dir)

    assert values(statuses_df, "item_id", "is_new") == [
        ("again", False),
        ("new", True),
        ("undated", False),
    ]
    assert values(
        Outputs(spark, output_dir).read("status_superseded"), "class_date"
    ) == [date(2021, 4, 20)]


def test_validation_counts_data_quality_issues_and_reports_empty_tables(
    spark, tmp_path
):
    lines = [
        make_pos_line(),
        make_pos_line(),
        make_pos_line(item_id="milk "),
        make_pos_line(item_id=" "),
    ]
    report_df = queries.input_validation(
        spark, write_warehouse(tmp_path, pos_lines=lines, **SMALL_CHAIN_TABLES)
    )
    counts = {table_name: metrics for table_name, *metrics in report_df.collect()}
    assert counts["pos_lines"] == [4, 1, 1, 1, 4]
    assert counts["pos_headers"] == [0, 0, 0, None, 0]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"item_id": ["milk"]}, "target_items.target_market is missing"),
        (
            {"item_id": [1], "target_market": ["x"]},
            "target_items.item_id is bigint, expected string",
        ),
    ],
)
def test_validation_raises_on_schema_mismatch(spark, tmp_path, columns, complaint):
    input_dir = write_warehouse(tmp_path)
    pq.write_table(pa.table(columns), tmp_path / "target_items.parquet")
    with pytest.raises(SchemaError, match=complaint):
        queries.input_validation(spark, input_dir)
