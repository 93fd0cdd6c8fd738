"""Tests for merging stored outlier moments and updating them incrementally with late-arriving sales."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow.compute import field

from peershelf.operators import moments
from peershelf.plans.cleaning.queries import outlier_flags
from peershelf.plans.flow import Outputs
from peershelf.plans.mart.queries import sales_mart_upsert
from tests.compare import assert_same_rows, values
from tests.made_up import (
    MAY_1,
    SINGLE_GROUP_EXPRS,
    SMALL_CHAIN_TABLES,
    add_input_file,
    make_pos_line,
    copy_with_pos_filter,
    write_warehouse,
)


def test_merged_moments_match_full_computation_even_for_large_amounts(frame):
    rng = np.random.default_rng(1)
    amounts = 1e9 + rng.normal(size=60)
    counts = rng.integers(1, 4, size=60)
    rows = [(i % 3, 4.0 if i == 0 else None, amounts[i], counts[i]) for i in range(60)]
    df = frame(
        "part int, qty double, amt double, n bigint", [*rows, (3, None, None, 1)]
    )
    df = df.selectExpr(
        "*",
        *SINGLE_GROUP_EXPRS,
        "'V1' AS store_id",
        "string(NULL) AS class_id",
        "'NONE' AS promo",
    )
    first_df, *other_dfs = (
        moments.compute_moments(df.filter(f"part = {part}")) for part in range(4)
    )
    merged_df = moments.merge(
        moments.merge(first_df.union(other_dfs[0]))
        .union(other_dfs[1])
        .union(other_dfs[2])
    )

    all_amounts = np.repeat(amounts, counts)
    (actual,) = values(
        moments.compute_mean_and_stddev(merged_df),
        "qty_mean",
        "qty_sd",
        "amt_mean - 1e9",
        "amt_sd",
    )
    assert actual == pytest.approx(
        (4.0, 0.0, all_amounts.mean() - 1e9, all_amounts.std(ddof=1)), abs=1e-5
    )


def test_outlier_flags_after_late_sales_match_full_run(
    spark, dirty_dir, dirty_sql, tmp_path
):
    input_dir = copy_with_pos_filter(
        dirty_dir, tmp_path / "in", field("loaded_at") < MAY_1
    )
    output_dir = str(tmp_path / "out")
    outlier_flags(spark, input_dir, output_dir=output_dir)
    for feed in ("pos_lines", "pos_headers"):
        late_rows = pq.read_table(
            f"{dirty_dir}/{feed}.parquet", filters=field("loaded_at") >= MAY_1
        )
        add_input_file(input_dir, feed, "late", late_rows)
    assert_same_rows(
        outlier_flags(spark, input_dir, output_dir=output_dir),
        dirty_sql.table("outlier_flags"),
    )


def test_late_sales_update_only_affected_groups_unless_mart_was_upserted_separately(
    spark, tmp_path
):
    lines = [
        make_pos_line(store_id=store, sale_seq=seq, qty=float(seq))
        for store in ("V1", "V2", "V3")
        for seq in (1, 3)
    ]
    input_dir = write_warehouse(
        tmp_path / "in", pos_lines=lines, pos_headers=lines, **SMALL_CHAIN_TABLES
    )
    outputs = Outputs(spark, str(tmp_path / "out"))

    def refresh_moments() -> list[tuple]:
        outlier_flags(spark, input_dir, output_dir=outputs.folder)
        return values(
            outputs.read("outlier_moments"),
            "store_id",
            "qty_n",
            "qty_mean",
            "round(qty_squares, 9)",
        )

    assert refresh_moments() == [(store, 2, 2.0, 2.0) for store in ("V1", "V2", "V3")]
    # Corrupt the stored sums of squares to detect which groups are not recomputed from their rows.
    moments_df = outputs.read("outlier_moments")
    outputs.table("outlier_moments").replace(
        moments_df.withColumn("qty_squares", moments_df.qty_squares + 100)
    )
    late_fields = {"loaded_at": datetime(2021, 5, 3)}
    new_receipt = make_pos_line(sale_seq=5, qty=5.0, **late_fields)
    existing_receipt = make_pos_line(store_id="V2", qty=2.0, **late_fields)
    add_input_file(input_dir, "pos_lines", "late", [new_receipt, existing_receipt])
    assert refresh_moments() == [
        ("V1", 3, 3.0, 108.0),
        ("V2", 2, 3.0, 0.0),
        ("V3", 2, 2.0, 102.0),
    ]

    add_input_file(
        input_dir,
        "pos_lines",
        "later",
        [make_pos_line(store_id="V3", sale_seq=2, qty=2.0, **late_fields)],
    )
    sales_mart_upsert(spark, input_dir, output_dir=outputs.folder)
    assert refresh_moments() == [
        ("V1", 3, 3.0, 8.0),
        ("V2", 2, 3.0, 0.0),
        ("V3", 3, 2.0, 2.0),
    ]
