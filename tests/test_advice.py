"""Tests for stock guardrails, item swaps and the published recommendation list."""

from dataclasses import replace
from itertools import groupby
from posixpath import dirname

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peershelf.config import DEFAULT_RULES
from peershelf.keys import STORE_LINE_KEY
from peershelf.operators import recommend
from peershelf.plans.advice import queries
from peershelf.plans.flow import Outputs
from peershelf.plans.stock.queries import approx_sell_through_quartiles
from tests.compare import assert_same_rows, values
from tests.made_up import SINGLE_GROUP_EXPRS

pytestmark = pytest.mark.usefixtures("shared_preparation")

SINGLE_SHELF_EXPRS = [
    *SINGLE_GROUP_EXPRS,
    "'V1' AS store_id",
    "string(NULL) AS subclass",
    "string(NULL) AS region_id",
]


@pytest.fixture
def shelf(frame):
    """Return a factory for the weakest-item and candidate rankings of a shelf with a null subclass and region."""

    def build(carried_rows, candidate_rows, margins, excluded=()):
        price_rows = [(item, None, margin, 0.0) for item, margin in margins.items()]
        prices_df = frame(
            "item_id string, region_id string, price double, cost double", price_rows
        )
        carried_df = frame(
            "item_id string, real_qty double, pred_qty double, sell_through double",
            carried_rows,
        )
        candidates_df = frame(
            "item_id string, pred_qty double, carry_rate double", candidate_rows
        ).selectExpr("*", *SINGLE_SHELF_EXPRS)
        scores_df = candidates_df.drop("carry_rate").selectExpr(
            "*", "0 AS carried", "1 AS predicted"
        )
        return (
            recommend.rank_weakest_items(
                carried_df.selectExpr("*", *SINGLE_SHELF_EXPRS, "1 AS carried"),
                prices_df,
                DEFAULT_RULES,
            ),
            recommend.rank_candidates(
                scores_df,
                prices_df,
                candidates_df,
                frame("item_id string", zip(excluded)),
                DEFAULT_RULES,
            ),
        )

    return build


def test_candidates_must_be_available_widely_carried_and_not_excluded(shelf):
    candidate_rows = [
        ("unlisted", 9.0, 0.5),
        ("rare", 9.0, 0.09),
        ("barred", 9.0, 0.5),
        ("b", 1.0, 0.1),
        ("a", 1.0, 0.5),
    ]
    _, candidates_df = shelf(
        [],
        candidate_rows,
        {"rare": 1.0, "barred": 1.0, "a": None, "b": 2.0},
        excluded=["barred", None],
    )
    assert values(candidates_df, "rank", "item_id", "pred_profit") == [
        (1, "a", None),
        (2, "b", 2.0),
    ]


def test_swaps_pair_by_rank_and_require_uplift_above_threshold(shelf):
    carried_rows = [
        ("x", 0.1, 0.93, None),
        ("y", 0.2, 0.1, None),
        ("z", 0.3, 0.1, None),
    ]
    rankings = shelf(
        carried_rows, [("a", 1.0, 1.0), ("b", 0.5, 1.0)], {"a": 1.0, "b": 1.0}
    )
    swaps_df = recommend.pair_swaps(*rankings, DEFAULT_RULES)
    assert values(swaps_df, "rank", "out_item_id", "in_item_id", "profit_up") == [
        (2, "y", "b", False)
    ]


def test_profitable_swaps_skip_high_but_not_null_sell_through(shelf):
    carried_rows = [
        ("fast", 0.1, 0.1, 1.08),
        ("unknown", 0.2, 0.2, None),
        ("lucrative", 0.3, 0.3, 0.5),
    ]
    margins = {"a": 1.0, "b": 1.0, "fast": 1.0, "unknown": 1.0, "lucrative": 50.0}
    swaps_df = recommend.pair_profitable_swaps(
        *shelf(carried_rows, [("a", 2.0, 1.0), ("b", 1.0, 1.0)], margins), DEFAULT_RULES
    )
    assert values(swaps_df, "rank", "out_item_id", "in_item_id") == [
        (1, "unknown", "a")
    ]


def test_recommendation_list_writes_sorted_output_and_intermediate_tables(
    spark, data_dir, sql, tmp_path
):
    recommendations_df = queries.recommendation_list(
        spark, data_dir, output_dir=str(tmp_path)
    )
    for _, files in groupby(sorted(recommendations_df.inputFiles()), key=dirname):
        partition = pa.concat_tables(pq.ParquetFile(path).read() for path in files)
        assert partition.equals(
            partition.sort_by([("store_id", "ascending"), ("pred_qty", "descending")])
        )

    outputs = Outputs(spark, str(tmp_path))
    for table, relation in {
        "swaps": "swap_recommendations",
        "stock_window": "stock_window",
    }.items():
        assert_same_rows(outputs.read(table).drop("period_start"), sql.table(relation))
    assert outputs.read("store_models").count() == sql.table("store_logit_fit").num_rows


def test_swaps_support_class_level_shelves(spark, data_dir, sql):
    swaps_df = queries.swap_recommendations(
        spark, data_dir, rules=replace(DEFAULT_RULES, shelf_level="class")
    )
    shelf_key = [*STORE_LINE_KEY, "class_name"]

    def rank_within_shelf(relation: str, sort_order: dict):
        pdf = sql.frame(relation).merge(
            sql.frame("item_master")[["item_id", "class_name"]]
        )
        pdf = pdf.sort_values(
            list(sort_order), ascending=list(sort_order.values()), na_position="first"
        )
        return pdf.assign(rank=pdf.groupby(shelf_key, dropna=False).cumcount() + 1)

    weakest_pdf = rank_within_shelf(
        "weakest_items", {"real_qty": True, "pred_profit": True, "item_id": True}
    )
    pairs_pdf = weakest_pdf.merge(
        rank_within_shelf("swap_candidates", {"pred_qty": False, "item_id": True}),
        on=[*shelf_key, "rank"],
    )
    pairs_pdf = pairs_pdf[
        (
            pairs_pdf.pred_qty_y - np.maximum(pairs_pdf.pred_qty_x, pairs_pdf.real_qty)
        ).round(9)
        > 0.07
    ]
    expected_pdf = pairs_pdf[[*shelf_key, "rank"]].assign(
        out_item_id=pairs_pdf.item_id_x, in_item_id=pairs_pdf.item_id_y
    )
    assert_same_rows(swaps_df.select(*expected_pdf.columns), expected_pdf, typed=False)


def test_approx_quartiles_are_within_rank_error_tolerance(spark, dirty_dir, dirty_sql):
    sell_through_pdf = (
        dirty_sql.frame("item_sell_through")
        .dropna(subset="sell_through")
        .merge(dirty_sql.frame("item_master"), "left")
    )
    ratios_by_line = {
        line: np.sort(group.sell_through)
        for line, group in sell_through_pdf.fillna({"line_id": ""}).groupby("line_id")
    }
    approx_rows = approx_sell_through_quartiles(spark, dirty_dir).collect()
    assert len(approx_rows) == len(ratios_by_line)
    for row in approx_rows:
        exact = ratios_by_line[row.line_id or ""]
        assert (row.n_rows, row.mean, row.maximum) == pytest.approx(
            (len(exact), exact.mean(), exact.max())
        )
        for p, estimate in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert (
                np.abs(np.flatnonzero(exact == estimate) + 1 - p * len(exact)).min()
                <= 0.01 * len(exact) + 1
            )
