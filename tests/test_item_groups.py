"""Tests for grouping items by sales correlation across stores. All sales are synthetic.

Groupings also serve as the aggregation level of the second preparation pipeline.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peershelf.operators.item_groups import group_items
from peershelf.plans.weights.queries import item_sales_groups, tfidf_by_promo
from tests.compare import values

SALES_SCHEMA = "store_id string, item_id string, line_id string, qty double"


def make_sales_rows(units_by_item: dict[str, list[float]]) -> list[tuple]:
    return [
        (f"V{store}", item, "39", qty)
        for item, quantities in units_by_item.items()
        for store, qty in enumerate(quantities)
        if qty
    ]


def test_ties_break_by_lowest_id_and_constant_or_anticorrelated_items_are_singletons(
    frame,
):
    units_by_item = {
        "a": [1, 0, 0],
        "b": [2, 0, 0],
        "c": [3, 0, 0],
        "contrary": [0, 6, 18],
        "constant": [4, 4, 12],
    }
    groups_df = group_items(frame(SALES_SCHEMA, make_sales_rows(units_by_item)))
    assert values(
        groups_df,
        "item_id",
        "nearest_id",
        "round(correlation, 12)",
        "group_id",
        "n_items",
    ) == [
        *[("a", "b", 1.0, "a", 3), ("b", "a", 1.0, "a", 3), ("c", "a", 1.0, "a", 3)],
        *[
            ("constant", None, None, "constant", 1),
            ("contrary", None, None, "contrary", 1),
        ],
    ]


def test_blockwise_correlations_match_dense_matrix(frame, tight_spark):
    rng = np.random.default_rng(6)
    units = rng.poisson(
        rng.gamma(0.5, 1, (40, 4)) @ rng.gamma(0.5, 1, (4, 200))
    ).astype(float)
    units[0] += 1
    item_ids = [f"i{item:02}" for item in range(40)]
    groups_df = group_items(
        frame(SALES_SCHEMA, make_sales_rows(dict(zip(item_ids, units))), tight_spark)
    )
    expected = np.corrcoef(units / units.sum(axis=0)) - 2 * np.eye(40)
    assert values(groups_df, "item_id", "nearest_id", "correlation") == [
        (item_id, item_ids[row.argmax()], pytest.approx(row.max(), abs=1e-12))
        for item_id, row in zip(item_ids, expected)
    ]


def test_single_store_or_empty_input_has_no_neighbours(frame):
    assert (
        values(
            group_items(frame(SALES_SCHEMA, make_sales_rows({"a": [1], "b": [2]}))),
            "nearest_id",
            "n_items",
        )
        == [(None, 1)] * 2
    )
    assert group_items(frame(SALES_SCHEMA, [])).isEmpty()
