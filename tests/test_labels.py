"""Tests for top-seller labels and training data preparation."""

from datetime import date

import pytest

from peershelf.operators import features, labels
from tests.compare import values
from tests.made_up import SINGLE_GROUP_EXPRS


@pytest.mark.parametrize(
    ("units", "sale_days", "expected"),
    [
        pytest.param([5, 3, 2], 15, [1, 1, 0], id="exactly on the limit"),
        pytest.param([4], 15, [0], id="an only item"),
        pytest.param([1, 1], 15, [1, 0], id="a tie goes by id"),
        pytest.param([2, -2], 15, [1, 1], id="no total"),
        pytest.param([9, 1], None, [1, 1], id="no operating days"),
    ],
)
def test_top_sellers(frame, units, sale_days, expected):
    sales_rows = [(f"i{item}", qty, sale_days) for item, qty in enumerate(units)]
    sales_df = frame(
        "item_id string, qty double, sale_days bigint", sales_rows
    ).selectExpr("*", *SINGLE_GROUP_EXPRS, "'V1' AS store_id")
    assert [
        label
        for _, label in values(
            labels.label_top_sellers(sales_df, 0.8), "item_id", "label"
        )
    ] == expected


def test_labels_come_from_next_period_for_open_stores(frame):
    schema = "store_id string, period_start date"
    common_exprs = ["*", *SINGLE_GROUP_EXPRS[:2], "'milk' AS item_id"]
    store_ids = ["closes on the last day", "closes later", "open", "unknown"]
    predictions_df = frame(
        schema, [(store, date(2024, 2, 16)) for store in store_ids]
    ).selectExpr(*common_exprs)
    outcomes_df = frame(
        schema, [(store, date(2024, 3, 1)) for store in store_ids]
    ).selectExpr(*common_exprs, "1 AS label", "2D AS daily_qty")
    stores_df = frame(
        "store_id string, close_date date",
        zip(store_ids, [date(2024, 2, 29), date(2024, 3, 1), None]),
    )
    assert values(
        labels.attach_labels(predictions_df, outcomes_df, stores_df), "store_id"
    ) == ["closes later", "open"]


def test_only_stores_with_both_labels_are_trainable(frame):
    labelled_df = frame(
        "store_id string, label int",
        [("V0", 0), ("V0", 0), ("V1", 1), ("V2", 0), ("V2", 1)],
    )
    assert values(
        labels.filter_trainable_stores(
            labelled_df.selectExpr("*", *SINGLE_GROUP_EXPRS)
        ),
        "store_id",
    ) == ["V2", "V2"]


def test_scaling_is_fitted_on_training_split_only(frame):
    features_df = frame(
        "split string, x double, flat double",
        [("train", 1.0, 0.1), ("train", 3.0, 0.1), ("test", 12.0, 1.1)],
    )
    scaled_df = features.standardise(
        features_df.selectExpr("*", *SINGLE_GROUP_EXPRS, "'V1' AS store_id"),
        ["x", "flat"],
    )
    assert values(scaled_df, "z_x", "z_flat") == [(-1.0, 0.0), (1.0, 0.0), (10.0, 1.0)]
