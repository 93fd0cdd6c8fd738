"""TF-IDF weights and their matrix representation."""

import math
from dataclasses import replace

import pytest

from peershelf.config import DEFAULT_RULES
from peershelf.keys import STORE_ITEM_KEY
from peershelf.operators import tfidf
from peershelf.plans.flow import SalesPipeline
from tests.compare import assert_same_rows, values
from tests.made_up import SINGLE_GROUP_EXPRS


@pytest.fixture
def weigh(frame):
    """Provide a helper that computes TF-IDF for (store, item, daily quantity) rows, using item IDs as class names."""

    def compute_weights(sales, rules=DEFAULT_RULES):
        totals_df = frame(
            "store_id string, item_id string, daily_qty double", sales
        ).selectExpr("*", *SINGLE_GROUP_EXPRS, "1D AS qty")
        items_df = totals_df.selectExpr(
            "item_id", "item_id AS item_name", "item_id AS class_name", "line_id"
        ).distinct()
        tf_df = tfidf.compute_term_frequencies(totals_df)
        return tfidf.compute_tfidf(
            tf_df, tfidf.flag_terms(tfidf.compute_item_idf(tf_df), items_df, rules)
        )

    return compute_weights


@pytest.mark.parametrize(("n_stores", "carried"), [(5, False), (20, True)])
def test_item_sold_in_all_stores_is_weighted_only_in_large_groups(
    weigh, n_stores, carried
):
    weights_df = weigh([(f"V{store}", "milk", 1.0) for store in range(n_stores)])
    expected_idf = pytest.approx(math.log(n_stores / (n_stores + 1)) + 0.1)
    assert (
        values(weights_df, "idf", "tfidf IS NOT NULL")
        == [(expected_idf, carried)] * n_stores
    )


def test_null_quantity_counts_as_sold_but_zero_does_not(weigh):
    weights_df = weigh(
        [
            ("V1", "a", 3.0),
            ("V1", "b", 6.0),
            ("V2", "a", None),
            ("V3", "a", 0.0),
            ("V4", "b", -1.0),
        ]
    )
    assert values(
        weights_df.filter("item_id = 'a'"), "store_id", "n_stores", "n_total", "tf"
    ) == [
        ("V1", 2, 3, pytest.approx(0.55)),
        ("V2", 2, 3, None),
        ("V3", 2, 3, None),
    ]


def test_online_items_count_toward_max_quantity_but_get_no_weight(weigh):
    sales = [("V1", "online", 1.0), ("V1", f"{DEFAULT_RULES.online_marker} only", 10.0)]
    assert values(weigh(sales), "item_id", "max_daily_qty") == [("online", 10.0)]


def test_quartile_definition_changes_idf_outlier_threshold(weigh):
    sales = [(f"V{store}", item, 1.0) for store in range(12) for item in "abc"] + [
        ("V0", "rare", 1.0)
    ]
    assert "rare" in values(weigh(sales), "item_id")
    assert "rare" not in values(
        weigh(sales, replace(DEFAULT_RULES, quartiles="linear")), "item_id"
    )


def test_matrix_round_trip_preserves_weights(spark, tiny_dir):
    weights_df = SalesPipeline.open(spark, tiny_dir).weights.select(
        *STORE_ITEM_KEY, "tfidf"
    )
    assert_same_rows(
        tfidf.from_matrix(tfidf.to_matrix(weights_df)), weights_df, rtol=0, atol=0
    )
