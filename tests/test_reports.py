"""Report tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundary values.

For reports late in the pipeline, the upstream stage is stubbed with hand-written rows.
"""

import math
from datetime import date

import pytest

from peershelf.config import Rules
from peershelf.operators import recommend
from peershelf.plans.advice import queries as advice
from peershelf.plans.comparison import queries as comparison
from peershelf.plans.flow import Peers, SalesPipeline, ScoringPipeline, Shelves
from peershelf.plans.mart.queries import mart_reconciliation
from peershelf.plans.peers.queries import peer_stability, similarity_histogram
from peershelf.plans.predictions.queries import prediction_backtest
from peershelf.plans.scoring.queries import store_logit_accuracy
from peershelf.plans.stock.queries import active_stores, item_carry_rate
from tests.compare import values
from tests.made_up import (
    APRIL_1,
    APRIL_16,
    MAY_1,
    SMALL_CHAIN_TABLES,
    make_pos_line,
    write_warehouse,
)

TYPE_AND_LINE_EXPRS = ["'A1' AS store_type", "'39' AS line_id"]


def catalog(**subclasses: str | None) -> list[dict]:
    defaults = {"line_id": "39", "class_name": "dairy", "business_unit": "1"}
    return [
        {"item_id": item, "item_name": item, "subclass": name, **defaults}
        for item, name in subclasses.items()
    ]


def typed(*stores: str) -> list[dict]:
    return [
        {"store_type": "A1", "line_id": "39", "store_id": store} for store in stores
    ]


@pytest.fixture
def given(frame, monkeypatch):
    """Stub the output `name` of a pipeline stage with the given rows."""

    def stub_output(
        stage: type, name: str, schema: str, rows: list[tuple], *exprs: str
    ):
        df = frame(schema, rows).selectExpr("*", *TYPE_AND_LINE_EXPRS, *exprs)
        monkeypatch.setattr(stage, name, df)
        return df

    return stub_output


@pytest.fixture
def next_sales(given):
    """Stub the cleaned sales with (period, store, item, units) rows, assuming ten operating days."""
    schema = "period_start date, store_id string, item_id string, qty double"
    return lambda rows: given(
        SalesPipeline,
        "item_daily",
        schema,
        rows,
        "10 AS sale_days",
        "qty / 10 AS daily_qty",
    )


@pytest.fixture
def predictions(given):
    """Stub the predictions with (period, store, item, predicted daily units, actual daily units) rows."""
    schema = "period_start date, store_id string, item_id string, pred_qty double, real_qty double"
    derived_exprs = [
        "int(real_qty IS NOT NULL) AS carried",
        "pred_qty AS pred_tfidf",
        "real_qty AS real_tfidf",
    ]
    return lambda rows: given(Peers, "fresh_predictions", schema, rows, *derived_exprs)


@pytest.fixture
def scored(frame, monkeypatch, tmp_path) -> str:
    """Stub scores for two of four active stores and return the warehouse path.

    Items a to d, x and y share a subclass; e and z have none. V1 is in region R and V2 has no region.
    V1 should swap a for x and b for y, and keep d. V2 should swap a for x.
    """
    rows = [
        *[
            ("V1", "a", 0.1, 0.1, 0),
            ("V1", "b", 0.2, 0.3, 0),
            ("V1", "c", 1.0, 1.0, 1),
            ("V1", "d", 2.0, 0.9, 1),
        ],
        *[
            ("V1", "x", 1.0, None, 1),
            ("V1", "y", 1.0, None, 1),
            ("V1", "z", 0.4, None, 1),
        ],
        *[
            ("V2", "a", 0.5, 0.25, 1),
            ("V2", "e", 0.5, 0.6, 1),
            ("V2", "x", 0.75, None, 1),
            ("V2", "y", 9.0, None, 0),
        ],
        ("V2", "z", 0.6, None, 1),
    ]
    scores = frame(
        "store_id string, item_id string, pred_qty double, real_qty double, predicted int",
        rows,
    ).selectExpr(
        "*",
        *TYPE_AND_LINE_EXPRS,
        f"DATE '{APRIL_16}' AS period_start",
        "int(real_qty IS NOT NULL) AS carried",
    )
    for name in ("scored", "scorable"):
        monkeypatch.setattr(
            ScoringPipeline,
            name,
            property(
                lambda self: Shelves(self.chain, scores, self.schedule, self.rules)
            ),
        )

    def make_stock(store: str, item: str, day: int = 31, **quantities) -> dict:
        return {
            "store_code": store,
            "item_id": item,
            "stock_date": date(2021, 5, day),
            **quantities,
        }

    return write_warehouse(
        tmp_path,
        item_catalog=catalog(**dict.fromkeys("abcdxy", "milk"), e=None, z=None),
        item_detail=[
            {"item_id": item, "region_id": region}
            for item in "xyz"
            for region in ("R", None)
        ],
        store_history=[{"store_id": "V1", "region_id": "R"}],
        store_types=typed("V1", "V2", "V3", "V4"),
        pos_headers=[
            make_pos_line(store_id=f"V{number}", oper_date=APRIL_16)
            for number in (1, 2, 3, 4)
        ],
        stock_days=[
            *[
                make_stock("1", "x", buy_qty=1.0),
                make_stock("1", "x", buy_qty=1.0),
                make_stock(" 2", "x", 16, sold_qty=1.0),
            ],
            *[
                make_stock("1", "y", sold_qty=2.0),
                make_stock("2", "y", stock_qty=5.0),
                make_stock("3", "y", buy_qty=1.0),
            ],
            *[
                make_stock("2", "z", buy_qty=1.0),
                make_stock("1", "z", 15, buy_qty=1.0),
                make_stock("1", "a", buy_qty=-1.0),
            ],
        ],
    )


def test_best_items_are_strictly_above_averaged_third_quartile(spark, scored):
    assert values(advice.best_items(spark, scored), "store_id", "item_id", "q3") == [
        ("V1", "d", 1.5)
    ]


def test_carry_rates_count_scored_stores_that_received_or_sold_within_the_window(
    spark, scored
):
    assert values(
        item_carry_rate(spark, scored), "item_id", "n_stores", "n_active", "carry_rate"
    ) == [("x", 2, 4, 0.5), ("y", 1, 4, 0.25), ("z", 1, 4, 0.25)]


def test_candidate_limits_include_empty_and_null_subclasses(spark, scored):
    limits = advice.candidate_limits(spark, scored)
    assert values(
        limits, "store_id", "subclass", "n_candidates", "max_pred_qty", "n_most"
    ) == [
        ("V1", None, 1, 0.4, 2),
        ("V1", "milk", 2, 1.0, 2),
        ("V2", None, 1, 0.6, 2),
        ("V2", "milk", 1, 0.75, 2),
    ]


def test_item_tied_with_best_candidate_is_replaceable(spark, scored):
    assert values(
        advice.replaceable_items(spark, scored), "store_id", "item_id", "rank"
    ) == [
        ("V1", "a", 1),
        ("V1", "b", 2),
        ("V1", "c", 4),
        ("V2", "a", 1),
        ("V2", "e", 1),
    ]


def test_swap_gains_aggregate_by_region_including_null(spark, scored):
    gains = advice.swap_gain_by_item(spark, scored)
    assert values(
        gains, "region_id", "item_id", "n_in", "n_out", "qty_gained", "qty_lost"
    ) == [
        *[(None, "a", 0, 1, 0, 0.25), (None, "x", 1, 0, 0.75, 0)],
        *[
            ("R", "a", 0, 1, 0, 0.1),
            ("R", "b", 0, 1, 0, 0.3),
            ("R", "x", 1, 0, 1, 0),
            ("R", "y", 1, 0, 1, 0),
        ],
    ]


def test_models_and_recommendations_are_evaluated_on_next_period_sales(
    spark, scored, next_sales
):
    # Cumulative sales shares in V1: x 0.5, a 0.8, d 1. Only the first two are top sellers.
    next_sales(
        [
            (MAY_1, "V1", "x", 5.0),
            (MAY_1, "V1", "a", 3.0),
            (MAY_1, "V1", "d", 2.0),
            (APRIL_16, "V2", "x", 1.0),
        ]
    )
    accuracy = store_logit_accuracy(spark, scored)
    outcomes = advice.recommendation_outcomes(spark, scored)
    assert values(accuracy, *accuracy.columns[2:]) == [
        ("V1", 3, 2, 1, 1, pytest.approx(1 / 3))
    ]
    assert values(outcomes, *outcomes.columns[2:]) == [
        ("add", 3, 1, 1, 1.0, 0.5),
        ("keep", 1, 1, 0, 2.0, 0.2),
    ]


def test_store_with_any_pos_header_in_period_is_active_in_each_of_its_types(
    spark, tmp_path
):
    oper_dates = {
        " V1": APRIL_16,
        "V1": APRIL_16,
        "V2": date(2021, 4, 30),
        "V3": date(2021, 4, 15),
        "V4": MAY_1,
    }
    extra_types = [
        {"store_type": store_type, "line_id": "39", "store_id": store}
        for store_type, store in [("B1", "V2"), (" ", "V1")]
    ]
    headers = [
        make_pos_line(store_id=store, oper_date=day)
        for store, day in oper_dates.items()
    ]
    warehouse_dir = write_warehouse(
        tmp_path,
        pos_headers=headers,
        store_types=[*typed("V1", "V1", "V2", "V3", "V4"), *extra_types],
    )
    assert values(active_stores(spark, warehouse_dir), "store_type", "n_active") == [
        ("A1", 2),
        ("B1", 1),
    ]


def test_reconciliation_counts_each_pos_line_once_under_first_failed_check(
    spark, tmp_path
):
    lines = [
        *[
            make_pos_line(),
            make_pos_line(),
            make_pos_line(qty=None),
            make_pos_line(oper_date=APRIL_16, qty=None),
        ],
        *[
            make_pos_line(sale_kind="a", deal_kind=None),
            make_pos_line(deal_kind="1", cancelled="Y"),
            make_pos_line(cancelled=None),
        ],
        *[
            make_pos_line(item_id=None, store_id="V9"),
            make_pos_line(item_id="tea"),
            make_pos_line(store_id="V9", qty=-2.0),
        ],
    ]
    store_types = [
        *SMALL_CHAIN_TABLES["store_types"],
        {"store_type": "B1", "store_id": "V1", "line_id": "39"},
    ]
    warehouse_dir = write_warehouse(
        tmp_path,
        pos_lines=lines,
        item_catalog=SMALL_CHAIN_TABLES["item_catalog"],
        store_types=store_types,
    )
    assert values(
        mart_reconciliation(spark, warehouse_dir),
        "day(period_start)",
        "outcome",
        "n_lines",
        "qty",
    ) == [
        *[
            (1, "cancelled", 1, 1),
            (1, "deal_kind", 1, 1),
            (1, "in_mart", 3, 2),
            (1, "sale_kind", 1, 1),
        ],
        *[(1, "unknown_item", 2, 2), (1, "untyped", 1, -2), (16, "in_mart", 1, None)],
    ]


def test_backtest_excludes_unsold_items_from_error_metrics(
    spark, tmp_path, predictions, next_sales
):
    items = [("a", 4.0, 1.0), ("b", 1.0, 4.0), ("c", 9.0, 9.0), ("d", 1.0, None)]
    predictions([(APRIL_1, "V1", *item) for item in items])
    next_sales(
        [
            (APRIL_16, "V1", "a", 10.0),
            (APRIL_16, "V1", "b", 20.0),
            (APRIL_16, "V1", "d", None),
        ]
    )
    errors = prediction_backtest(spark, write_warehouse(tmp_path))
    assert values(errors, *errors.columns[2:]) == [
        (0, 1, 0, None, None, None),
        (1, 3, 2, round(math.sqrt(5), 9), 2.0, round(math.sqrt(2), 9)),
    ]


def test_promo_features_preserve_negative_values_and_include_next_month(
    spark, tmp_path
):
    promotions = [
        {"item_id": "a", "yyyymm": "202104", "b2g1": 0.5, "b1g1": -2.0},
        {"item_id": " a", "yyyymm": "202104", "b2g1": 0.0, "disc": 3.0},
        {"item_id": "a", "yyyymm": "202105", "b1g1": 1.0},
        {"item_id": "b", "yyyymm": "202103", "disc": 1.0},
    ]
    warehouse_dir = write_warehouse(
        tmp_path, item_catalog=catalog(a=None, b=None), promotions=promotions
    )
    features = comparison.promo_features(spark, warehouse_dir)
    assert values(features, *features.columns) == [
        *[("test", "a", 1, -2, 1, 0, 1, 0), ("test", "b", 0, 0, 0, 0, 0, 0)],
        *[("train", "a", 1, -2, 1, 1, -2, 1), ("train", "b", 0, 0, 0, 0, 0, 0)],
    ]


def test_model_frame_requires_complete_training_rows_and_both_labels_in_both_splits(
    spark, tmp_path, predictions, next_sales
):
    # In each store, a and b are top sellers and b is not carried. V2's planner labels for c are incomplete.
    store_items = [(store, item) for store in ("V1", "V2") for item in "abc"]
    predictions(
        [
            (period, *key, 2.0, None if "b" in key else 1.0)
            for period in (APRIL_1, APRIL_16)
            for key in store_items
        ]
    )
    next_sales(
        [
            (period, *key, 2.0 if "c" in key else 4.0)
            for period in (APRIL_16, MAY_1)
            for key in store_items
        ]
    )
    planner_labels = [
        ("V1", "a", 0),
        (" V1", "a", 1),
        ("V1", "b", 1),
        ("V1", "c", 0),
        ("V2", "a", 1),
        ("V2", "c", None),
    ]
    warehouse_dir = write_warehouse(
        tmp_path,
        item_catalog=[
            {**item, "item_name": "alike"} for item in catalog(a=None, b=None, c=None)
        ],
        store_history=[
            {"store_id": store, "store_name": "alike"} for store in ("V1", "V2")
        ],
        extra_labels=[
            {
                "store_id": store,
                "item_id": item,
                "period_start": APRIL_1,
                "label2": 1,
                "label3": label,
                "label4": 0,
            }
            for store, item, label in planner_labels
        ],
    )
    assert values(
        comparison.model_frame(spark, warehouse_dir),
        "split",
        "store_id",
        "item_id",
        "label",
        "label3",
    ) == [
        *[
            ("test", "V1", "a", 1, None),
            ("test", "V1", "b", 1, None),
            ("test", "V1", "c", 0, None),
        ],
        *[("train", "V1", "a", 1, 1), ("train", "V1", "c", 0, 0)],
    ]
    profile = comparison.model_frame_profile(spark, warehouse_dir)
    assert values(profile, "split", *profile.columns[4:]) == [
        ("test", 3, 1, 1, 2, 0, 0, 0, 6.0, 2.0),
        ("train", 2, 1, 1, 1, 2, 1, 0, 4.0, 2.0),
    ]


@pytest.fixture
def store_weights(given):
    """Stub the store vectors with (period, store, weights by item) rows, using threshold 90."""

    def stub_vectors(name: str, stores: list[tuple]):
        rows = [
            (period, store, list(weights.items())) for period, store, weights in stores
        ]
        schema = "period_start date, store_id string, cells array<struct<item_id: string, tfidf: double>>"
        given(
            Peers,
            name,
            schema,
            rows,
            "90 AS threshold",
            f"{len(stores)} AS n_total",
            "2 AS block_size",
        )

    return stub_vectors


def test_histogram_counts_overlapping_pairs_once_with_inclusive_lower_bin_edges(
    spark, tmp_path, store_weights
):
    weights = {
        "V1": {"a": 3, "b": 4},
        "V2": {"a": 4, "b": 3},
        "V3": {"b": 5, "c": 12},
        "V4": {"d": 1},
    }
    store_weights("fresh_vectors", [(APRIL_1, *store) for store in weights.items()])
    # With full norms, the cosine similarities are 24/25, 20/65 and 15/65.
    assert values(
        similarity_histogram(spark, write_warehouse(tmp_path)),
        "mode",
        "percent",
        "n_pairs",
    ) == [
        ("common", 96, 1),
        ("common", 100, 2),
        ("full", 23, 1),
        ("full", 30, 1),
        ("full", 96, 1),
    ]


def test_peer_lists_below_min_peers_are_treated_as_empty(
    spark, tmp_path, store_weights
):
    typical = {"a": 9, "b": 1}
    outlier = {"a": 1, "b": 9}
    before = {"V1": typical, "V2": typical, "V3": typical, "V4": outlier, "V5": outlier}
    after = {"V1": typical, "V2": typical, "V3": outlier, "V4": outlier, "V6": typical}
    periods = {APRIL_1: before, APRIL_16: after}
    store_weights(
        "tuned_vectors",
        [
            (period, *store)
            for period, stores in periods.items()
            for store in stores.items()
        ],
    )
    stability = peer_stability(
        spark, write_warehouse(tmp_path), rules=Rules(min_peers=2)
    )
    assert values(stability, *stability.columns[2:]) == [
        ("V1", 2, 2, 1, 1 / 3),
        ("V2", 2, 2, 1, 1 / 3),
        ("V3", 2, 0, 0, 0),
        ("V6", 0, 2, 0, 0),
    ]


def test_recommendation_changes_ignore_quantities(frame):
    def make_recommendations(quantity: float, **kinds: str):
        df = frame("item_id string, kind string", kinds.items())
        return df.selectExpr(
            "*", *TYPE_AND_LINE_EXPRS, "'V1' AS store_id", f"{quantity}D AS pred_qty"
        )

    changes = recommend.advice_changes(
        make_recommendations(1, a="add", b="keep", c="add"),
        make_recommendations(2, a="keep", b="keep", d="add"),
    )
    assert values(changes, "item_id", "change") == [
        ("a", "switched"),
        ("b", "same"),
        ("c", "withdrawn"),
        ("d", "new"),
    ]


def test_funnel_attributes_store_to_first_failed_stage(frame):
    def make_stores(store_ids: str):
        return frame("store_id string", zip(store_ids)).selectExpr(
            "*", *TYPE_AND_LINE_EXPRS
        )

    recommendations = make_stores("DD").selectExpr("*", "'add' AS kind")
    funnel = recommend.build_store_funnel(
        make_stores("ABCD"),
        {"first": make_stores("BCDZ"), "second": make_stores("ACD")},
        recommendations,
    )
    assert values(funnel, "store_id", "outcome", "n_add", "n_keep") == [
        ("A", "first", 0, 0),
        ("B", "second", 0, 0),
        ("C", "nothing_listed", 0, 0),
        ("D", "advised", 2, 0),
    ]
