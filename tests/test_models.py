"""Tests for the models against simple per-group reference implementations and held-out data."""

import csv

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from peershelf.keys import STORE_LINE_KEY, TYPE_LINE_KEY
from peershelf.models import clusters, logistic
from peershelf.models.clusters import cluster_stores
from peershelf.models.forest import DEFAULT_FOREST, find_best_splits
from peershelf.operators.features import MODEL_FEATURES
from peershelf.plans.comparison import queries
from peershelf.plans.flow import ITEM_KEY, Outputs
from peershelf.plans.peers.queries import store_type_clusters
from peershelf.plans.predictions.queries import latent_demand_model
from peershelf.plans.scoring.queries import pooled_logit_scores, store_logit_fit
from peershelf.session import run_concurrently
from peershelf.sources.reports import read_report
from tests.compare import assert_same_rows, values
from tests.made_up import APRIL_1, APRIL_16

pytestmark = pytest.mark.usefixtures("shared_preparation")


def reference_logistic_scores(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, features: list[str], target: str
) -> pd.DataFrame:
    """Fit a logistic regression (L2 penalty 1) by standard IRLS and return `test_pdf` with predicted probabilities."""
    x_train, x_test = (
        np.column_stack([np.ones(len(pdf)), pdf[features]])
        for pdf in (train_pdf, test_pdf)
    )
    ridge = np.diag([0.0] + [1.0] * len(features))
    weights = np.zeros(len(features) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x_train @ weights))
        weights += np.linalg.solve(
            x_train.T * (p * (1 - p)) @ x_train + ridge,
            x_train.T @ (train_pdf[target] - p) - ridge @ weights,
        )
    return test_pdf.assign(probability=1 / (1 + np.exp(-x_test @ weights)))


def compute_auc(scores: pd.DataFrame) -> float:
    n_positive = scores.label.sum()
    rank_sum = scores.probability.rank()[scores.label == 1].sum()
    return (
        (rank_sum - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(scores) - n_positive)
    )


def slope(
    x: np.ndarray, y: np.ndarray, coefficients: np.ndarray, penalty: float
) -> np.ndarray:
    design = np.column_stack([np.ones(len(x)), x])
    return (
        design.T @ (np.exp(-np.logaddexp(0, -design @ coefficients)) - y)
        + penalty * np.r_[0, coefficients[1:]]
    )


numbers = st.integers(-3000, 3000).map(lambda number: number / 100)


@given(
    st.lists(
        st.lists(st.tuples(numbers, numbers, st.booleans()), min_size=2, max_size=12),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_newton_converges_per_group_even_when_separable_or_collinear(groups):
    groups = [np.array(rows, float) for rows in groups]
    for rows in groups:
        rows[:2, 2] = 0, 1
    stacked = np.vstack(groups)
    group_coefficients = logistic.fit_newton(
        stacked[:, :2], stacked[:, 2], np.array([len(rows) for rows in groups]), 1e-6
    )
    for rows, coefficients in zip(groups, group_coefficients):
        assert np.abs(slope(rows[:, :2], rows[:, 2], coefficients, 1e-6)).max() < 1e-8


def test_newton_and_kmeans_raise_on_non_convergence(monkeypatch):
    rng = np.random.default_rng(0)
    monkeypatch.setattr(logistic, "MAX_STEPS", 1)
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        logistic.fit_newton(
            np.array([[0.0], [1.0]]), np.array([0.0, 1.0]), np.array([2]), 1e-6
        )
    with pytest.raises(RuntimeError, match="did not settle"):
        clusters.kmeans(rng.random((200, 2)), np.ones(200), 5, rng)


def test_fitted_probabilities_sum_to_top_seller_count_per_store(
    spark, tiny_dir, tmp_path
):
    models_df = store_logit_fit(spark, tiny_dir, output_dir=str(tmp_path))
    grouped_fit = (
        Outputs(spark, str(tmp_path)).read("training_fit").groupBy(*STORE_LINE_KEY)
    )
    totals_df = grouped_fit.agg(
        count("*").alias("n_rows"), F.sum("probability").alias("n_top")
    )
    assert_same_rows(
        totals_df,
        models_df.selectExpr(*STORE_LINE_KEY, "n_rows", "double(n_top) AS n_top"),
        atol=1e-6,
    )


def test_group_larger_than_pilot_sample_is_fitted_on_all_rows(frame, tight_spark):
    rng = np.random.default_rng(2)
    x = rng.normal(3, 2, (4000, 1))
    y = rng.random(4000) < 1 / (1 + np.exp(2 - 0.7 * x[:, 0]))
    examples = [("mixed", i, x[i, 0], int(y[i])) for i in range(4000)] + [
        ("one label", 0, 1.0, 1)
    ]
    df = frame("k string, id int, x double, y int", examples, tight_spark)
    (model,) = logistic.fit_large_groups(
        df, ["k"], {"b": "x"}, "y", 1.0, "id"
    ).collect()

    assert np.abs(slope(x, y, np.array([model.intercept, model.b]), 1.0)).max() < 1e-7
    assert (model.intercept, model.b) == pytest.approx((-2, 0.7), abs=0.15)


def test_pooled_scores_match_reference_implementation(spark, dirty_dir, dirty_sql):
    test_groups = dict(
        list(dirty_sql.frame("item_predictions", APRIL_16).groupby(TYPE_LINE_KEY))
    )
    expected_pdf = pd.concat(
        reference_logistic_scores(
            train_pdf, test_groups[group_key], ["pred_tfidf", "pred_qty"], "label"
        )
        for group_key, train_pdf in dirty_sql.frame("labelled_set", APRIL_1).groupby(
            TYPE_LINE_KEY
        )
        if train_pdf.label.nunique() == 2 and group_key in test_groups
    )
    modelled_keys = (
        dirty_sql.frame("training_set", APRIL_1).set_index(STORE_LINE_KEY).index
    )
    expected_pdf["has_own_model"] = expected_pdf.set_index(STORE_LINE_KEY).index.isin(
        modelled_keys
    )
    expected_pdf["predicted"] = (expected_pdf.probability.round(6) > 0.5).astype(
        "int32"
    )
    scores_df = pooled_logit_scores(spark, dirty_dir)
    assert_same_rows(scores_df, expected_pdf[scores_df.columns], rtol=1e-6)


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.booleans(), st.integers(0, 3)),
        min_size=1,
        max_size=12,
    )
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_best_split_minimises_impurity(examples):
    x, y, bootstrap_counts = np.array(examples).T

    def compute_impurity(threshold: float) -> float:
        child_labels = (
            np.repeat(y[mask], bootstrap_counts[mask])
            for mask in (x <= threshold, x > threshold)
        )
        return sum(len(labels) * labels.var() for labels in child_labels)

    sampled_values = np.unique(x[bootstrap_counts > 0])
    candidates = (sampled_values[1:] + sampled_values[:-1]) / 2
    (threshold,) = find_best_splits(x[None], y, bootstrap_counts[None])
    assert (
        (
            threshold in candidates
            and compute_impurity(threshold)
            == pytest.approx(min(map(compute_impurity, candidates)))
        )
        if len(candidates)
        else threshold == np.inf
    )


@pytest.fixture(scope="module")
def scores(spark, dirty_dir):
    """Return the test-set scores of the three per-store models, keyed by model name."""
    jobs = {
        "forest": queries.store_forest_scores,
        "forest_promo": queries.store_forest_promo_scores,
        "ridge": queries.store_ridge_scores,
    }
    return dict(
        zip(
            jobs,
            run_concurrently(
                spark,
                *(
                    lambda job=job: job(spark, dirty_dir).toPandas()
                    for job in jobs.values()
                ),
            ),
        )
    )


def test_ridge_scores_match_reference_implementation(scores, dirty_sql):
    features_pdf = dirty_sql.frame("standardised_features").merge(
        dirty_sql.frame("model_frame")
    )
    store_splits = [
        dict(list(store_pdf.groupby("split")))
        for _, store_pdf in features_pdf.groupby(STORE_LINE_KEY)
    ]
    scaled_cols = [f"z_{feature}" for feature in MODEL_FEATURES]
    expected_pdf = pd.concat(
        reference_logistic_scores(
            splits["train"], splits["test"], scaled_cols, "label3"
        )
        for splits in store_splits
        if splits["train"].label3.nunique() == 2
    )
    expected_pdf["predicted"] = (expected_pdf.probability.round(6) > 0.5).astype(
        "int32"
    )
    assert_same_rows(
        scores["ridge"], expected_pdf[scores["ridge"].columns], rtol=1e-6, typed=False
    )


@pytest.mark.parametrize(
    ("model", "features"),
    [("forest", ["pred_qty"]), ("forest_promo", list(MODEL_FEATURES))],
)
def test_forests_rank_held_out_top_sellers_high(scores, dirty_sql, model, features):
    test_pdf = dirty_sql.frame("model_frame").query("split == 'test'")
    scored_pdf = scores[model].drop(columns="pred_qty").merge(test_pdf, validate="1:1")
    assert len(scored_pdf) == len(test_pdf) == len(scores[model])
    assert compute_auc(scored_pdf) > 0.65
    assert (
        scored_pdf.probability.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()
    )
    assert (
        scored_pdf.groupby([*STORE_LINE_KEY, *features]).probability.nunique().max()
        == 1
    )


def test_forest_is_independent_of_row_order_and_test_labels(spark, sql):
    original_df = spark.createDataFrame(sql.table("model_frame"))
    perturbed_df = original_df.withColumn(
        "label", expr("if(split = 'test', 1 - label, label)")
    ).repartition(5, "item_id")
    results = (
        DEFAULT_FOREST.score_stores(df, MODEL_FEATURES, "label", ["item_id"])
        for df in (original_df, perturbed_df)
    )
    assert_same_rows(*results, rtol=0, atol=0)


def test_model_accuracy_matches_metrics_computed_from_scores(spark, dirty_dir, scores):
    evaluation_pdf = pd.concat(
        pdf.assign(model=model, truth=pdf.get("label3", pdf.get("label")))
        for model, pdf in scores.items()
    )
    evaluation_pdf = evaluation_pdf.dropna(subset="truth").assign(
        n_rows=1,
        n_positive=lambda pdf: pdf.truth == 1,
        n_false_positive=lambda pdf: pdf.predicted > pdf.truth,
        n_false_negative=lambda pdf: pdf.predicted < pdf.truth,
        accuracy=lambda pdf: pdf.predicted == pdf.truth,
    )
    actual_df = queries.model_accuracy(spark, dirty_dir)
    aggregations = {**dict.fromkeys(actual_df.columns[4:], "sum"), "accuracy": "mean"}
    assert_same_rows(
        actual_df,
        evaluation_pdf.groupby(actual_df.columns[:4], as_index=False).agg(aggregations),
    )


def test_comparison_joins_both_models_and_exports_three_reports(
    spark, dirty_dir, scores, tmp_path
):
    comparison_df = queries.model_comparison(spark, dirty_dir, output_dir=str(tmp_path))
    joined_pdf = scores["ridge"].merge(scores["forest_promo"], on=ITEM_KEY)
    expected_pdf = joined_pdf[ITEM_KEY].assign(
        logit_probability=joined_pdf.probability_x,
        forest_probability=joined_pdf.probability_y,
        disagree=joined_pdf.predicted_x != joined_pdf.predicted_y,
    )
    assert_same_rows(comparison_df.select(*expected_pdf.columns), expected_pdf)

    report_dir = tmp_path / "reports" / "model_comparison"
    report_filters = {
        "all": "true",
        "disagreements": "disagree",
        "forest_errors": "forest_predicted != label",
    }
    for name, predicate in report_filters.items():
        assert_same_rows(
            read_report(spark, str(report_dir / name), comparison_df.schema),
            comparison_df.where(predicate),
        )
        with next((report_dir / name).glob("*.csv")).open(
            encoding="utf-8", newline=""
        ) as report_file:
            assert next(csv.reader(report_file)) == comparison_df.columns


def test_features_and_targets_are_configurable_and_validated(spark, tiny_dir):
    comparison_df = queries.model_comparison(
        spark,
        tiny_dir,
        features=["pred_tfidf"],
        target="label2",
        forest_target="label2",
    )
    assert "label2" in comparison_df.columns and not comparison_df.isEmpty()
    with pytest.raises(ValueError, match="features"):
        queries.store_ridge_scores(spark, tiny_dir, features=["real_qty"])
    with pytest.raises(ValueError, match="target"):
        queries.store_ridge_scores(spark, tiny_dir, target="label9")


def reference_kmeans_cost(points: np.ndarray, k: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < k:
        min_sq_dist = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=min_sq_dist / min_sq_dist.sum())],
            ]
        )
    for _ in range(30):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_clustering_cost_is_close_to_reference_kmeans(
    request, session, data_dir, sql, tmp_path
):
    spark = request.getfixturevalue(session)
    assignments_pdf = store_type_clusters(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    stored_centroids_pdf = (
        Outputs(spark, str(tmp_path)).read("cluster_means").toPandas()
    )
    reference_cost = 0.0
    for line_id, sales_pdf in (
        sql.frame("item_daily", APRIL_1).query("qty > 0").groupby("line_id")
    ):
        units = sales_pdf.pivot_table("qty", "store_id", "item_id", "max", 0.0)
        sales_mix = units.div(units.sum(axis=1), axis=0)
        line_assignments_pdf = (
            assignments_pdf[assignments_pdf.line_id == line_id]
            .set_index("store_id")
            .loc[sales_mix.index]
        )
        centroids = sales_mix.groupby(line_assignments_pdf.cluster).mean()
        distances = ((sales_mix.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        k = min(12, len(sales_mix.drop_duplicates()))

        assert list(line_assignments_pdf.cluster.unique()) == list(range(1, k + 1))
        assert line_assignments_pdf.distance.to_numpy() == pytest.approx(
            distances[np.arange(len(sales_mix)), line_assignments_pdf.cluster - 1]
        )
        assert (
            line_assignments_pdf.distance <= distances.min(axis=1) + 1e-12
        ).mean() >= 0.98
        assert np.allclose(
            stored_centroids_pdf[stored_centroids_pdf.line_id == line_id].pivot_table(
                "share", "cluster", "item_id"
            ),
            centroids,
        )
        reference_cost += min(
            reference_kmeans_cost(sales_mix.to_numpy(), k, seed) for seed in range(10)
        )
    assert assignments_pdf.distance.sum() <= 1.25 * reference_cost


def test_cluster_count_is_capped_at_distinct_sales_mixes_per_line(frame):
    sales_mixes = [
        ("39", "V1", [0.5, 0.5]),
        ("39", "V2", [1.0, 0.0]),
        ("39", "V3", [0.5, 0.5]),
        ("12", "V1", [1.0]),
    ]
    assignments_df, _ = cluster_stores(
        frame("line_id string, store_id string, shares array<double>", sales_mixes), 12
    )
    assert values(assignments_df, *assignments_df.columns) == [
        ("12", "V1", 1, 0),
        ("39", "V1", 1, 0),
        ("39", "V2", 2, 0),
        ("39", "V3", 1, 0),
    ]


def test_latent_factor_model_outperforms_group_mean_on_next_period(
    spark, data_dir, sql, tmp_path
):
    predictions_pdf = latent_demand_model(spark, data_dir).toPandas()
    assert_same_rows(
        latent_demand_model(spark, data_dir, output_dir=str(tmp_path)), predictions_pdf
    )
    store_factors_pdf, item_factors_pdf = (
        Outputs(spark, str(tmp_path)).read(name).toPandas()
        for name in ("store_factors", "item_factors")
    )
    joined_pdf = predictions_pdf.merge(
        store_factors_pdf.merge(item_factors_pdf, on=TYPE_LINE_KEY), validate="1:1"
    )
    dot_products = (
        np.stack(joined_pdf.factors_x) * np.stack(joined_pdf.factors_y)
    ).sum(axis=1)
    assert len(joined_pdf) == len(predictions_pdf) and np.allclose(
        joined_pdf.pred_tf, joined_pdf.level + dot_products
    )

    train_pdf = sql.frame("store_item_tfidf", APRIL_1)
    group_stats_pdf = train_pdf.groupby(TYPE_LINE_KEY).agg(
        mean=("tf", "mean"),
        stores=("store_id", "nunique"),
        terms=("item_id", "nunique"),
    )
    assert (
        len(predictions_pdf) == (group_stats_pdf.stores * group_stats_pdf.terms).sum()
        and np.isfinite(predictions_pdf.pred_tf).all()
    )
    assert_same_rows(
        predictions_pdf.query("carried == 1")[[*ITEM_KEY, "real_tf"]],
        train_pdf[ITEM_KEY].assign(real_tf=train_pdf.tf),
    )

    test_pdf = predictions_pdf.merge(sql.frame("store_item_tfidf", APRIL_16)).join(
        group_stats_pdf, TYPE_LINE_KEY
    )
    assert ((test_pdf.pred_tf - test_pdf.tf) ** 2).mean() ** 0.5 < 0.8 * (
        (test_pdf["mean"] - test_pdf.tf) ** 2
    ).mean() ** 0.5
