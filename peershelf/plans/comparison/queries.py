"""Per-store model experiments: train on one period, test on a later one, and compare the results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import DEFAULT_RULES, DEFAULT_SCHEDULE, Rules, Schedule
from peershelf.models import logistic
from peershelf.models.evaluation import accuracy
from peershelf.models.forest import DEFAULT_FOREST
from peershelf.models.trials import ModelSpec, score_test_rows
from peershelf.operators.features import (
    FRAME_KEY,
    MODEL_FEATURES,
    build_frame,
    validate_model_columns,
    profile_frame,
    build_promo_indicators,
    standardise,
)
from peershelf.plans.flow import ITEM_KEY, Chain, Peers, with_labels, with_master_data
from peershelf.sources.reports import publish_reports
from peershelf.sources.scratch import materialize, resolve_output_folder

RIDGE_PENALTY = 1.0


def promo_features(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return promotion indicators for the feature month and the target month, per item and split."""
    chain = Chain(spark, data_dir)
    return build_promo_indicators(
        chain.items, chain.promotions, schedule.train_period, schedule.score_period
    )


def model_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return complete training and test rows for stores whose model can be both trained and evaluated."""
    return _build_model_frame_with_task_count(spark, data_dir, schedule, rules)[0]


def _build_model_frame_with_task_count(
    spark: SparkSession, data_dir: str, schedule: Schedule, rules: Rules
) -> tuple[DataFrame, int]:
    """Build the `model_frame` and return it with a task count sized to its data volume."""
    periods = [schedule.train_period, schedule.score_period]
    peers = Peers.open(spark, data_dir, periods, rules, outcomes=True)
    chain = peers.chain
    planner_labels = chain.read("extra_labels")
    n_tasks = peers.n_tasks
    labelled = with_labels(
        chain, peers.fresh_predictions, peers.sales.item_daily, periods, rules, n_tasks
    )
    indicators = build_promo_indicators(chain.items, chain.promotions, *periods)
    return (
        build_frame(
            with_master_data(chain, labelled),
            indicators,
            planner_labels,
            schedule.train_period,
            n_tasks,
        ),
        n_tasks,
    )


def model_frame_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Profile the row count, cardinality and label balance of each store's training and test data."""
    return profile_frame(model_frame(spark, data_dir, schedule=schedule, rules=rules))


def standardised_features(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the model features as z-scores, using statistics from each store's training rows."""
    scaled = standardise(
        model_frame(spark, data_dir, schedule=schedule, rules=rules), MODEL_FEATURES
    )
    return scaled.selectExpr(
        *FRAME_KEY, *(f"z_{feature}" for feature in MODEL_FEATURES)
    )


def _make_ridge_trial(features: Sequence[str], target: str) -> ModelSpec:
    return ModelSpec(
        partial(logistic.score_batch, penalty=RIDGE_PENALTY),
        [f"z_{name}" for name in features],
        target,
    )


def store_ridge_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = MODEL_FEATURES,
    target: str = "label3",
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score the test rows with a per-store ridge logistic regression trained on standardised features."""
    validate_model_columns(features, target)
    model_df, n_tasks = _build_model_frame_with_task_count(
        spark, data_dir, schedule, rules
    )
    scaled = standardise(model_df, features)
    scores = score_test_rows(
        scaled,
        {"probability": _make_ridge_trial(features, target)},
        ["item_id", target],
        n_tasks,
    )
    prediction_expr = f"{logistic.predicted_class('probability')} AS predicted"
    return scores.filter("probability IS NOT NULL").selectExpr(
        *ITEM_KEY, target, "probability", prediction_expr
    )


def store_forest_promo_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = MODEL_FEATURES,
    target: str = "label",
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score the test rows with a per-store random forest on predicted quantity and current and upcoming promotions."""
    validate_model_columns(features, target)
    model_df, n_tasks = _build_model_frame_with_task_count(
        spark, data_dir, schedule, rules
    )
    scores = DEFAULT_FOREST.score_stores(
        model_df,
        features,
        target,
        keep=["item_id", "pred_qty", target],
        n_tasks=n_tasks,
    )
    return scores.selectExpr(*ITEM_KEY, "pred_qty", target, "probability", "predicted")


def store_forest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score the test rows with a per-store random forest whose only feature is the predicted quantity."""
    return store_forest_promo_scores(
        spark, data_dir, features=["pred_qty"], schedule=schedule, rules=rules
    )


def model_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report per-store test accuracy and error types for both random forests and the logistic model."""
    model_df, n_tasks = _build_model_frame_with_task_count(
        spark, data_dir, schedule, rules
    )
    scaled = standardise(model_df, MODEL_FEATURES)
    model_specs = {
        "forest": ModelSpec(DEFAULT_FOREST.score_batch, ["pred_qty"], "label"),
        "forest_promo": ModelSpec(DEFAULT_FOREST.score_batch, MODEL_FEATURES, "label"),
        "ridge": _make_ridge_trial(MODEL_FEATURES, "label3"),
    }
    unpivot_expr = f"""stack(3,
        'forest', label, int(forest > 0.5),
        'forest_promo', label, int(forest_promo > 0.5),
        'ridge', label3, {logistic.predicted_class("ridge")}) AS (model, truth, predicted)"""
    scores = score_test_rows(
        scaled, model_specs, ["item_id", "label", "label3"], n_tasks
    ).selectExpr("*", unpivot_expr)
    return accuracy(scores.filter("predicted IS NOT NULL"), "truth", ["model"])


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = MODEL_FEATURES,
    target: str = "label3",
    forest_target: str = "label",
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare test predictions of the logistic model (for `target`) and the random forest (for `forest_target`).

    The full comparison, the rows where the models disagree and the forest's misclassifications are exported as CSV
    to `reports/model_comparison`, which is overwritten on each run.
    """
    validate_model_columns(features, target, forest_target)
    model_df, n_tasks = _build_model_frame_with_task_count(
        spark, data_dir, schedule, rules
    )
    scaled = standardise(model_df, features)
    model_specs = {
        "logit_probability": _make_ridge_trial(features, target),
        "forest_probability": ModelSpec(
            DEFAULT_FOREST.score_batch, features, forest_target
        ),
    }
    passthrough_columns = [
        "store_name",
        "item_name",
        "pred_qty",
        "real_qty",
        *dict.fromkeys([forest_target, target]),
    ]
    scores = score_test_rows(
        scaled, model_specs, ["item_id", *passthrough_columns], n_tasks
    ).filter("logit_probability IS NOT NULL")
    predictions = scores.selectExpr(
        *ITEM_KEY,
        *passthrough_columns,
        *(
            "logit_probability",
            f"{logistic.predicted_class('logit_probability')} AS logit_predicted",
        ),
        *("forest_probability", "int(forest_probability > 0.5) AS forest_predicted"),
    )
    comparison = materialize(
        predictions.selectExpr("*", "logit_predicted != forest_predicted AS disagree"),
        "comparison",
    )

    reports = {
        "all": comparison,
        "disagreements": comparison.filter("disagree"),
        "forest_errors": comparison.filter(f"forest_predicted != {forest_target}"),
    }
    publish_reports(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/reports/model_comparison",
        reports,
    )
    return comparison
