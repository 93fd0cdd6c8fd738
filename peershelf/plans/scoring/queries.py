"""Logistic regression models that use peer predictions to classify items as future top sellers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import (
    DEFAULT_RULES,
    DEFAULT_SCHEDULE,
    DEFAULT_SELECTION,
    Rules,
    Schedule,
    Selection,
)
from peershelf.keys import STORE_ITEM_KEY, STORE_LINE_KEY, TYPE_LINE_KEY
from peershelf.models import logistic
from peershelf.models.evaluation import accuracy
from peershelf.operators import labels
from peershelf.periods import next_period
from peershelf.plans import flow
from peershelf.plans.flow import (
    ITEM_KEY,
    TOP_SELLER_FEATURES,
    Outputs,
    Peers,
    SalesPipeline,
    ScoringPipeline,
)
from peershelf.plans.scoring.tables import write_models
from peershelf.sources.scratch import materialize
from peershelf.tuning import repartition_if_large

_EXAMPLE_COLUMNS = [*STORE_ITEM_KEY, *TOP_SELLER_FEATURES.values(), "label"]


def store_logit_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save one model per store and line, and write the in-sample probabilities to `training_fit`."""
    peers = Peers(
        SalesPipeline.open(
            spark, data_dir, [period, next_period(period)], rules, selection
        ),
        [period],
    )
    sales_df = peers.sales.item_daily
    labelled_df = flow.with_labels(
        peers.chain, peers.fresh_predictions, sales_df, [period], rules, peers.n_tasks
    )
    training_df = materialize(labelled_df.selectExpr(*_EXAMPLE_COLUMNS), "examples")
    outputs = Outputs(spark, output_dir, selection)
    models_df = write_models(training_df, outputs, period)
    outputs.publish(
        flow.apply_store_models(training_df, models_df), "training_fit", [period]
    )
    return models_df.drop("period_start")


def store_logit_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the per-store models, then score every item in the scoring period with its store's model."""
    pipeline = ScoringPipeline(
        spark,
        data_dir,
        schedule,
        rules,
        (*flow.PREPARATION_TABLES, "item_status"),
        selection=selection,
    )
    outputs = Outputs(spark, output_dir, selection)
    models_df = write_models(
        pipeline.labelled, outputs, schedule.train_period, pipeline.peers.n_tasks
    )
    value_columns = [
        "pred_tfidf",
        "pred_qty",
        "carried",
        "real_qty",
        "probability",
        "predicted",
    ]
    return (
        flow.with_master_data(
            pipeline.chain, flow.apply_store_models(pipeline.unlabelled, models_df)
        )
        .join(pipeline.chain.statuses, "item_id", "left")
        .selectExpr(*ITEM_KEY, "subclass", "organize_kind", *value_columns)
    )


def store_logit_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each store model's accuracy against the actual top sellers of the half-month after the scoring period."""
    pipeline = ScoringPipeline(spark, data_dir, schedule, rules, outcomes=True)
    n_tasks = pipeline.peers.n_tasks
    labelled_scores_df = labels.with_next_period_columns(
        pipeline.scored.rows, pipeline.outcomes, "label", n_tasks=n_tasks
    )
    return accuracy(
        repartition_if_large(labelled_scores_df, *STORE_LINE_KEY, n_tasks=n_tasks),
        "label",
    )


def pooled_logit_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 1.0,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score items with one pooled model per store type and line, which also covers stores without their own model."""
    pipeline = ScoringPipeline(spark, data_dir, schedule, rules)
    training_df = materialize(
        pipeline.labelled.selectExpr(*_EXAMPLE_COLUMNS), "examples"
    )
    models_df = logistic.fit_large_groups(
        training_df,
        TYPE_LINE_KEY,
        TOP_SELLER_FEATURES,
        "label",
        penalty,
        "store_id, item_id",
    )
    return (
        logistic.score(
            pipeline.unlabelled, models_df, TYPE_LINE_KEY, TOP_SELLER_FEATURES
        )
        .join(
            labels.summarize_label_balance(training_df).selectExpr(
                *STORE_LINE_KEY, "mixed"
            ),
            STORE_LINE_KEY,
            "left",
        )
        .selectExpr(
            *ITEM_KEY,
            "coalesce(mixed, false) AS has_own_model",
            "probability",
            "predicted",
        )
    )
