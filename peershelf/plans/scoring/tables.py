"""Readers and writers for the top-seller model and score tables."""

from datetime import date

from pyspark.sql import DataFrame

from peershelf.keys import STORE_ITEM_KEY
from peershelf.plans.flow import (
    PREDICTION_COLUMNS,
    TOP_SELLER_FEATURES,
    Outputs,
    apply_store_models,
    fit_store_models,
)
from peershelf.sources.schemas import SchemaError
from peershelf.tuning import get_task_count

MODEL_SCHEMA = {
    **dict.fromkeys(["store_type", "line_id", "store_id"], "string"),
    "period_start": "date",
    **dict.fromkeys(["n_rows", "n_top"], "bigint"),
    **dict.fromkeys(["intercept", *TOP_SELLER_FEATURES], "double"),
}


def write_models(
    training_df: DataFrame, outputs: Outputs, period: date, n_tasks: int | None = None
) -> DataFrame:
    """Fit each store's model on the training rows for `period`, write `store_models` and read it back.

    If `n_tasks` is omitted, `training_df` is counted first, so it should already be materialized.
    """
    models_df = fit_store_models(
        training_df, n_tasks or get_task_count(outputs.spark, training_df.count())
    )
    return outputs.publish(models_df, "store_models", [period])


def read_models(outputs: Outputs, period: date) -> DataFrame:
    """Read the models trained on `period`. Raises on a schema mismatch or if no earlier run trained on that period."""
    models_df = outputs.read("store_models", period)
    if dict(models_df.dtypes) != MODEL_SCHEMA:
        raise SchemaError(
            f"store_models in {outputs.folder} has the columns {models_df.dtypes}, not {MODEL_SCHEMA}"
        )
    if str(period) not in outputs.table("store_models").marks:
        raise FileNotFoundError(
            f"no models in {outputs.folder} were trained on {period}"
        )
    return models_df


def write_scores(
    scoring_df: DataFrame, models_df: DataFrame, outputs: Outputs, period: date
) -> DataFrame:
    """Score the rows for `period`, write `store_scores` and read it back."""
    scores_df = apply_store_models(
        scoring_df.selectExpr(*STORE_ITEM_KEY, *PREDICTION_COLUMNS), models_df
    )
    return outputs.publish(scores_df, "store_scores", [period])
