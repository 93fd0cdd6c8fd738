"""Queries for daily sales predictions, similarity threshold selection and backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import DEFAULT_RULES, DEFAULT_SCHEDULE, Rules
from peershelf.keys import STORE_ITEM_KEY, TYPE_LINE_KEY
from peershelf.models.factors import DEFAULT_ALS_CONFIG, AlsConfig, complete_matrix
from peershelf.operators import labels, prediction
from peershelf.operators.approximate import predict_from_cells
from peershelf.periods import next_period
from peershelf.plans.flow import (
    ITEM_KEY,
    PREDICTION_COLUMNS,
    Outputs,
    Peers,
    SalesPipeline,
    filter_periods,
    with_master_data,
)
from peershelf.sources.scratch import materialize


def threshold_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each store's weight and daily quantity for all of its peers' items at every candidate threshold."""
    predictions_df = prediction.sweep_thresholds(
        Peers.open(spark, data_dir, [period], rules).fresh_vectors, rules
    )
    return predictions_df.selectExpr(
        *TYPE_LINE_KEY, "threshold", "store_id", "item_id", *PREDICTION_COLUMNS
    )


def threshold_rmse(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the RMSE on carried items at each threshold, and its change from the previous threshold."""
    predictions_df = prediction.sweep_thresholds(
        Peers.open(spark, data_dir, [period], rules).fresh_vectors,
        rules,
        carried_only=True,
    )
    return prediction.compute_threshold_errors(predictions_df).drop("period_start")


def threshold_choice(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Select the last similarity threshold before the error first increases, per store type and line."""
    return Peers.open(spark, data_dir, [period], rules).thresholds.drop("period_start")


def item_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict daily sales of carried and uncarried items for every store with enough peers."""
    peers = Peers.open(spark, data_dir, [period], rules)
    master_data_columns = [
        "store_name",
        "line_name",
        "class_id",
        "class_name",
        "subclass",
        "item_name",
    ]
    return with_master_data(peers.chain, peers.fresh_predictions).selectExpr(
        *ITEM_KEY, "threshold", *master_data_columns, *PREDICTION_COLUMNS
    )


def peer_carry_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the fraction of a store's peers that sold each predicted item, including outliers."""
    return Peers.open(spark, data_dir, [period], rules).fresh_predictions.selectExpr(
        *ITEM_KEY, "n_peers", "n_carrying", "n_carrying / n_peers AS peer_carry_rate"
    )


def approx_peer_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.05,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Approximate the predicted daily quantities at the lowest threshold from sums over cells of stores.

    `tolerance` bounds the deviation from the exact prediction, as a fraction of the daily quantity of the store's best seller.
    """
    vectors_df = Peers.open(spark, data_dir, [period], rules).vectors
    with_threshold_df = vectors_df.selectExpr(
        "*", f"{rules.lowest_threshold} AS threshold"
    )
    estimates_df = predict_from_cells(with_threshold_df, rules, tolerance)
    return estimates_df.selectExpr(*ITEM_KEY, "carried", "pred_qty")


def prediction_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest a period's predictions against the next period's actual sales."""
    peers = Peers.open(spark, data_dir, [period], rules, outcomes=True)
    actuals_df = filter_periods(peers.sales.item_daily, next_period(period))
    return labels.compute_backtest_errors(
        peers.fresh_predictions, actuals_df, peers.n_tasks
    ).drop("period_start")


def latent_demand_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: AlsConfig = DEFAULT_ALS_CONFIG,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and write ALS store and item factors, then predict each store's term frequency for every item in its group."""
    weights_df = SalesPipeline.open(spark, data_dir, [period], rules).weights
    observed_df = materialize(weights_df.selectExpr(*STORE_ITEM_KEY, "tf"), "observed")
    factor_tables = dict(zip(("store_factors", "item_factors"), model.fit(observed_df)))
    store_factors_df, item_factors_df = (
        Outputs(spark, output_dir).publish_all(factor_tables, [period]).values()
    )
    return complete_matrix(observed_df, store_factors_df, item_factors_df).selectExpr(
        *ITEM_KEY, "carried", "real_tf", "pred_tf"
    )
