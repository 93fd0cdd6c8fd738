"""Output tables of the data preparation stage. Each step reads the tables published by the previous step."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from peershelf.config import Rules
from peershelf.keys import STORE_KEY, STORE_ITEM_KEY
from peershelf.operators import labels, prediction
from peershelf.periods import next_period
from peershelf.plans.flow import (
    ITEM_KEY,
    PREDICTION_COLUMNS,
    Chain,
    Outputs,
    Peers,
    SalesPipeline,
    with_labels,
    with_master_data,
)
from peershelf.session import run_concurrently
from peershelf.tuning import get_task_count

_NAME_COLUMNS = ["store_name", "class_name", "item_name"]
_CARRY_RATE_COLUMNS = ["peer_carry_rate", "type_carry_rate"]
LABELLED_COLUMNS = [
    *ITEM_KEY,
    *PREDICTION_COLUMNS,
    *_CARRY_RATE_COLUMNS,
    "label",
    "target_qty",
]
TRAINING_COLUMNS = [
    *ITEM_KEY,
    *_NAME_COLUMNS,
    *PREDICTION_COLUMNS,
    "label",
    "target_qty",
]
SCORING_COLUMNS = [
    *ITEM_KEY,
    "threshold",
    *_NAME_COLUMNS,
    *PREDICTION_COLUMNS,
    "n_peers",
    *_CARRY_RATE_COLUMNS,
]


def write_preparation_tables(
    sales: SalesPipeline, outputs: Outputs, periods: Sequence[date]
) -> Peers:
    """Write the input tables for training and scoring.

    `item_daily` and `item_idf` cover all periods in `sales`. `threshold_choice` and `item_predictions` cover `periods`.
    """
    peers = Peers(sales, periods, keep=partial(outputs.publish, periods=periods))
    run_concurrently(
        outputs.spark,
        partial(outputs.publish, sales.item_daily, "item_daily", sales.periods),
        partial(outputs.publish, sales.rarity, "item_idf", sales.periods),
        lambda: peers.predictions,
    )
    return peers


def write_peer_list(peers: Peers, outputs: Outputs) -> DataFrame:
    """Write `peer_list`, by far the largest table, directly from the store comparison tasks without another shuffle."""
    return outputs.publish(
        peers.list_of(*peers.periods), "peer_list", peers.periods, gathered=True
    )


def _join_carry_rates(
    predictions_df: DataFrame, outputs: Outputs, period: date
) -> DataFrame:
    return prediction.with_carry_rates(predictions_df, outputs.read("item_idf", period))


def write_training_set(
    chain: Chain, outputs: Outputs, period: date, rules: Rules
) -> DataFrame:
    """Write `labelled_set` and `training_set`. The latter excludes stores with only one label class."""
    predictions_df = outputs.read("item_predictions", period)
    next_sales_df = outputs.read("item_daily", next_period(period))
    n_tasks = get_task_count(outputs.spark, predictions_df.count())
    labelled_df = with_labels(
        chain,
        _join_carry_rates(predictions_df, outputs, period),
        next_sales_df,
        [period],
        rules,
        n_tasks,
    )
    labelled_df = outputs.publish(
        labelled_df.selectExpr("period_start", *LABELLED_COLUMNS),
        "labelled_set",
        [period],
    )
    training_df = with_master_data(
        chain, labels.filter_trainable_stores(labelled_df)
    ).selectExpr("period_start", *TRAINING_COLUMNS)
    return outputs.publish(training_df, "training_set", [period])


def write_scoring_set(chain: Chain, outputs: Outputs, period: date) -> DataFrame:
    """Write `scoring_set`, plus the counts used for its peer carry rate as `peer_counts` and `peer_carry_counts`.

    The counts do not need the carry rate join, so they are selected directly from the stored predictions, which
    have the same partition layout.
    """
    predictions_df = outputs.read("item_predictions", period)
    publish = partial(outputs.publish, periods=[period])
    enriched_df = with_master_data(
        chain, _join_carry_rates(predictions_df, outputs, period)
    )
    return run_concurrently(
        outputs.spark,
        lambda: publish(
            enriched_df.selectExpr("period_start", *SCORING_COLUMNS), "scoring_set"
        ),
        lambda: publish(
            predictions_df.select(*STORE_KEY, "threshold", "n_peers").distinct(),
            "peer_counts",
        ),
        lambda: publish(
            predictions_df.select(*STORE_ITEM_KEY, "n_peers", "n_carrying"),
            "peer_carry_counts",
            gathered=True,
        ),
    )[0]
