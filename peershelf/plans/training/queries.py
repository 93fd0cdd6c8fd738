"""Top-seller labels and the jobs that prepare a period for training or scoring."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import (
    DEFAULT_RULES,
    DEFAULT_SCHEDULE,
    DEFAULT_SELECTION,
    Rules,
    Selection,
)
from peershelf.keys import TYPE_LINE_KEY
from peershelf.operators import cleaning, labels, prediction
from peershelf.periods import next_period
from peershelf.plans.flow import ITEM_KEY, Outputs, Peers, SalesPipeline, with_labels
from peershelf.plans.training.tables import (
    LABELLED_COLUMNS,
    write_peer_list,
    write_preparation_tables,
    write_scoring_set,
    write_training_set,
)
from peershelf.session import run_concurrently


def training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the training table from raw sales: predictions for `period` with labels from the next half-month."""
    sales = SalesPipeline.open(
        spark, data_dir, [period, next_period(period)], rules, selection
    )
    outputs = Outputs(spark, output_dir, selection)
    peers = write_preparation_tables(sales, outputs, [period])
    training_df, _ = run_concurrently(
        spark,
        lambda: write_training_set(sales.chain, outputs, period, rules),
        lambda: write_peer_list(peers, outputs),
    )
    return training_df.drop("period_start")


def scoring_set(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = date(2021, 5, 1),
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the scoring table from raw sales: unlabelled predictions for `period` with carry rates."""
    sales = SalesPipeline.open(spark, data_dir, [period], rules, selection)
    outputs = Outputs(spark, output_dir, selection)
    write_preparation_tables(sales, outputs, [period])
    return write_scoring_set(sales.chain, outputs, period).drop("period_start")


def top_share_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label top sellers by cumulative share of units sold per store and line, using `rules.top_share` as the cutoff."""
    sales_df = cleaning.get_cleaned_sales(
        SalesPipeline.open(spark, data_dir, periods, rules).totals
    )
    labelled_df = labels.label_top_sellers(sales_df, rules.top_share)
    return labelled_df.selectExpr(
        "period_start", *ITEM_KEY, "daily_qty", "running_share", "label"
    )


def _label_predictions(peers: Peers) -> DataFrame:
    sales_df = peers.sales.item_daily
    return with_labels(
        peers.chain,
        peers.fresh_predictions,
        sales_df,
        peers.periods,
        peers.rules,
        peers.n_tasks,
    )


def labelled_set(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return predictions for stores that are still open, with carry rates and labels from the next half-month."""
    peers = Peers.open(spark, data_dir, [period], rules, outcomes=True)
    return prediction.with_carry_rates(
        _label_predictions(peers), peers.sales.rarity
    ).selectExpr(*LABELLED_COLUMNS)


def single_label_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the stores that get no model of their own because their labels contain only one class."""
    label_balance_df = labels.summarize_label_balance(
        _label_predictions(Peers.open(spark, data_dir, [period], rules, outcomes=True))
    )
    return label_balance_df.filter("NOT mixed").selectExpr(
        *TYPE_LINE_KEY, "store_id", "n_rows", "label"
    )
