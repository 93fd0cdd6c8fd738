"""Stock metrics used to filter the recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import DEFAULT_RULES, DEFAULT_SCHEDULE, Rules, Schedule
from peershelf.operators import stock
from peershelf.plans.flow import PREPARATION_TABLES, Chain, Outputs, ScoringPipeline

_REQUIRED_TABLES = (*PREPARATION_TABLES, "stock_days")


def stock_window(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily stock movements of the scored stores and items."""
    extract_df = ScoringPipeline(
        spark, data_dir, schedule, rules, _REQUIRED_TABLES
    ).scorable.stock_extract
    return (
        Outputs(spark, output_dir)
        .publish(extract_df, "stock_window", [schedule.score_period])
        .drop("period_start")
    )


def item_sell_through(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Compute units received, held and sold, and sell-through (sold / received), per store and item in the stock window."""
    stock_days_df = Chain(spark, data_dir).read("stock_days")
    return stock.sell_through(
        stock.movements(stock_days_df, schedule.stock_from, schedule.stock_to)
    )


def active_stores(
    spark: SparkSession, data_dir: str, *, period: date = DEFAULT_SCHEDULE.score_period
) -> DataFrame:
    """Count the stores active in `period` per store type and line."""
    chain = Chain(spark, data_dir)
    return stock.count_active_stores(chain.read("pos_headers"), chain.types, period)


def item_carry_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the fraction of a store type's active stores that carry each item, used to avoid recommending rare items."""
    return ScoringPipeline(
        spark, data_dir, schedule, rules, _REQUIRED_TABLES
    ).scorable.carry_rates


def sell_through_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Profile the sell-through distribution of carried items, to evaluate the threshold that exempts them from removal."""
    shelves = ScoringPipeline(
        spark, data_dir, schedule, rules, _REQUIRED_TABLES
    ).scorable
    carried_df = stock.with_sell_through(
        shelves.rows.filter("carried = 1"), shelves.movements
    )
    return stock.profile_sell_through(carried_df, rules.sell_through_limit)


def approx_sell_through_quartiles(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Compute approximate sell-through quartiles per line directly from the stock data."""
    sell_through_df = item_sell_through(spark, data_dir, schedule=schedule)
    return stock.estimate_sell_through_quartiles(
        sell_through_df, Chain(spark, data_dir).items
    )
