"""Queries for cleaned master data and input validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import DEFAULT_SCHEDULE
from peershelf.operators import masterdata
from peershelf.operators.validation import build_quality_report
from peershelf.plans.flow import ADVICE_TABLES, Chain, Outputs


def input_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the inputs before a run: fail on a schema mismatch, and report invalid rows per table."""
    chain = Chain(spark, data_dir)
    chain.check(*ADVICE_TABLES)
    report_df = build_quality_report(
        {table: chain.raw(table) for table in ADVICE_TABLES}, chain.items, chain.stores
    )
    return Outputs(spark, output_dir).table("input_validation", ()).replace(report_df)


def item_master(
    spark: SparkSession, data_dir: str, *, compact_names: bool = True
) -> DataFrame:
    """Return the items with cleaned codes, names and hierarchy. `compact_names` also removes spaces within names."""
    return masterdata.item_master(
        Chain(spark, data_dir).read("item_catalog"), compact_names
    )


def store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name, supply region and operating date range of each store."""
    return Chain(spark, data_dir).stores


def store_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the superseded store records for auditing."""
    return masterdata.get_superseded_stores(
        Chain(spark, data_dir).read("store_history")
    )


def store_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's first opening date and, unless it is currently open, its closing date."""
    return masterdata.get_store_lifespans(Chain(spark, data_dir).read("store_history"))


def promo_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotions per item and month, with the promotion type selected under each precedence rule."""
    return Chain(spark, data_dir).promotions


def price_latest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the current price, cost and margin per item and region. Write older versions to `price_superseded`."""
    chain = Chain(spark, data_dir)
    superseded_df = masterdata.get_superseded_versions(
        chain.read("item_detail"), chain.prices
    )
    Outputs(spark, output_dir).table("price_superseded", ()).replace(superseded_df)
    return chain.prices.selectExpr(
        "item_id", "region_id", "price", "cost", "price - cost AS margin", "inserted_at"
    )


def item_status_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.score_period,
    output_dir: str | None = None
) -> DataFrame:
    """Return each item's latest status and whether it is new in `period`. Write older versions to `status_superseded`."""
    chain = Chain(spark, data_dir)
    statuses_df = masterdata.flag_new_items(chain.statuses, period)
    superseded_df = masterdata.get_superseded_versions(
        chain.read("item_status"), chain.statuses
    )
    Outputs(spark, output_dir).table("status_superseded", ()).replace(superseded_df)
    return statuses_df


def target_market_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items reserved for special markets, which are never recommended as additions."""
    return Chain(spark, data_dir).reserved
