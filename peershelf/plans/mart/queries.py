"""Queries that build the sales mart and reconcile it with the source POS lines."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import Selection
from peershelf.operators import mart
from peershelf.plans.flow import MART_TABLES, Chain, Outputs, SalesPipeline
from peershelf.plans.mart.stored import StoredMart


def sales_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    lines: Collection[str] | None = None,
    store_types: Collection[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write units and net amounts per receipt and item, overwriting only the selected periods, lines and store types."""
    chain = Chain(spark, data_dir, Selection(lines, store_types))
    chain.check(*MART_TABLES)
    return StoredMart(chain, Outputs(spark, output_dir)).build(periods)


def sales_mart_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    cutoff: date = date(2021, 5, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert all POS data missing from the stored mart, regardless of timestamp, and return each row's change status.

    Only new or changed input files are read, and their loads are merged one half-month at a time.
    If the mart does not exist yet, it is first built from the rows loaded before `cutoff`.
    """
    chain = Chain(spark, data_dir)
    catalog = Outputs(spark, output_dir)
    chain.check(*MART_TABLES)
    if not catalog.table("sales_mart").exists():
        StoredMart(chain.before(cutoff), catalog).build(periods)
    stored_mart = StoredMart(chain, catalog)
    stored_mart.catch_up(periods)
    return stored_mart.changes(periods)


def sales_lines(
    spark: SparkSession, data_dir: str, *, periods: Collection[date] | None = None
) -> DataFrame:
    """Return the POS lines of completed sales, with receipt ID and net amount, for tracing mart rows to their source."""
    pos_lines_df = mart.with_period_and_receipt_id(
        SalesPipeline(Chain(spark, data_dir), periods).lines
    )
    return pos_lines_df.select(
        "period_start", "oper_date", "store_id", "receipt_id", "item_id", "qty", "amt"
    )


def store_sale_days(
    spark: SparkSession, data_dir: str, *, periods: Collection[date] | None = None
) -> DataFrame:
    """Count each store's operating days per half-month, the denominator of all daily rates."""
    return mart.count_sale_days(SalesPipeline(Chain(spark, data_dir), periods).days)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all POS lines per half-month, reporting those included in the mart and why the rest are excluded."""
    chain = Chain(spark, data_dir)
    return mart.reconcile_pos_lines(chain.read("pos_lines"), chain.items, chain.types)


def approx_item_reach(
    spark: SparkSession, data_dir: str, *, periods: Collection[date] | None = None
) -> DataFrame:
    """Return approximate distinct counts of stores and receipts per item and half-month."""
    return mart.estimate_item_reach(
        SalesPipeline(Chain(spark, data_dir), periods).lines
    )
