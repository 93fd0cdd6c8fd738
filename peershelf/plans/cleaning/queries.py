"""Queries for each step from the mart to the cleaned sales, covering the given periods (all by default)."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import DEFAULT_RULES, Rules
from peershelf.operators import cleaning, mart
from peershelf.plans.cleaning.stored import StoredMoments
from peershelf.plans.flow import ITEM_KEY, CappedSalesPipeline, Outputs, SalesPipeline

_STORE_KEY = ["period_start", "store_type", "line_id", "store_id"]
_COMPONENT_KEY = [*_STORE_KEY, "receipt_id", "sold_item_id", "item_id"]


def set_expansion(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return mart rows with sets expanded into their regional components and promotions attached."""
    sales = SalesPipeline.open(spark, data_dir, periods, rules)
    return cleaning.resolve_component_names(
        sales.receipts, sales.chain.items
    ).selectExpr(
        *_COMPONENT_KEY,
        "region_id",
        "class_id",
        "item_name",
        "promo",
        "sale_days",
        "qty",
        "amt",
    )


def component_revenue(
    spark: SparkSession, data_dir: str, *, periods: Collection[date] | None = None
) -> DataFrame:
    """Aggregate units and revenue per item, allocating set amounts across components to preserve total revenue."""
    sales = SalesPipeline.open(spark, data_dir, periods, Rules(split_set_amount=True))
    # The sums do not need receipt-level detail, so pre-aggregate to store totals before the first shuffle.
    totals = mart.sum_measures(
        mart.with_period_and_receipt_id(sales.lines),
        "store_id",
        "item_id",
        "period_start",
    )
    return cleaning.compute_component_totals(sales.prepare(totals))


def outlier_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the mean, standard deviation and quartiles of purchases per store, class and promotion."""
    sales = SalesPipeline.open(spark, data_dir, periods, rules)
    stat_columns = [
        f"{measure}_{stat}"
        for measure in cleaning.MEASURES
        for stat in ("mean", "sd", "q1", "q3")
    ]
    return cleaning.compute_group_statistics(*sales.tally).selectExpr(
        *_STORE_KEY, "class_id", "promo", "n_rows", *stat_columns
    )


def outlier_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag quantity and amount outliers in the expanded receipt rows using the standard deviation rule.

    If `output_dir` is set, the mart and group moments are persisted there. Subsequent calls are incremental: they
    read only new point-of-sale files and update only the groups with late-arriving sales.
    """
    sales = SalesPipeline.open(spark, data_dir, periods, rules)
    if output_dir:
        flagged = StoredMoments(sales.chain, Outputs(spark, output_dir), rules).flags(
            periods
        )
    else:
        flagged = sales.flag(sales.receipts)
    return flagged.selectExpr(
        *_COMPONENT_KEY, "class_id", "promo", "qty", "amt", "qty_out", "amt_out", "kept"
    )


def outlier_flags_capped(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag outliers in the mart using the unit cap rule. The cap does not apply to free-unit promotions."""
    sales = CappedSalesPipeline.open(spark, data_dir, periods, rules)
    return sales.flag(sales.receipts).selectExpr(
        *mart.MART_KEY, "class_id", "promo", "qty", "amt", "kept"
    )


def item_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned sales per store, item and half-month, as totals and averages per operating day."""
    totals = SalesPipeline.open(spark, data_dir, periods, rules).totals
    return Outputs(spark, output_dir).publish(
        cleaning.get_cleaned_sales(totals), "item_daily", periods
    )


def item_daily_by_promo(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate sales per store, item and promotion, cleaned with the unit cap rule and without set expansion."""
    sales = CappedSalesPipeline.open(spark, data_dir, periods, rules)
    return sales.totals.selectExpr(
        "period_start",
        *ITEM_KEY,
        "promo",
        "sale_days",
        "qty",
        "amt",
        "daily_qty",
        "daily_amt",
    )
