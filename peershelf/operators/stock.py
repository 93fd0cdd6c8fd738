"""Inventory metrics from the stock system: item carry rates and sell-through."""

from datetime import date

from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.functions.calendar import between, in_periods
from peershelf.functions.text import store_id_from_code
from peershelf.keys import TYPE_LINE_KEY
from peershelf.operators.joins import sort_merge_join
from peershelf.operators.skew import compute_summary_stats
from peershelf.tuning import repartition_if_large

STOCK_KEY = ["store_id", "item_id"]
QUANTITY_COLUMNS = ["buy_qty", "stock_qty", "sold_qty"]


def movements(daily_stock: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the daily records from `start_date` to `end_date` in which a store received, held or sold an item."""
    return (
        daily_stock.filter(between("stock_date", start_date, end_date))
        .filter(" OR ".join(f"{column} > 0" for column in QUANTITY_COLUMNS))
        .selectExpr(
            f"{store_id_from_code('store_code')} AS store_id",
            "item_id",
            "stock_date",
            *QUANTITY_COLUMNS,
        )
        .dropna(subset=STOCK_KEY)
    )


def sell_through(df: DataFrame) -> DataFrame:
    """Sum the quantity columns in `df` per store and item, and compute units sold per unit received."""
    sum_exprs = {
        column: f"sum({column})" for column in QUANTITY_COLUMNS if column in df.columns
    }
    return df.groupBy(*STOCK_KEY).agg(
        *aliased_exprs(
            **sum_exprs, sell_through="try_divide(sum(sold_qty), sum(buy_qty))"
        )
    )


def spared(threshold: float) -> str:
    """Build a SQL predicate for items whose high sell-through exempts them from removal. A null ratio yields false."""
    return f"coalesce(sell_through >= {threshold}, false)"


def count_active_stores(
    receipt_headers: DataFrame, store_types: DataFrame, period: date
) -> DataFrame:
    """Count the stores that issued at least one receipt in `period`, per store type and line."""
    active_stores = (
        receipt_headers.filter(in_periods("oper_date", [period]))
        .select("store_id")
        .distinct()
    )
    return (
        store_types.join(active_stores, "store_id")
        .groupBy(*TYPE_LINE_KEY)
        .agg(*aliased_exprs(n_active="count(*)"))
    )


def carry_rates(
    scores: DataFrame, stock: DataFrame, active_counts: DataFrame, n_tasks: int = 1
) -> DataFrame:
    """Compute the ratio of scored stores that received or sold an item to active stores, per store type and line."""
    carried = repartition_if_large(
        stock.filter("buy_qty > 0 OR sold_qty > 0").select(*STOCK_KEY),
        *STOCK_KEY,
        n_tasks=n_tasks,
    )
    return (
        sort_merge_join(
            repartition_if_large(scores, *STOCK_KEY, n_tasks=n_tasks),
            carried.distinct(),
            STOCK_KEY,
        )
        .groupBy(*TYPE_LINE_KEY, "item_id")
        .agg(*aliased_exprs(n_stores="count(*)"))
        .join(active_counts, TYPE_LINE_KEY)
        .selectExpr("*", "n_stores / n_active AS carry_rate")
    )


def with_sell_through(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Add the `sell_through` of the row's store and item, null if unknown."""
    return sort_merge_join(
        df, sell_through(stock).select(*STOCK_KEY, "sell_through"), STOCK_KEY, "left"
    )


def profile_sell_through(df: DataFrame, threshold: float) -> DataFrame:
    """Compute exact sell-through statistics per store type and line, for all rows and for those eligible for removal."""
    scoped = df.selectExpr(
        *TYPE_LINE_KEY,
        "sell_through",
        f"explode(if({spared(threshold)}, array('all'), array('all', 'below_limit'))) AS scope",
    )
    return compute_summary_stats(
        scoped,
        [*TYPE_LINE_KEY, "scope"],
        "sell_through",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
    ).drop("sd")


def estimate_sell_through_quartiles(totals: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate quartiles of non-null sell-through per line using mergeable sketches, with at most 0.1% rank error."""
    return (
        totals.filter("sell_through IS NOT NULL")
        .join(items.select("item_id", "line_id"), "item_id", "left")
        .groupBy("line_id")
        .agg(
            *aliased_exprs(
                n_rows="count(*)",
                mean="avg(sell_through)",
                maximum="max(sell_through)",
                quartiles="approx_percentile(sell_through, array(0.25, 0.5, 0.75), 1000)",
            )
        )
        .selectExpr(
            "* EXCEPT (quartiles)",
            "quartiles[0] AS p25",
            "quartiles[1] AS p50",
            "quartiles[2] AS p75",
        )
    )
