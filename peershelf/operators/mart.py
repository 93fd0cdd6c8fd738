"""Build the sales mart from POS lines, with one row per store type, store, receipt and item."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peershelf.functions import aliased_exprs
from peershelf.functions.calendar import period_start_of
from peershelf.operators.joins import lookup_join
from peershelf.tuning import spread

# POS code filters for a completed sale. Order matters: a rejected line is attributed to the first filter it fails.
SALE_FILTERS = {
    "sale_kind": "sale_kind IN ('1', '2', '3', '4', '5', '6', '9', 'A')",
    "deal_kind": "deal_kind IN ('01', '33', '61')",
    "cancelled": "cancelled = 'N'",
}
MART_KEY = [
    "period_start",
    "store_type",
    "line_id",
    "store_id",
    "receipt_id",
    "item_id",
]
# Bucketing columns of the stored mart. Rows share these values only when a store has multiple types.
RECEIPT_ITEM_KEY = ["receipt_id", "item_id"]
MEASURES = ("sale_days", "qty", "amt")
MART_COLUMNS = [*MART_KEY, *MEASURES, "daily_qty", "daily_amt"]
DAY_BIT_EXPR = "shiftleft(1L, day(oper_date))"

_RECEIPT_ID_EXPR = (
    "concat(replace(store_id, ' ', ''), date_format(oper_date, 'yyyyMMdd'), ticket)"
)


def collect_periods(df: DataFrame, date_col: str = "oper_date") -> list[date]:
    """Collect the distinct half-month periods in `df`, oldest first. There are at most 24 per year of data."""
    return sorted(
        row.period
        for row in df.selectExpr(f"{period_start_of(date_col)} AS period")
        .distinct()
        .collect()
    )


def collect_business_days(df: DataFrame) -> list[date]:
    """Collect the distinct business days in `df`, oldest first."""
    return sorted(row.oper_date for row in df.select("oper_date").distinct().collect())


def filter_completed_sales(pos_lines: DataFrame) -> DataFrame:
    """Keep completed sales and add the net `amt` and `ticket`, which identifies a receipt within a store and day."""
    return pos_lines.filter(
        " AND ".join(
            [*SALE_FILTERS.values(), "store_id IS NOT NULL", "item_id IS NOT NULL"]
        )
    ).selectExpr(
        "*",
        "concat_ws('', replace(pos_no, ' ', ''), sale_seq) AS ticket",
        "price * qty - member_disc - vat - promo_disc AS amt",
    )


def with_period_and_receipt_id(sales: DataFrame) -> DataFrame:
    """Add `period_start` and the chain-wide `receipt_id`."""
    return sales.selectExpr(
        "*",
        f"{period_start_of('oper_date')} AS period_start",
        f"{_RECEIPT_ID_EXPR} AS receipt_id",
    )


def sum_measures(df: DataFrame, *keys: str) -> DataFrame:
    """Sum `qty` and `amt` per key. A sum is null if all its inputs are null."""
    return df.groupBy(*keys).agg(*aliased_exprs(qty="sum(qty)", amt="sum(amt)"))


def aggregate_receipt_items(sales: DataFrame, n_tasks: int = 1) -> DataFrame:
    """Aggregate sales to one row per receipt and item, using at least `n_tasks` tasks.

    This is the only shuffle of all sales, so it runs before any lookup widens the rows. Few lines share a receipt and
    an item, so map-side aggregation would only buffer each scan in memory. The partition key reduces skew by splitting
    a busy store by item and period, and lets a later count over the receipts reuse the partitioning.
    """
    partition_key = ["store_id", "item_id", "period_start"]
    repartitioned = spread(
        sales.selectExpr("*", f"{period_start_of('oper_date')} AS period_start"),
        *partition_key,
        n_tasks=n_tasks,
    )
    return sum_measures(
        repartitioned, *partition_key, "oper_date", "ticket"
    ).selectExpr(
        "store_id",
        "item_id",
        "qty",
        "amt",
        "period_start",
        f"{_RECEIPT_ID_EXPR} AS receipt_id",
    )


def join_items_and_store_types(
    df: DataFrame, items: DataFrame, store_types: DataFrame
) -> DataFrame:
    """Add the columns of `items` and `store_type`. Each row is repeated once per type of its store in its product line."""
    return lookup_join(
        lookup_join(df, items, ["item_id"]), store_types, ["store_id", "line_id"]
    )


def operating_days(headers: DataFrame) -> DataFrame:
    """Build a `day_mask` per period and store, with bit d set if the store issued a receipt on day d of the month.

    Unlike a distinct count of days, bitmasks can be merged map-side and across loads.
    """
    day_masks = headers.selectExpr(
        f"{period_start_of('oper_date')} AS period_start",
        "store_id",
        f"{DAY_BIT_EXPR} AS day_mask",
    )
    return merge_day_masks(day_masks.filter("store_id IS NOT NULL"))


def merge_day_masks(day_masks: DataFrame) -> DataFrame:
    """Merge the day masks of each period and store."""
    return day_masks.groupBy("period_start", "store_id").agg(
        *aliased_exprs(day_mask="bit_or(day_mask)")
    )


def count_sale_days(day_masks: DataFrame) -> DataFrame:
    """Count the operating days (`sale_days`) per period and store."""
    return day_masks.selectExpr(
        "period_start", "store_id", "bigint(bit_count(day_mask)) AS sale_days"
    )


def with_sale_days(df: DataFrame, day_masks: DataFrame) -> DataFrame:
    """Add `sale_days`, null for a store without receipt headers in the period."""
    return lookup_join(
        df, count_sale_days(day_masks), ["store_id", "period_start"], "left"
    )


def with_daily_rates(df: DataFrame) -> DataFrame:
    """Add `daily_qty` and `daily_amt`, which make stores with different operating days comparable."""
    return df.selectExpr(
        "*", "qty / sale_days AS daily_qty", "amt / sale_days AS daily_amt"
    )


def add_late(stored: DataFrame, late: DataFrame) -> DataFrame:
    """Merge late-arriving rows into the stored mart, returning the key with `qty` and `amt` summed where keys match."""
    sum_exprs = (
        f"coalesce({name} + other_{name}, {name}, other_{name}) AS {name}"
        for name in ("qty", "amt")
    )
    joined = _join_on_mart_key(stored, late.select(*MART_KEY, "qty", "amt"), "full")
    return joined.selectExpr(
        *(f"coalesce({key}, other_{key}) AS {key}" for key in MART_KEY), *sum_exprs
    )


def change_status(
    after: DataFrame, before: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the mart `after` with a `status` of inserted, updated or unchanged relative to `before`."""
    is_unchanged = " AND ".join(
        f"coalesce(abs({name} - other_{name}) < 1e-6, {name} <=> other_{name})"
        for name in measures
    )
    status_expr = f"CASE WHEN other_receipt_id IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    return _join_on_mart_key(after, before, "left").selectExpr(
        *MART_COLUMNS, f"{status_expr} AS status"
    )


def _join_on_mart_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two marts on the mart key, prefixing the right side's columns with "other_".

    Spark uses bucketing only if the bucket columns cover all equi-join keys, so the remaining key columns are
    compared with a single-value BETWEEN.
    """
    comparisons = (
        (
            f"= other_{key}"
            if key in RECEIPT_ITEM_KEY
            else f"BETWEEN other_{key} AND other_{key}"
        )
        for key in MART_KEY
    )
    condition = expr(
        " AND ".join(
            f"{key} {comparison}" for key, comparison in zip(MART_KEY, comparisons)
        )
    )
    return left.join(
        right.toDF(*(f"other_{name}" for name in right.columns)).hint("merge"),
        condition,
        how,
    )


def reconcile_pos_lines(
    pos_lines: DataFrame, items: DataFrame, store_types: DataFrame
) -> DataFrame:
    """Count POS lines per period and outcome: the first check that excludes them from the mart, or "in_mart"."""
    failure_cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{name}'"
        for name, predicate in SALE_FILTERS.items()
    )
    outcome_expr = "coalesce(failed, CASE WHEN typed THEN 'in_mart' WHEN known THEN 'untyped' ELSE 'unknown_item' END)"
    return (
        pos_lines.groupBy(
            "store_id",
            "item_id",
            *aliased_exprs(
                period_start=period_start_of("oper_date"),
                failed=f"CASE {failure_cases} END",
            ),
        )
        .agg(*aliased_exprs(n_lines="count(*)", qty="sum(qty)"))
        .join(
            items.selectExpr("item_id", "line_id", "true AS known"), "item_id", "left"
        )
        .join(
            store_types.selectExpr("store_id", "line_id", "true AS typed").distinct(),
            ["store_id", "line_id"],
            "left",
        )
        .groupBy("period_start", *aliased_exprs(outcome=outcome_expr))
        .agg(*aliased_exprs(n_lines="sum(n_lines)", qty="sum(qty)"))
    )


def estimate_item_reach(sales: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct store and receipt counts per period and item.

    Only HyperLogLog sketches are shuffled. With 2^14 registers their standard error is about 0.8%.
    """

    def approx_distinct_sql(*columns: str) -> str:
        return (
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({', '.join(columns)}), 14))"
        )

    return sales.groupBy(
        *aliased_exprs(period_start=period_start_of("oper_date")), "item_id"
    ).agg(
        *aliased_exprs(
            n_lines="count(*)",
            n_stores=approx_distinct_sql("store_id"),
            n_receipts=approx_distinct_sql(
                "store_id", "oper_date", "pos_no", "sale_seq"
            ),
        )
    )
