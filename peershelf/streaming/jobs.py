"""Streaming jobs. Each takes a stream from `read_landing_stream` and returns the running query."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from peershelf.config import DEFAULT_RULES, DEFAULT_SCHEDULE, Rules, Schedule
from peershelf.functions import aliased_exprs
from peershelf.functions.calendar import previous_period_start, period_start_of
from peershelf.functions.stats import window_clause
from peershelf.keys import GROUP_KEY, STORE_KEY, STORE_LINE_KEY
from peershelf.operators import cleaning, mart, masterdata, profiles, stock, tfidf
from peershelf.operators.joins import lookup_join, sort_merge_join
from peershelf.periods import period_holding
from peershelf.plans.flow import Chain, Outputs, SalesPipeline
from peershelf.sources.scratch import Scratch, materialize
from peershelf.sources.table import PartitionFilter, Table
from peershelf.streaming.merge import AVAILABLE_NOW_TRIGGER, BatchWriter, for_each_batch

# Output schema of `start_outlier_stream`.
OUTLIER_LINE_SCHEMA = (
    "oper_date date, store_type string, line_id string, store_id string, receipt_id string, item_id string,"
    " promo string, qty double, qty_mean double, qty_sd double"
)


def _find_new_keys(
    keys: DataFrame, seen_table: Table, scope: PartitionFilter, scratch: Scratch
) -> DataFrame:
    """Return the distinct `keys` not in `seen_table`. For small batches, the table is scanned without a shuffle."""
    keys = scratch.store(keys.distinct())
    if not seen_table.exists():
        return keys
    existing_keys = lookup_join(
        seen_table.read(scope).select(*keys.columns),
        keys,
        [],
        "left_semi",
        nullable=keys.columns,
    )
    return scratch.store(
        lookup_join(keys, existing_keys, [], "left_anti", nullable=keys.columns)
    )


def start_sales_mart_stream(
    lines: DataFrame,
    chain: Chain,
    outputs: Outputs,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Merge incoming POS lines into their receipts in `live_sales_mart`, overwriting only the affected business days."""
    table = outputs.table("live_sales_mart", ["oper_date"])

    def aggregate_sales(df: DataFrame) -> DataFrame:
        return mart.sum_measures(df, *mart.MART_KEY, "oper_date").hint(
            "rebalance", "oper_date"
        )

    def process_batch(sales: DataFrame, writer: BatchWriter) -> None:
        enriched_sales = mart.join_items_and_store_types(
            mart.with_period_and_receipt_id(sales), chain.items, chain.types
        )
        affected_partitions = {"oper_date": mart.collect_business_days(sales)}
        writer.merge(
            table,
            enriched_sales.select(*mart.MART_KEY, "oper_date", "qty", "amt"),
            aggregate_sales,
            affected_partitions,
        )

    sales = mart.filter_completed_sales(lines).select(
        "store_id", "oper_date", "ticket", "item_id", "qty", "amt"
    )
    return for_each_batch(sales, table, process_batch, trigger)


def start_sale_days_stream(
    headers: DataFrame, outputs: Outputs, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain operating days and receipt counts in `live_sale_days`, deduplicating against `seen_receipts`."""
    counts_table = outputs.table("live_sale_days")
    seen_table = outputs.table("seen_receipts", ["oper_date"])

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("period_start", "store_id").agg(
            *aliased_exprs(
                sale_days="bigint(bit_count(bit_or(day_mask)))",
                n_receipts="sum(n_receipts)",
                last_date="max(last_date)",
                day_mask="bit_or(day_mask)",
            )
        )

    def process_batch(receipts: DataFrame, writer: BatchWriter) -> None:
        days = mart.collect_business_days(receipts)
        with Scratch(outputs.spark, "batch") as scratch:
            new_receipts = _find_new_keys(
                receipts, seen_table, {"oper_date": days}, scratch
            )
            increments = new_receipts.select(
                "store_id",
                *aliased_exprs(
                    period_start=period_start_of("oper_date"),
                    day_mask=mart.DAY_BIT_EXPR,
                ),
                *aliased_exprs(n_receipts="1L", last_date="oper_date"),
            )
            # Write the counts first: until the receipts are marked as seen, a replay identifies the same ones as new.
            writer.merge(
                counts_table,
                increments,
                aggregate_counts,
                {"period_start": set(map(period_holding, days))},
            )
            writer.append(seen_table, new_receipts.hint("rebalance", "oper_date"))

    receipts = headers.filter("store_id IS NOT NULL").select(
        "store_id", "oper_date", "pos_no", "sale_seq"
    )
    return for_each_batch(receipts, counts_table, process_batch, trigger)


def start_item_idf_stream(
    lines: DataFrame,
    chain: Chain,
    outputs: Outputs,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain each item's store count and IDF in `live_item_idf`, computed from raw, uncleaned sales.

    Stateful deduplication emits a row only for a store's first sale of an item and its first sale in a group, so each
    micro-batch looks up its own keys without scanning earlier ones. A new store changes the IDF of every item in
    its group.
    """
    idf_table = outputs.table("live_item_idf")

    def process_batch(new_keys: DataFrame, writer: BatchWriter) -> None:
        with Scratch(outputs.spark, "batch") as scratch:
            # Evaluating the batch updates the state store, so do it exactly once, even in a replay that writes nothing.
            increments = scratch.store(
                new_keys.groupBy(*GROUP_KEY, "item_id").agg(
                    *aliased_exprs(gain="count(*)")
                )
            )
            affected_partitions = {
                "period_start": mart.collect_periods(increments, "period_start")
            }
            writer.replace(
                idf_table,
                _increment_store_counts(idf_table, affected_partitions, increments),
                affected_partitions,
            )

    sales = mart.with_period_and_receipt_id(
        mart.filter_completed_sales(lines).filter("qty > 0")
    )
    first_sales = sales.select("store_id", "item_id", "period_start").dropDuplicates()
    enriched_sales = mart.join_items_and_store_types(
        first_sales, chain.items, chain.types
    )
    # A row with a null item_id represents the store itself.
    keys = enriched_sales.selectExpr(
        *STORE_KEY, "explode(array(item_id, NULL)) AS item_id"
    )
    return for_each_batch(keys.dropDuplicates(), idf_table, process_batch, trigger)


def _increment_store_counts(
    idf_table: Table, scope: PartitionFilter, increments: DataFrame
) -> DataFrame:
    """Add `increments` to the per-item and per-group store counts of `idf_table` in `scope` and recompute the IDF."""
    partial_counts = increments.selectExpr(
        *GROUP_KEY, "item_id", "gain AS n_stores", "0L AS n_total"
    )
    if idf_table.exists():
        partial_counts = partial_counts.union(
            idf_table.read(scope).select(*partial_counts.columns)
        )
    key_cols = ["period_start", "store_type", "line_id", "item_id"]
    counts = partial_counts.groupBy(*key_cols).agg(
        *aliased_exprs(n_stores="sum(n_stores)", n_before="max(n_total)")
    )
    n_total_expr = f"max(n_before) {window_clause(GROUP_KEY)} + sum(nvl2(item_id, 0, n_stores)) {window_clause(GROUP_KEY)} AS n_total"
    return tfidf.with_idf(
        counts.selectExpr(*key_cols, n_total_expr, "n_stores").filter(
            "item_id IS NOT NULL"
        )
    )


def usual_quantities(history: SalesPipeline) -> DataFrame:
    """Materialize the baseline for `start_outlier_stream`: quantity mean and standard deviation per outlier group."""
    tally_df, _ = history.tally
    moments = cleaning.compute_group_moments(tally_df).filter("qty_sd IS NOT NULL")
    return materialize(
        moments.selectExpr(*cleaning.OUTLIER_GROUP_KEY, "qty_mean", "qty_sd"),
        "usual_quantities",
    )


def start_outlier_stream(
    lines: DataFrame,
    chain: Chain,
    baseline: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append POS lines whose quantity is an outlier relative to the previous half-month to Parquet at `path`.

    `baseline` comes from `usual_quantities`, or from the moments maintained by `StoredMoments`.
    The output is append-only, so Spark's file sink provides exactly-once semantics. The lines are shuffled once:
    one join adds both store types and moments, and the long receipt ID is built only for the reported lines.
    """
    items = profiles.item_profiles(
        chain.items, chain.promotions, discount_first=rules.discount_first
    )
    sales = mart.filter_completed_sales(lines).withColumn(
        "period_start", expr(period_start_of("oper_date"))
    )
    sales_with_promo = cleaning.with_promo(lookup_join(sales, items, ["item_id"]))
    sales_with_prev_period = sales_with_promo.withColumn(
        "period_start", expr(previous_period_start("period_start"))
    )
    filtered_baseline = baseline.join(chain.types, STORE_LINE_KEY, "left_semi")
    sales_with_moments = sort_merge_join(
        sales_with_prev_period,
        filtered_baseline,
        ["store_id", "line_id", "period_start", "promo"],
        nullable=["class_id"],
    )
    return (
        mart.with_period_and_receipt_id(
            sales_with_moments.filter(cleaning.is_outlier("qty", rules)).drop(
                "period_start"
            )
        )
        .selectExpr(
            "oper_date", *mart.MART_KEY[1:], "promo", "qty", "qty_mean", "qty_sd"
        )
        .writeStream.option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(**trigger)
        .start(path, format="parquet")
    )


def start_sell_through_stream(
    stock_days: DataFrame,
    outputs: Outputs,
    schedule: Schedule = DEFAULT_SCHEDULE,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each micro-batch's stock window totals to `live_stock_totals`, read by `read_current_sell_through`."""
    table = outputs.table("live_stock_totals", ())

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return stock.sell_through(df).drop("sell_through")

    movements = stock.movements(
        stock_days, schedule.stock_from, schedule.stock_to
    ).drop("stock_date", "stock_qty")
    return for_each_batch(
        movements,
        table,
        lambda batch_df, writer: writer.extend(
            table, aggregate_totals(batch_df), aggregate_totals
        ),
        trigger,
    )


def read_current_sell_through(
    outputs: Outputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the totals written by `start_sell_through_stream`, flagging items exempt from removal as `spared`."""
    totals = stock.sell_through(outputs.read("live_stock_totals"))
    return totals.selectExpr("*", f"{stock.spared(rules.sell_through_limit)} AS spared")


def start_price_stream(
    versions: DataFrame, outputs: Outputs, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert the latest price version per item and region into `live_prices`. Versions may arrive out of order."""
    table = outputs.table("live_prices", ())

    def process_batch(batch_df: DataFrame, writer: BatchWriter) -> None:
        writer.merge(table, batch_df, masterdata.current_prices)

    return for_each_batch(versions, table, process_batch, trigger)
