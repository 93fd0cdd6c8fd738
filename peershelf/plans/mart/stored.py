"""The stored sales mart table: builds and incremental merges of late-arriving loads."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial, reduce
from math import isqrt
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod

from peershelf.functions.calendar import in_periods
from peershelf.keys import PARTITION_COLUMNS, TYPE_LINE_KEY
from peershelf.operators import mart, profiles
from peershelf.operators.joins import broadcast_if_small
from peershelf.plans.flow import Chain, Outputs, SalesPipeline
from peershelf.plans.mart.loads import (
    FEED_TABLES,
    FileManifest,
    LoadLedger,
    describe_loads,
    build_ledger,
    load_key_columns,
    flag_loaded_parts,
)
from peershelf.session import short_scans, run_concurrently
from peershelf.sources.bucketed import BucketedTable
from peershelf.sources.scratch import Scratch
from peershelf.sources.table import PartitionFilter
from peershelf.tuning import limit, get_task_count

# More buckets increase merge parallelism, but also the files per partition. A mart therefore gets n buckets when its
# largest period has n * n times this many POS rows: 3 for a million rows, and 633 for a hundred billion.
_BUCKET_ROWS = 250_000
# Avoid small files when those rows are spread over many store types: on average, each file covers at least
# this fraction of `_BUCKET_ROWS`. The file count therefore grows no faster than the sales volume.
_FILE_SIZE_FRACTION = 0.25
# Each join slice adds a branch to the query plan, which must stay small.
_MAX_SLICES = 64
# Rebucket the mart when a full rebuild would use more than this multiple of its current bucket count.
_REBUCKET_FACTOR = 4


class AmbiguousBatchError(ValueError):
    """Raised when it cannot be determined which rows of a batch are already in the mart."""


class StoredMart:
    """The `sales_mart` table and its companion `operating_days`, used to update daily rates when headers arrive late.

    Each period is published together with the digests of its `loads`, so merges never depend on timestamp order, and
    all loads of a period without an entry are treated as pending. The mart is bucketed by receipt and item, so its
    rows are not shuffled when merging into it or comparing two versions of it.
    """

    def __init__(self, chain: Chain, catalog: Outputs):
        self.chain = chain
        self.table = BucketedTable(
            chain.spark,
            f"{catalog.folder}/sales_mart",
            PARTITION_COLUMNS,
            mart.RECEIPT_ITEM_KEY,
        )
        self._days = catalog.table("operating_days")
        self._deliveries = FileManifest(chain, catalog)
        # Maps each period modified through this instance to the table containing its original rows.
        self._before: dict[date, BucketedTable] = {}
        self.rebuilt: set[date] = set()

    @property
    def revisions(self) -> dict[date, str]:
        """The revision ID of each stored period, which changes whenever the period is written."""
        return {
            date.fromisoformat(period): metadata["revision"]
            for period, metadata in self.table.marks.items()
        }

    def build(self, periods: Collection[date] | None = None) -> DataFrame:
        """Rebuild `periods` (None for all) for the selected product lines and store types, and return their rows."""
        sales = SalesPipeline(self.chain, periods)
        scope = self.chain.selection.scope
        days_df, loads = run_concurrently(
            self.chain.spark,
            lambda: self._days.replace(sales.days, {"period_start": periods}),
            lambda: build_ledger(
                self._deliveries.parts(periods, remember=periods is None)
            ),
        )
        if not self.table.exists() or (periods is None and not scope):
            self.table.n_buckets = self._buckets_for(loads)
        rebuilt_periods = (
            {*loads, *self._ledger} if periods is None else set(map(str, periods))
        )
        self.rebuilt.update(map(date.fromisoformat, rebuilt_periods))
        ledger = {
            period: None if scope else loads.get(period, {})
            for period in rebuilt_periods
        }
        enriched_df = profiles.join_profiles(
            sales.sold,
            self.chain.items,
            profiles.store_profiles(self.chain.types, days_df),
        )
        with short_scans(self.chain.spark):
            return self._publish(
                self.table.gather(_finalize_mart(enriched_df)),
                {"period_start": periods, **scope},
                ledger,
            )

    def catch_up(self, periods: Collection[date] | None = None) -> None:
        """Sync `periods` (None for all) with the warehouse, merging one half-month of loads at a time.

        Only files with unmerged loads are read. A period is rebuilt instead if its merged source rows were changed or
        deleted, or if its last build was partial. The entire mart is rebuilt when it needs rebucketing.
        """
        if not self.table.exists():
            self.build(periods)
            return
        with Scratch(self.chain.spark, "loads") as scratch:
            parts_df = scratch.store(
                flag_loaded_parts(self._deliveries.parts(periods), self._ledger)
            )
            if (
                periods is None
                and self._buckets_for(build_ledger(parts_df))
                > _REBUCKET_FACTOR * self.table.n_buckets
            ):
                self.build()
                return
            confirmed_loads = build_ledger(parts_df.filter("held"))
            requested_periods = [
                str(period)
                for period in self.revisions
                if periods is None or period in periods
            ]
            if stale_periods := [
                period
                for period in requested_periods
                if self._ledger[period] != confirmed_loads.get(period, {})
            ]:
                self.build(list(map(date.fromisoformat, stale_periods)))
            pending_df = parts_df.filter(
                ~col("held") & ~col("period").isin(stale_periods)
            )
            for half_month in mart.collect_periods(pending_df, "loaded_at"):
                batch_df = pending_df.filter(in_periods("loaded_at", [half_month]))
                self._apply(*self._deliveries.rows(batch_df), build_ledger(batch_df))

    def merge(self, pos_lines_df: DataFrame, headers_df: DataFrame) -> None:
        """Merge a batch of complete loads in any order, rewriting only affected periods. Skip loads already merged."""
        feeds = dict(zip(FEED_TABLES, (pos_lines_df, headers_df)))
        new_loads = defaultdict(dict)
        for period, loads in build_ledger(
            DataFrame.union(*map(describe_loads, feeds, feeds.values()))
        ).items():
            existing_loads = self._ledger.get(period, {})
            if existing_loads is None or any(
                existing_loads.get(load, digest) != digest
                for load, digest in loads.items()
            ):
                raise AmbiguousBatchError(
                    f"the mart may hold a part of these rows of {period}; let it catch up instead"
                )
            for load in loads.keys() - existing_loads.keys():
                new_loads[period][load] = loads[load]
        if new_load_keys := [
            f"{period} {load}" for period in new_loads for load in new_loads[period]
        ]:
            self._apply(
                *(
                    feeds[feed].filter(
                        concat_ws(" ", *load_key_columns(feed)).isin(new_load_keys)
                    )
                    for feed in FEED_TABLES
                ),
                new_loads,
            )

    def changes(
        self,
        periods: Collection[date] | None = None,
        measures: Sequence[str] = mart.MEASURES,
    ) -> DataFrame:
        """Return the rows of `periods` with a `status` showing how `measures` changed since this instance was created."""
        periods_by_baseline = defaultdict(list)
        for period in self.revisions if periods is None else set(periods):
            periods_by_baseline[self._before.get(period)].append(period)
        unchanged_df = self.table.read(
            {"period_start": periods_by_baseline.pop(None, [])}
        ).withColumn("status", lit("unchanged"))

        def compare_to_baseline(
            baseline: BucketedTable, changed_periods: list[date]
        ) -> DataFrame:
            if not baseline.exists():
                return self.table.read({"period_start": changed_periods}).withColumn(
                    "status", lit("inserted")
                )
            n_slices = self._slices_for(
                {
                    str(period): self._ledger.get(str(period))
                    for period in changed_periods
                }
            )
            version_dfs = (
                table.read_buckets({"period_start": changed_periods})
                for table in (self.table, baseline)
            )
            sliced_dfs = (
                df.withColumn("slice", _slice_id_expr(n_slices)) for df in version_dfs
            )
            return _join_slices(
                partial(mart.change_status, measures=measures), *sliced_dfs, n_slices
            )

        return reduce(
            DataFrame.union,
            map(compare_to_baseline, periods_by_baseline, periods_by_baseline.values()),
            unchanged_df,
        )

    @property
    def _ledger(self) -> LoadLedger:
        return {
            period: metadata["loads"] for period, metadata in self.table.marks.items()
        }

    def _buckets_for(self, loads: LoadLedger) -> int:
        max_rows = max(_count_rows_per_period(loads), default=0)
        n_partitions = max(
            self.chain.types.select(*TYPE_LINE_KEY).distinct().count(), 1
        )
        return (
            min(
                isqrt(max_rows // _BUCKET_ROWS),
                int(max_rows / (n_partitions * _FILE_SIZE_FRACTION * _BUCKET_ROWS)),
            )
            + 1
        )

    def _slices_for(self, loads: LoadLedger) -> int:
        """Return how many slices (sets of partitions) the periods in `loads` need for one bucket of a slice to fit a task."""
        rows_per_slice = self.table.n_buckets * limit(self.chain.spark, "bucketRows")
        return min(
            sum(_count_rows_per_period(loads)) // rows_per_slice + 1, _MAX_SLICES
        )

    def _apply(
        self, pos_lines_df: DataFrame, headers_df: DataFrame, new_loads: LoadLedger
    ) -> None:
        """Merge POS lines and headers into the mart and add their digests, `new_loads`, to the ledger."""
        if self.chain.selection.scope:
            raise ValueError("loads are merged for the whole chain")
        partition_filter = {"period_start": list(map(date.fromisoformat, new_loads))}
        # Writing the operating days first is safe: merging day masks is idempotent if the job fails here and is retried.
        day_masks_df = mart.merge_day_masks(
            self._days.read(partition_filter).unionByName(
                mart.operating_days(headers_df)
            )
        )
        stored_days_df = self._days.replace(day_masks_df, partition_filter)
        days_df = broadcast_if_small(stored_days_df)

        ledger = {period: dict(self._ledger.get(period, {})) for period in new_loads}
        for period, loads in new_loads.items():
            for load, digest in loads.items():
                ledger[period][load] = list(
                    map(sum, zip(digest, ledger[period].get(load, [0, 0])))
                )

        spark = self.chain.spark
        n_slices = self._slices_for(ledger)
        sales_df = mart.aggregate_receipt_items(
            mart.filter_completed_sales(pos_lines_df),
            get_task_count(spark, sum(_count_rows_per_period(new_loads))),
        )
        late_df = mart.join_items_and_store_types(
            sales_df, self.chain.items, self.chain.types
        ).select(*mart.MART_KEY, "qty", "amt")
        late_df = late_df.withColumn("slice", _slice_id_expr(n_slices))
        existing_df = self.table.read_buckets(partition_filter).withColumn(
            "slice", _slice_id_expr(n_slices)
        )
        with Scratch(spark, "late") as scratch, short_scans(spark):
            if n_slices > 1:
                late_df = scratch.store(late_df.hint("rebalance", "slice"), "slice")
            merged_df = _finalize_mart(
                mart.with_sale_days(
                    _join_slices(mart.add_late, existing_df, late_df, n_slices), days_df
                )
            )
            # If the operating days are too large to broadcast, the join shuffles the rows and they must be rebucketed.
            self._publish(
                (
                    self.table.gather(merged_df)
                    if days_df is stored_days_df
                    else merged_df
                ),
                partition_filter,
                ledger,
            )

    def _publish(
        self, df: DataFrame, scope: PartitionFilter, ledger: LoadLedger
    ) -> DataFrame:
        period_metadata = {
            period: {"loads": loads, "revision": uuid4().hex}
            for period, loads in ledger.items()
        }
        written_df = self.table.replace(df, scope, period_metadata)
        self._before = (
            dict.fromkeys(map(date.fromisoformat, ledger), self.table.superseded())
            | self._before
        )
        return written_df


def _count_rows_per_period(loads: LoadLedger) -> list[int]:
    return [
        sum(n_rows for n_rows, _ in (digests or {}).values())
        for digests in loads.values()
    ]


def _slice_id_expr(n_slices: int) -> Column:
    return pmod(F.hash(*PARTITION_COLUMNS), lit(n_slices))


def _join_slices(
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    df: DataFrame,
    other: DataFrame,
    n_slices: int,
) -> DataFrame:
    """Join two marts one `slice` at a time. Each slice reads only its own partitions and runs one task per bucket."""
    slice_pairs = (
        [side.filter(col("slice") == slice_id).drop("slice") for side in (df, other)]
        for slice_id in range(n_slices)
    )
    return reduce(DataFrame.union, (join_fn(*pair) for pair in slice_pairs))


def _finalize_mart(df: DataFrame) -> DataFrame:
    return mart.with_daily_rates(df).selectExpr(*mart.MART_COLUMNS)
