"""Persisted outlier statistics, updated incrementally for groups with late-arriving sales."""

from collections.abc import Collection
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame

from peershelf.config import Rules
from peershelf.keys import STORE_KEY
from peershelf.operators import cleaning, moments
from peershelf.operators.joins import lookup_join
from peershelf.plans.flow import PREPARATION_TABLES, Chain, Outputs, StoredSalesPipeline
from peershelf.plans.mart.loads import FEED_TABLES
from peershelf.plans.mart.stored import StoredMart
from peershelf.sources.scratch import Scratch


class StoredMoments:
    """Keeps the `outlier_moments` table in sync with the stored mart in the same output directory.

    Each period is published with its source mart revision and a hash of the master data and rules. If any of these
    has changed independently of this table, e.g. after a failure between two writes, the period is fully recomputed.
    """

    def __init__(self, chain: Chain, outputs: Outputs, rules: Rules):
        self.chain, self.rules = chain, rules
        self.table = outputs.table("outlier_moments")
        self._mart = StoredMart(chain, outputs)

    def usual(self, periods: Collection[date] | None = None) -> DataFrame:
        """Refresh `periods` (None for all) and return the mean and standard deviation of each group."""
        self._catch_up(periods)
        return moments.compute_mean_and_stddev(
            self.table.read({"period_start": periods})
        )

    def flags(self, periods: Collection[date] | None = None) -> DataFrame:
        """Flag outliers in the stored rows of `periods` using the group statistics from `usual`."""
        group_stats = self.usual(periods)
        receipts = self._stored_rows(
            self._mart.revisions if periods is None else periods
        )
        return cleaning.flag_outliers(
            cleaning.join_moments(receipts, group_stats), self.rules
        )

    def _catch_up(self, periods: Collection[date] | None) -> None:
        master_data_checksum = self.chain.checksum(
            *(table for table in PREPARATION_TABLES if table not in FEED_TABLES)
        )
        settings_hash = sha256(
            repr((master_data_checksum, self.rules)).encode()
        ).hexdigest()[:16]

        def is_up_to_date(period: date) -> bool:
            return self.table.marks.get(str(period)) == [
                self._mart.revisions[period],
                settings_hash,
            ]

        previously_up_to_date = set(filter(is_up_to_date, self._mart.revisions))
        self._mart.catch_up(periods)
        requested_periods = (
            period
            for period in self._mart.revisions
            if periods is None or period in periods
        )
        stale_periods = {
            period for period in requested_periods if not is_up_to_date(period)
        }
        if stale_periods or not self.table.exists():
            incremental_periods = (
                stale_periods & previously_up_to_date
            ) - self._mart.rebuilt
            with Scratch(self.chain.spark, "late") as scratch:
                updated_moments = moments.compute_moments(
                    self._stored_rows(stale_periods - incremental_periods)
                )
                if incremental_periods:
                    updated_moments = updated_moments.unionByName(
                        self._with_late_sales(incremental_periods, scratch)
                    )
                version_markers = {
                    str(period): [self._mart.revisions[period], settings_hash]
                    for period in stale_periods
                }
                self.table.replace(
                    updated_moments, {"period_start": stale_periods}, version_markers
                )

    def _with_late_sales(
        self, periods: Collection[date], scratch: Scratch
    ) -> DataFrame:
        """Return the stored moments of `periods`, updating only the groups with late-arriving sales.

        New receipts are merged incrementally. Groups with an updated receipt are recomputed from their rows, because
        subtracting a large value from the sum of squares would cause catastrophic cancellation.
        """
        changed_rows = self._mart.changes(periods, cleaning.MEASURES).filter(
            "status != 'unchanged'"
        )
        late_sales = scratch.store(
            StoredSalesPipeline(self.chain, changed_rows, periods, self.rules).receipts
        )
        updated_sales = late_sales.filter("status = 'updated'")
        new_moments = scratch.store(
            moments.compute_moments(
                _join_on_outlier_group(late_sales, updated_sales, "left_anti")
            )
        )
        stored_moments = self.table.read({"period_start": periods})
        return (
            _join_on_outlier_group(stored_moments, late_sales, "left_anti")
            .unionByName(
                moments.merge(
                    _join_on_outlier_group(
                        stored_moments, new_moments, "left_semi"
                    ).unionByName(new_moments)
                )
            )
            .unionByName(
                moments.compute_moments(
                    _join_on_outlier_group(
                        self._stored_rows(periods), updated_sales, "left_semi"
                    )
                )
            )
        )

    def _stored_rows(self, periods: Collection[date]) -> DataFrame:
        return StoredSalesPipeline(
            self.chain,
            self._mart.table.read({"period_start": periods}),
            periods,
            self.rules,
        ).receipts


def _join_on_outlier_group(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        left,
        right.select(*cleaning.OUTLIER_GROUP_KEY).distinct(),
        [*STORE_KEY, "promo"],
        how,
        ["class_id"],
    )
