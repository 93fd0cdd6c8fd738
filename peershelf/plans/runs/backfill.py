"""Batched backfill of all historical half-month periods."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import DEFAULT_RULES, Rules
from peershelf.functions import aliased_exprs
from peershelf.keys import GROUP_KEY
from peershelf.operators.mart import collect_periods
from peershelf.plans.flow import (
    PREPARATION_TABLES,
    Chain,
    Outputs,
    Peers,
    SalesPipeline,
)
from peershelf.plans.training.tables import write_peer_list, write_preparation_tables

log = logging.getLogger(__name__)


class Backfill:
    """A resumable backfill. A period is complete once its `backfill_report` rows are published, which is the last step."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        rules: Rules = DEFAULT_RULES,
    ):
        self.chain = Chain(spark, data_dir)
        self.chain.check(*PREPARATION_TABLES)
        self.outputs = Outputs(spark, output_dir)
        self.rules = rules
        self.report = self.outputs.table("backfill_report")

    def pending(self) -> list[date]:
        """Return the periods with POS data that have not been completed under the current rules, oldest first."""
        periods = collect_periods(self.chain.raw("pos_lines"))
        return [
            period
            for period in periods
            if self.report.marks.get(str(period)) != repr(self.rules)
        ]

    def advance(self, n_periods: int | None = None, batch_size: int = 6) -> None:
        """Prepare the first `n_periods` pending periods (default: all). An interruption loses at most `batch_size` periods."""
        periods = self.pending()[:n_periods]
        if not periods and not self.report.exists():
            self.prepare([])
        for start in range(0, len(periods), batch_size):
            self.prepare(periods[start : start + batch_size])

    def prepare(self, periods: Sequence[date]) -> None:
        """Write the tables for `periods`, even if already complete, leaving all other periods unchanged."""
        log.info("preparing %s", ", ".join(map(str, periods)))
        peers = write_preparation_tables(
            SalesPipeline(self.chain, periods, self.rules), self.outputs, periods
        )
        write_peer_list(peers, self.outputs)
        completion_markers = {str(period): repr(self.rules) for period in periods}
        self.report.replace(
            _summarize_coverage(peers), {"period_start": periods}, completion_markers
        )


def _summarize_coverage(peers: Peers) -> DataFrame:
    """Return the matrix dimensions, threshold, eligible store count and prediction count for each group."""
    matrix_sizes_df = peers.sales.weights.groupBy(*GROUP_KEY).agg(
        *aliased_exprs(
            n_stores="count(DISTINCT store_id)", n_items="count(DISTINCT item_id)"
        )
    )
    prediction_counts_df = peers.predictions.groupBy(*GROUP_KEY).agg(
        *aliased_exprs(n_eligible="count(DISTINCT store_id)", n_predictions="count(*)")
    )
    return (
        matrix_sizes_df.join(peers.thresholds, GROUP_KEY, "left")
        .join(prediction_counts_df, GROUP_KEY, "left")
        .fillna(0, ["n_eligible", "n_predictions"])
        .selectExpr(
            *("period_start", "store_type", "line_id", "n_stores", "n_items"),
            *("threshold", "qty_rmse", "n_eligible", "n_predictions"),
        )
    )
