"""Read a landing directory as a stream and apply each micro-batch to tables exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peershelf.sources.schemas import get_schema_ddl
from peershelf.sources.table import PartitionFilter, Table
from peershelf.sources.warehouse import normalize_string_columns

# Process all available data, then stop. Pass {"processingTime": "10 minutes"} to keep running instead.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
# Compaction interval, in micro-batches, for tables that are appended to.
COMPACT_EVERY = 32


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in `landing_dir`, using the declared schema of `table`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return normalize_string_columns(
        spark.readStream.schema(get_schema_ddl(table))
        .options(**options)
        .parquet(landing_dir)
    )


class BatchWriter:
    """Idempotent table writer for a single micro-batch.

    The batch ID is committed together with the data. When Spark replays the batch after a restart,
    tables that have already committed it are skipped.
    """

    def __init__(self, number: int):
        self._marks = {"batch": number}

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        scope: PartitionFilter | None = None,
    ) -> None:
        """Overwrite the partitions in `scope` with `merge_fn` applied to the union of their existing rows and `df`."""
        if table.exists():
            df = table.read(scope).selectExpr(*df.columns).union(df)
        self.replace(table, merge_fn(df), scope)

    def extend(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        scope: PartitionFilter | None = None,
    ) -> None:
        """Append `df`. Every `COMPACT_EVERY` batches, merge it instead to compact the partitions in `scope`."""
        if (self._marks["batch"] + 1) % COMPACT_EVERY:
            self.append(table, df)
        else:
            self.merge(table, df, merge_fn, scope)

    def replace(
        self, table: Table, df: DataFrame, scope: PartitionFilter | None = None
    ) -> None:
        if self._is_due(table):
            table.replace(df, scope, self._marks)

    def append(self, table: Table, df: DataFrame) -> None:
        if self._is_due(table):
            table.append(df, self._marks)

    def _is_due(self, table: Table) -> bool:
        last_batch_id = table.marks.get("batch", -1)
        if last_batch_id > self._marks["batch"]:
            raise RuntimeError(
                f"{table.path} is ahead of the stream's checkpoint; they have to be kept together"
            )
        return last_batch_id < self._marks["batch"]


def for_each_batch(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, BatchWriter], None],
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that calls `process_batch` per micro-batch, checkpointing to `_checkpoints` next to `table`."""
    parent_dir, _, table_name = table.path.rpartition("/")
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, BatchWriter(batch_id))
        )
        .option("checkpointLocation", f"{parent_dir}/_checkpoints/{table_name}")
        .trigger(**trigger)
        .start()
    )
