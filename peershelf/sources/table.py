"""Output tables, stored at a fixed path as plain Parquet with Hive-style partitioning.

    sales_mart/period_start=2021-04-01/line_id=39/store_type=A1/part-....parquet

Spark's overwrite modes delete the old files before the new ones are in place, so data is written to a staging folder
instead and a `PublishedPath` swaps the partitions in. Any Parquet reader can open the result.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from peershelf.session import limit_listing_parallelism
from peershelf.sources.files import Folder
from peershelf.sources.publishing import PublishedPath

# Maps partition columns to the values to select. A column that is omitted or set to None matches all values.
PartitionFilter = Mapping[str, Collection | None]


class Table:
    """A table with partition-level overwrites. DataFrames read before a write are stale and must be read again."""

    storage: Mapping[str, str] = {"format": "parquet"}

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._published = PublishedPath(spark, path)
        self.path = self._published.path
        self.partition_by = self._published.notes.get(
            "partition_by", list(partition_by)
        )

    def exists(self) -> bool:
        return bool(self._published.notes)

    @property
    def marks(self) -> dict:
        """Custom metadata committed with the data, such as which batches have been merged."""
        return self._published.notes.get("marks", {})

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return StructType.fromJson(self._published.notes["schema"])

    def read(self, scope: PartitionFilter | None = None) -> DataFrame:
        """Read the partitions matching `scope`. Other partitions are pruned before their files are listed."""
        schema = self.schema
        paths = [
            re.sub(r"([{}\[\]*?\\])", r"\\\1", f"{self.path}/{name}")
            for name in self._folders(self.path, scope)
        ]
        if not paths:
            return self.spark.range(0).select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
        with limit_listing_parallelism(self.spark):
            return self.spark.read.load(
                paths, schema=schema, basePath=self.path, **self.storage
            ).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        scope: PartitionFilter | None = None,
        marks: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the partitions matching `scope` with `df`, and read back the written rows."""
        staging_path = self._published.stage()
        self._write(df, staging_path)
        staged_partitions = self._folders(staging_path, scope, strict=True)
        self._published.swap(
            self._folders(self.path, scope), staged_partitions, self._notes(df, marks)
        )
        return self.read(scope)

    def append(self, df: DataFrame, marks: Mapping | None = None) -> None:
        """Append `df` to the table."""
        staging_path = self._published.stage()
        self._write(df, staging_path)
        self._published.swap(
            [], Folder(self.spark, staging_path).data_files(), self._notes(df, marks)
        )

    def compact(self, scope: PartitionFilter | None = None) -> None:
        """Compact the small files left by repeated appends in the partitions matching `scope`."""
        self.replace(self.read(scope).hint("rebalance", *self.partition_by), scope)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy(*self.partition_by).save(path, **self.storage)

    def _notes(self, df: DataFrame, marks: Mapping | None) -> dict:
        marks = {**self.marks, **(marks or {})}
        return {
            "schema": df.schema.jsonValue(),
            "partition_by": self.partition_by,
            "marks": marks,
        }

    def _folders(
        self, root: str, scope: PartitionFilter | None, strict: bool = False
    ) -> list[str]:
        """Return the topmost folders under `root` that match `scope`. If `strict`, raise on any other partition."""
        filters = {
            column: set(map(str, values))
            for column, values in (scope or {}).items()
            if values is not None
        }
        if not filters.keys() <= set(self.partition_by):
            raise ValueError(
                f"{self.path} is partitioned by {self.partition_by}, which cannot single out {scope}"
            )
        folder, matched_paths = Folder(self.spark, root), [""]
        for column in self.partition_by[
            : max(map(self.partition_by.index, filters), default=-1) + 1
        ]:
            value_by_path = {
                f"{parent}{name}/": unquote(name.partition("=")[2])
                for parent in matched_paths
                for name in folder.names(parent)
            }
            matched_paths = [
                path
                for path, value in value_by_path.items()
                if value in filters.get(column, [value])
            ]
            if strict and len(matched_paths) < len(value_by_path):
                raise ValueError(
                    f"rows for {self.path} lie outside the partitions being replaced, {scope}"
                )
        return matched_paths
