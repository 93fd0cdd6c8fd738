"""Tables bucketed by a join key, so that only the other side of a join is shuffled."""

from collections.abc import Mapping, Sequence
from hashlib import sha256
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from peershelf.sources.table import PartitionFilter, Table


class BucketedTable(Table):
    """A `Table` with one file per bucket in each partition. Set `n_buckets` before the first write.

    Spark only reads bucketing metadata from its catalog, so the files are registered as an external table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        bucket_by: Sequence[str],
    ):
        super().__init__(spark, path, partition_by)
        self.bucket_by = list(bucket_by)
        self.n_buckets = self._published.notes.get("n_buckets", 1)
        self._catalog_name = f"peershelf_{sha256(self.path.encode()).hexdigest()[:16]}"
        self._entered_notes = None
        self._n_superseded = count()

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by partition and bucket. The output of a bucketed join does not need this."""
        bucketed_df = df.withColumn(
            "_bucket", pmod(F.hash(*self.bucket_by), lit(self.n_buckets))
        )
        return bucketed_df.hint("rebalance", *self.partition_by, "_bucket").drop(
            "_bucket"
        )

    def read_buckets(self, scope: PartitionFilter) -> DataFrame:
        """Read the rows in `scope` via the catalog, so a join on exactly the `bucket_by` columns won't shuffle them."""
        if self._entered_notes != self._published.notes:
            self._enter_in_catalog()
        df = self.spark.table(self._catalog_name).select(*self.schema.names)
        for column, values in scope.items():
            df = df if values is None else df.filter(col(column).isin(*values))
        return df

    def superseded(self) -> "BucketedTable":
        """Return the partitions archived by the last `replace`. Jobs reuse the table name to avoid catalog growth."""
        archived_table = BucketedTable(
            self.spark, self._published.superseded, self.partition_by, self.bucket_by
        )
        archived_table._catalog_name = (
            f"{self._catalog_name}_before_{next(self._n_superseded)}"
        )
        return archived_table

    def _write(self, rows: DataFrame, path: str) -> None:
        staging_table = f"peershelf_staged_{uuid4().hex}"
        writer = rows.write.partitionBy(*self.partition_by).bucketBy(
            self.n_buckets, *self.bucket_by
        )
        writer.saveAsTable(staging_table, path=path, **self.storage)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _notes(self, df: DataFrame, marks: Mapping | None) -> dict:
        return {**super()._notes(df, marks), "n_buckets": self.n_buckets}

    def _enter_in_catalog(self) -> None:
        """Recreate the external table in the catalog. Dropping it leaves the data files in place."""
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name}")
        self.spark.sql(
            f"""CREATE TABLE {self._catalog_name} ({self.schema.toNullable().toDDL()}) USING parquet
            PARTITIONED BY ({", ".join(self.partition_by)})
            CLUSTERED BY ({", ".join(self.bucket_by)}) INTO {self.n_buckets} BUCKETS
            LOCATION '{location}'"""
        )
        self.spark.catalog.recoverPartitions(self._catalog_name)
        self._entered_notes = self._published.notes
