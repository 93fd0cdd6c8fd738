"""Read warehouse tables from the input folder.

Each table is stored either as a Parquet file or folder named `<table>.parquet`, or as a `Table` named `<table>`.
The extract loader writes POS lines in the latter format.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from peershelf.functions.text import trim_to_null
from peershelf.session import run_concurrently
from peershelf.sources.schemas import enforce_schema
from peershelf.sources.table import Table

# Fields of Spark's `_metadata` column used to detect whether a file has changed.
FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]
_FILE_METADATA_FIELDS = [f"_metadata.{field}" for field in FILE_COLUMNS]


def normalize_string_columns(df: DataFrame) -> DataFrame:
    """Trim all string columns and convert empty strings to null."""
    return df.selectExpr(
        *(
            f"{trim_to_null(name)} AS {name}" if dtype == "string" else name
            for name, dtype in df.dtypes
        )
    )


class Warehouse:
    """Reads input tables, validating each against its declared schema before any rows are scanned."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}

    def raw(self, table: str) -> DataFrame:
        """Read a table without normalization. Its file listing is cached on first access."""
        if table not in self._opened:
            source_table = Table(self.spark, f"{self.folder}/{table}")
            self._paths[table] = (
                source_table.path
                if source_table.exists()
                else f"{source_table.path}.parquet"
            )
            df = (
                source_table.read()
                if source_table.exists()
                else self.spark.read.parquet(self._paths[table])
            )
            self._opened[table] = enforce_schema(df, table)
        return self._opened[table]

    def read(self, table: str) -> DataFrame:
        """Read a table with its string columns normalized, as all operators expect."""
        return normalize_string_columns(self.raw(table))

    def read_with_files(self, table: str) -> DataFrame:
        """Read a normalized table with `FILE_COLUMNS` added. Filtering on them lets Spark skip other files."""
        return normalize_string_columns(self.raw(table)).select(
            "*", *_FILE_METADATA_FIELDS
        )

    def files(self, table: str) -> DataFrame:
        """Return `FILE_COLUMNS` for each file in a table, using only the file listing."""
        self.raw(table)
        return self.spark.read.load(
            self._paths[table], "binaryFile", recursiveFileLookup=True
        ).select(*_FILE_METADATA_FIELDS)

    def checksum(self, *tables: str) -> int:
        """Return an order-independent checksum of the rows in `tables`."""
        hash_dfs = (
            self.raw(table).selectExpr("hash(to_json(struct(*))) AS hash")
            for table in tables
        )
        return (
            reduce(DataFrame.union, hash_dfs)
            .selectExpr("coalesce(sum(hash), 0)")
            .first()[0]
        )

    def check(self, *tables: str) -> None:
        """Open and validate `tables` concurrently, so that a job fails fast on invalid input."""
        run_concurrently(
            self.spark,
            *(
                partial(self.raw, table)
                for table in tables
                if table not in self._opened
            ),
        )
