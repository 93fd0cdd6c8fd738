"""Snapshot live warehouse tables into an input folder, so that jobs put no load on the source databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from peershelf.functions import aliased_exprs
from peershelf.session import run_concurrently
from peershelf.sources.schemas import SCHEMAS, SchemaError
from peershelf.sources.table import Table

# Candidate JDBC partition columns for tables that grow daily. The first with multiple distinct values is used.
SPLIT_COLUMNS = {
    "pos_lines": ["oper_date", "sale_seq"],
    "pos_headers": ["oper_date", "sale_seq"],
    "stock_days": ["stock_date"],
    "extra_labels": ["period_start"],
}


@dataclass(frozen=True)
class CatalogTable:
    """A table or view registered in the Spark catalog, such as a Hive table."""

    name: str

    def read(self, spark: SparkSession, *split_columns: str) -> DataFrame:
        return spark.table(self.name)


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC source: a table, or a parenthesized and aliased subquery that renames its columns.

    `options` are passed to Spark's JDBC reader. They usually contain credentials, so `repr` omits them and the URL.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32

    def read(self, spark: SparkSession, *split_columns: str) -> DataFrame:
        def read_jdbc(**options) -> DataFrame:
            defaults = {
                "url": self.url,
                "fetchsize": "10000",
                "preferTimestampNTZ": "true",
            }
            return spark.read.load(
                format="jdbc", **{**defaults, **options, **self.options}
            )

        for column in split_columns:
            lower_bound, upper_bound = read_jdbc(
                query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.name}"
            ).first()
            if lower_bound != upper_bound:
                bounds = {
                    "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound),
                }
                return read_jdbc(
                    dbtable=self.name,
                    partitionColumn=column,
                    numPartitions=self.connections,
                    **bounds,
                )
        return read_jdbc(dbtable=self.name)


def import_tables(
    spark: SparkSession,
    sources: Mapping[str, CatalogTable | JdbcTable],
    target_dir: str,
) -> DataFrame:
    """Copy each source to `<target_dir>/<table>` with its declared schema, and return one audit row per table.

    Each source is read once, with its row count and checksum observed during the write. `intact` is true if both
    match the stored copy. A later import overwrites the copy, and a failed import leaves it unchanged.
    """
    source_dfs = {
        table: source.read(spark, *SPLIT_COLUMNS.get(table, ()))
        for table, source in sources.items()
    }
    typed_dfs = {table: _cast_to_schema(df, table) for table, df in source_dfs.items()}
    audit_dfs = run_concurrently(
        spark,
        *(
            partial(_copy_and_audit, df, table, target_dir)
            for table, df in typed_dfs.items()
        ),
    )
    return reduce(DataFrame.union, audit_dfs)


def _cast_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Cast columns to the declared types, since databases use DECIMAL or CHAR where jobs expect double or string."""
    missing_columns = set(SCHEMAS[table]) - {column.lower() for column in rows.columns}
    if missing_columns:
        raise SchemaError(
            f"the source of {table} lacks {', '.join(sorted(missing_columns))}"
        )
    return rows.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in SCHEMAS[table].items()
        )
    )


def _copy_and_audit(rows: DataFrame, table: str, target_dir: str) -> DataFrame:
    audit_exprs = aliased_exprs(
        n_rows="count(*)",
        checksum=f"coalesce(sum(xxhash64({', '.join(rows.columns)}) >> 44), 0)",
    )
    observation = Observation()
    stored_df = Table(rows.sparkSession, f"{target_dir}/{table}").replace(
        rows.observe(observation, *audit_exprs)
    )
    n_read = observation.get["n_rows"]
    checksum = observation.get["checksum"]
    return stored_df.agg(*audit_exprs).select(
        *aliased_exprs(
            table_name=f"'{table}'",
            n_read=f"{n_read}L",
            n_stored="n_rows",
            intact=f"n_rows = {n_read} AND checksum = {checksum}",
        )
    )
