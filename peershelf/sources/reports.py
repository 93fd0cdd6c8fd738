"""CSV reports for spreadsheet users."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peershelf.session import run_concurrently
from peershelf.sources.publishing import PublishedPath
from peershelf.sources.table import Table

# RFC 4180 quoting and no trimming, so that commas, quotes, line breaks and padding survive a round trip.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ReportTable(Table):
    """A CSV-backed `Table` for reports that reruns overwrite fully or by partition.

    Files are often shared without their partition folders, so each file also includes the partition columns.
    """

    storage = {"format": "csv", **CSV_OPTIONS}

    def _write(self, rows: DataFrame, path: str) -> None:
        partition_columns = {
            f"by_{column}": rows[column] for column in self.partition_by
        }
        rows.withColumns(partition_columns).write.partitionBy(*partition_columns).save(
            path, **self.storage
        )


def publish_reports(
    spark: SparkSession, path: str, reports: Mapping[str, DataFrame]
) -> None:
    """Replace the folder `path` with one CSV report per entry in `reports`, all published in a single swap."""
    published_path = PublishedPath(spark, path)
    staging_path = published_path.stage()
    run_concurrently(
        spark,
        *(
            partial(write_report, df, f"{staging_path}/{name}")
            for name, df in reports.items()
        ),
    )
    published_path.swap()


def write_report(rows: DataFrame, path: str) -> None:
    """Write `rows` as CSV files with a header to `path`, which must not already exist."""
    rows.write.options(**CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report written by `write_report`."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
