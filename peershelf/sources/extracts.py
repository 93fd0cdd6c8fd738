"""Ingest POS lines from warehouse CSV extracts.

An extract is a CSV file with a header, business dates as yyyyMMdd, "." for a null number and an empty field
for a null string.
"""

from pyspark.sql import DataFrame, SparkSession

from peershelf.functions import aliased_exprs
from peershelf.operators.skew import fits_one_task
from peershelf.session import recommended, short_scans
from peershelf.sources.reports import CSV_OPTIONS
from peershelf.sources.schemas import SCHEMAS
from peershelf.sources.scratch import Scratch
from peershelf.sources.table import Table
from peershelf.sources.warehouse import normalize_string_columns
from peershelf.streaming.merge import BatchWriter, for_each_batch
from peershelf.tuning import limit

EXTRACT_SCHEMA = SCHEMAS["pos_lines"]
DATE_FORMAT = "yyyyMMdd"
MISSING_NUMBER_MARKER = "."


def _cast_sql(column: str, dtype: str) -> str:
    if dtype == "date":
        return f"try_to_date({column}, '{DATE_FORMAT}')"
    cast_expr = f"try_cast({column} AS {dtype})"
    return (
        f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
        if dtype == "double"
        else cast_expr
    )


def parse_extract(raw_df: DataFrame) -> DataFrame:
    """Cast the string columns and add `status`. Rejected rows keep their unparsed values in `text` for inspection.

    "malformed": the wrong number of fields, or an unparseable date, receipt number or deduction.
    "bad_number": a missing or invalid quantity or price. "no_item": a missing item code. "loaded": all other rows.
    """
    null_checks = [
        f"{name} IS NULL"
        for name, dtype in EXTRACT_SCHEMA.items()
        if dtype not in ("string", "double")
    ]
    deduction_checks = [
        f"({name} IS NULL AND text.{name} != '{MISSING_NUMBER_MARKER}')"
        for name in ("member_disc", "vat", "promo_disc")
    ]
    status_expr = f"""CASE WHEN {" OR ".join(["text.record IS NOT NULL", *null_checks, *deduction_checks])} THEN 'malformed'
                      WHEN qty IS NULL OR price IS NULL THEN 'bad_number'
                      WHEN item_id IS NULL THEN 'no_item'
                      ELSE 'loaded' END"""
    return (
        normalize_string_columns(raw_df)
        .select(
            *aliased_exprs(
                **{
                    name: _cast_sql(name, dtype)
                    for name, dtype in EXTRACT_SCHEMA.items()
                },
                text="struct(*)",
            )
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            *EXTRACT_SCHEMA,
            "status",
            "if(status = 'loaded', NULL, to_json(text)) AS text",
        )
    )


class ExtractLoader:
    """Loads extracts into `pos_lines`, partitioned by business date, and `pos_quarantine` under `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.loaded = Table(spark, f"{output_dir}/pos_lines", ["oper_date"])
        self.quarantine = Table(spark, f"{output_dir}/pos_quarantine")

    def load(self, extract_dir: str, multiline: bool = False) -> None:
        """Incrementally load new files from `extract_dir`. Spark's file source tracks those already processed.

        Set `multiline` if quoted fields may span lines. This prevents large files from being split across tasks.
        """
        schema = ", ".join(f"{name} string" for name in [*EXTRACT_SCHEMA, "record"])
        options = {
            "multiLine": multiline,
            "enforceSchema": False,
            "columnNameOfCorruptRecord": "record",
        }
        raw_df = (
            self.spark.readStream.schema(schema)
            .options(**CSV_OPTIONS | options)
            .csv(extract_dir)
        )
        for_each_batch(
            parse_extract(raw_df), self.loaded, self._store
        ).awaitTermination()

    def summary(self) -> DataFrame:
        """Return row count, store count and gross sales per business date and status, across all loads to date."""
        return (
            self.loaded.read()
            .selectExpr("*", "'loaded' AS status")
            .unionByName(self.quarantine.read().drop("text"))
            .groupBy("oper_date", "status")
            .agg(
                *aliased_exprs(
                    n_rows="count(*)",
                    n_stores="count(DISTINCT store_id)",
                    gross="sum(price * qty)",
                )
            )
        )

    def _store(self, batch_df: DataFrame, writer: BatchWriter) -> None:
        """Append the valid rows of a micro-batch and quarantine the rest.

        The batch is parsed once and materialized as Parquet, which is far smaller than cached or shuffled rows.
        Only small batches are rebalanced by date. In a large batch, each task has enough rows to avoid small files.
        """
        session = batch_df.sparkSession
        with Scratch(self.spark, "parsed") as scratch, short_scans(session):
            # Cap the rows per file: each task sorts its input by date and cannot read less than one row group.
            with recommended(
                session,
                "spark.sql.files.maxRecordsPerFile",
                str(limit(session, "dealtRows")),
            ):
                parsed_df = scratch.store(batch_df)
            valid_df = parsed_df.filter("status = 'loaded'").drop("status", "text")
            writer.append(
                self.loaded,
                (
                    valid_df.hint("rebalance", "oper_date")
                    if fits_one_task(parsed_df)
                    else valid_df
                ),
            )
            writer.append(
                self.quarantine,
                parsed_df.filter("status != 'loaded'").hint("rebalance"),
            )
