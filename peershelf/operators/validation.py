"""Non-blocking data quality checks on the input tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.functions.text import store_id_from_code, trim_to_null


def _item_id_expr(table: str, columns: list[str]) -> str | None:
    return (
        trim_to_null("item_id")
        if "item_id" in columns and table != "item_catalog"
        else None
    )


def _store_id_expr(table: str, columns: list[str]) -> str | None:
    if "store_code" in columns:
        return store_id_from_code("store_code")
    return (
        trim_to_null("store_id")
        if "store_id" in columns and table != "store_history"
        else None
    )


def _distinct_rows(table: str, df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row and project the result to a schema shared by all tables."""
    has_nulls = " OR ".join(
        f"{trim_to_null(name) if dtype == 'string' else name} IS NULL"
        for name, dtype in df.dtypes
    )
    return (
        df.groupBy(*df.columns)
        .agg(*aliased_exprs(n_rows="count(*)"))
        .selectExpr(
            f"'{table}' AS table_name",
            f"string({_item_id_expr(table, df.columns) or 'NULL'}) AS item_id",
            f"string({_store_id_expr(table, df.columns) or 'NULL'}) AS store_id",
            "n_rows",
            f"{has_nulls} AS incomplete",
        )
    )


def build_quality_report(
    tables: Mapping[str, DataFrame], items: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count total, duplicate and incomplete rows per raw table, plus rows referencing an unknown item or store.

    A count is null if the table lacks the relevant column or is itself the reference table for that check.
    """
    store_counts = (
        reduce(
            DataFrame.union, (_distinct_rows(table, df) for table, df in tables.items())
        )
        .join(items.selectExpr("item_id", "true AS known"), "item_id", "left")
        .groupBy("store_id", "table_name")
        .agg(
            *aliased_exprs(
                n_rows="sum(n_rows)",
                n_repeated="sum(n_rows - 1)",
                n_incomplete="sum(if(incomplete, n_rows, 0))",
                n_unknown_item="sum(if(known, 0, n_rows))",
            )
        )
        .join(stores.selectExpr("store_id", "true AS known"), "store_id", "left")
        .selectExpr("*", "if(known, 0, n_rows) AS n_unknown_store")
    )
    metric_conditions = {
        "n_rows": "true",
        "n_repeated": "true",
        "n_incomplete": "true",
        "n_unknown_item": "has_item",
        "n_unknown_store": "has_store",
    }
    totals = store_counts.groupBy("table_name").agg(
        *aliased_exprs(**{metric: f"sum({metric})" for metric in metric_conditions})
    )
    check_values = ", ".join(
        f"('{table}', {bool(_item_id_expr(table, df.columns))}, {bool(_store_id_expr(table, df.columns))})"
        for table, df in tables.items()
    )
    table_checks = items.sparkSession.sql(
        f"VALUES {check_values} AS checks(table_name, has_item, has_store)"
    )
    metric_exprs = {
        metric: f"if({condition}, coalesce({metric}, 0), NULL)"
        for metric, condition in metric_conditions.items()
    }
    return table_checks.join(totals, "table_name", "left").select(
        "table_name", *aliased_exprs(**metric_exprs)
    )
