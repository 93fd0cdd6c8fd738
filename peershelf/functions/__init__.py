"""Spark SQL expression builders. They take and return SQL strings, so they can be nested in larger expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**exprs: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword: `df.agg(*aliased_exprs(qty="sum(qty)"))`."""
    return [F.expr(f"{expr} AS `{alias}`") for alias, expr in exprs.items()]
