"""Helpers for skewed lookup joins and large sort-merge joins. Neither forces a broadcast.

Both compare `keys` with standard equality and `nullable` with null-safe equality, and keep the left side's key columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from peershelf.tuning import repartition_if_large, limit


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table`, whose first join key must not contain nulls.

    Spark broadcasts the table if it is small. Otherwise, adaptive query execution splits skewed partitions, but only
    if both sides come directly from a shuffle, which a table just aggregated by the same keys does not. A null-safe
    comparison on the first key gives the table its own shuffle without changing the result.
    """
    return _join_on_keys(df, table, [*keys, *nullable], [*keys[:1], *nullable], how)


def sort_merge_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Sequence[str] = (),
    n_tasks: int = 1,
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data. Large inputs are repartitioned across `n_tasks` tasks.

    Spark badly underestimates sizes downstream of compressed files and Python stages, so a broadcast is unsafe.
    """
    left, right = (
        repartition_if_large(side, *keys, n_tasks=n_tasks) for side in (left, right)
    )
    return _join_on_keys(left, right.hint("merge"), [*keys, *nullable], nullable, how)


def broadcast_if_small(df: DataFrame, size_proxy: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the row count and size of `df` are within the limits; otherwise a join may shuffle it.

    If given, `size_proxy` is measured instead. It must be a stored table with at least as many rows, of similar width.
    """
    spark = df.sparkSession
    measured_df = df if size_proxy is None else size_proxy
    size_aggs = count("*"), F.sum(_estimate_value_bytes(col("row"), measured_df.schema))
    n_rows, n_bytes = (
        measured_df.select(struct("*").alias("row")).agg(*size_aggs).first()
    )
    is_small = n_rows <= limit(spark, "broadcastRows") and (n_bytes or 0) <= limit(
        spark, "broadcastBytes"
    )
    return broadcast(df) if is_small else df


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as 8 bytes plus any variable-length content. Fixed-width values are not read."""
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            expr("0L"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        content_bytes = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    else:
        content_bytes = lit(0)
    return expr("8L") + coalesce(content_bytes, lit(0))


def _join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    null_safe_keys: Sequence[str],
    how: str,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} {'<=>' if key in null_safe_keys else '='} {alias}"
        for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )
