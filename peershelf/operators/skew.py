"""Order statistics and co-location for skewed data, where one key may hold a large share of all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from peershelf.functions import aliased_exprs
from peershelf.functions.stats import window_clause, weighted_mean, weighted_sd
from peershelf.operators.joins import lookup_join
from peershelf.session import short_scans
from peershelf.sources.scratch import Scratch, materialize
from peershelf.tuning import limit, spread, get_task_count

# Inputs that need at most this many tasks are not worth materializing just to measure skew.
_SMALL_TASK_COUNT = 4


def fits_one_task(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the per-task byte limit."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= limit(df.sparkSession, "taskBytes")


def colocate(
    df: DataFrame, keys: Sequence[str], n_source_rows: int = 0
) -> tuple[DataFrame, bool]:
    """Repartition `df` by `keys` if every key fits in one task. Return the result and whether it was repartitioned.

    Windows and aggregations within a key then reuse that shuffle. Otherwise the rows are not co-located,
    and the caller has to aggregate and join back instead of using windows. `n_source_rows` is the row count
    of the upstream source, if known: Spark greatly underestimates the size of highly compressed files.
    """
    spark = df.sparkSession
    if get_task_count(spark, n_source_rows) <= _SMALL_TASK_COUNT and fits_one_task(df):
        return df.repartition(*keys), True
    with short_scans(spark):
        df = materialize(df, "colocate")
    n_rows, max_key_rows = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_key_rows > limit(spark, "taskRows"):
        return df, False
    return spread(df, *keys, n_tasks=get_task_count(spark, n_rows)), True


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str = "1",
    colocated: bool = False,
) -> DataFrame:
    """Add `running`, the cumulative sum of `weight` per key in ascending `order_by` order, and the key's `total`."""
    if colocated or fits_one_task(df):
        running = f"sum({weight}) {window_clause(keys, ', '.join(order_by))}"
        total = f"sum({weight}) {window_clause(keys)}"
        return df.select("*", *aliased_exprs(running=running, total=total))
    return with_range_partitioned_running_total(df, keys, order_by, weight)


def with_range_partitioned_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str = "1",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Compute `with_running_total` for keys of any size, or over the whole table if `keys` is empty.

    Rows are range-partitioned evenly. Each partition is summed independently and offset by the totals of preceding ones,
    so no task has to hold a whole key. The partitions are stored in `scratch`, or else kept until the application ends.
    """
    order_sql = ", ".join(order_by)
    # Range bounds are sampled; materializing the partitions keeps them consistent across both reads and any retry.
    partitioned = df.repartitionByRange(*keys, *map(expr, order_by))
    materialized = (scratch or Scratch(df.sparkSession, "slices")).store(
        partitioned.withColumn("slice", spark_partition_id())
    )
    offset = f"sum(size) {window_clause(keys, 'slice')} - size"
    total = f"sum(size) {window_clause(keys)}"
    partition_totals = materialized.groupBy(*keys, "slice").agg(
        *aliased_exprs(size=f"sum({weight})")
    )
    offsets = partition_totals.select(
        *keys, "slice", *aliased_exprs(before=offset, total=total)
    )
    return (
        lookup_join(materialized, offsets, ["slice"], nullable=keys)
        .withColumn(
            "running",
            expr(
                f"before + sum({weight}) {window_clause([*keys, 'slice'], order_sql)}"
            ),
        )
        .drop("slice", "before")
    )


def ranked_quantile_sql(
    value_col: str, p: float, running: str = "running", total: str = "total"
) -> str:
    """Build a SQL aggregate for the averaged `p` quantile from `with_running_total` counts of non-null values."""
    lower, upper = (
        f"min(if({running} {op} {total} * {p}D, {value_col}, NULL))"
        for op in (">=", ">")
    )
    return f"({lower} + {upper}) / 2"


def compute_summary_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Compute exact n_rows, n_known, mean, sd, maximum and the named averaged quantiles of `value_col` per key.

    Rows are pre-aggregated by value before sorting, so neither a hot key nor a hot value overloads a single task.
    """
    value_counts = df.groupBy(*keys, value_col).agg(*aliased_exprs(n=f"sum({weight})"))
    ranked = with_running_total(
        value_counts, keys, [value_col], f"nvl2({value_col}, n, 0)"
    )
    return ranked.groupBy(*keys).agg(
        *aliased_exprs(
            n_rows="sum(n)",
            n_known="max(total)",
            mean=weighted_mean(value_col, "n"),
            sd=weighted_sd(value_col, "n"),
            maximum=f"max({value_col})",
            **{
                name: ranked_quantile_sql(value_col, p) for name, p in quantiles.items()
            },
        )
    )
