"""Corpus sharding by Hilbert curve clustering on metadata columns, using only DataFrame operations.

Rows that are close on the curve are close in every dimension. A contiguous range of the curve therefore has narrow
min/max bounds in all dimensions, so a filter on any one of them lets readers skip many shards and row groups.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, get, greatest, lit, struct, when

from peershelf.functions import aliased_exprs
from peershelf.operators.skew import with_range_partitioned_running_total
from peershelf.session import run_concurrently

_SHARDING_COLUMNS = ["curve_index", "shard", "slot"]


def with_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    ties: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add or replace `curve_index`, `shard` (zero-based) and `slot` (zero-based row number within the shard).

    Each of the `dimensions`, which may have any orderable atomic type, is quantised into `2**bits` buckets of roughly
    equal row count, with nulls first. Rows are sorted by curve index and then by the tie-breakers `ties`, and split
    into contiguous shards whose row counts differ by at most one, or whose sums of the `weight` column (at least 1 per
    row) are roughly equal. A skewed bucket may span shards. Duplicate rows each get their own slot, and some shards
    are empty if there are fewer rows than shards.
    """
    if not 0 < bits * len(dimensions) < 64 or n_shards < 1:
        raise ValueError(
            "a curve index needs 1 to 63 bits, and a corpus at least one shard"
        )
    buckets = run_concurrently(
        docs.sparkSession,
        *(partial(_quantile_bucket, docs, name, bits) for name in dimensions),
    )
    sort_cols = ["curve_index", *(f"tie_{i}" for i in range(len(ties)))]
    bucketed = docs.select(
        struct(
            *(docs[f"`{name}`"] for name in docs.drop(*_SHARDING_COLUMNS).columns)
        ).alias("row"),
        greatest(col(weight).cast("bigint") if weight else lit(1), lit(1)).alias(
            "weight"
        ),
        *(col(name).alias(alias) for name, alias in zip(ties, sort_cols[1:])),
        *(bucket.alias(f"axis_{i}") for i, bucket in enumerate(buckets)),
    )
    indexed = with_hilbert_index(
        bucketed, [f"axis_{i}" for i in range(len(buckets))], bits
    )

    ranked = with_range_partitioned_running_total(indexed, [], sort_cols, "weight")
    sharded = ranked.withColumn(
        "shard",
        expr(f"int(CAST(running - weight AS decimal(19)) * {n_shards} DIV total)"),
    )
    if weight:
        numbered = with_range_partitioned_running_total(
            sharded.drop("running", "total"), ["shard"], sort_cols
        )
        slot_expr = "running - 1"
    else:
        numbered = sharded
        slot_expr = f"running - 1 - (shard * total + {n_shards - 1}) DIV {n_shards}"
    return numbered.select(
        "row.*", "curve_index", "shard", *aliased_exprs(slot=slot_expr)
    )


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the integer columns `axes`, each below `2**bits`, with their Hilbert `curve_index` (Skilling, 2004)."""
    first_axis = axes[0]
    # From the most significant bit down, each bit either inverts the lower bits of the first axis or swaps them with
    # the lower bits of its own axis.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = f"({axis} & {1 << level}) != 0"
            diff_bits = f"(({first_axis} ^ {axis}) & {low_mask})"
            xor_masks = {
                axis: f"if({is_set}, 0, {diff_bits})",
                first_axis: f"if({is_set}, {low_mask}, {diff_bits})",
            }
            df = df.withColumns(
                {name: expr(f"{name} ^ {mask}") for name, mask in xor_masks.items()}
            )

    # The interleaved bits are the Gray code of the index.
    bit_order = [(axis, level) for level in range(bits) for axis in reversed(axes)]
    gray_code = " + ".join(
        f"bit_get({axis}, {level}) * {1 << pos}L"
        for pos, (axis, level) in enumerate(bit_order)
    )
    df = df.withColumn("curve_index", expr(gray_code)).drop(*axes)
    for step in range((len(bit_order) - 1).bit_length()):
        df = df.withColumn(
            "curve_index", expr(f"curve_index ^ shiftright(curve_index, {1 << step})")
        )
    return df


def compute_shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute per-shard statistics for data skipping: `n_rows` and a `min_` and `max_` column for each dimension."""
    min_max_exprs = {
        f"{agg}_{name}": f"{agg}(`{name}`)"
        for name in dimensions
        for agg in ("min", "max")
    }
    return sharded.groupBy("shard").agg(
        *aliased_exprs(n_rows="count(*)", **min_max_exprs)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to the new directory `path`. Each file holds a contiguous range of slots."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _quantile_bucket(docs: DataFrame, name: str, bits: int) -> Column:
    """Map each value of column `name` to its exact quantile bucket. Only one boundary value per bucket is collected."""
    counts = (
        docs.select(col(name).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    ranked = with_range_partitioned_running_total(counts, [], ["value"], "count")
    by_bucket = ranked.groupBy(
        *aliased_exprs(cell=f"(2 * running - count) * {1 << (bits - 1)} DIV total")
    )
    boundaries = sorted(by_bucket.agg(F.min("value")).collect())
    if not boundaries:
        return lit(0)
    bucket_ids, lower_bounds = (lit(list(column)) for column in zip(*boundaries))
    lower_bounds = lower_bounds.cast(f"array<{counts.dtypes[0][1]}>")
    search_steps = lit([1 << level for level in reversed(range(bits))])
    boundary_index = aggregate(
        search_steps,
        lit(0),
        lambda idx, step: when(
            docs[name] >= get(lower_bounds, idx + step), idx + step
        ).otherwise(idx),
    )
    return when(docs[name].isNull(), 0).otherwise(get(bucket_ids, boundary_index))
