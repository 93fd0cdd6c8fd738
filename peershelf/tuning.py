"""Bounds on what a single task is given. Override one with `--conf spark.peershelf.<name>=<value>`."""

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    # Input smaller than one scan partition needs no skew handling.
    "taskBytes": 64 * 1024 * 1024,
    # Maximum file bytes scanned by a task that has to hold the rows in memory.
    "scanBytes": 16 * 1024 * 1024,
    # Maximum rows per key sorted in a single task.
    "taskRows": 2_000_000,
    # Target rows per task when a shuffle is sized by row count.
    "dealtRows": 500_000,
    # Target source POS rows, including headers, per bucket of a stored mart that one task merges or compares.
    "bucketRows": 2_000_000,
    # Broadcast thresholds, applied to the measured row count and size in bytes.
    "broadcastRows": 500_000,
    "broadcastBytes": 32 * 1024 * 1024,
    # Maximum stores and non-zero cells on one side of a similarity tile.
    "blockStores": 1024,
    "blockCells": 1_000_000,
    # Target store pairs compared per task, when they are aggregated and when they are written as rows, respectively.
    "summedPairs": 8_000_000,
    "listedPairs": 1_500_000,
    # Sample size used to warm-start a classifier before it is fitted on all rows.
    "pilotRows": 100_000,
}


def limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, falling back to its default."""
    return int(spark.conf.get(f"spark.peershelf.{name}", str(DEFAULTS[name])))


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to aggregate or sort `n_rows` rows."""
    return n_rows // limit(spark, "dealtRows") + 1


def spread(df: DataFrame, *keys: str, n_tasks: int = 1) -> DataFrame:
    """Repartition `df` across all cores into at least `n_tasks` partitions, by `keys` if given, else round-robin.

    The partition count is explicit because AQE sizes partitions by bytes, which leaves cores idle when rows are small
    but expensive to process. With AQE disabled, the default count would write small tables as many tiny files.
    """
    spark = df.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism, int(initial_partitions or 1), n_tasks
        ),
        *keys,
    )


def repartition_if_large(df: DataFrame, *keys: str, n_tasks: int) -> DataFrame:
    """Repartition `df` before a join, window or aggregation on `keys` if it needs more tasks than there are cores.

    AQE sizes partitions by compressed bytes, which take ten times the memory once sorted or hashed.
    Smaller inputs are left to AQE.
    """
    is_large = n_tasks > df.sparkSession.sparkContext.defaultParallelism
    return spread(df, *keys, n_tasks=n_tasks) if is_large else df
