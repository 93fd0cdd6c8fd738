"""Helpers for configuring a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from peershelf.tuning import limit

RECOMMENDED_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each job generates hundreds of classes, mostly shared with other jobs. Cache them to compile and warm up once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # A batch of 10,000 long strings takes tens of megabytes, and the JVM and Python worker each hold several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Keep streaming state on disk, and checkpoint only the changes from each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. On a cluster, let `spark-submit` set `master`."""
    builder = SparkSession.builder.appName("peershelf").config(
        map={**RECOMMENDED_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def recommended(
    spark: SparkSession, setting: str, value: str | None = None
) -> Iterator[bool]:
    """Temporarily default `setting` to `value` or its `RECOMMENDED_SPARK_CONF` entry. Yield whether it was unset."""
    was_unset = spark.conf.get(setting, None) is None
    if was_unset:
        spark.conf.set(setting, value or RECOMMENDED_SPARK_CONF[setting])
    try:
        yield was_unset
    finally:
        if was_unset:
            spark.conf.unset(setting)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at `scanBytes`, even if the session is configured for larger splits.

    Spark's default 128 MB split holds about 30 million POS lines in Parquet, and a task that feeds a wide shuffle
    keeps all rows of its split in memory.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    max_bytes = limit(spark, "scanBytes")
    original_value = spark.conf.get(setting, None)
    if (
        original_value
        and spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_value
        )
        <= max_bytes
    ):
        yield
        return
    spark.conf.set(setting, max_bytes)
    try:
        yield
    finally:
        if original_value:
            spark.conf.set(setting, original_value)
        else:
            spark.conf.unset(setting)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[bool]:
    """Temporarily default file listing to one task per core, as Spark's task per folder is mostly overhead."""
    n_cores = str(spark.sparkContext.defaultParallelism)
    return recommended(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", n_cores
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
