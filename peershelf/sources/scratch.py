"""Materialize intermediate results on shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from peershelf.sources.files import TempFolder

_scoped_scratches: ContextVar[list["Scratch"]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then uses the folder that Spark keeps for the application itself.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return checkpoint_dir or SparkFiles.getRootDirectory()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a new temporary folder that is deleted on application exit."""
    return str(output_dir or create_scratch_folder(spark, "output"))


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage and return its path. It is deleted on application exit."""
    return TempFolder(spark, get_shared_folder(spark), label).path


class Scratch:
    """Storage for temporary tables. When used as a context manager, it deletes them on exit.

    Any results derived from these tables must be written elsewhere before then.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = TempFolder(spark, get_shared_folder(spark), label)
        _scoped_scratches.get([]).append(self)

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `rows` as Parquet and read the result back.

        This truncates the lineage. It also gives downstream steps column pruning and accurate size statistics,
        which Spark uses to decide whether a broadcast is safe.
        """
        path = f"{self._folder.path}/rows-{uuid4().hex[:12]}"
        rows.write.parquet(path, partitionBy=partition_by or None)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        self._folder.remove()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete all scratch storage created in the block. Write any dependent results inside the block."""
    token = _scoped_scratches.set([])
    try:
        yield
    finally:
        for scratch in _scoped_scratches.get():
            scratch.release()
        _scoped_scratches.reset(token)


class IterationCheckpointer:
    """Checkpoints the results of an iterative algorithm, keeping only the latest checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._latest: Scratch | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint an iteration's result, then delete the previous checkpoint."""
        return self.run(rows.sparkSession, lambda: rows)

    def run(self, spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the result of `step`, then delete its temporary tables and the previous checkpoint."""
        previous_checkpoint, self._latest = self._latest, Scratch(spark, self._label)
        with temporary_tables():
            checkpointed_df = self._latest.store(step())
        if previous_checkpoint:
            previous_checkpoint.release()
        return checkpointed_df


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` in scratch storage until the application or enclosing `temporary_tables` block exits."""
    return Scratch(rows.sparkSession, label).store(rows)
