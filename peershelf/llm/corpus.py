"""Shared helpers for reading corpus tables, mapping Arrow batches, joining results and broadcasting data."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import Generic, TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peershelf.llm.words import CHUNK_BYTES, chunk_texts
from peershelf.operators.joins import broadcast_if_small
from peershelf.operators.skew import fits_one_task, with_running_total
from peershelf.session import recommended
from peershelf.sources.scratch import Scratch

# Identifies a text even when ids are null or duplicated, and spreads duplicate texts across tasks to avoid skew.
TEXT_KEY = ["doc_id", "text_hash"]

# Takes binary texts and returns a dict of arrays, each with one entry per text.
TextKernel = Callable[[pa.Array], dict]
Built = TypeVar("Built")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`. A single small file is repartitioned across all cores so it does not run as one task."""
    df = spark.read.parquet(f"{input_dir}/{name}.parquet")
    if fits_one_task(df) and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[bool]:
    """Return a context manager that caps the bytes per Arrow batch sent to Python, even if the session sets no cap."""
    return recommended(spark, "spark.sql.execution.arrow.maxBytesPerBatch")


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"work_{uuid4().hex}"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `TEXT_KEY` columns and each text as UTF-8 bytes."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "binary(text) AS text",
    )


def map_texts(
    texts_df: DataFrame,
    kernel: TextKernel,
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the binary `text` column with the `output_schema` columns that `kernel` computes in bounded chunks."""
    passthrough_fields = [field for field in texts_df.schema if field.name != "text"]
    passthrough_cols = [field.name for field in passthrough_fields]

    def process_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in chunk_texts(batch["text"], chunk_bytes):
            yield {name: batch[name][chunk] for name in passthrough_cols} | kernel(
                batch["text"][chunk]
            )

    return map_batches(
        texts_df,
        process_batch,
        StructType([*passthrough_fields, *StructType.fromDDL(output_schema)]),
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[dict]],
    output_schema: str | StructType,
    rebatch: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Run `mapInArrow` with a kernel that maps one batch to dicts of arrays. `rebatch` can resize the input batches."""
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batch for batch in batches if batch.num_rows):
            for arrays in kernel(batch):
                yield pa.record_batch(arrays, schema=arrow_schema)
                # Workers are reused across tasks, so Arrow's memory pool would otherwise stay at its peak size.
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def join_text_results(
    docs: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `results_df` on `TEXT_KEY` as the struct column `output_col`, which is null for unmatched documents."""
    return _join_by_text(docs, results_df, output_col, "left")


def without(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join `docs` against the materialized `keys_df` on `TEXT_KEY`."""
    return _join_by_text(
        docs,
        broadcast_if_small(keys_df.select(*TEXT_KEY)),
        temp_column_name(),
        "left_anti",
    )


def _join_by_text(
    docs: DataFrame, keyed_df: DataFrame, struct_col: str, how: str
) -> DataFrame:
    join_condition = expr(
        f"doc_id <=> {struct_col}.doc_id AND xxhash64(text) = {struct_col}.text_hash"
    )
    return docs.join(
        keyed_df.select(struct("*").alias(struct_col)), join_condition, how
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column, and recompute `n_chars` if it exists as an integer column."""
    n_chars_type = dict(docs.dtypes).get("n_chars")
    length_cols = (
        {"n_chars": length(text).cast(n_chars_type)}
        if n_chars_type in ("int", "bigint")
        else {}
    )
    return docs.withColumns({"text": text, **length_cols})


def blocks(
    df: DataFrame, order_by: Sequence[str], size_expr: str, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect a query set to the driver as one or more Arrow tables.

    Each table holds at most `block_bytes` plus one row, with row sizes given by the SQL expression `size_expr`.
    """
    total_bytes = df.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    if total_bytes <= block_bytes:
        yield df.toArrow()
        return
    block_col = expr(f"(running - ({size_expr})) DIV {block_bytes}")
    with Scratch(df.sparkSession, "blocks") as scratch:
        blocks_df = scratch.store(
            with_running_total(df, [], order_by, size_expr).select(
                *df.columns, block_col.alias("block")
            )
        )
        for (block_id,) in sorted(blocks_df.select("block").distinct().collect()):
            yield blocks_df.where(col("block") == block_id).drop("block").toArrow()


class WorkerSingleton(Generic[Built]):
    """An object built lazily, once per Python worker, from broadcast plain data of bounded size."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Built], *data):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        """Return the object, building it on first use.

        It is cached inside the broadcast value, which a worker retains across tasks.
        """
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]

    def release(self) -> None:
        """Destroy the broadcast. Call this only after every result that depends on it has been materialized."""
        self._shared.destroy()
