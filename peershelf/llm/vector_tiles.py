"""Compare a set of queries against all vectors, in tiles of bounded size.

Vectors are hash-partitioned by ID into shards, and queries into blocks, so duplicates and frequent labels cause no
skew. Each (shard, block) tile is processed in one task. Tiles run in parallel, and no data passes through the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peershelf.functions import aliased_exprs
from peershelf.tuning import spread

TILE_KEY = ["shard", "block"]
ALL_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"


@dataclass(frozen=True)
class Grid:
    """Tile grid dimensions: the number of vector shards and query blocks."""

    n_shards: int
    n_blocks: int

    @classmethod
    def covering(
        cls, n_rows: int, rows_per_shard: int, n_queries: int, queries_per_block: int
    ) -> "Grid":
        return cls(
            max(1, -(-n_rows // rows_per_shard)),
            max(1, -(-n_queries // queries_per_block)),
        )

    def deal_rows(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a shard by hashing `vec_id`, and replicate it across all blocks."""
        return rows.select(
            "*",
            *aliased_exprs(
                shard=_hash_partition_id("vec_id", self.n_shards),
                block=_explode_partition_ids(self.n_blocks),
            ),
        )

    def deal_queries(self, queries: DataFrame) -> DataFrame:
        """Assign each query to a block by hashing `query_id`, and replicate it across all shards."""
        return queries.select(
            "*",
            *aliased_exprs(
                shard=_explode_partition_ids(self.n_shards),
                block=_hash_partition_id("query_id", self.n_blocks),
            ),
        )


def map_tiles(
    rows: DataFrame,
    queries: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], dict],
    output_ddl: str,
) -> DataFrame:
    """Apply `kernel` to each tile's rows and queries, both sorted by ID, skipping tiles where either is empty.

    `kernel` must return the columns declared in `output_ddl`.
    """
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_tile(tile_rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not (tile_rows.num_rows and tile_queries.num_rows):
            return schema.empty_table()
        return pa.table(
            kernel(tile_rows.sort_by("vec_id"), tile_queries.sort_by("query_id")),
            schema=schema,
        )

    by_tile = [spread(df, *TILE_KEY).groupBy(*TILE_KEY) for df in (rows, queries)]
    return by_tile[0].cogroup(by_tile[1]).applyInArrow(process_tile, output_ddl)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width`."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(list_array), width), dtype)
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _hash_partition_id(key: str, n_partitions: int) -> str:
    return f"int(pmod(xxhash64({key}), {n_partitions}))"


def _explode_partition_ids(n_partitions: int) -> str:
    return f"explode(sequence(0, {n_partitions - 1}))"
