"""Nearest neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is indexed by the bit-packed signs of its rotated direction from the centre, plus two scalars: its
`radius` and the `alignment` between the direction and its code. The dot product of a query with the code,
divided by the alignment, is an unbiased estimate of their cosine with a known error bound.

A search makes two passes over the same `vector_tiles`. The first reads only codes and scalars. It sums one lookup
table entry per code byte and sets one bit per query for rows whose lower bound could still be in that query's top k.
The second fetches the vectors flagged by any query and computes exact distances for the flagged pairs only.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from peershelf.functions import aliased_exprs
from peershelf.llm import corpus
from peershelf.llm.vector_tiles import (
    ALL_FINITE,
    TILE_KEY,
    Grid,
    to_padded_matrix,
    map_tiles,
)
from peershelf.operators.joins import sort_merge_join
from peershelf.sources.scratch import Scratch, materialize

# Maximum queries per tile, queries per estimation batch, and vector elements per sample or encoding batch.
_BLOCK_QUERIES = 4096
_STEP_QUERIES = 32
_STEP_NUMBERS = 2**21
# Lookup table from each byte value to its eight signs (-1 or +1).
_BYTE_SIGNS = (
    2
    * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    - 1
)


@dataclass(frozen=True)
class Quantiser:
    """A centre and a random rotation into a space with one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        min_bits: int = 256,
        sample_rows: int = 4096,
        seed: int = 0,
    ) -> "Quantiser":
        """Centre on the median of at most `sample_rows` vectors. The sample affects speed, not the error bounds."""
        dim = vectors.selectExpr("coalesce(max(size(embedding)), 1)").first()[0]
        sample_size = max(1, min(sample_rows, _STEP_NUMBERS // dim))
        sample = (
            vectors.orderBy(xxhash64("vec_id", lit(seed)))
            .limit(sample_size)
            .toArrow()["embedding"]
        )
        centre = (
            np.median(to_padded_matrix(sample, dim), axis=0)
            if len(sample)
            else np.zeros(dim)
        )
        n_bits = -(-max(dim, min_bits) // 64) * 64
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, dim))
        )
        return cls(centre, basis.T.astype(np.float32))

    def polar(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's distance from the centre and its rotated unit direction."""
        offsets = matrix - self.centre
        radius = np.linalg.norm(offsets, axis=1)
        # The direction of a vector at the centre is undefined, so use an arbitrary one.
        offsets[radius == 0, 0] = 1
        return (
            radius,
            (offsets / np.where(radius == 0, 1, radius)[:, None]).astype(np.float32)
            @ self.rotation,
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 10,
    deviations: float = 2.2,
    tile_numbers: int = 2**22,
) -> DataFrame:
    """Find the `k` nearest other rows for each row whose id satisfies the SQL predicate `is_query`.

    Returns query_id, rank, vec_id and score. The score is the Euclidean distance between the original vectors in
    double precision, with ties broken by the smaller `vec_id`. A query with fewer than `k` candidates returns all of
    them, and empty input returns no rows. Only rows that pass `filter_valid_vectors` are searched; other columns are
    ignored. Bounds are `deviations` standard errors on either side of an estimate, and each side of a tile holds at
    most about `tile_numbers` vector elements.
    """
    with Scratch(vectors.sparkSession, "vectors") as scratch:
        valid_vectors = scratch.store(filter_valid_vectors(vectors))
        quantiser = Quantiser.fit(valid_vectors)
        index = scratch.store(build_index(valid_vectors, quantiser))
        queries = scratch.store(
            valid_vectors.filter(is_query).selectExpr(
                "vec_id AS query_id", "embedding AS query"
            )
        )

        # Larger shards give tighter bounds, so split the queries instead to keep all cores busy.
        max_rows_per_side = max(tile_numbers // len(quantiser.centre), 1)
        n_queries = queries.count()
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        grid = Grid.covering(
            index.count(),
            max_rows_per_side,
            n_queries,
            min(max_rows_per_side, _BLOCK_QUERIES, n_queries // n_cores + 1),
        )
        candidates = scratch.store(
            scan_codes(index, queries, quantiser, grid, k, deviations)
        )
        return materialize(
            rerank(candidates, valid_vectors, queries, quantiser, grid, k), "neighbours"
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for the valid rows, deduplicated by id.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite element. For duplicate ids,
    the lexicographically smallest vector is kept. Shorter vectors are treated as zero-padded downstream.
    """
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    valid_rows = rows.filter(
        f"vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND {ALL_FINITE}"
    )
    return valid_rows.groupBy("vec_id").agg(*aliased_exprs(embedding="min(embedding)"))


def build_index(vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Encode the output of `filter_valid_vectors` as `vec_id`, `code`, `radius` and `alignment`."""
    dim, n_bits = quantiser.rotation.shape

    def encode(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in pa.Table.from_batches([batch]).to_batches(
            _STEP_NUMBERS // n_bits + 1
        ):
            radius, direction = quantiser.polar(
                to_padded_matrix(chunk["embedding"], dim)
            )
            yield {
                "vec_id": chunk["vec_id"],
                "code": [code.tobytes() for code in np.packbits(direction > 0, axis=1)],
                "radius": radius,
                "alignment": np.abs(direction).sum(axis=1) / np.float32(n_bits**0.5),
            }

    return corpus.map_batches(
        vectors, encode, "vec_id bigint, code binary, radius double, alignment float"
    )


def scan_codes(
    index: DataFrame,
    queries: DataFrame,
    quantiser: Quantiser,
    grid: Grid,
    k: int,
    deviations: float,
) -> DataFrame:
    """Return each tile's candidates as `vec_id` and `wanted`, a bitmask over the tile's queries in id order.

    A row is a candidate for a query if its lower bound does not exceed the query's `k`-th smallest upper bound.
    """

    def scan_tile(shard: pa.Table, block: pa.Table) -> dict:
        codes = PackedCodes(shard, deviations)
        vec_ids = shard["vec_id"].to_numpy()
        query_ids = block["query_id"].to_numpy()
        radius, direction = quantiser.polar(
            to_padded_matrix(block["query"], len(quantiser.centre))
        )
        kth, bitmasks = min(k, len(vec_ids)) - 1, []
        for query_slice in (
            slice(start, start + _STEP_QUERIES)
            for start in range(0, len(query_ids), _STEP_QUERIES)
        ):
            lower, upper = codes.bounds(radius[query_slice], direction[query_slice])
            is_self = query_ids[query_slice, None] == vec_ids
            upper[is_self] = np.inf
            upper.partition(kth)
            bitmasks.append(
                np.packbits(
                    (lower <= upper[:, kth, None] * (1 + 1e-9)) & ~is_self, axis=0
                )
            )
        bitmasks = np.vstack(bitmasks).T
        rows = np.flatnonzero(bitmasks.any(axis=1))
        return {name: shard[name].take(rows) for name in (*TILE_KEY, "vec_id")} | {
            "wanted": list(map(bytes, bitmasks[rows]))
        }

    schema = "shard int, block int, vec_id bigint, wanted binary"
    return map_tiles(
        grid.deal_rows(index), grid.deal_queries(queries), scan_tile, schema
    )


def rerank(
    candidates: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    quantiser: Quantiser,
    grid: Grid,
    k: int,
) -> DataFrame:
    """Rerank each query's `candidates` from `scan_codes` by exact distance and return the top `k`."""
    dim = len(quantiser.centre)

    def rerank_tile(shard: pa.Table, block: pa.Table) -> dict:
        vec_ids = shard["vec_id"].to_numpy()
        bitmasks = _to_byte_matrix(shard["wanted"])
        embeddings = to_padded_matrix(shard["embedding"], dim)
        neighbour_ids = []
        scores = []
        for i, query in enumerate(to_padded_matrix(block["query"], dim)):
            rows = np.flatnonzero(bitmasks[:, i // 8] & (128 >> i % 8))
            distances = np.sqrt(np.square(embeddings[rows] - query).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            neighbour_ids.append(vec_ids[rows[top_k]])
            scores.append(distances[top_k])
        query_ids = np.repeat(
            block["query_id"].to_numpy(), list(map(len, neighbour_ids))
        )
        return {
            "query_id": query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }

    schema = "query_id bigint, vec_id bigint, score double"
    tile_top_k = map_tiles(
        sort_merge_join(candidates, vectors, ["vec_id"]),
        grid.deal_queries(queries),
        rerank_tile,
        schema,
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return tile_top_k.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


class PackedCodes:
    """Bit-packed codes and per-vector scalars for a batch of index rows."""

    def __init__(self, rows: pa.Table, deviations: float):
        self._bytes = _to_byte_matrix(rows["code"])
        alignment = rows["alignment"].to_numpy()
        n_bits = 8 * self._bytes.shape[1]
        self._radius = rows["radius"].to_numpy()
        self._scale = alignment * n_bits**0.5
        self._error = (
            deviations
            * np.sqrt(np.maximum(1 - alignment**2, 0) / (n_bits - 1))
            / alignment
        )

    def bounds(
        self, radius: np.ndarray, direction: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance from each query (row) to each vector (column)."""
        cosine_distance = 1 - self._products(direction) / self._scale
        radial_term = np.subtract.outer(radius, self._radius) ** 2
        scale = 2 * np.outer(radius, self._radius)
        lower, upper = (
            radial_term + scale * np.maximum(cosine_distance + sign * self._error, 0)
            for sign in (-1, 1)
        )
        return lower, upper

    def _products(self, direction: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with each code's signs, using one lookup table per code byte."""
        lookup_tables = _BYTE_SIGNS @ direction.T.reshape(-1, 8, len(direction))
        # Process the codes in chunks small enough for the partial sums to stay in the CPU cache.
        chunks = np.array_split(self._bytes, len(self._bytes) // 2048 + 1)
        sums = [
            sum(table.take(byte, axis=0) for table, byte in zip(lookup_tables, chunk.T))
            for chunk in chunks
        ]
        return np.ascontiguousarray(np.vstack(sums).T)


def _to_byte_matrix(values: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length binary values to a uint8 matrix with one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )
