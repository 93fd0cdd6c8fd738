"""Tests for nearest neighbour search with one-bit quantisation against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from peershelf.llm.neighbours import (
    PackedCodes,
    Quantiser,
    build_index,
    find_nearest_neighbours,
    scan_codes,
)
from peershelf.llm.queries import embedding_neighbours
from peershelf.llm.vector_tiles import Grid
from peershelf.sources.scratch import materialize
from tests.compare import get_physical_plan, values

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 10
) -> dict[tuple[int, int], float]:
    neighbours = {}
    for query_id in query_ids:
        distances = np.sqrt(
            ((vectors.astype(float) - vectors[query_id]) ** 2).sum(axis=1)
        )
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours |= {(query_id, vec_id): distances[vec_id] for vec_id in nearest_ids}
    return neighbours


def compute_recall(neighbours_df, expected: dict) -> float:
    actual = {
        (query_id, vec_id): score
        for query_id, vec_id, score in values(
            neighbours_df, "query_id", "vec_id", "score"
        )
    }
    assert len(actual) == len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12)
        for pair in actual.keys() & expected
    )
    return len(actual.keys() & expected) / len(expected)


def make_clustered_vectors(n_vectors: int, n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(5, 1, (30, n_dims))
    return (
        centroids[rng.integers(30, size=n_vectors)]
        + rng.normal(0, 0.5, (n_vectors, n_dims))
    ).astype(np.float32)


def test_embedding_neighbours_recall_against_brute_force(spark, data_dir, corpus_sql):
    vectors = np.array(
        corpus_sql("FROM embeddings ORDER BY vec_id")["embedding"].to_pylist()
    )
    assert (
        compute_recall(
            embedding_neighbours(spark, data_dir),
            brute_force_neighbours(vectors, range(0, len(vectors), 100)),
        )
        >= 0.98
    )


def test_recall_with_multiple_tiles_and_duplicate_vectors(frame):
    vectors = make_clustered_vectors(6000, 40)
    vectors[::3] = vectors[0]
    neighbours_df = find_nearest_neighbours(
        frame(VECTOR_SCHEMA, enumerate(vectors.tolist())),
        "vec_id % 100 = 0",
        tile_numbers=50_000,
    )
    assert (
        compute_recall(
            neighbours_df, brute_force_neighbours(vectors, range(0, 6000, 100))
        )
        >= 0.99
    )
    assert values(neighbours_df.filter("query_id = 300"), "rank", "vec_id") == list(
        enumerate(range(0, 30, 3), 1)
    )


def test_distance_bounds_hold_and_prune_most_candidates(frame):
    vectors = make_clustered_vectors(4000, 96)
    vectors_df = frame(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    quantiser = Quantiser.fit(vectors_df)
    index_df = materialize(build_index(vectors_df, quantiser), "index")
    index = index_df.toArrow().sort_by("vec_id")
    assert pa.compute.binary_length(index["code"]).unique().to_pylist() == [32]

    codes = PackedCodes(index, deviations=3.0)
    lower, upper = codes.bounds(*quantiser.polar(vectors[:20].astype(float)))
    squared_distances = ((vectors[:20, None].astype(float) - vectors) ** 2).sum(axis=2)
    assert ((lower <= squared_distances) & (squared_distances <= upper)).mean() > 0.995

    queries_df = materialize(
        vectors_df.filter("vec_id < 20").toDF("query_id", "query"), "queries"
    )
    candidates_df = scan_codes(
        index_df, queries_df, quantiser, Grid(1, 2), k=10, deviations=3.0
    )
    assert "embedding" not in get_physical_plan(candidates_df, "formatted")
    assert (
        sum(
            int.from_bytes(bitmap).bit_count()
            for bitmap in values(candidates_df, "wanted")
        )
        < 0.1 * squared_distances.size
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [4.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = frame(
        VECTOR_SCHEMA,
        [
            *valid_rows,
            *((100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.selectExpr("*", "'mine' AS score", "'mine' AS code"),
        "vec_id % 100 = 0",
    )
    assert values(neighbours_df, *neighbours_df.columns) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(frame, rows):
    assert find_nearest_neighbours(
        frame(VECTOR_SCHEMA, rows), "vec_id % 100 = 0"
    ).isEmpty()
