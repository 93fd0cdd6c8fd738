"""Tests that mined triplets match brute-force scoring of every anchor against every vector, on synthetic data."""

import math

import numpy as np
import pytest

from peershelf.llm.coordinate_pruning import NO_SCORE, TopKSearches, bucket_by_norm
from peershelf.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.compare import values

SCHEMA = "vec_id bigint, embedding array<double>, label int"
COLUMNS = [
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
]


def brute_force_triplets(
    rows: list[tuple], anchor_stride: int, mining: MiningConfig = MiningConfig()
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(mining.scale * x) for x in vector]
        for vec_id, vector, _ in rows
    }
    triplets = []
    for anchor, _, anchor_label in (row for row in rows if row[0] % anchor_stride == 0):
        candidates = [
            (sum(map(int.__mul__, vectors[anchor], vectors[i])), i, label)
            for i, _, label in rows
            if i != anchor
        ]
        candidates.sort(key=lambda candidate: (-candidate[0], candidate[1]))
        for positive_score, positive, _ in [
            candidate for candidate in candidates if candidate[2] == anchor_label
        ][: mining.n_positives]:
            score_range = (
                mining.min_percent * positive_score,
                mining.max_percent * positive_score,
            )
            hard_negatives = [
                (i, score)
                for score, i, label in candidates
                if label != anchor_label
                and score_range[0] <= 100 * score <= score_range[1]
            ]
            ranked = enumerate(hard_negatives[: mining.n_negatives], 1)
            triplets += [
                (anchor, positive, rank, negative, positive_score, score)
                for rank, (negative, score) in ranked
            ]
    return sorted(triplets)


def make_random_vectors(
    n_rows: int, dim: int, norm_sigma: float, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((n_rows, dim)) * rng.lognormal(
        0, norm_sigma, (n_rows, 1)
    )


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(2, 4, 0, 100, scale=2, n_focus=1, tile_numbers=300)],
    ids=str,
)
def test_triplets_match_brute_force_with_duplicate_vectors(frame, mining):
    vectors = make_random_vectors(900, 6, 0.7, 1)
    labels = np.random.default_rng(2).choice(4, 900, p=[0.6, 0.3, 0.095, 0.005])
    vectors[::3] = vectors[0]
    rows = list(zip(range(-100, 800), vectors.tolist(), labels.tolist()))
    triplets = mine_hard_negatives(frame(SCHEMA, rows), "vec_id % 10 = 0", mining)
    assert triplets.columns == COLUMNS and values(
        triplets, *COLUMNS
    ) == brute_force_triplets(rows, 10, mining)


def test_handles_edge_cases_and_ignores_invalid_rows(frame):
    valid_rows = [
        (0, [1.0, 0.0], 0),
        (1, [100 / 256, 3.0], 0),
        (2, [-1.0], 0),
        (3, [0.0, 0.0], 0),
        (4, [], 1),
    ]
    valid_rows += [(10 + score, [score / 256], 1) for score in (49, 50, 95, 96)]
    valid_rows += [
        (5, [0.0, 4e6 + 1 / 256], 2),
        (6, [0.0, 5e6 + 1 / 256], 2),
        (7, [0.0, 3e6 + 1 / 256], 1),
    ]
    invalid_rows = [
        (None, [0.3], 1),
        (20, None, 1),
        (21, [0.3], None),
        (22, [0.3, None], 1),
        (23, [0.3, math.nan], 1),
    ]
    invalid_rows += [
        (24, [0.3, -math.inf], 1),
        (25, [0.3, 1e300], 1),
        (0, [2.0, 0.0], 0),
        valid_rows[1],
    ]
    vectors = frame(SCHEMA, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS vector", "0 AS x", "0 AS total", "0 AS shard"
    )
    triplets = values(mine_hard_negatives(vectors, "true"), *COLUMNS)
    assert (
        triplets == brute_force_triplets(valid_rows, 1)
        and max(row[-1] for row in triplets) > 2**53
    )
    boundary_negatives = [(1, 105, 256 * 100, 256 * 95), (2, 60, 256 * 100, 256 * 50)]
    assert [row[2:] for row in triplets if row[:2] == (0, 1)] == boundary_negatives


def test_empty_input_returns_no_rows_and_invalid_score_range_raises(frame):
    assert mine_hard_negatives(frame(SCHEMA, []), "true").isEmpty()
    with pytest.raises(ValueError, match="out of range"):
        MiningConfig(min_percent=95, max_percent=50)


@pytest.mark.parametrize(
    ("spread", "most_verified"),
    [(None, 0.2), (1.0, 0.1)],
    ids=["by coordinates", "by length"],
)
def test_pruning_skips_most_dot_products_and_returns_exact_top_k(spread, most_verified):
    vectors = make_random_vectors(30_000, 4, spread or 0, 3)
    vectors = np.floor(
        256
        * (vectors if spread else vectors / np.linalg.norm(vectors, axis=1)[:, None])
    ).astype(int)
    ids = np.arange(len(vectors))
    labels = np.zeros(len(vectors), int)
    queries = vectors[:100]
    score_range = np.full(100, NO_SCORE + 1), np.full(100, -(NO_SCORE + 1))
    searches = TopKSearches(
        np.full(100, -1),
        labels[:100],
        queries,
        *score_range,
        same_label=True,
        k=5,
        n_focus=4,
    )
    for bucket in bucket_by_norm(ids, labels, vectors):
        searches.consider(bucket)
    assert (
        searches.found == np.argsort(-(queries @ vectors.T), kind="stable")[:, :5]
    ).all()
    assert searches.n_verified < most_verified * len(queries) * len(vectors)
