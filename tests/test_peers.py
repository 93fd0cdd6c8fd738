"""Tests for store similarity, peer predictions, threshold selection and the approximate methods."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from peershelf.config import DEFAULT_RULES
from peershelf.keys import GROUP_KEY, STORE_KEY, STORE_LINE_KEY
from peershelf.operators import approximate, cells, prediction, similarity
from peershelf.operators.evidence import find_top_supporters
from peershelf.operators.graph import resolve_component_roots
from peershelf.operators.tiles import Tile, Tiling, map_tiles, store_vectors
from peershelf.plans.peers.queries import approx_nearest_stores, nearest_stores
from peershelf.plans.predictions.queries import approx_peer_predictions
from peershelf.sources.scratch import materialize
from tests.compare import assert_same_rows, values
from tests.made_up import APRIL_1, SINGLE_GROUP_EXPRS

pytestmark = pytest.mark.usefixtures("shared_preparation")


@pytest.fixture
def vectors(frame, spark):
    """Build one group's store vectors from a store-by-item term frequency matrix, with idf 2 and max_daily_qty 6."""

    def build(matrix, session=spark):
        matrix = np.array(matrix, float)
        store_counts = np.count_nonzero(matrix, axis=0)
        rows = [
            (f"V{store:04}", f"i{item:02}", matrix[store, item], store_counts[item])
            for store, item in np.argwhere(matrix)
        ]
        tfidf_df = frame(
            "store_id string, item_id string, tf double, n_stores bigint", rows, session
        ).selectExpr(
            *(
                "*",
                *SINGLE_GROUP_EXPRS,
                "2D AS idf",
                "2 * tf AS tfidf",
                "6D AS max_daily_qty",
                "(tf - 0.1) / 0.9 * 6 AS daily_qty",
            ),
            *(f"{len(matrix)} AS n_total", f"{len(rows)} AS n_cells"),
        )
        return materialize(
            store_vectors(tfidf_df).selectExpr("*", "90 AS threshold"), "vectors"
        )

    return build


def make_store_vectors(n_stores: int) -> np.ndarray:
    """Generate synthetic stores from a few demand profiles, carrying popular items often and others rarely."""
    rng = np.random.default_rng(3)
    popularity = np.linspace(0.95, 0.03, 30)
    profiles = popularity * rng.lognormal(0, 0.5, (8, 30))
    demand = profiles[rng.integers(8, size=n_stores)]
    units = (
        demand
        * rng.lognormal(0, 0.3, demand.shape)
        * (rng.random(demand.shape) < demand)
    )
    return np.where(units > 0, 0.1 + 0.9 * units / units.max(axis=1, keepdims=True), 0)


def test_cosine_with_common_and_full_norms(vectors):
    stores = vectors([[1, 2, 0, 0], [0, 1, 5, 0], [0, 0, 0, 1]])
    pairs = similarity.find_similar_pairs(stores, DEFAULT_RULES)
    assert values(pairs, "store_id", "peer_id", "overlap", "cosine") == [
        ("V0000", "V0001", 1, 1.0),
        ("V0001", "V0000", 1, 1.0),
    ]
    assert (
        values(similarity.nearest(stores, 5), "cosine")
        == [pytest.approx(2 / math.sqrt(5 * 26))] * 2
    )
    for stricter_rules in (
        replace(DEFAULT_RULES, cosine="full"),
        replace(DEFAULT_RULES, min_overlap=2),
    ):
        assert similarity.find_similar_pairs(stores, stricter_rules).isEmpty()


def test_cosine_threshold_is_inclusive(vectors):
    coverage = similarity.compute_threshold_coverage(
        vectors([[0.3, 0.4], [0.4, 0.3]]), DEFAULT_RULES
    )
    assert values(coverage.where("n_pairs = 2"), "threshold") == [
        90,
        91,
        92,
        93,
        94,
        95,
        96,
    ]


def collect_tile_shapes(stores, tiling=Tiling()):
    def emit_shape(tile):
        yield {
            "n_stores": [len(tile.stores.ids)],
            "n_partners": [len(tile.partners.ids)],
        }

    return map_tiles(
        stores, emit_shape, "n_stores bigint, n_partners bigint", tiling
    ).toPandas()


def test_tiles_are_bounded_and_cover_every_pair_once(vectors, tight_spark):
    tiles = collect_tile_shapes(vectors(np.ones((200, 2)), tight_spark))
    assert (tiles.n_stores * tiles.n_partners).sum() == 200 * 200
    assert tiles.n_stores.max() < 30


def test_tile_memory_scales_with_nonzero_entries_not_catalog_size():
    rng = np.random.default_rng(1)
    assortments = [
        set(rng.integers([30] * 15 + [100_000] * 300).tolist()) for _ in range(800)
    ]
    stores = [
        dict(zip(map(str, items), rng.uniform(0.1, 1, len(items)).tolist()))
        for items in assortments
    ]
    weights = [
        [{"item_id": item, "tfidf": weight} for item, weight in store.items()]
        for store in stores
    ]
    table = pa.table({"store_id": np.arange(800), "cells": weights})

    tracemalloc.start()
    tile = Tile(table, np.arange(400), np.arange(400, 800))
    cosines = {norm_mode: tile.cosine(norm_mode) for norm_mode in ("common", "full")}
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    dense_block_bytes = 400 * len(tile.items) * 8
    assert len(tile.items) > 90_000 and peak_bytes < dense_block_bytes / 10

    for i, j in rng.integers(400, size=(200, 2)):
        pair = stores[i], stores[400 + j]
        common_items = pair[0].keys() & pair[1].keys()
        dot_product = sum(pair[0][item] * pair[1][item] for item in common_items)
        for norm_mode, cosine in cosines.items():
            norms = [
                math.hypot(
                    *map(store.get, common_items if norm_mode == "common" else store)
                )
                for store in pair
            ]
            assert cosine[i, j] == pytest.approx(
                dot_product and dot_product / math.prod(norms), abs=1e-11
            )


def test_predictions_across_sparse_item_blocks_match_dense_computation(vectors):
    rng = np.random.default_rng(2)
    tf = rng.uniform(0.3, 1, (120, 900)) * (
        rng.random((120, 900)) < np.append([0.01] * 890, [0.6] * 10)
    )
    norm_products = np.sqrt((tf**2 @ np.sign(tf).T) * (np.sign(tf) @ (tf**2).T))
    cosine = np.round(tf @ tf.T / np.maximum(norm_products, 1e-9), 12) * (
        1 - np.eye(120)
    )
    stores = vectors(tf)
    sweep = prediction.sweep_thresholds(stores, DEFAULT_RULES).where("threshold = 95")
    predictions = prediction.predict(stores, DEFAULT_RULES)
    for actual, threshold in [(sweep.toPandas(), 0.95), (predictions.toPandas(), 0.9)]:
        peer_weights = cosine * (cosine >= threshold)
        idx = tuple(
            actual[column].str[1:].astype(int) for column in ("store_id", "item_id")
        )
        assert len(actual) == np.count_nonzero(peer_weights @ tf)
        assert np.allclose(
            actual.pred_tfidf,
            2 * (peer_weights @ tf)[idx] / (peer_weights @ np.sign(tf))[idx],
            rtol=1e-9,
        )
        assert (actual.carried == np.sign(tf)[idx]).all()
    assert (actual.n_peers == np.count_nonzero(peer_weights, axis=1)[idx[0]]).all()


def test_bounds_prune_most_tiles_of_clustered_stores_without_changing_results(vectors):
    rng = np.random.default_rng(4)
    profiles = rng.uniform(0.1, 1, (6, 30)) * (rng.random((6, 30)) < 0.4)
    clustered = profiles[rng.integers(6, size=1500)] * rng.lognormal(
        0, 0.15, (1500, 30)
    )
    stores = vectors(np.vstack([clustered, clustered[:20], np.eye(30)[:3]]))
    stores = stores.selectExpr("* EXCEPT (block_size)", "300 AS block_size")

    ranked_pivots = materialize(cells.rank_pivots(stores), "sights")
    candidate_cells = materialize(
        cells.select_candidate_cells(stores, ranked_pivots, 5), "visits"
    )
    assignments = ranked_pivots.where("probe = 1").selectExpr(
        *STORE_KEY, "cell AS home"
    )
    n_cells, n_cell_pairs = (
        candidate_cells.join(assignments, STORE_KEY)
        .select("home", *extra_cols)
        .distinct()
        .count()
        for extra_cols in ([], ["cell"])
    )
    tiles = collect_tile_shapes(
        cells.replicate_to_cells(stores, candidate_cells), cells.CELL_TILING
    )
    assert n_cells == 24 and n_cells**2 - n_cell_pairs > 0.6 * n_cells**2
    assert (tiles.n_stores * tiles.n_partners).sum() < 0.25 * 1523**2

    assert_same_rows(cells.nearest(stores, 5), similarity.nearest(stores, 5))
    strict_rules = replace(DEFAULT_RULES, cosine="full", lowest_threshold=98)
    assert_same_rows(
        cells.similar_pairs(stores, strict_rules),
        similarity.find_similar_pairs(stores, strict_rules),
    )
    with pytest.raises(ValueError, match="no distance"):
        cells.similar_pairs(stores, DEFAULT_RULES)


def test_supporters_are_peers_carrying_the_item_with_ties_broken_by_lowest_id(
    vectors, frame, tight_spark
):
    stores = vectors(
        [[1, 0.5, 0], [0.1, 1, 1], [1, 0.5, 0], *[[1, 0.5, 0.25]] * 36, [1, 0.5, 1]],
        tight_spark,
    )
    targets = frame(
        "store_id string, item_id string",
        [("V0000", "i02"), ("V0000", "unsold")],
        tight_spark,
    )
    supporters = find_top_supporters(
        stores, targets.selectExpr("*", *SINGLE_GROUP_EXPRS), DEFAULT_RULES, 3
    )
    assert values(
        supporters,
        "rank",
        "peer_id",
        "cosine",
        "round(peer_daily_qty, 9)",
        "share",
        "n_supporters",
    ) == [
        (1, "V0039", 1.0, 6.0, 0.1, 37),
        (2, "V0003", 1.0, 1.0, 0.025, 37),
        (3, "V0004", 1.0, 1.0, 0.025, 37),
    ]


def test_prediction_inverts_weighting_and_excludes_target_store(vectors):
    predictions = prediction.predict(
        vectors([[1, 0, 0.4], [1, 0.55, 0], [1, 0, 0]]), DEFAULT_RULES
    ).where("store_id = 'V0000'")
    assert values(
        predictions, "item_id", "pred_qty", "carried", "n_peers", "n_carrying"
    ) == [
        ("i00", 6.0, 1, 2, 2),
        ("i01", 3.0, 0, 2, 1),
    ]


@pytest.mark.parametrize(
    ("errors", "chosen"),
    [
        ([5, 4, 3, 3.5, 1], 92),
        ([3, 2, 1], 92),
        ([2, 2, 2, 0], 93),
        ([1, 2], 90),
        ([4], 90),
    ],
)
def test_selects_threshold_before_first_error_increase(frame, errors, chosen):
    sweep = frame("threshold int, pred_qty double", enumerate(errors, 90)).selectExpr(
        "*",
        *SINGLE_GROUP_EXPRS,
        "1 AS carried",
        "0D AS real_qty",
        "0D AS pred_tfidf",
        "0D AS real_tfidf",
    )
    selected = prediction.choose_thresholds(prediction.compute_threshold_errors(sweep))
    assert values(selected, "threshold", "qty_rmse") == [(chosen, errors[chosen - 90])]


def test_long_chain_components_resolve_to_min_store_id(frame):
    store_ids = [
        f"V{number:04}" for number in np.random.default_rng(5).permutation(120)
    ]
    chains = [store_ids[:80], sorted(store_ids[80:])]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots = resolve_component_roots(
        frame("store_id string, link string", edges).selectExpr(
            "*", *SINGLE_GROUP_EXPRS
        ),
        "store_id",
        GROUP_KEY,
    )
    expected = sorted(
        (store, min(chain))
        for chain in chains
        for store in chain
        if store != min(chain)
    )
    assert values(roots, "store_id", "link") == expected


def compute_recall(approx, exact) -> float:
    """Compute recall, counting a neighbour as a hit if it is at least as similar as the store's last exact one."""
    min_cosines = exact.groupby(STORE_LINE_KEY).cosine.min().rename("limit")
    return approx.join(min_cosines, STORE_LINE_KEY).eval(
        "cosine >= limit - 1e-9"
    ).sum() / len(exact)


def test_approximate_search_recall_is_close_to_target(vectors):
    outliers = np.eye(32)[[30, 30, 31]]
    stores = vectors(
        np.vstack([np.pad(make_store_vectors(1500), ((0, 0), (0, 2))), outliers])
    )
    exact = similarity.nearest(stores, 5).toPandas()
    for target_recall in (0.8, 0.97):
        approx = approximate.approximate_nearest(stores, 5, target_recall).toPandas()
        assert (
            target_recall - 0.03
            < compute_recall(approx, exact)
            < min(target_recall + 0.15, 1)
        )


def test_approximate_neighbours_have_exact_cosines_and_consecutive_ranks(
    spark, dirty_dir, dirty_sql
):
    approx = approx_nearest_stores(spark, dirty_dir).toPandas()
    assert compute_recall(approx, dirty_sql.frame("nearest_stores", APRIL_1)) >= 0.9
    exact = nearest_stores(spark, dirty_dir, k=100).toPandas()
    joined = approx.merge(
        exact,
        "left",
        [*STORE_LINE_KEY, "peer_id"],
        suffixes=("", "_exact"),
        validate="1:1",
    )
    assert joined.cosine.to_numpy() == pytest.approx(joined.cosine_exact, abs=1e-11)
    assert (
        joined["rank"] == joined.groupby(STORE_LINE_KEY).rank_exact.rank()
    ).all() and joined["rank"].max() == 5


def test_distributing_sums_to_representatives_preserves_cell_totals(vectors):
    stores = vectors(make_store_vectors(300)).selectExpr(
        "*", "right(store_id, 1) AS cell"
    )
    representatives = approximate.distribute_cell_sums(
        stores, "store_id < 'V0020'"
    ).join(stores.select(*STORE_KEY, "cell"), STORE_KEY)
    actual = (
        representatives.selectExpr("cell", "inline(spoken)")
        .groupBy("cell", "item_id")
        .sum("sum_tfidf", "n_summed")
    )
    expected = (
        stores.selectExpr("cell", "inline(cells)", "1D AS n")
        .groupBy("cell", "item_id")
        .sum("tfidf", "n")
    )
    assert_same_rows(actual, expected.toDF(*actual.columns))
    assert representatives.count() < 150


def test_approximation_for_20k_stores_meets_tolerance_with_fewer_comparisons(
    vectors, monkeypatch
):
    def spy_predict(stores, rules, tiling, **options):
        comparison_counts.append(
            collect_tile_shapes(stores, tiling).eval("n_stores * n_partners").sum()
        )
        return prediction.predict(stores, rules, tiling, **options)

    outliers = np.zeros((2, 30))
    comparison_counts = []
    outliers[:, :10] = [0.1] * 9 + [1]
    stores = vectors(np.vstack([make_store_vectors(20_000), outliers]))
    monkeypatch.setattr(approximate, "predict", spy_predict)
    methods = approximate.predict_from_cells, prediction.predict
    approx, exact = (
        method(stores, DEFAULT_RULES).toArrow().to_pandas() for method in methods
    )

    joined = approx.merge(
        exact, "left", ["store_id", "item_id", "carried"], validate="1:1"
    )
    error = (joined.pred_qty_x - joined.pred_qty_y).abs()
    assert (
        error.notna().all()
        and (error <= 0.05 * 6).mean() > 0.98
        and error[joined.is_exact].max() < 1e-8
    )
    assert set(approx.store_id) == set(exact.store_id) and len(approx) > 0.99 * len(
        exact
    )
    assert sum(comparison_counts) < 0.2 * 20_000**2


def test_approximate_predictions_are_within_tolerance(spark, dirty_dir, dirty_sql):
    exact = dirty_sql.frame("threshold_predictions", APRIL_1).query("threshold == 90")
    max_daily_qty = (
        dirty_sql.frame("store_item_tfidf", APRIL_1)
        .groupby(STORE_LINE_KEY)
        .max_daily_qty.max()
    )
    approx = (
        approx_peer_predictions(spark, dirty_dir)
        .toPandas()
        .join(max_daily_qty, STORE_LINE_KEY)
    )
    joined = approx.merge(
        exact, on=[*STORE_LINE_KEY, "item_id", "carried"], validate="1:1"
    )
    assert len(approx) == len(joined) >= 0.95 * len(exact)
    assert len(joined.groupby(STORE_LINE_KEY)) == len(exact.groupby(STORE_LINE_KEY))
    assert (
        (joined.pred_qty_x - joined.pred_qty_y).abs()
        <= 0.05 * joined.max_daily_qty.abs()
    ).mean() >= 0.95
