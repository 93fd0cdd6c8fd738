"""Which stores resemble each other: similar pairs, peer lists, nearest stores and summaries of all pairs."""

from collections.abc import Iterator
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from peershelf.config import Rules
from peershelf.functions import aliased_exprs
from peershelf.functions.stats import window_clause
from peershelf.keys import GROUP_KEY, STORE_KEY, STORE_LINE_KEY, TYPE_LINE_KEY
from peershelf.operators.joins import lookup_join, sort_merge_join
from peershelf.operators.tiles import BOTH_WAYS, ONE_WAY, Tile, Tiling, map_tiles


def compute_peer_cosine(
    tile: Tile, rules: Rules, threshold: str = "threshold"
) -> np.ndarray:
    """The cosine where the partner is a peer at the store's `threshold` column, else 0."""
    cosine = tile.cosine(rules.cosine, rules.min_overlap)
    cosine *= cosine >= tile.stores.column(threshold)[:, None] / 100
    return cosine


def find_similar_pairs(
    vectors: DataFrame, rules: Rules, tiling: Tiling = ONE_WAY
) -> DataFrame:
    """Every pair of stores that reaches the lowest threshold, computed once and listed in both directions."""

    def pairs(tile: Tile) -> Iterator[dict]:
        cosine = tile.once_per_pair(tile.cosine(rules.cosine, rules.min_overlap))
        at = store, partner = np.nonzero(cosine >= rules.lowest_threshold / 100)
        yield {
            "one": tile.stores.pick(store),
            "other": tile.partners.pick(partner),
            "overlap": tile.overlap()[at].astype(np.int64),
            "cosine": cosine[at],
        }

    found = map_tiles(
        vectors,
        pairs,
        "one string, other string, overlap bigint, cosine double",
        tiling,
    )
    return found.selectExpr(
        *GROUP_KEY,
        "stack(2, one, other, other, one) AS (store_id, peer_id)",
        "overlap",
        "cosine",
    )


def compute_cosine_histogram(vectors: DataFrame) -> DataFrame:
    """Unordered pairs with a common item per whole percent of similarity, under both kinds of norms."""
    modes = np.array(["common", "full"])

    def histogram(tile: Tile) -> Iterator[dict]:
        related = tile.once_per_pair(tile.overlap() > 0)
        percents = [
            (100 * tile.cosine(mode)[related]).round(10).astype(np.int64)
            for mode in modes
        ]
        counts = np.array([np.bincount(percent, minlength=101) for percent in percents])
        mode, percent = np.nonzero(counts)
        yield {
            "mode": modes[mode],
            "percent": percent,
            "n_pairs": counts[mode, percent],
        }

    return (
        map_tiles(
            vectors, histogram, "mode string, percent int, n_pairs bigint", ONE_WAY
        )
        .groupBy(*GROUP_KEY, "mode", "percent")
        .agg(*aliased_exprs(n_pairs="sum(n_pairs)"))
    )


def nearest(vectors: DataFrame, k: int, tiling: Tiling = BOTH_WAYS) -> DataFrame:
    """Each store's `k` most similar partners under full norms, ranked from 1; ties go to the lesser id.

    A tile passes on only its own best `k` per store, among which the overall best must be.
    """

    def best(tile: Tile) -> Iterator[dict]:
        cosine = np.where(tile.overlap() > 0, tile.cosine("full"), -1.0)
        every = np.arange(len(cosine))
        chosen = np.empty((len(cosine), k), np.int64)
        values = np.empty((len(cosine), k))
        for rank in range(k):
            chosen[:, rank] = cosine.argmax(axis=1)
            values[:, rank] = cosine[every, chosen[:, rank]]
            cosine[every, chosen[:, rank]] = -1.0
        at = np.nonzero(values >= 0)
        yield {
            "store_id": tile.stores.pick(at[0]),
            "peer_id": tile.partners.pick(chosen[at]),
            "cosine": values[at],
        }

    columns = "store_id string, peer_id string, cosine double"
    return (
        map_tiles(vectors, best, columns, tiling)
        .selectExpr(
            *STORE_KEY,
            f"row_number() {window_clause(STORE_KEY, 'cosine DESC, peer_id')} AS rank",
            "peer_id",
            "cosine",
        )
        .filter(f"rank <= {k}")
    )


def compute_threshold_coverage(vectors: DataFrame, rules: Rules) -> DataFrame:
    """Per group and threshold, how many pairs remain and how many stores keep any or enough peers."""
    thresholds = np.array(rules.thresholds)

    def counts(tile: Tile) -> Iterator[dict]:
        cosine = tile.cosine(rules.cosine, rules.min_overlap)
        n_peers = np.array(
            [
                np.count_nonzero(cosine >= threshold / 100, axis=1)
                for threshold in thresholds
            ]
        )
        level, store = np.indices(n_peers.shape).reshape(2, -1)
        yield {
            "store_id": tile.stores.pick(store),
            "threshold": thresholds[level],
            "n_peers": n_peers.ravel(),
        }

    return (
        map_tiles(vectors, counts, "store_id string, threshold int, n_peers bigint")
        .groupBy(*STORE_KEY, "threshold")
        .agg(*aliased_exprs(n_peers="sum(n_peers)"))
        .groupBy(*GROUP_KEY, "threshold")
        .agg(
            *aliased_exprs(
                n_stores="count(*)",
                n_pairs="sum(n_peers)",
                n_with_peer="count_if(n_peers > 0)",
                n_eligible=f"count_if(n_peers >= {rules.min_peers})",
                n_most_peers="max(n_peers)",
            )
        )
    )


def list_peers(
    vectors: DataFrame,
    counts: DataFrame,
    stores: DataFrame,
    rules: Rules,
    tiling: Tiling = BOTH_WAYS,
) -> DataFrame:
    """All peers of every store whose `n_peers` in `counts` are enough, at its `threshold` and with both names.

    Counts and names are attached to the vectors first, so the pairs, by far the largest result of the
    preparation, go from the tiles to the output without a shuffle.
    """

    def peers(tile: Tile) -> Iterator[dict]:
        cosine = compute_peer_cosine(tile, rules)
        cosine[tile.stores.column("n_peers") < rules.min_peers] = 0.0
        store, partner = np.nonzero(cosine)
        yield {
            **{
                name: tile.stores.pick(store, name)
                for name in ("store_id", "store_name", "threshold", "n_peers")
            },
            "peer_id": tile.partners.pick(partner),
            "peer_name": tile.partners.pick(partner, "store_name"),
            "cosine": cosine[store, partner],
        }

    counted = sort_merge_join(vectors, counts, STORE_KEY, "left").fillna(0, "n_peers")
    described = counted.join(
        stores.select("store_id", "store_name"), "store_id", "left"
    )
    pair = "store_id string, peer_id string, store_name string, peer_name string"
    return map_tiles(
        described,
        peers,
        f"{pair}, threshold int, cosine double, n_peers bigint",
        tiling,
    )


def compare_peer_lists(
    vectors: DataFrame, before: date, after: date, rules: Rules
) -> DataFrame:
    """Sizes, intersection and Jaccard index of each store's peer lists in two periods.

    A store's vectors of both periods travel together, so the lists are intersected inside the tiles.
    """

    def of(period: date, column: str) -> str:
        return f"first({column}) FILTER (WHERE period_start = DATE '{period}')"

    def counts(tile: Tile) -> Iterator[dict]:
        earlier = compute_peer_cosine(tile, rules) > 0
        later = (
            compute_peer_cosine(tile.using("later_cells"), rules, "later_threshold") > 0
        )
        yield {
            "store_id": tile.stores.ids,
            "n_before": earlier.sum(axis=1),
            "n_after": later.sum(axis=1),
            "n_common": (earlier & later).sum(axis=1),
        }

    sizes = vectors.groupBy(*TYPE_LINE_KEY).agg(
        *aliased_exprs(n_total="count(DISTINCT store_id)", block_size="min(block_size)")
    )
    paired = vectors.groupBy(*STORE_LINE_KEY).agg(
        *aliased_exprs(
            cells=f"coalesce({of(before, 'cells')}, array())",
            later_cells=f"coalesce({of(after, 'cells')}, array())",
            threshold=of(before, "threshold"),
            later_threshold=of(after, "threshold"),
        )
    )
    listed = {
        name: f"if(sum({name}) >= {rules.min_peers}, sum({name}), 0)"
        for name in ("n_before", "n_after")
    }
    shared = (
        f"if(least(sum(n_before), sum(n_after)) >= {rules.min_peers}, sum(n_common), 0)"
    )
    columns = "store_id string, n_before bigint, n_after bigint, n_common bigint"
    return (
        map_tiles(
            lookup_join(paired, sizes, TYPE_LINE_KEY),
            counts,
            columns,
            Tiling(TYPE_LINE_KEY),
        )
        .groupBy(*TYPE_LINE_KEY, "store_id")
        .agg(*aliased_exprs(**listed, n_common=shared))
        .filter("n_before + n_after > 0")
        .selectExpr("*", "n_common / (n_before + n_after - n_common) AS jaccard")
    )
