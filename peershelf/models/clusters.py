"""k-means over the stores of each line, for all lines in the same jobs.

The start is that of k-means|| (Bahmani and others, 2012): a few passes over all stores draw well spread
candidates, every store joins its nearest one, and these summaries are clustered. Lloyd's iterations then run over
all stores as joins and aggregations, in which only k means per line are shared between tasks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.functions.sampling import uniform
from peershelf.functions.stats import window_clause
from peershelf.operators.joins import lookup_join
from peershelf.sources.scratch import IterationCheckpointer, materialize
from peershelf.tuning import spread

SEED = 123
# Passes that draw candidates, the candidates per pass and cluster, and the tries at clustering their summaries.
DRAWS, OVERSAMPLING, RESTARTS = 3, 3, 8
MAX_ITERATIONS = 100
# A line is settled once no more than this share of its stores would still move.
CONVERGENCE_THRESHOLD = 0.01


def compute_sales_mix(item_daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per line and store the `shares` of its units, and per line the `item_ids` they stand for.

    A store that is listed under several types counts once.
    """
    sold = item_daily.where("qty > 0")
    axes = sold.groupBy("line_id").agg(
        *aliased_exprs(item_ids="sort_array(collect_set(item_id))")
    )
    mix = (
        sold.groupBy("store_id", "line_id", "item_id")
        .agg(*aliased_exprs(qty="max(qty)"))
        .groupBy("store_id", "line_id")
        .agg(
            *aliased_exprs(
                units="map_from_entries(collect_list(struct(item_id, qty)))",
                total="sum(qty)",
            )
        )
        .join(axes, "line_id")
        .selectExpr(
            "line_id",
            "store_id",
            "transform(item_ids, i -> coalesce(try_element_at(units, i), 0D) / total) AS shares",
        )
    )
    return mix, axes


def cluster_stores(mix: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Each store's `cluster` and squared `distance` to its mean, and each cluster's `mean`.

    A line gets `k` clusters, or one per distinct mix if it has fewer, numbered from 1 by their least store.
    """
    mix = materialize(spread(mix, "store_id"), "mix")
    seeds = (
        spread(_summarise_candidates(mix, k), "line_id")
        .groupBy("line_id")
        .applyInPandas(
            lambda summaries: _init_centroids(summaries, k),
            "line_id string, means array<array<double>>, anchors array<string>",
        )
    )
    first_slot = (
        "int(coalesce(nullif(array_position(anchors, store_id), 0), nearest)) AS slot"
    )
    seeded = lookup_join(mix, materialize(seeds, "seeds"), ["line_id"])
    store_passes = IterationCheckpointer("clusters")
    mean_passes = IterationCheckpointer("means")
    assigned = store_passes.store(
        _with_centroid_distances(seeded).selectExpr(*mix.columns, first_slot)
    )
    for _ in range(MAX_ITERATIONS):
        means = mean_passes.store(_compute_centroids(assigned))
        stores = store_passes.store(
            _with_centroid_distances(
                lookup_join(assigned, _collect_centroids(means, "slot"), ["line_id"])
            )
        )
        moving = stores.groupBy("line_id").agg(
            *aliased_exprs(share="avg(int(slot != nearest))")
        )
        if moving.where(f"share > {CONVERGENCE_THRESHOLD}").isEmpty():
            break
        assigned = _reassign_clusters(stores)
    else:
        raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} passes")

    means = means.selectExpr(
        "*", f"row_number() {window_clause(['line_id'], 'least_store')} AS cluster"
    )
    members = stores.join(
        means.select("line_id", "slot", "cluster"), ["line_id", "slot"]
    )
    return (
        members.selectExpr(
            "line_id", "store_id", "cluster", "element_at(distances, slot) AS distance"
        ),
        means.select("line_id", "cluster", "mean"),
    )


def _collect_centroids(means: DataFrame, order: str) -> DataFrame:
    return means.groupBy("line_id").agg(
        *aliased_exprs(means=f"sort_array(collect_list(struct({order}, mean))).mean")
    )


def _with_centroid_distances(stores: DataFrame) -> DataFrame:
    """Replace `means` by the store's `distances` to them and the slot of the `nearest`, counted from 1."""
    distance = "round(aggregate(zip_with(shares, mean, (a, b) -> a - b), 0D, (total, d) -> total + d * d), 14)"
    return (
        stores.selectExpr("*", f"transform(means, mean -> {distance}) AS distances")
        .selectExpr(
            "*", "int(array_position(distances, array_min(distances))) AS nearest"
        )
        .drop("means")
    )


def _reassign_clusters(stores: DataFrame) -> DataFrame:
    """Move each store to its nearest mean. A cluster that all its stores would leave keeps the closest of them."""
    keeper = "if(bool_or(slot = nearest), NULL, min_by(store_id, struct(element_at(distances, slot), store_id)))"
    keepers = stores.groupBy("line_id", "slot").agg(*aliased_exprs(keeper=keeper))
    return stores.join(keepers, ["line_id", "slot"]).selectExpr(
        "line_id", "store_id", "shares", "if(store_id = keeper, slot, nearest) AS slot"
    )


def _compute_centroids(stores: DataFrame) -> DataFrame:
    members = stores.groupBy("line_id", "slot").agg(
        *aliased_exprs(least_store="min(store_id)", n_stores="count(*)")
    )
    return (
        stores.selectExpr(
            "line_id", "slot", "store_id", "posexplode(shares) AS (position, share)"
        )
        .groupBy("line_id", "slot", "position")
        .agg(*aliased_exprs(share="avg(share)"))
        .groupBy("line_id", "slot")
        .agg(
            *aliased_exprs(
                mean="sort_array(collect_list(struct(position, share))).share"
            )
        )
        .join(members, ["line_id", "slot"])
    )


def _summarise_candidates(mix: DataFrame, k: int) -> DataFrame:
    """The means and sizes of the stores around each candidate.

    A pass draws a mix with a chance that grows with its squared distance from the candidates so far.
    """
    passes = IterationCheckpointer("candidates")
    candidates = None
    gaps = mix.selectExpr("*", "1D AS gap")
    for draw in range(DRAWS):
        wait = f"min(-ln(1 - {uniform('store_id', f'draw {draw}')}) / gap)"
        waits = (
            gaps.where("gap > 0")
            .groupBy("line_id", *aliased_exprs(mean="shares"))
            .agg(*aliased_exprs(wait=wait))
        )
        ranked = waits.selectExpr(
            "line_id",
            "mean",
            f"row_number() {window_clause(['line_id'], 'wait, mean')} AS place",
        )
        drawn = ranked.where(f"place <= {OVERSAMPLING * k}")
        candidates = passes.store(candidates.union(drawn) if draw else drawn)
        measured = _with_centroid_distances(
            lookup_join(mix, _collect_centroids(candidates, "place"), ["line_id"])
        )
        gaps = measured.selectExpr("*", "array_min(distances) AS gap")
    return _compute_centroids(
        passes.store(gaps.selectExpr(*mix.columns, "nearest AS slot"))
    )


def _init_centroids(summaries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best of several k-means++ runs on one line's summaries, and a store close to each of its means."""
    summaries = summaries.sort_values("least_store")
    points = np.stack(summaries["mean"])
    weights = summaries["n_stores"].to_numpy()
    random = np.random.default_rng(SEED)
    runs = (
        kmeans(points, weights, min(k, len(points)), random) for _ in range(RESTARTS)
    )
    means, member, distance = min(runs, key=lambda run: weights @ run[2])
    closest = [
        np.where(member == slot, distance, np.inf).argmin()
        for slot in range(len(means))
    ]
    anchors = summaries["least_store"].iloc[closest].tolist()
    return pd.DataFrame(
        {
            "line_id": [summaries["line_id"].iloc[0]],
            "means": [means.tolist()],
            "anchors": [anchors],
        }
    )


def kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """One k-means++ run on distinct points: the means, each point's cluster and its squared distance."""
    starts, gap = [], np.full(len(points), np.inf)
    for _ in range(k):
        odds = weights * gap if starts else weights
        starts.append(random.choice(len(points), p=odds / odds.sum()))
        gap = np.minimum(gap, ((points - points[starts[-1]]) ** 2).sum(axis=1))

    def assign(means: np.ndarray) -> np.ndarray:
        return ((means**2).sum(axis=1) - 2 * (points @ means.T)).argmin(axis=1)

    proposed = assign(points[starts])
    proposed[starts] = np.arange(k)
    for _ in range(MAX_ITERATIONS):
        member = proposed
        share = (member == np.arange(k)[:, None]) * weights
        means = share @ points / share.sum(axis=1)[:, None]
        proposed = assign(means)
        if np.array_equal(proposed, member) or len(np.unique(proposed)) < k:
            return means, member, ((points - means[member]) ** 2).sum(axis=1)
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} passes")
