"""Partition the stores of a large group into cells of similar stores, so that most comparisons can be pruned.

Under full norms, the angle between two stores is a distance metric. Each store is assigned to the cell of its nearest
pivot store, and its angles to the pivots bound its similarity to every member of their cells. A store *probes* only the
cells whose bound reaches its search threshold, and tiles that no store probes are never built. The bounds are exact, so
the results match a brute-force comparison.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from peershelf.config import Rules
from peershelf.functions import aliased_exprs
from peershelf.functions.sampling import uniform
from peershelf.functions.stats import window_clause
from peershelf.keys import GROUP_KEY, STORE_KEY
from peershelf.operators import similarity
from peershelf.operators.joins import lookup_join, sort_merge_join
from peershelf.operators.tiles import ComparisonSide, Tile, Tiling, map_tiles
from peershelf.sources.scratch import Scratch, materialize

CELL_KEY = [*GROUP_KEY, "cell"]
PIVOTS = ComparisonSide("is_pivot", "ceil(2 * cbrt(n_total))")
# Compare every store that probes a cell with the stores assigned to that cell.
CELL_TILING = Tiling(
    CELL_KEY,
    stores=ComparisonSide(size="n_visitors"),
    partners=ComparisonSide("probe = 1", "n_residents"),
)

# For a group of only a few blocks, computing the bounds would cost more than processing every tile.
_IS_LARGE_GROUP = "n_total > 4 * block_size"
# Exceeds the error in an angle whose cosine was rounded to 12 decimals.
_ANGLE_TOLERANCE = 1e-5


def nearest(vectors: DataFrame, k: int) -> DataFrame:
    """Compute `similarity.nearest`, pruning cells that cannot beat the `k`-th best match in a store's own cell."""

    def search_cells(
        large_groups: DataFrame, ranked_pivots: DataFrame, scratch: Scratch
    ) -> DataFrame:
        return similarity.nearest(
            replicate_to_cells(
                large_groups,
                scratch.store(select_candidate_cells(large_groups, ranked_pivots, k)),
            ),
            k,
            CELL_TILING,
        )

    return _dispatch_by_group_size(
        vectors, lambda small_groups: similarity.nearest(small_groups, k), search_cells
    )


def similar_pairs(vectors: DataFrame, rules: Rules) -> DataFrame:
    """Compute `similarity.find_similar_pairs` with cell pruning. Requires cosine under full norms."""
    if rules.cosine != "full":
        raise ValueError(
            "a cosine over common items is no distance, so nothing bounds it"
        )

    def search_cells(
        large_groups: DataFrame, ranked_pivots: DataFrame, _: Scratch
    ) -> DataFrame:
        probes = with_cosine_bounds(ranked_pivots).filter(
            f"bound >= {rules.lowest_threshold} / 100"
        )
        return similarity.find_similar_pairs(
            replicate_to_cells(large_groups, probes), rules, CELL_TILING
        )

    return _dispatch_by_group_size(
        vectors,
        lambda small_groups: similarity.find_similar_pairs(small_groups, rules),
        search_cells,
    )


def mark_pivots(vectors: DataFrame) -> DataFrame:
    """Add `is_pivot` by hashing each group into `PIVOTS.size` buckets and marking the first store in each bucket."""
    bucket_window = window_clause(
        [*GROUP_KEY, f"floor({uniform('store_id', 'lot')} * {PIVOTS.size})"],
        "xxhash64(store_id), store_id",
    )
    return vectors.select(
        "*", *aliased_exprs(is_pivot=f"row_number() {bucket_window} = 1")
    )


def rank_pivots(vectors: DataFrame) -> DataFrame:
    """Pair each store with every pivot (`cell`) in its group, with their `angle` and rank (`probe`), nearest first."""

    def compute_pivot_cosines(tile: Tile) -> Iterator[dict]:
        cosine = tile.cosine("full")
        store_idx, pivot_idx = np.indices(cosine.shape).reshape(2, -1)
        yield {
            "store_id": tile.stores.pick(store_idx),
            "cell": tile.partners.pick(pivot_idx),
            "cosine": cosine.ravel(),
        }

    schema = "store_id string, cell string, cosine double"
    pairs = map_tiles(
        mark_pivots(vectors), compute_pivot_cosines, schema, Tiling(partners=PIVOTS)
    )
    probe_window = window_clause(STORE_KEY, "cell != store_id, cosine DESC, cell")
    return pairs.select(
        *STORE_KEY,
        "cell",
        *aliased_exprs(
            angle="if(cell = store_id, 0D, acos(cosine))",
            probe=f"row_number() {probe_window}",
        ),
    )


def with_cosine_bounds(ranked_pivots: DataFrame) -> DataFrame:
    """Add `bound`, an upper bound on the store's cosine with any member of the cell.

    A member lies within the cell's radius of its pivot, and is at least as close to it as to the probing store's pivot.
    """
    radii = (
        ranked_pivots.filter("probe = 1")
        .groupBy(*CELL_KEY)
        .agg(*aliased_exprs(radius="max(angle)"))
    )
    angle_lower_bound = (
        f"greatest(angle - radius, (angle - min(angle) {window_clause(STORE_KEY)}) / 2)"
    )
    return lookup_join(ranked_pivots, radii, CELL_KEY).select(
        "*",
        *aliased_exprs(
            bound=f"cos(greatest({angle_lower_bound} - {_ANGLE_TOLERANCE}, 0))"
        ),
    )


def select_candidate_cells(
    vectors: DataFrame, ranked_pivots: DataFrame, k: int
) -> DataFrame:
    """Filter `ranked_pivots` to the cells that may contain one of the store's `k` nearest neighbours."""
    own_cell_neighbours = similarity.nearest(
        replicate_to_cells(vectors, ranked_pivots.filter("probe = 1")), k, CELL_TILING
    )
    kth_best = own_cell_neighbours.filter(f"rank = {k}").select(*STORE_KEY, "cosine")
    return sort_merge_join(
        with_cosine_bounds(ranked_pivots), kth_best, STORE_KEY, "left"
    ).filter("(bound < cosine) IS NOT TRUE")


def replicate_to_cells(vectors: DataFrame, probes: DataFrame) -> DataFrame:
    """Replicate each store's vector to the cells it probes, for `CELL_TILING`. `probes` must include its own cell."""
    cell_sizes = probes.groupBy(*CELL_KEY).agg(
        *aliased_exprs(n_visitors="count(*)", n_residents="count_if(probe = 1)")
    )
    return sort_merge_join(
        vectors,
        lookup_join(probes.select(*STORE_KEY, "cell", "probe"), cell_sizes, CELL_KEY),
        STORE_KEY,
    )


def _dispatch_by_group_size(
    vectors: DataFrame,
    brute_force: Callable[[DataFrame], DataFrame],
    search_cells: Callable[[DataFrame, DataFrame, Scratch], DataFrame],
) -> DataFrame:
    """Search large groups of the materialised `vectors` by cell and the rest by brute force. Only the plan differs."""
    large_groups = vectors.filter(_IS_LARGE_GROUP)
    small_results = brute_force(vectors.filter(f"NOT {_IS_LARGE_GROUP}"))
    if large_groups.isEmpty():
        return small_results
    with Scratch(vectors.sparkSession, "cells") as scratch:
        return small_results.unionByName(
            materialize(
                search_cells(
                    large_groups, scratch.store(rank_pivots(large_groups)), scratch
                ),
                "searched",
            )
        )
