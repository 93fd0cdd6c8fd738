"""Cluster items by their sales distribution across stores, independently of the catalog hierarchy.

Each item is a vector of its share of each store's units, with 0 where it is not sold. Only items that have a store in
common can correlate positively, so the vectors are kept sparse. Stores are hashed into buckets (`lot`), each bucket's
tiles compute partial inner products, and Spark sums them across buckets. This avoids collecting an item that every
store sells into a single task, and avoids a self-join of each store's items.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.functions.numeric import rounded
from peershelf.functions.stats import window_clause
from peershelf.operators.graph import resolve_component_roots
from peershelf.operators.joins import lookup_join
from peershelf.operators.tiles import Tile, Tiling, map_tiles
from peershelf.sources.scratch import Scratch, materialize
from peershelf.tuning import limit

# A standard deviation below this fraction of the mean is rounding error, so the shares are treated as constant.
_ROUNDING_TOLERANCE = 1e-12


def group_items(sales: DataFrame) -> DataFrame:
    """Assign each item in `sales` to a group of correlated items.

    `sales` has one row per store and item, with store_id, item_id, line_id and a positive qty.

    `nearest_id` is the item with the highest positive Pearson `correlation`, compared to 9 decimals with ties broken by
    the smallest id; both are null if there is no such item. Each connected component of these nearest-neighbor links
    is a group of `n_items` items, and its `group_id` is the smallest item id.
    """
    share_expr = f"qty / sum(qty) {window_clause(['store_id'])} AS share"
    with Scratch(sales.sparkSession, "shares") as scratch:
        shares = scratch.store(
            sales.selectExpr("store_id", "item_id", "line_id", share_expr)
        )
        nearest_expr = "min(struct(-compared AS distance, other_id, correlation))"
        neighbors = (
            compute_correlations(shares)
            .groupBy("item_id")
            .agg(*aliased_exprs(best=nearest_expr))
        )
        items = (
            shares.select("item_id", "line_id")
            .distinct()
            .join(neighbors, "item_id", "left")
        )
        item_links = items.selectExpr(
            "item_id", "line_id", "best.other_id AS nearest_id", "best.correlation"
        )
        item_links = materialize(item_links, "item_links")

    edge_cols = aliased_exprs(
        item_id="greatest(item_id, nearest_id)", link="least(item_id, nearest_id)"
    )
    roots = resolve_component_roots(
        item_links.filter("nearest_id IS NOT NULL").select(*edge_cols), "item_id"
    )
    members = item_links.join(roots, "item_id", "left").selectExpr(
        *item_links.columns, "coalesce(link, item_id) AS group_id"
    )
    return lookup_join(
        members,
        members.groupBy("group_id").agg(*aliased_exprs(n_items="count(*)")),
        ["group_id"],
    )


def compute_correlations(shares: DataFrame) -> DataFrame:
    """Return `item_id`, `other_id` and `correlation`, in both directions, where the rounded value (`compared`) is positive."""
    n_stores = max(shares.select("store_id").distinct().count(), 1)
    zero_correction = f"pow(avg(share), 2) * count(*) * (1 - count(*) / {n_stores})"
    item_stats = shares.groupBy("item_id").agg(
        *aliased_exprs(
            mean=f"sum(share) / {n_stores}",
            sd=f"sqrt((count(*) * var_pop(share) + {zero_correction}) / {n_stores})",
        )
    )
    non_constant = item_stats.filter(f"sd > {_ROUNDING_TOLERANCE} * mean")
    other_stats = non_constant.selectExpr(
        "item_id AS other_id", "mean AS other_mean", "sd AS other_sd"
    )
    correlation = (
        f"least((product / {n_stores} - mean * other_mean) / (sd * other_sd), 1D)"
    )
    return (
        lookup_join(
            lookup_join(_inner_products(shares, n_stores), non_constant, ["item_id"]),
            other_stats,
            ["other_id"],
        )
        .select(
            "item_id",
            "other_id",
            *aliased_exprs(correlation=correlation, compared=rounded(correlation, 9)),
        )
        .filter("compared > 0")
        .selectExpr(
            "stack(2, item_id, other_id, other_id, item_id) AS (item_id, other_id)",
            "correlation",
            "compared",
        )
    )


def _inner_products(shares: DataFrame, n_stores: int) -> DataFrame:
    """Compute the inner `product` of each pair of items with a store in common.

    The tile input is transposed: items are passed as stores, and stores as items.
    """

    def compute_tile_products(tile: Tile) -> Iterator[dict]:
        product = tile.once_per_pair(
            tile.product(tile.stores.values("share"), tile.partners.values("share"))
        )
        indices = row_idx, col_idx = np.nonzero(product)
        yield {
            "one": tile.stores.pick(row_idx),
            "other": tile.partners.pick(col_idx),
            "product": product[indices],
        }

    block_stores, block_cells = (
        limit(shares.sparkSession, name) for name in ("blockStores", "blockCells")
    )
    bucket_size = 4 * block_stores
    n_items = shares.select("item_id").distinct().count()
    block_size = min(block_stores, block_cells // bucket_size + 1)
    partial_vectors = (
        shares.groupBy(
            "item_id",
            *aliased_exprs(
                lot=f"pmod(xxhash64(store_id), {-(-n_stores // bucket_size)})"
            ),
        )
        .agg(*aliased_exprs(cells="collect_list(struct(store_id AS item_id, share))"))
        .selectExpr(
            "item_id AS store_id",
            "lot",
            "cells",
            f"{n_items} AS n_total",
            f"{block_size} AS block_size",
        )
    )
    return (
        map_tiles(
            partial_vectors,
            compute_tile_products,
            "one string, other string, product double",
            Tiling(["lot"], unordered=True),
        )
        .groupBy(
            *aliased_exprs(item_id="least(one, other)", other_id="greatest(one, other)")
        )
        .agg(*aliased_exprs(product="sum(product)"))
    )
