"""Connected components of highly similar stores."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from peershelf.config import Rules
from peershelf.functions import aliased_exprs
from peershelf.keys import GROUP_KEY, STORE_KEY
from peershelf.operators.graph import label_components, resolve_component_roots
from peershelf.operators.joins import lookup_join
from peershelf.operators.tiles import ONE_WAY, Tile, map_tiles


def find_connected_components(
    vectors: DataFrame, rules: Rules, min_cosine: float, min_overlap: int
) -> DataFrame:
    """Label each store with the smallest store ID (`group_id`) and the size (`n_members`) of its connected component.

    Each tile first reduces its edges to at most one per store, so dense components never produce a row per pair.
    """

    def build_spanning_edges(tile: Tile) -> Iterator[dict]:
        store_idx, partner_idx = np.nonzero(
            tile.once_per_pair(tile.cosine(rules.cosine, min_overlap)) >= min_cosine
        )
        root = label_components(
            len(tile.ids), tile.store_at[store_idx], tile.partner_at[partner_idx]
        )
        non_root_idx = np.flatnonzero(root != np.arange(len(root)))
        yield {
            "store_id": tile.ids.take(non_root_idx),
            "link": tile.ids.take(root[non_root_idx]),
        }

    edges = map_tiles(
        vectors, build_spanning_edges, "store_id string, link string", ONE_WAY
    )
    roots = resolve_component_roots(edges, "store_id", GROUP_KEY)
    members = vectors.join(roots, STORE_KEY, "left").selectExpr(
        *STORE_KEY, "coalesce(link, store_id) AS group_id"
    )
    component_sizes = members.groupBy("group_id", *GROUP_KEY).agg(
        *aliased_exprs(n_members="count(*)")
    )
    return lookup_join(members, component_sizes, ["group_id", *GROUP_KEY])
