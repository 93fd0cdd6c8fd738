"""Local and distributed connected components algorithms."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.operators.joins import broadcast_if_small, lookup_join
from peershelf.sources.scratch import IterationCheckpointer
from peershelf.tuning import spread


def resolve_component_roots(
    edges: DataFrame, node_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Reduce edges from `node_col` to a smaller node (`link`) to one per node, pointing at its component's minimum.

    Each iteration applies pointer jumping to a node's smallest neighbour, which halves every path, and reattaches
    its other neighbours to that smallest one. Each distinct value of `group_cols` is a separate graph.
    """
    checkpointer = IterationCheckpointer("links")
    edges = checkpointer.store(spread(edges))
    while True:
        parents = broadcast_if_small(
            edges.groupBy(node_col, *group_cols).agg(*aliased_exprs(least="min(link)")),
            edges,
        )
        grandparents = parents.selectExpr(
            f"{node_col} AS link", *group_cols, "least AS ahead"
        )
        rewired = lookup_join(
            lookup_join(edges, parents, [node_col, *group_cols]),
            grandparents,
            ["link", *group_cols],
            "left",
        ).select(
            *group_cols,
            *aliased_exprs(
                **{node_col: f"if(link = least, {node_col}, link)"},
                link="if(link = least, coalesce(ahead, link), least)",
                changed="link != least OR ahead IS NOT NULL",
            ),
        )
        checkpointed = checkpointer.store(
            spread(
                rewired.groupBy(node_col, *group_cols, "link").agg(
                    *aliased_exprs(changed="bool_or(changed)")
                )
            )
        )
        edges = checkpointed.drop("changed")
        if checkpointed.filter("changed").isEmpty():
            return edges


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component. Edges join `src` and `dst`."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root
