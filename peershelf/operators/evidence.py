"""Why an item is predicted to sell: the peers that weigh most in its prediction.

A peer that carries the item *supports* the prediction with its cosine times its weight for the item. A store may have
thousands of supporters, so they never become rows: one pass over the tiles adds their support up, and a second, which
knows the totals, passes on only each tile's strongest few.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from peershelf.config import Rules
from peershelf.functions import aliased_exprs
from peershelf.functions.numeric import rounded
from peershelf.functions.stats import window_clause
from peershelf.keys import STORE_KEY, STORE_ITEM_KEY
from peershelf.operators.joins import sort_merge_join
from peershelf.operators.similarity import compute_peer_cosine
from peershelf.operators.tiles import (
    VectorBlock,
    ComparisonSide,
    Tile,
    Tiling,
    map_tiles,
)

_QUERY_TILING = Tiling(stores=ComparisonSide("asked IS NOT NULL"))


def find_top_supporters(
    vectors: DataFrame, predicted: DataFrame, rules: Rules, k: int
) -> DataFrame:
    """For each store and item of `predicted`, its `k` supporters with the greatest `share` of all their support.

    `vectors` need their `threshold`. Shares are ranked to 9 decimals, and ties go to the lesser `peer_id`.
    """

    def add_up(tile: Tile) -> Iterator[dict]:
        for item, asked, questions, _, _, support in _support_by_item(tile, rules):
            sums = {
                "total": support.sum(axis=1),
                "n_supporters": np.count_nonzero(support, axis=1),
            }
            yield _store_item_columns(tile, asked.store[questions], item) | sums

    def strongest(tile: Tile) -> Iterator[dict]:
        for item, asked, questions, offers, cosine, support in _support_by_item(
            tile, rules
        ):
            share = support / asked.values("total")[questions, None]
            best = np.argsort(
                np.where(support > 0, -np.rint(share * 1e9), 1), axis=1, kind="stable"
            )[:, :k]
            question, place = np.nonzero(np.take_along_axis(support, best, axis=1))
            at = question, best[question, place]
            yield _store_item_columns(tile, asked.store[questions[question]], item) | {
                "peer_id": tile.partners.pick(tile.partners.store[offers[at[1]]]),
                "cosine": cosine[at],
                "peer_daily_qty": tile.partners.field("daily_qty").take(offers[at[1]]),
                "share": share[at],
                "n_supporters": asked.field("n_supporters").take(questions[question]),
            }

    about = "store_id string, item_id string, n_supporters bigint"
    parts = map_tiles(
        _with_queried_items(vectors, predicted.select(*STORE_ITEM_KEY)),
        add_up,
        f"{about}, total double",
        _QUERY_TILING,
    )
    totals = parts.groupBy(*STORE_ITEM_KEY).agg(
        *aliased_exprs(total="sum(total)", n_supporters="sum(n_supporters)")
    )
    columns = (
        f"{about}, peer_id string, cosine double, peer_daily_qty double, share double"
    )
    order = f"{rounded('share', 9)} DESC, peer_id"
    return (
        map_tiles(
            _with_queried_items(vectors, totals.filter("n_supporters > 0")),
            strongest,
            columns,
            _QUERY_TILING,
        )
        .select(
            "*",
            *aliased_exprs(rank=f"row_number() {window_clause(STORE_ITEM_KEY, order)}"),
        )
        .filter(f"rank <= {k}")
    )


def _with_queried_items(vectors: DataFrame, questions: DataFrame) -> DataFrame:
    """The vectors, with each store's rows of `questions` as the cells `asked`; null where it has none."""
    cell = f"struct({', '.join(name for name in questions.columns if name not in STORE_KEY)})"
    return sort_merge_join(
        vectors,
        questions.groupBy(*STORE_KEY).agg(*aliased_exprs(asked=f"collect_set({cell})")),
        STORE_KEY,
        "left",
    )


def _support_by_item(tile: Tile, rules: Rules) -> Iterator[tuple]:
    """Per item: the cells of the stores that ask, those of the partners that offer it, and cosine and support."""
    asked = VectorBlock(tile.stores.rows, "asked", tile.items)
    partners = tile.partners
    cosine = compute_peer_cosine(tile, rules)
    for item in np.flatnonzero(asked.n_cells * partners.n_cells):
        (questions, _), (offers, _) = asked.cells_of([item]), partners.cells_of([item])
        between = cosine[np.ix_(asked.store[questions], partners.store[offers])]
        yield item, asked, questions, offers, between, between * partners.weights[
            offers
        ]


def _store_item_columns(tile: Tile, store: np.ndarray, item: int) -> dict:
    return {
        "store_id": tile.stores.pick(store),
        "item_id": tile.items.take(np.full(len(store), item)),
    }
