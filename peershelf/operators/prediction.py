"""Predict a store's sales from those of its peers, and select the similarity threshold that defines a peer.

A store's predicted weight for an item is the cosine-weighted mean over the peers that carry it. The numerator
and denominator are sums over peers, so each tile computes partial sums and Spark aggregates them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peershelf.config import Rules
from peershelf.functions import aliased_exprs
from peershelf.functions.numeric import inverse_term_frequency, rounded
from peershelf.functions.stats import window_clause
from peershelf.keys import GROUP_KEY, STORE_KEY, STORE_ITEM_KEY
from peershelf.operators.joins import lookup_join
from peershelf.operators.similarity import compute_peer_cosine
from peershelf.operators.tiles import (
    BOTH_WAYS,
    Tile,
    Tiling,
    map_tiles,
    iter_item_chunks,
)
from peershelf.tuning import repartition_if_large, spread

# Store-item metrics that each tile emits alongside its partial sums; passing them through saves three joins.
_CELL_METRICS = ["idf", "max_daily_qty", "real_tfidf", "real_qty"]
_CELL_SCHEMA = ", ".join(
    [
        "store_id string",
        "item_id string",
        *(f"{metric} double" for metric in _CELL_METRICS),
    ]
)


def _get_cell_metrics(
    tile: Tile, item_chunk: np.ndarray, indices: tuple[np.ndarray, np.ndarray]
) -> dict:
    """Return the ids and metrics at `indices` of the store-by-item matrix for a chunk of the partners' items."""
    stores = tile.stores
    partners = tile.partners
    store_idx = indices[0]
    item_idx = item_chunk[indices[1]]
    actual_weight = stores.dense(stores.weights, item_chunk)[indices]
    return {
        "store_id": stores.pick(store_idx),
        "item_id": tile.items.take(item_idx),
        "idf": partners.field("idf").take(partners.first_cell[item_idx]),
        "max_daily_qty": stores.column("max_daily_qty")[store_idx],
        "real_tfidf": pa.array(actual_weight, mask=actual_weight == 0),
        "real_qty": pa.array(
            stores.dense(stores.values("daily_qty"), item_chunk)[indices],
            mask=actual_weight == 0,
        ),
    }


def _sum_across_tiles(partial_sums: DataFrame, sum_cols: list[str]) -> DataFrame:
    """Sum `sum_cols` per store and item; the other columns are the same in every tile."""
    value_cols = [name for name in partial_sums.columns if name not in STORE_ITEM_KEY]
    return partial_sums.groupBy(*STORE_ITEM_KEY).agg(
        *aliased_exprs(
            **{
                name: f"sum({name})" if name in sum_cols else f"any_value({name})"
                for name in value_cols
            }
        )
    )


def _predict_from_sums(sums: DataFrame) -> DataFrame:
    return (
        sums.filter("similarity > 0")
        .select(
            "*",
            *aliased_exprs(
                pred_tfidf="weighted / similarity",
                carried="int(real_tfidf IS NOT NULL)",
            ),
        )
        .selectExpr(
            "*",
            f"{rounded(inverse_term_frequency('pred_tfidf / idf', 'max_daily_qty'), 9)} AS pred_qty",
        )
        .drop("weighted", "similarity", "idf", "max_daily_qty")
    )


def sweep_thresholds(
    vectors: DataFrame,
    rules: Rules,
    carried_only: bool = False,
    tiling: Tiling = BOTH_WAYS,
) -> DataFrame:
    """Predict per store, item and threshold, computing store similarities once for all thresholds.

    `carried_only` excludes items a store does not carry, since no error can be measured on them.
    """
    sum_cols = [
        f"{name}_{threshold}"
        for threshold in rules.thresholds
        for name in ("weighted", "similarity")
    ]

    def compute_peer_sums(tile: Tile) -> Iterator[dict]:
        stores = tile.stores
        partners = tile.partners
        all_cosines = tile.cosine(rules.cosine, rules.min_overlap)
        for item_chunk in iter_item_chunks(
            partners.n_cells * stores.n_cells if carried_only else partners.n_cells
        ):
            partner_matrix = np.hstack(
                [
                    partners.dense(partners.weights, item_chunk),
                    partners.dense(partners.carried, item_chunk),
                ]
            )
            cosine = all_cosines
            threshold_sums = {}
            indices = None
            for threshold in rules.thresholds:
                cosine = cosine * (cosine >= threshold / 100)
                weighted, similarity = np.hsplit(cosine @ partner_matrix, 2)
                indices = indices or np.nonzero(
                    similarity * stores.dense(stores.carried, item_chunk)
                    if carried_only
                    else similarity
                )
                threshold_sums |= {
                    f"weighted_{threshold}": weighted[indices],
                    f"similarity_{threshold}": similarity[indices],
                }
            yield _get_cell_metrics(tile, item_chunk, indices) | threshold_sums

    partial_sums = map_tiles(
        vectors,
        compute_peer_sums,
        ", ".join([_CELL_SCHEMA, *(f"{name} double" for name in sum_cols)]),
        tiling,
    )
    stack_args = ", ".join(
        f"{threshold}, weighted_{threshold}, similarity_{threshold}"
        for threshold in rules.thresholds
    )
    return _predict_from_sums(
        _sum_across_tiles(
            repartition_if_large(partial_sums, *STORE_KEY, n_tasks=tiling.n_sum_tasks),
            sum_cols,
        ).selectExpr(
            *STORE_ITEM_KEY,
            *_CELL_METRICS,
            f"stack({len(rules.thresholds)}, {stack_args}) AS (threshold, weighted, similarity)",
        )
    )


def compute_threshold_errors(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE on carried items per group and threshold.

    `beta` is the relative change in quantity RMSE from the previous threshold; positive means it increased.
    """
    previous_rmse = (
        f"lag(qty_rmse) OVER (PARTITION BY {', '.join(GROUP_KEY)} ORDER BY threshold)"
    )
    return (
        predictions.filter("carried = 1")
        .groupBy(*GROUP_KEY, "threshold")
        .agg(
            *aliased_exprs(
                n_rows="count(*)",
                tfidf_rmse="round(sqrt(avg((pred_tfidf - real_tfidf) * (pred_tfidf - real_tfidf))), 12)",
                qty_rmse="round(sqrt(avg((pred_qty - real_qty) * (pred_qty - real_qty))), 12)",
            )
        )
        .selectExpr("*", f"round(1 - try_divide({previous_rmse}, qty_rmse), 9) AS beta")
    )


def choose_thresholds(errors: DataFrame) -> DataFrame:
    """Select each group's last threshold before the quantity RMSE first increases, or the highest if it never does."""
    next_beta = f"lead(struct(beta)) OVER (PARTITION BY {', '.join(GROUP_KEY)} ORDER BY threshold)"
    return (
        errors.selectExpr("*", f"{next_beta} AS next")
        .filter("next IS NULL OR next.beta > 0")
        .groupBy(*GROUP_KEY)
        .agg(
            *aliased_exprs(
                **{
                    name: f"min_by({name}, threshold)"
                    for name in ("threshold", "qty_rmse", "tfidf_rmse")
                }
            )
        )
    )


def predict(
    vectors: DataFrame, rules: Rules, tiling: Tiling = BOTH_WAYS, summed: bool = False
) -> DataFrame:
    """Predict per store and item at the store's `threshold`, without enforcing a minimum peer count.

    `n_peers` counts the store's peers and `n_carrying` counts those with any sales of the item, including outliers.
    With `summed`, each peer contributes the pre-aggregated `sum_tfidf` of the `n_summed` stores it represents.
    """

    def compute_peer_sums(tile: Tile) -> Iterator[dict]:
        partners = tile.partners
        cosine = compute_peer_cosine(tile, rules)
        weights = partners.weights
        counts = partners.carried
        sold_flags = np.ones(len(partners.store))
        if summed:
            weights = partners.values("sum_tfidf")
            counts = partners.values("n_summed")
        is_peer = np.sign(cosine)
        pending_peer_counts = np.count_nonzero(cosine, axis=1)
        for item_chunk in iter_item_chunks(partners.n_cells):
            n_carrying = is_peer @ partners.dense(sold_flags, item_chunk)
            indices = store_idx, _ = np.nonzero(n_carrying)
            yield _get_cell_metrics(tile, item_chunk, indices) | {
                "threshold": tile.stores.column("threshold")[store_idx],
                "weighted": (cosine @ partners.dense(weights, item_chunk))[indices],
                "similarity": (cosine @ partners.dense(counts, item_chunk))[indices],
                "n_carrying": n_carrying[indices].astype(np.int64),
                "new_peers": pending_peer_counts[store_idx]
                * (np.diff(store_idx, prepend=-1) > 0),
            }
            pending_peer_counts[store_idx] = 0

    schema = f"{_CELL_SCHEMA}, threshold int, weighted double, similarity double, n_carrying bigint, new_peers bigint"
    # Each store has one row per item and tile. A single shuffle by store serves both the aggregation and the window.
    partial_sums = spread(
        map_tiles(vectors, compute_peer_sums, schema, tiling),
        *STORE_KEY,
        n_tasks=tiling.n_sum_tasks,
    )
    sums = _sum_across_tiles(
        partial_sums, ["weighted", "similarity", "n_carrying", "new_peers"]
    )
    return _predict_from_sums(
        sums.selectExpr(
            "* EXCEPT (new_peers)",
            f"sum(new_peers) {window_clause(STORE_KEY)} AS n_peers",
        )
    )


def with_store_and_item_attributes(
    df: DataFrame, stores: DataFrame, items: DataFrame
) -> DataFrame:
    """Add the store's name and region and the item's name and hierarchy attributes, null where unmatched."""
    return df.join(
        stores.selectExpr("store_id", "store_name", "region_id"), "store_id", "left"
    ).join(
        items.selectExpr(
            "item_id", "line_name", "class_id", "class_name", "subclass", "item_name"
        ),
        "item_id",
        "left",
    )


def with_carry_rates(predictions: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Add the fraction of the store's peers, and of all stores of its type, that sell the item."""
    joined = lookup_join(
        predictions,
        item_stats.selectExpr(*GROUP_KEY, "item_id", "type_carry_rate"),
        ["item_id", *GROUP_KEY],
        "left",
    )
    return joined.selectExpr("*", "n_carrying / n_peers AS peer_carry_rate")
