"""Approximate neighbours and predictions for store types too large for an all-pairs comparison.

Both methods use the same algorithm at every size. Each takes a target accuracy and calibrates how much work to skip
against exact results for a small audit sample of stores. Large groups skip the most, small groups almost nothing.
"""

from pyspark.sql import DataFrame

from peershelf.config import Rules
from peershelf.functions import aliased_exprs
from peershelf.functions.sampling import uniform
from peershelf.functions.stats import window_clause
from peershelf.keys import GROUP_KEY, STORE_KEY, STORE_ITEM_KEY
from peershelf.operators.cells import (
    CELL_TILING,
    CELL_KEY,
    PIVOTS,
    mark_pivots,
    rank_pivots,
    replicate_to_cells,
)
from peershelf.operators.joins import lookup_join, sort_merge_join
from peershelf.operators.prediction import predict
from peershelf.operators.similarity import nearest
from peershelf.operators.tiles import ComparisonSide, Tiling
from peershelf.session import run_concurrently
from peershelf.sources.scratch import Scratch, materialize

# Audit about 10 * sqrt(n) of a group's n stores.
_AUDIT_SAMPLE = ComparisonSide(
    f"{uniform('store_id', 'audit')} * sqrt(n_total) < 10",
    "least(n_total, 10 * sqrt(n_total))",
)
# Sample about 4 * sqrt(n) representatives, or more if needed for about 32 of them to carry each item.
_IS_REPRESENTATIVE = (
    f"{uniform('store_id', 'speaker')} < greatest(4 / sqrt(n_total), 32 / rarest_reach)"
)


def approximate_nearest(vectors: DataFrame, k: int, recall: float = 0.97) -> DataFrame:
    """Approximate `similarity.nearest` with an inverted file (IVF) index, achieving roughly the given `recall`.

    Each store probes only the cells of its nearest pivots. The probe count is tuned per group on the audit sample.
    """
    ranked_pivots = materialize(rank_pivots(vectors), "pivots")
    cell_assignments = ranked_pivots.filter("probe = 1").selectExpr(
        "store_id AS peer_id", *GROUP_KEY, "cell"
    )
    probe_counts = (
        nearest(vectors, k, Tiling(stores=_AUDIT_SAMPLE))
        .join(cell_assignments, ["peer_id", *GROUP_KEY])
        .join(ranked_pivots, [*STORE_KEY, "cell"])
        .groupBy(*GROUP_KEY)
        .agg(
            *aliased_exprs(
                n_probes=f"percentile_disc({recall}D) WITHIN GROUP (ORDER BY probe)"
            )
        )
    )
    probes = lookup_join(
        ranked_pivots, materialize(probe_counts, "probes"), GROUP_KEY, "left"
    ).filter("(probe > n_probes) IS NOT TRUE")
    return nearest(replicate_to_cells(vectors, probes), k, CELL_TILING)


def predict_from_cells(
    vectors: DataFrame, rules: Rules, tolerance: float = 0.05, sure: float = 0.98
) -> DataFrame:
    """Approximate `carried` and `pred_qty` of `prediction.predict` with n^1.5 comparisons among n stores, not n^2.

    Store weights are summed per item within cells of similar stores, and `distribute_cell_sums` allocates the sums to
    a few representatives. Each store is compared only with the representatives. Those that are its peers contribute
    their share of the sums to its mean, so every store's sales count, and it gets rows only for items that an actual
    peer carries.

    Estimates degrade as a store has fewer such peers. For each group, the audit finds the minimum peer count at which
    the fraction `sure` of the exact rows is matched within `tolerance` times the daily quantity of the store's best
    seller. Stores below it fall back to exact comparison; `is_exact` marks their rows and those of the audited stores.
    """
    spark = vectors.sparkSession
    columns = [*STORE_ITEM_KEY, "carried", "pred_qty"]
    with Scratch(spark, "estimates") as scratch:
        estimates, audit = run_concurrently(
            spark,
            lambda: scratch.store(
                _predict_from_representatives(vectors, rules, scratch).select(
                    *columns, "n_peers"
                )
            ),
            lambda: scratch.store(
                predict(vectors, rules, Tiling(stores=_AUDIT_SAMPLE)).select(*columns)
            ),
        )
        peer_counts = scratch.store(
            sort_merge_join(
                estimates.select(*STORE_KEY, "n_peers").distinct(),
                vectors.drop("cells"),
                STORE_KEY,
            )
        )
        min_peers = _min_peers_required(peer_counts, estimates, audit, tolerance, sure)
        trusted_stores = lookup_join(peer_counts, min_peers, GROUP_KEY).filter(
            f"n_peers >= n_needed AND NOT {_AUDIT_SAMPLE.member}"
        )
        trusted_stores = scratch.store(
            trusted_stores.selectExpr(*STORE_KEY, "true AS trusted")
        )

        needs_fallback = f"trusted IS NULL AND NOT {_AUDIT_SAMPLE.member}"
        flagged = sort_merge_join(vectors, trusted_stores, STORE_KEY, "left")
        fallback = predict(
            _filter_groups_with_stores(flagged, flagged.filter(needs_fallback)),
            rules,
            Tiling(stores=ComparisonSide(needs_fallback, "n_counted")),
        )
        exact = fallback.select(*columns).union(audit)
        trusted_estimates = sort_merge_join(
            estimates, trusted_stores, STORE_KEY, "left_semi"
        ).selectExpr(*columns, "false AS is_exact")
        return materialize(
            trusted_estimates.union(exact.selectExpr("*", "true")), "predictions"
        )


def distribute_cell_sums(
    members: DataFrame, is_representative: str = _IS_REPRESENTATIVE
) -> DataFrame:
    """Return each representative's vector entries as `spoken`, each with its share of the sums of the store's `cell`.

    The number of stores in a cell that carry an item is split evenly among its representatives with that item
    (`n_summed`), and their total weight in proportion to the representatives' own (`sum_tfidf`). The shares therefore
    add up to the exact sums while preserving variation between stores. In addition to the stores matching
    `is_representative`, one store is selected for each item of each cell.
    """
    cell_item_key = ["item_id", *CELL_KEY]
    carried = members.selectExpr(*STORE_KEY, "cell", "inline(cells)").filter(
        "tfidf IS NOT NULL"
    )
    sampled_store = f"min_by(store_id, {uniform('store_id', 'speaker')})"
    cell_sums = carried.groupBy(*cell_item_key).agg(
        *aliased_exprs(n_stores="count(*)", total="sum(tfidf)", first=sampled_store)
    )
    representatives = (
        members.filter(is_representative)
        .select(*STORE_KEY)
        .union(cell_sums.select("first", *GROUP_KEY))
        .distinct()
    )
    share_exprs = {
        "sum_tfidf": "total * tfidf / sum(tfidf)",
        "n_summed": "n_stores / count(*)",
    }
    return (
        lookup_join(
            sort_merge_join(carried, representatives, STORE_KEY),
            cell_sums,
            cell_item_key,
        )
        .select(
            "*",
            *aliased_exprs(
                **{
                    name: f"{expr} {window_clause(cell_item_key)}"
                    for name, expr in share_exprs.items()
                }
            ),
        )
        .groupBy(*STORE_KEY)
        .agg(
            *aliased_exprs(
                spoken="collect_list(struct(item_id, idf, tfidf, daily_qty, sum_tfidf, n_summed))"
            )
        )
    )


def _predict_from_representatives(
    vectors: DataFrame, rules: Rules, scratch: Scratch
) -> DataFrame:
    """Predict for every store from the cell sums. `n_peers` counts the representatives among its peers."""
    cell_assignments = nearest(
        mark_pivots(vectors), 1, Tiling(partners=PIVOTS)
    ).selectExpr(*STORE_KEY, "peer_id AS cell")
    # Stores that have no item in common with any pivot form a cell of their own.
    representatives = scratch.store(
        distribute_cell_sums(
            scratch.store(
                sort_merge_join(vectors, cell_assignments, STORE_KEY, "left").fillna(
                    "", "cell"
                )
            )
        )
    )
    zero_share_entries = "transform(cells, c -> struct(c.item_id, c.idf, c.tfidf, c.daily_qty, 0D AS sum_tfidf, 0D AS n_summed))"
    all_vectors = sort_merge_join(
        vectors, representatives, STORE_KEY, "left"
    ).selectExpr(
        "* EXCEPT (cells, spoken)",
        f"coalesce(spoken, {zero_share_entries}) AS cells",
        "spoken IS NOT NULL AS speaks",
    )
    tiling = Tiling(partners=ComparisonSide("speaks", "n_counted"))
    return predict(
        _filter_groups_with_stores(all_vectors, representatives),
        rules,
        tiling,
        summed=True,
    )


def _min_peers_required(
    peer_counts: DataFrame,
    estimates: DataFrame,
    audit: DataFrame,
    tolerance: float,
    sure: float,
) -> DataFrame:
    """Return per group the lowest `n_needed` where audited stores with at least that many peers reach accuracy `sure`."""
    comparison = sort_merge_join(
        audit,
        estimates.selectExpr(*STORE_ITEM_KEY, "pred_qty AS estimate"),
        STORE_ITEM_KEY,
        "left",
    )
    n_within_tolerance = (
        f"count_if(abs(estimate - pred_qty) <= {tolerance} * abs(max_daily_qty))"
    )
    cumulative_window = window_clause(GROUP_KEY, "n_peers DESC")
    return (
        sort_merge_join(comparison, peer_counts, STORE_KEY)
        .groupBy(*GROUP_KEY, "n_peers")
        .agg(*aliased_exprs(n_rows="count(*)", n_close=n_within_tolerance))
        .select(
            "*",
            *aliased_exprs(
                share=f"sum(n_close) {cumulative_window} / sum(n_rows) {cumulative_window}"
            ),
        )
        .filter(f"share >= {sure}")
        .groupBy(*GROUP_KEY)
        .agg(*aliased_exprs(n_needed="min(n_peers)"))
    )


def _filter_groups_with_stores(vectors: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep the vectors of groups that contain any of `stores`, adding the count of those stores as `n_counted`."""
    return lookup_join(
        vectors,
        stores.groupBy(*GROUP_KEY).agg(*aliased_exprs(n_counted="count(*)")),
        GROUP_KEY,
    )
