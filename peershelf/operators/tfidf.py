"""TF-IDF with stores as documents and items as terms.

An item has a high weight in a store that sells a lot of it while few comparable stores sell it at all. Every
window here spans the items of one store or of one group, so its size is bounded by the catalog.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from peershelf.config import Rules
from peershelf.functions import aliased_exprs
from peershelf.functions.numeric import inverse_store_frequency, term_frequency
from peershelf.functions.stats import window_clause, quantile
from peershelf.keys import GROUP_KEY, STORE_KEY
from peershelf.operators.joins import lookup_join
from peershelf.operators.skew import with_running_total

# A cleaned, non-null sales total counts as selling unless its daily quantity is known to be zero.
_IS_SELLING_EXPR = "(qty IS NOT NULL AND daily_qty IS DISTINCT FROM 0D)"


def compute_term_frequencies(
    totals: DataFrame,
    group_keys: Sequence[str] = GROUP_KEY,
    corpus_keys: Sequence[str] = GROUP_KEY,
) -> DataFrame:
    """Add `max_daily_qty` and `tf` per store and group, and the `counts_store` flag.

    `counts_store` is true on exactly one selling row per store and corpus, so that `compute_item_idf`
    can count distinct stores with a plain sum instead of another shuffle.
    """
    first_item_expr = f"min(if({_IS_SELLING_EXPR}, item_id, NULL)) {window_clause(['store_id', *corpus_keys])}"
    max_qty_expr = f"max(daily_qty) {window_clause(['store_id', *group_keys])}"
    flagged = totals.select(
        "*",
        *aliased_exprs(
            max_daily_qty=max_qty_expr, counts_store=f"item_id <=> {first_item_expr}"
        ),
    )
    return flagged.selectExpr(
        "*", f"{term_frequency('daily_qty', 'max_daily_qty')} AS tf"
    )


def with_idf(counts: DataFrame) -> DataFrame:
    """Add `idf` and `type_carry_rate` for items sold by `n_stores` out of `n_total` stores."""
    idf_expr = inverse_store_frequency("n_total", "n_stores")
    return counts.select(
        "*", *aliased_exprs(idf=idf_expr, type_carry_rate="n_stores / n_total")
    )


def compute_item_idf(
    frequencies: DataFrame,
    group_keys: Sequence[str] = GROUP_KEY,
    corpus_keys: Sequence[str] = GROUP_KEY,
) -> DataFrame:
    """Compute IDF and carry rate per group and item, with the selling store counts for the item and its corpus."""
    selling = frequencies.filter(_IS_SELLING_EXPR)
    counts = selling.groupBy(*group_keys, "item_id").agg(
        *aliased_exprs(n_stores="count(*)", n_counted="count_if(counts_store)")
    )
    return with_idf(
        counts.selectExpr(
            *group_keys,
            "item_id",
            f"sum(n_counted) {window_clause(corpus_keys)} AS n_total",
            "n_stores",
        )
    )


def with_idf_fence(
    item_idf: DataFrame, quantile_method: str, group_keys: Sequence[str] = GROUP_KEY
) -> DataFrame:
    """Add the group's IDF `q1`, `q3` and Tukey `upper_fence`, and flag outliers above the fence as `too_rare`."""
    q1, q3 = (
        quantile("idf", p, quantile_method, window_clause(group_keys))
        for p in (0.25, 0.75)
    )
    return (
        item_idf.select("*", *aliased_exprs(q1=q1, q3=q3))
        .selectExpr("*", "q3 + 1.5D * (q3 - q1) AS upper_fence")
        .selectExpr("*", "idf - upper_fence > 1e-9 AS too_rare")
    )


def summarize_idf_fences(item_idf: DataFrame, quantile_method: str) -> DataFrame:
    """Summarize each group's averaged and linear IDF quartiles, applied fence and number of dropped outliers."""
    return (
        with_idf_fence(item_idf, quantile_method)
        .groupBy("period_start", "store_type", "line_id")
        .agg(
            *aliased_exprs(
                n_items="count(*)",
                q1=quantile("idf", 0.25, "averaged"),
                q3=quantile("idf", 0.75, "averaged"),
                q1_linear=quantile("idf", 0.25, "linear"),
                q3_linear=quantile("idf", 0.75, "linear"),
                upper_fence="max(upper_fence)",
                n_dropped="count_if(too_rare)",
            )
        )
    )


def _exclude_online_items(items: DataFrame, rules: Rules) -> DataFrame:
    return items.filter(
        coalesce(~col("class_name").contains(rules.online_marker), lit(True))
    )


def get_in_store_items(items: DataFrame, rules: Rules) -> DataFrame:
    """Return `item_id` and `line_id` of in-store items with a non-null name."""
    return (
        _exclude_online_items(items, rules)
        .filter("item_name IS NOT NULL")
        .select("item_id", "line_id")
    )


def flag_terms(item_idf: DataFrame, items: DataFrame, rules: Rules) -> DataFrame:
    """Add the IDF fence and `is_term`, true for named in-store items that belong to the line and are not too rare.

    `n_cells` is the number of store-item pairs with sales in the whole group.
    """
    is_term = "shelved IS TRUE AND NOT too_rare AS is_term"
    n_cells = f"sum(n_stores) {window_clause(GROUP_KEY)} AS n_cells"
    return (
        with_idf_fence(item_idf.selectExpr("*", n_cells), rules.quartiles)
        .join(
            get_in_store_items(items, rules).selectExpr("*", "true AS shelved"),
            ["item_id", "line_id"],
            "left",
        )
        .selectExpr("* EXCEPT (shelved)", is_term)
    )


def compute_tfidf(frequencies: DataFrame, flagged_items: DataFrame) -> DataFrame:
    """Filter `frequencies` to the items flagged as terms and add `idf` and `tfidf`.

    `tfidf` is null unless it is positive; a store *carries* the items where it is not null. `n_stores` is the
    number of stores selling the item; `n_total` and `n_cells` give the size of the group's matrix.
    """
    terms = flagged_items.filter("is_term").selectExpr(
        *GROUP_KEY, "item_id", "idf", "n_stores", "n_total", "n_cells"
    )
    return lookup_join(frequencies, terms, ["item_id", *GROUP_KEY]).selectExpr(
        "*", "if(tf * idf > 0, tf * idf, NULL) AS tfidf"
    )


def compute_tfidf_lenient(
    frequencies: DataFrame, flagged_items: DataFrame, items: DataFrame, rules: Rules
) -> DataFrame:
    """Like `compute_tfidf`, but keep unnamed items and null or non-positive weights."""
    join_keys = ["item_id", "store_type", "period_start"]
    terms = (
        flagged_items.filter("NOT too_rare")
        .join(_exclude_online_items(items, rules), "item_id", "left_semi")
        .selectExpr(*join_keys, "idf")
    )
    return lookup_join(frequencies, terms, join_keys).selectExpr(
        "*", "tf * idf AS tfidf"
    )


def get_matrix_members(weights: DataFrame) -> DataFrame:
    """Return the distinct stores and items of each group, labeled by `axis`."""
    return weights.selectExpr(
        *GROUP_KEY, "stack(2, 'store', store_id, 'item', item_id) AS (axis, member_id)"
    ).distinct()


def index_matrix_members(members: DataFrame) -> DataFrame:
    """Add `position`, a 1-based index per group and axis in id order, and the row label `matrix_key` for stores."""
    return (
        with_running_total(members, [*GROUP_KEY, "axis"], ["member_id"])
        .select(
            "*",
            *aliased_exprs(
                position="int(running)",
                matrix_key="if(axis = 'store', concat('A_', running), NULL)",
            ),
        )
        .drop("running", "total")
    )


def to_matrix(weights: DataFrame) -> DataFrame:
    """Pivot to one row per store, with a `weights` array aligned to the group's `item_ids` and null where not carried."""
    group_items = weights.groupBy(*GROUP_KEY).agg(
        *aliased_exprs(item_ids="sort_array(collect_set(item_id))")
    )
    store_weights = weights.groupBy(*STORE_KEY).agg(
        *aliased_exprs(
            n_carried="count(*)",
            carried="map_from_entries(collect_list(struct(item_id, tfidf)))",
        )
    )
    return lookup_join(store_weights, group_items, GROUP_KEY).selectExpr(
        *STORE_KEY,
        "n_carried",
        "item_ids",
        "transform(item_ids, item -> try_element_at(carried, item)) AS weights",
    )


def from_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot the output of `to_matrix` to one row per store and carried item."""
    cells = matrix.selectExpr(
        *STORE_KEY, "inline(arrays_zip(item_ids, weights)) AS (item_id, tfidf)"
    )
    return cells.filter("tfidf IS NOT NULL")
