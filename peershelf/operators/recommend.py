"""Assortment recommendations from item scores: which items to keep and which to swap.

Items are ranked within a *shelf*, one subclass (or class) in one store, so that swaps preserve assortment breadth.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peershelf.config import Rules
from peershelf.functions import aliased_exprs
from peershelf.functions.numeric import rounded
from peershelf.functions.stats import window_clause, quantile
from peershelf.keys import (
    GROUP_KEY,
    STORE_KEY,
    STORE_ITEM_KEY,
    STORE_LINE_KEY,
    TYPE_LINE_KEY,
)
from peershelf.operators.joins import lookup_join, sort_merge_join
from peershelf.operators.skew import with_running_total
from peershelf.operators.stock import spared


def _rank(df: DataFrame, order_by: str, rules: Rules) -> DataFrame:
    return df.withColumn(
        "rank",
        expr(
            f"row_number() {window_clause([*STORE_KEY, rules.shelf_column], order_by)}"
        ),
    )


def _with_profit(df: DataFrame, prices: DataFrame, how: str) -> DataFrame:
    margins = prices.selectExpr("item_id", "region_id", "price - cost AS margin")
    with_margin = lookup_join(df, margins, ["item_id"], how, nullable=["region_id"])
    return with_margin.selectExpr("*", "margin * pred_qty AS pred_profit")


def select_best_items(scores: DataFrame) -> DataFrame:
    """Return carried items that are predicted top sellers with `pred_qty` above the store's third quartile `q3`."""
    return (
        scores.filter("carried = 1")
        .selectExpr(
            "*",
            f"{quantile('pred_qty', 0.75, 'averaged', window_clause(STORE_KEY))} AS q3",
        )
        .filter("predicted = 1 AND pred_qty > q3")
    )


def rank_candidates(
    scores: DataFrame,
    prices: DataFrame,
    carry_rates: DataFrame,
    excluded_items: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Rank each shelf's candidate additions by descending predicted quantity.

    Candidates are predicted top sellers that the store does not carry, that are available in its region, that meet
    the minimum carry rate for its store type and that are not in `excluded_items`.
    """
    common_items = carry_rates.filter(f"carry_rate >= {rules.min_carry_rate}").select(
        *TYPE_LINE_KEY, "item_id", "carry_rate"
    )
    candidates = scores.filter("predicted = 1 AND carried = 0").join(
        excluded_items, "item_id", "left_anti"
    )
    eligible = lookup_join(
        _with_profit(candidates, prices, "inner"),
        common_items,
        ["item_id", *TYPE_LINE_KEY],
    )
    return _rank(eligible, "pred_qty DESC, item_id", rules)


def rank_weakest_items(scores: DataFrame, prices: DataFrame, rules: Rules) -> DataFrame:
    """Rank each shelf's carried items by ascending actual sales, then by ascending predicted profit."""
    carried = _with_profit(scores.filter("carried = 1"), prices, "left")
    return _rank(carried, "real_qty, pred_profit NULLS FIRST, item_id", rules)


def pair_swaps(weakest: DataFrame, candidates: DataFrame, rules: Rules) -> DataFrame:
    """Pair each shelf's k-th weakest item with its k-th best candidate, if the sales gain exceeds `rules.min_gain`.

    The gain must hold against both predicted and actual sales of the outgoing item. Rejected pairs are not rematched.
    """
    join_keys = [*STORE_KEY, rules.shelf_column, "rank"]

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {
                column: f"{prefix}_{column}"
                for column in df.columns
                if column not in join_keys
            }
        )

    return (
        sort_merge_join(
            prefix_columns(weakest, "out"),
            prefix_columns(candidates, "in"),
            [*STORE_KEY, "rank"],
            nullable=[rules.shelf_column],
        )
        .filter(
            f"round(in_pred_qty - greatest(out_pred_qty, out_real_qty), 9) > {rules.min_gain}"
        )
        .selectExpr(
            "*",
            "coalesce(round(in_pred_profit - out_pred_profit, 4) > 0, false) AS profit_up",
        )
    )


def pair_profitable_swaps(
    weakest: DataFrame, candidates: DataFrame, rules: Rules
) -> DataFrame:
    """Exclude items with a high `sell_through`, rerank the rest and return only swaps that increase profit."""
    removable = _rank(
        weakest.filter(f"NOT {spared(rules.sell_through_limit)}"), "rank", rules
    )
    return pair_swaps(removable, candidates, rules).filter("profit_up")


def compute_shelf_limits(candidates: DataFrame, rules: Rules) -> DataFrame:
    """Compute the candidate count and maximum predicted quantity for each shelf that has candidates."""
    return candidates.groupBy(*STORE_KEY, rules.shelf_column).agg(
        *aliased_exprs(n_candidates="count(*)", max_pred_qty="max(pred_qty)")
    )


def with_max_candidate_count(limits: DataFrame) -> DataFrame:
    """Add `n_most`, the maximum candidate count across all shelves of the store type and line."""
    return lookup_join(
        limits,
        limits.groupBy(*GROUP_KEY).agg(*aliased_exprs(n_most="max(n_candidates)")),
        GROUP_KEY,
    )


def filter_replaceable_items(
    weakest: DataFrame, limits: DataFrame, rules: Rules
) -> DataFrame:
    """Keep carried items whose predicted and actual sales do not exceed the shelf's best candidate prediction."""
    return sort_merge_join(
        weakest, limits, STORE_KEY, nullable=[rules.shelf_column]
    ).filter("round(greatest(pred_qty, real_qty), 9) <= round(max_pred_qty, 9)")


def advice(swaps: DataFrame, best_items: DataFrame) -> DataFrame:
    """Union incoming swap items ("add") and best items ("keep") into one recommendation list."""
    additions = swaps.selectExpr(
        *STORE_KEY,
        "in_item_id AS item_id",
        "'add' AS kind",
        "in_pred_qty AS pred_qty",
        "double(NULL) AS real_qty",
    )
    return additions.unionByName(
        best_items.selectExpr(*STORE_ITEM_KEY, "'keep' AS kind", "pred_qty", "real_qty")
    )


def compute_assortment_profile(sales: DataFrame) -> DataFrame:
    """Compute `reach` (share of stores selling it) and `mean_share` (of a store's units) for each item in a group.

    Stores that do not sell the item count with a share of 0.
    """
    share = f"qty / sum(qty) {window_clause(STORE_KEY)}"
    is_first_item = f"item_id = min(item_id) {window_clause(STORE_KEY)}"
    n_total = f"sum(n_counted) {window_clause(GROUP_KEY)}"
    return (
        sales.select(
            *GROUP_KEY,
            "item_id",
            *aliased_exprs(share=share, counts_store=is_first_item),
        )
        .groupBy(*GROUP_KEY, "item_id")
        .agg(
            *aliased_exprs(
                n_stores="count(*)",
                shares="sum(share)",
                n_counted="count_if(counts_store)",
            )
        )
        .select(
            *GROUP_KEY,
            "item_id",
            *aliased_exprs(
                reach=f"n_stores / {n_total}", mean_share=f"shares / {n_total}"
            ),
        )
    )


def starter_ranges(
    target_stores: DataFrame,
    common_items: DataFrame,
    prices: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    """For each target store, rank its group's `common_items` that are available in its region by mean share.

    Items are ranked once per group and region before being joined to the stores.
    """
    region_keys = [*GROUP_KEY, "region_id"]
    rank_expr = f"row_number() {window_clause(region_keys, rounded('mean_share', 9) + ' DESC, item_id')}"
    regional_items = common_items.join(
        prices.select("item_id", "region_id"), "item_id"
    ).select("*", *aliased_exprs(rank=rank_expr))
    assortments = lookup_join(
        target_stores, regional_items, TYPE_LINE_KEY, nullable=["region_id"]
    )
    with_sales = sort_merge_join(
        assortments, sales.select(*STORE_ITEM_KEY, "qty"), STORE_ITEM_KEY, "left"
    )
    return with_sales.selectExpr(
        *STORE_ITEM_KEY,
        "rank",
        "reach",
        "mean_share",
        "qty IS NOT NULL AS already_sold",
    )


def compute_demand_change(swaps: DataFrame) -> DataFrame:
    """Count additions and removals and sum the daily units gained and lost per supply region, line and item."""
    unpivoted = swaps.selectExpr(
        "in_region_id AS region_id",
        "line_id",
        "stack(2, in_item_id, true, in_pred_qty, out_item_id, false, out_real_qty) AS (item_id, incoming, qty)",
    )
    return unpivoted.groupBy("region_id", "line_id", "item_id").agg(
        *aliased_exprs(
            n_in="count_if(incoming)",
            n_out="count_if(NOT incoming)",
            qty_gained="sum(if(incoming, qty, 0D))",
            qty_lost="sum(if(incoming, 0D, qty))",
        )
    )


def enrich_swaps(
    swaps: DataFrame, stores: DataFrame, items: DataFrame, rules: Rules
) -> DataFrame:
    """Add store and item names to swaps and number them by `position` within each `rule`, store type and line.

    Line and class are those of the outgoing item. A missing name stays null and sorts first.
    """
    hierarchy_cols = [
        name for name in ("line_name", "class_name") if name != rules.shelf_column
    ]
    enriched = (
        swaps.join(stores.select("store_id", "store_name"), "store_id", "left")
        .join(
            items.selectExpr(
                "item_id AS out_item_id", "item_name AS out_item_name", *hierarchy_cols
            ),
            "out_item_id",
            "left",
        )
        .join(
            items.selectExpr("item_id AS in_item_id", "item_name AS in_item_name"),
            "in_item_id",
            "left",
        )
    )
    numbered = with_running_total(
        enriched,
        ["rule", *TYPE_LINE_KEY],
        ["store_id", "class_name", rules.shelf_column, "rank"],
    )
    return numbered.selectExpr(
        *(
            "rule",
            *TYPE_LINE_KEY,
            "running AS position",
            "store_id",
            "store_name",
            *hierarchy_cols,
            rules.shelf_column,
            "rank",
        ),
        *("out_item_id", "out_item_name", "in_item_id", "in_item_name"),
        *(
            "out_real_qty",
            "out_pred_qty",
            "in_pred_qty",
            "out_pred_profit",
            "in_pred_profit",
        ),
    )


def advice_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two recommendation lists, returning both kinds and quantities and a `change`: new, withdrawn, switched or same."""
    join_keys = [*STORE_LINE_KEY, "item_id"]

    def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
        return df.selectExpr(
            *join_keys, f"kind AS kind_{suffix}", f"pred_qty AS pred_qty_{suffix}"
        )

    change_expr = """CASE WHEN kind_before IS NULL THEN 'new' WHEN kind_after IS NULL THEN 'withdrawn'
        WHEN kind_before != kind_after THEN 'switched' ELSE 'same' END AS change"""
    joined = suffix_columns(before, "before").join(
        suffix_columns(after, "after"), join_keys, "full"
    )
    return joined.selectExpr(
        *TYPE_LINE_KEY,
        "store_id",
        "item_id",
        "kind_before",
        "kind_after",
        "pred_qty_before",
        "pred_qty_after",
        change_expr,
    )


def build_store_funnel(
    store_types: DataFrame, stages: Mapping[str, DataFrame], recommendations: DataFrame
) -> DataFrame:
    """Return `n_add`, `n_keep` and the first failed funnel stage (`outcome`) for each store in `store_types`.

    `stages` maps each stage name to the stores that passed it. Stores that pass all get "advised" or "nothing_listed".
    """
    tagged_dfs = [
        df.selectExpr(*STORE_LINE_KEY, f"'{name}' AS mark")
        for name, df in {"typed": store_types, **stages}.items()
    ]
    failure_cases = " ".join(
        f"WHEN NOT bool_or(mark = '{name}') THEN '{name}'" for name in stages
    )
    return (
        reduce(
            DataFrame.union,
            tagged_dfs,
            recommendations.selectExpr(*STORE_LINE_KEY, "kind AS mark"),
        )
        .groupBy(*STORE_LINE_KEY)
        .agg(
            *aliased_exprs(
                typed="bool_or(mark = 'typed')",
                outcome=f"CASE {failure_cases} WHEN bool_or(mark IN ('add', 'keep')) THEN 'advised' ELSE 'nothing_listed' END",
                n_add="count_if(mark = 'add')",
                n_keep="count_if(mark = 'keep')",
            )
        )
        .filter("typed")
        .drop("typed")
    )
