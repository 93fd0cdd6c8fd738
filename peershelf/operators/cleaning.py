"""Clean the sales mart: expand sets into components, tag promotions and remove bulk-purchase outliers.

The functions take mart rows or the output of `tally`, joined with the item and store `profiles`. In both cases, `n`
is the number of receipts a row represents.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peershelf.config import Rules
from peershelf.functions import aliased_exprs
from peershelf.functions.calendar import month_of
from peershelf.functions.stats import (
    window_clause,
    weighted_mean,
    weighted_sd,
    weighted_sd_from_mean,
)
from peershelf.keys import GROUP_KEY, STORE_KEY, STORE_ITEM_KEY
from peershelf.operators.joins import lookup_join
from peershelf.operators.mart import with_daily_rates
from peershelf.operators.skew import ranked_quantile_sql, with_running_total

# A receipt row is compared with the store's other sales of the same class under the same promotion.
OUTLIER_GROUP_KEY = ["store_id", "class_id", "promo", *GROUP_KEY]
MEASURES = ["qty", "amt"]
# Prevents floating-point noise from rejecting a value that lies exactly on an outlier threshold.
FENCE_TOLERANCE = 1e-6


def tally(receipts: DataFrame) -> DataFrame:
    """Aggregate rows that differ only in `receipt_id`, counting them in `n`.

    Outlier tests use only quantities and amounts, which repeat often: the more a store sells, the more map-side
    aggregation reduces its rows.
    """
    group_cols = [column for column in receipts.columns if column != "receipt_id"]
    return receipts.groupBy(*group_cols).agg(*aliased_exprs(n="count(*)"))


def with_promo(df: DataFrame, any_month: bool = False) -> DataFrame:
    """Add `promo`: the item's promotion in the month of the sale, or in any month if `any_month` is set."""
    promo_expr = "promo_ever" if any_month else f"promos[{month_of('period_start')}]"
    return df.selectExpr("*", f"coalesce({promo_expr}, 'NONE') AS promo")


def expand_sets(df: DataFrame, split_amount: bool = False) -> DataFrame:
    """Explode each sold set into its components for the store's region; other rows pass through unchanged.

    Adds `sold_item_id` and `from_set`. Line, class and promotion remain those of the sold item, and nested sets
    are not expanded recursively.
    """
    components = "recipes[coalesce(region_id, '')]"
    return df.selectExpr("*", f"inline_outer({components})").selectExpr(
        "* EXCEPT (item_id, qty, amt, recipes, component_id, factor)",
        "item_id AS sold_item_id",
        "coalesce(component_id, item_id) AS item_id",
        "component_id IS NOT NULL AS from_set",
        "qty * coalesce(factor, 1D) AS qty",
        (
            f"amt / coalesce(array_size({components}), 1) AS amt"
            if split_amount
            else "amt"
        ),
    )


def resolve_component_names(expanded: DataFrame, items: DataFrame) -> DataFrame:
    """Look up each component's own `item_name`, falling back to the name of its set."""
    item_names = items.selectExpr("item_id", "item_name AS own_name")
    return (
        lookup_join(expanded, item_names, ["item_id"], "left")
        .withColumn("item_name", expr("coalesce(own_name, item_name)"))
        .drop("own_name")
    )


def compute_component_totals(expanded: DataFrame) -> DataFrame:
    """Sum the units sold directly, the units sold in sets and their combined amount per group and item."""
    return expanded.groupBy("period_start", "store_type", "line_id", "item_id").agg(
        *aliased_exprs(
            direct_qty="coalesce(sum(qty) FILTER (WHERE NOT from_set), 0D)",
            set_qty="coalesce(sum(qty) FILTER (WHERE from_set), 0D)",
            amt="round(coalesce(sum(amt), 0D), 6)",
        )
    )


def compute_group_moments(df: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of quantity and amount per outlier group."""
    means = {f"{measure}_mean": weighted_mean(measure, "n") for measure in MEASURES}
    stddevs = {f"{measure}_sd": weighted_sd(measure, "n") for measure in MEASURES}
    return df.groupBy(*OUTLIER_GROUP_KEY).agg(*aliased_exprs(**means, **stddevs))


def join_moments(df: DataFrame, moments: DataFrame) -> DataFrame:
    """Inner join rows to the `moments` of their outlier group. The join is null-safe on `class_id`."""
    return lookup_join(df, moments, [*STORE_KEY, "promo"], nullable=["class_id"])


def with_moments(df: DataFrame, colocated: bool = False) -> DataFrame:
    """Add the moments of each row's outlier group, using a window if stores are `colocated` and a join otherwise."""
    if not colocated:
        return join_moments(df, compute_group_moments(df))
    group_window = window_clause(OUTLIER_GROUP_KEY)
    means = {
        f"{measure}_mean": weighted_mean(measure, "n", group_window)
        for measure in MEASURES
    }
    stddevs = {
        f"{measure}_sd": weighted_sd_from_mean(
            f"{measure}_mean", measure, "n", group_window
        )
        for measure in MEASURES
    }
    return df.select("*", *aliased_exprs(**means)).select(
        "*", *aliased_exprs(**stddevs)
    )


def compute_group_statistics(df: DataFrame, colocated: bool = False) -> DataFrame:
    """Compute the row count and the mean, standard deviation and quartiles of each measure per outlier group."""
    ranked = df.selectExpr(*OUTLIER_GROUP_KEY, "n", *MEASURES)
    statistics = {"n_rows": "sum(n)"}
    for measure, tiebreaker in (MEASURES, MEASURES[::-1]):
        # Break ties by the other measure so that the rows of a very common value can spread over several slices.
        ranked = with_running_total(
            ranked,
            OUTLIER_GROUP_KEY,
            [measure, tiebreaker],
            f"nvl2({measure}, n, 0)",
            colocated,
        )
        rank_cols = {"running": f"{measure}_running", "total": f"{measure}_total"}
        ranked = ranked.withColumnsRenamed(rank_cols)
        statistics |= {
            f"{measure}_mean": weighted_mean(measure, "n"),
            f"{measure}_sd": f"{weighted_sd(measure, 'n')} * int(min({measure}) < max({measure}))",
            f"{measure}_q1": ranked_quantile_sql(measure, 0.25, **rank_cols),
            f"{measure}_q3": ranked_quantile_sql(measure, 0.75, **rank_cols),
        }
    return ranked.groupBy(*OUTLIER_GROUP_KEY).agg(*aliased_exprs(**statistics))


def is_outlier(measure: str, rules: Rules) -> str:
    """Return a SQL predicate for a value too far from its group's mean; null if the value or a moment is null."""
    return f"abs({measure} - {measure}_mean) > {rules.outlier_sigmas} * {measure}_sd + {FENCE_TOLERANCE}"


def flag_outliers(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `qty_out`, `amt_out` and `kept`. `df` must already have the group moments."""
    default_flag = not rules.keep_untestable
    flags = {
        f"{measure}_out": f"coalesce({is_outlier(measure, rules)}, {default_flag})"
        for measure in MEASURES
    }
    return df.select("*", *aliased_exprs(**flags)).selectExpr(
        "*", "NOT (qty_out OR amt_out) AS kept"
    )


def flag_outliers_capped(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `kept` using the capped outlier rule, which keeps rows whose test evaluates to null.

    Free-unit promotions encourage large purchases, so they use the standard deviation test; other sales use a fixed cap.
    """
    is_any_outlier = " OR ".join(is_outlier(measure, rules) for measure in MEASURES)
    is_removed = (
        f"if(promo IN ('B1G1', 'B2G1'), {is_any_outlier}, qty > {rules.unit_cap})"
    )
    return df.selectExpr("*", f"{is_removed} IS NOT TRUE AS kept")


def item_totals(flagged: DataFrame) -> DataFrame:
    """Compute totals and daily rates of the kept rows for every item a store sold.

    An item whose rows were all outliers has null totals: it counts as sold, but not as carried.
    """
    return with_daily_rates(
        flagged.filter("qty IS NOT NULL")
        .groupBy(*STORE_ITEM_KEY, "sale_days")
        .agg(
            *aliased_exprs(
                **{
                    measure: f"sum(if(kept, n * {measure}, NULL))"
                    for measure in MEASURES
                }
            )
        )
    )


def get_cleaned_sales(totals: DataFrame) -> DataFrame:
    """Return the `item_totals` rows that still have a quantity after outlier removal."""
    key_cols = ["period_start", "store_type", "line_id", "store_id", "item_id"]
    return totals.filter("qty IS NOT NULL").selectExpr(
        *key_cols, "sale_days", *MEASURES, "daily_qty", "daily_amt"
    )


def promo_totals(flagged: DataFrame) -> DataFrame:
    """Compute totals and daily rates of the kept rows per item and promotion, for stores with known operating days."""
    return with_daily_rates(
        flagged.filter("kept AND sale_days IS NOT NULL")
        .groupBy(*STORE_ITEM_KEY, "promo", "sale_days")
        .agg(
            *aliased_exprs(
                **{measure: f"coalesce(sum(n * {measure}), 0D)" for measure in MEASURES}
            )
        )
    )
