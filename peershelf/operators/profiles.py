"""Denormalized lookup tables for enriching sales, with one row per item and one row per store.

Product lines, promotions, recipes, store types, regions and operating days all have different join keys. Joining them
to the sales separately would take seven lookups per row, three of them shuffles once the store tables are too large to
broadcast. Storing them as map columns in two profiles takes two lookups and at most one shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.operators.joins import lookup_join
from peershelf.operators.mart import count_sale_days
from peershelf.operators.masterdata import PROMO_KINDS, first_active_promo_sql
from peershelf.tuning import spread


def item_profiles(
    items: DataFrame,
    promo_calendar: DataFrame,
    recipes: DataFrame | None = None,
    discount_first: bool = False,
) -> DataFrame:
    """Build one row per item with its line, class, name, `promos` by month, `promo_ever` and optional `recipes` by region.

    `promo_ever` is the highest-precedence promotion across all months, with discounts first. A recipe with a null
    region uses the empty string as its map key.
    """
    promos = promo_calendar.groupBy("item_id").agg(
        *aliased_exprs(
            promos=_collect_map_sql(
                "yyyymm", "promo_disc_first" if discount_first else "promo"
            ),
            promo_ever=first_active_promo_sql(
                {kind: f"max({kind})" for kind in reversed(PROMO_KINDS)}
            ),
        )
    )
    tables = [items.selectExpr("item_id", "line_id", "class_id", "item_name"), promos]
    if recipes is not None:
        recipes_by_region = recipes.groupBy("item_id", "region_id").agg(
            *aliased_exprs(recipe="collect_list(struct(component_id, factor))")
        )
        tables.append(
            recipes_by_region.groupBy("item_id").agg(
                *aliased_exprs(
                    recipes=_collect_map_sql("coalesce(region_id, '')", "recipe")
                )
            )
        )
    return _full_outer_join_via_union("item_id", tables)


def store_profiles(
    store_types: DataFrame, day_masks: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Build one row per store with its `types` by line, operating `days` by period and, if `stores` is given, its region."""
    types_by_line = store_types.groupBy("store_id", "line_id").agg(
        *aliased_exprs(listed="collect_list(store_type)")
    )
    tables = [
        types_by_line.groupBy("store_id").agg(
            *aliased_exprs(types=_collect_map_sql("line_id", "listed"))
        ),
        count_sale_days(day_masks)
        .groupBy("store_id")
        .agg(*aliased_exprs(days=_collect_map_sql("period_start", "sale_days"))),
    ]
    if stores is not None:
        tables.append(stores.selectExpr("store_id", "region_id"))
    return _full_outer_join_via_union("store_id", tables)


def join_profiles(
    df: DataFrame, items: DataFrame, stores: DataFrame, colocated: bool = False
) -> DataFrame:
    """Add both profiles, `sale_days` and `store_type`. Each row is repeated once per type of its store in its product line.

    Set `colocated` if `df` is already partitioned by store, to avoid reshuffling it.
    """
    # If the profiles stayed partitioned by store, Spark would reshuffle `df` to match their partition count.
    joined = (
        df.join(spread(stores), "store_id")
        if colocated
        else lookup_join(df, stores, ["store_id"])
    )
    return lookup_join(joined, items, ["item_id"]).selectExpr(
        "* EXCEPT (days, types)",
        "days[period_start] AS sale_days",
        "explode(types[line_id]) AS store_type",
    )


def _collect_map_sql(key: str, value: str) -> str:
    return f"map_from_entries(collect_list(struct({key}, {value})))"


def _full_outer_join_via_union(key: str, tables: list[DataFrame]) -> DataFrame:
    """Full outer join tables that each have one row per `key`, using a union and an aggregation.

    Spark estimates the size of a join as the product of its inputs, but that of a union as their sum, so it
    can still tell when the result is small enough to broadcast.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return unioned.groupBy(key).agg(
        *aliased_exprs(
            **{name: f"first({name}, true)" for name in unioned.columns if name != key}
        )
    )
