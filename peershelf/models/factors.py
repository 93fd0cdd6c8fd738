"""A low-rank model that predicts the term frequency of any store and item without pairwise store comparisons.

    tf(store, item) = level(item) + factors(store) . factors(item)

Stores and items get separate IDs for each type and line, so one MLlib ALS job fits the models of all groups. Items
that a store does not carry are treated as missing, not zero.
"""

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.functions.stats import window_clause
from peershelf.keys import GROUP_KEY, STORE_KEY, STORE_ITEM_KEY
from peershelf.operators.joins import lookup_join, sort_merge_join
from peershelf.operators.skew import with_running_total
from peershelf.sources.scratch import materialize


@dataclass(frozen=True)
class AlsConfig:
    """ALS hyperparameters.

    ALS runs one task per block. `blocks` affects the random initialisation, so it is never scaled with input size.
    With the default penalty and iterations, a different initialisation changes the average prediction by about 0.001.
    """

    rank: int = 4
    penalty: float = 0.07
    iterations: int = 20
    blocks: int = 8
    seed: int = 123

    def fit(self, observed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the store `factors`, and the item `level` (bias) and `factors`. Scans `observed` multiple times."""
        entities = materialize(_assign_als_ids(observed), "members")
        stores = entities.filter("axis = 'store'").selectExpr(
            *GROUP_KEY, "member_id AS store_id", "id AS user"
        )
        # Smooth the level of rare items by adding one pseudo-observation at the group mean.
        level_expr = f"(tf + sum(tf) {window_clause(GROUP_KEY)} / sum(n) {window_clause(GROUP_KEY)}) / (n + 1)"
        items = entities.filter("axis = 'item'").selectExpr(
            *GROUP_KEY,
            "member_id AS item_id",
            "id AS item",
            f"round({level_expr}, 9) AS level",
        )

        if observed.isEmpty():
            return tuple(
                df.selectExpr("*", "array(0D) AS factors").drop("user", "item")
                for df in (stores, items)
            )
        indexed = lookup_join(
            observed.join(stores, STORE_KEY), items, ["item_id", *GROUP_KEY]
        )
        model = ALS(
            rank=self.rank,
            regParam=self.penalty,
            maxIter=self.iterations,
            seed=self.seed,
            numUserBlocks=self.blocks,
            numItemBlocks=self.blocks,
        ).fit(indexed.selectExpr("user", "item", "tf - level AS rating"))

        def join_factors(df: DataFrame, factors: DataFrame, id_col: str) -> DataFrame:
            factors_by_id = factors.selectExpr(
                f"id AS {id_col}", "CAST(features AS array<double>) AS factors"
            )
            return df.join(factors_by_id, id_col).drop(id_col)

        return join_factors(stores, model.userFactors, "user"), join_factors(
            items, model.itemFactors, "item"
        )


def _assign_als_ids(observed: DataFrame) -> DataFrame:
    """Return each group's stores and items with their count `n`, summed `tf` and a deterministic integer ALS `id`."""
    entities = (
        observed.selectExpr(
            *GROUP_KEY,
            "tf",
            "stack(2, 'store', store_id, 'item', item_id) AS (axis, member_id)",
        )
        .groupBy("member_id", *GROUP_KEY, "axis")
        .agg(*aliased_exprs(n="count(*)", tf="sum(tf)"))
    )
    indexed = with_running_total(entities, ["axis"], [*GROUP_KEY, "member_id"])
    return indexed.selectExpr(*entities.columns, "int(running) AS id")


def complete_matrix(
    observed: DataFrame, stores: DataFrame, items: DataFrame
) -> DataFrame:
    """Return `pred_tf` for every store-item pair in each group, with `real_tf` where the store carries the item."""
    items_by_group = items.groupBy(*GROUP_KEY).agg(
        *aliased_exprs(
            items="collect_list(struct(item_id, level, factors AS item_factors))"
        )
    )
    prediction_expr = "aggregate(zip_with(factors, item_factors, (a, b) -> a * b), level, (total, term) -> total + term)"
    store_items = lookup_join(stores, items_by_group, GROUP_KEY).selectExpr(
        *STORE_KEY, "factors", "inline(items)"
    )
    return sort_merge_join(
        store_items.selectExpr(*STORE_ITEM_KEY, f"{prediction_expr} AS pred_tf"),
        observed,
        STORE_ITEM_KEY,
        "left",
    ).selectExpr(
        *STORE_ITEM_KEY, "int(tf IS NOT NULL) AS carried", "tf AS real_tf", "pred_tf"
    )


DEFAULT_ALS_CONFIG = AlsConfig()
