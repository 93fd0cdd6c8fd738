"""Item IDF, TF-IDF weights and the store-by-item matrix."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import DEFAULT_RULES, DEFAULT_SCHEDULE, Rules
from peershelf.functions import aliased_exprs
from peershelf.keys import STORE_ITEM_KEY
from peershelf.operators import masterdata, tfidf
from peershelf.operators.item_groups import group_items
from peershelf.operators.joins import lookup_join
from peershelf.plans.flow import ITEM_KEY, CappedSalesPipeline, Outputs, SalesPipeline
from peershelf.sources.scratch import materialize

HIERARCHY_LEVELS = ("large_id", "line_id", "class_id", "subclass_id")
_GROUP_KEY = ["period_start", "store_type", "line_id"]
_WEIGHT_COLUMNS = ["daily_qty", "max_daily_qty", "tf", "idf", "tfidf"]


def item_idf(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each item's IDF and carry rate per store type."""
    idf_df = tfidf.compute_item_idf(
        tfidf.compute_term_frequencies(
            SalesPipeline.open(spark, data_dir, periods, rules).totals
        )
    )
    return idf_df.selectExpr(
        *_GROUP_KEY, "item_id", "n_total", "n_stores", "idf", "type_carry_rate"
    )


def idf_fences(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the IDF outlier fence per store type and product line. Items above it are too rare to be informative."""
    return tfidf.summarize_idf_fences(
        item_idf(spark, data_dir, periods=periods, rules=rules), rules.quartiles
    )


def store_item_tfidf(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the TF-IDF weights of the items each store carries."""
    return SalesPipeline.open(spark, data_dir, periods, rules).weights.selectExpr(
        "period_start", *ITEM_KEY, *_WEIGHT_COLUMNS
    )


def tfidf_by_promo(
    spark: SparkSession,
    data_dir: str,
    *,
    level: str = "line_id",
    grouping: str | None = None,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute TF-IDF per store, item and promotion with the second pipeline: capped sales, item sets not exploded.

    `level` is the item hierarchy level within which the best seller and the IDF fence are determined.
    IDF itself is computed over all stores of the same type. `grouping` overrides `level`: it is the path to a Parquet
    table mapping `item_id` to `group_id`, supplied by planners or written by `item_sales_groups`. Unmapped items
    form one additional group.
    """
    if level not in HIERARCHY_LEVELS:
        raise ValueError(f"level must be one of {HIERARCHY_LEVELS}, got {level!r}")
    sales = CappedSalesPipeline.open(spark, data_dir, periods, rules)
    items_df = sales.chain.items
    totals_df = sales.totals
    if grouping:
        level = "group_id"
        totals_df = lookup_join(
            totals_df,
            masterdata.deduplicate_item_groups(spark.read.parquet(grouping)),
            ["item_id"],
            "left",
        )
    elif level not in totals_df.columns:
        totals_df = totals_df.join(items_df.select("item_id", level), "item_id")
    corpus_key = ["store_type", "period_start"]
    group_key = [*corpus_key, level]
    tf_df = materialize(
        tfidf.compute_term_frequencies(totals_df, group_key, corpus_key), "promo_totals"
    )
    idf_df = materialize(
        tfidf.with_idf_fence(
            tfidf.compute_item_idf(tf_df, group_key, corpus_key), "linear", group_key
        ),
        "rarity",
    )
    weights_df = tfidf.compute_tfidf_lenient(tf_df, idf_df, items_df, rules)
    return weights_df.selectExpr("period_start", *ITEM_KEY, "promo", *_WEIGHT_COLUMNS)


def item_sales_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster items across all product lines by their sales per store, and write the result to `item_groups`.

    Each item is linked to the item whose per-store share of units sold correlates best with its own.
    """
    sales_df = CappedSalesPipeline.open(spark, data_dir, [period], rules).totals.filter(
        "qty > 0"
    )
    # Deduplicate: a store's totals are repeated for each of its store types.
    deduplicated_df = sales_df.groupBy("store_id", "item_id", "line_id").agg(
        *aliased_exprs(qty="max(qty)")
    )
    return (
        Outputs(spark, output_dir)
        .table("item_groups", ())
        .replace(group_items(deduplicated_df))
    )


def matrix_index(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return contiguous row (store) and column (item) indices for the matrix of each store type and product line."""
    members_df = materialize(
        tfidf.get_matrix_members(
            SalesPipeline.open(spark, data_dir, periods, rules).weights
        ),
        "members",
    )
    return tfidf.index_matrix_members(members_df).selectExpr(
        *_GROUP_KEY, "axis", "member_id", "position", "matrix_key"
    )


def tfidf_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a period's TF-IDF weights as one array per store, in the item order of `matrix_index`."""
    weights_df = SalesPipeline.open(spark, data_dir, [period], rules).weights
    matrix_df = tfidf.to_matrix(weights_df.selectExpr(*STORE_ITEM_KEY, "tfidf"))
    return matrix_df.selectExpr(
        "store_type", "line_id", "store_id", "n_carried", "weights"
    )
