"""Store similarity queries within each store type and product line."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import DEFAULT_RULES, DEFAULT_SCHEDULE, Rules, Schedule
from peershelf.keys import TYPE_LINE_KEY
from peershelf.models.clusters import cluster_stores, compute_sales_mix
from peershelf.operators import cells, similarity
from peershelf.operators.approximate import approximate_nearest
from peershelf.operators.components import find_connected_components
from peershelf.plans.flow import Outputs, Peers, SalesPipeline
from peershelf.plans.training.tables import write_peer_list

_NEIGHBOUR_COLUMNS = [*TYPE_LINE_KEY, "store_id", "rank", "peer_id", "cosine"]


def store_cosine(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return all store pairs whose cosine similarity meets the lowest threshold, with their common item count."""
    peers = Peers.open(spark, data_dir, [period], rules)
    if rules.cosine == "full":
        return cells.similar_pairs(peers.vectors, rules).drop("period_start")
    return similarity.find_similar_pairs(peers.fresh_vectors, rules).drop(
        "period_start"
    )


def store_cosine_full(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return similar store pairs by full-vector cosine, which penalises unshared items and yields far fewer pairs."""
    return store_cosine(
        spark, data_dir, period=period, rules=replace(rules, cosine="full")
    )


def similarity_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a histogram of store similarity for both cosine variants, to guide threshold selection."""
    return similarity.compute_cosine_histogram(
        Peers.open(spark, data_dir, [period], rules).fresh_vectors
    ).drop("period_start")


def nearest_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each store's `k` nearest neighbours. Missing items count as zero, so assortment affects similarity."""
    return cells.nearest(
        Peers.open(spark, data_dir, [period], rules).vectors, k
    ).selectExpr(*_NEIGHBOUR_COLUMNS)


def approx_nearest_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    recall: float = 0.97,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Approximate `nearest_stores` with an index at the target `recall`, for store types too large to compare all pairs."""
    return approximate_nearest(
        Peers.open(spark, data_dir, [period], rules).vectors, k, recall
    ).selectExpr(*_NEIGHBOUR_COLUMNS)


def threshold_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the stores that have enough peers at each similarity threshold."""
    return similarity.compute_threshold_coverage(
        Peers.open(spark, data_dir, [period], rules).fresh_vectors, rules
    ).drop("period_start")


def peer_list(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the full peer list of every store with enough peers at the selected threshold."""
    peers = Peers.open(spark, data_dir, [period], rules)
    return write_peer_list(peers, Outputs(spark, output_dir)).drop("period_start")


def peer_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Measure the overlap between each store's peer lists in the training and scoring periods."""
    periods = [schedule.train_period, schedule.score_period]
    return similarity.compare_peer_lists(
        Peers.open(spark, data_dir, periods, rules).tuned_vectors, *periods, rules
    )


def peer_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    link_cosine: float = 0.98,
    link_overlap: int = 5,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find sub-clusters within each store type as connected components of highly similar stores."""
    components_df = find_connected_components(
        Peers.open(spark, data_dir, [period], rules).vectors,
        rules,
        link_cosine,
        link_overlap,
    )
    return components_df.selectExpr(*TYPE_LINE_KEY, "store_id", "group_id", "n_members")


def store_type_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 12,
    period: date = DEFAULT_SCHEDULE.train_period,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster stores by sales mix into `k` candidate store types per line, and write the centroids to `cluster_means`."""
    sales_mix_df, line_items_df = compute_sales_mix(
        SalesPipeline.open(spark, data_dir, [period], rules).item_daily
    )
    assignments_df, centroids_df = cluster_stores(sales_mix_df, k)
    explode_expr = "inline(arrays_zip(item_ids, mean)) AS (item_id, share)"
    shares_df = centroids_df.join(line_items_df, "line_id").selectExpr(
        f"DATE '{period}' AS period_start", "line_id", "cluster", explode_expr
    )
    Outputs(spark, output_dir).publish(shares_df, "cluster_means", [period])
    return assignments_df
