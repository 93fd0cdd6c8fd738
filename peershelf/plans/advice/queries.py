"""Queries for the recommendations and their intermediate results."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import (
    DEFAULT_RULES,
    DEFAULT_SCHEDULE,
    DEFAULT_SELECTION,
    Rules,
    Schedule,
    Selection,
)
from peershelf.functions.calendar import period_start_of
from peershelf.keys import STORE_KEY, STORE_LINE_KEY, TYPE_LINE_KEY
from peershelf.operators import labels, recommend
from peershelf.operators.evidence import find_top_supporters
from peershelf.operators.joins import lookup_join, sort_merge_join
from peershelf.operators.tfidf import get_in_store_items
from peershelf.plans.advice.tables import (
    get_swap_columns,
    swap_table,
    write_advice,
    write_swap_report,
)
from peershelf.plans.flow import (
    ADVICE_TABLES,
    ITEM_KEY,
    PREPARATION_TABLES,
    Outputs,
    Peers,
    SalesPipeline,
    ScoringPipeline,
    Shelves,
    filter_periods,
)
from peershelf.plans.scoring.tables import write_models, write_scores
from peershelf.session import run_concurrently


def recommendation_list(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline from raw sales and publish the items each store should add or keep.

    The underlying predictions are also written so that `half_month_rollover` can resume from them.
    """
    scoring = ScoringPipeline(
        spark, data_dir, schedule, rules, ADVICE_TABLES, selection=selection
    )
    outputs = Outputs(spark, output_dir, selection)
    period = schedule.score_period
    intermediate_tables = {
        "item_predictions": scoring.peers.predictions,
        "item_idf": scoring.peers.sales.rarity,
    }
    models, _ = run_concurrently(
        spark,
        lambda: write_models(
            scoring.labelled, outputs, schedule.train_period, scoring.peers.n_tasks
        ),
        lambda: outputs.publish_all(
            {
                name: filter_periods(df, period)
                for name, df in intermediate_tables.items()
            },
            [period],
        ),
    )
    scores = write_scores(scoring.unlabelled, models, outputs, schedule.score_period)
    shelves = Shelves(scoring.chain, scores, schedule, rules, scoring.peers.n_tasks)
    return write_advice(shelves, outputs).drop("period_start", "run")


def swap_report(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Export quantity- and profit-based swaps as CSV for planners, with names and sorted by store and shelf."""
    shelves = ScoringPipeline(
        spark, data_dir, schedule, rules, ADVICE_TABLES, selection=selection
    ).scored
    return write_swap_report(shelves, Outputs(spark, output_dir, selection))


def starter_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    period: date = DEFAULT_SCHEDULE.score_period,
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a ranked cold-start assortment for open stores without peer predictions, such as new stores.

    Items must be eligible for the store and sold by enough stores of the same type. They are ranked by their mean
    share of a store's unit sales.
    """
    sales = SalesPipeline.open(spark, data_dir, [period], rules, selection)
    chain = sales.chain
    chain.check("item_detail", "item_status", "target_items")
    sold_items = sales.item_daily.filter("qty > 0")
    common_items = (
        recommend.compute_assortment_profile(sold_items)
        .filter(f"reach >= {rules.min_carry_rate}")
        .join(get_in_store_items(chain.items, rules), ["item_id", "line_id"])
        .join(chain.barred(period), "item_id", "left_anti")
    )
    stores_with_predictions = (
        Peers(sales, [period]).fresh_predictions.select(*STORE_KEY).distinct()
    )
    cold_start_stores = sort_merge_join(
        chain.open_after(period), stores_with_predictions, STORE_LINE_KEY, "left_anti"
    )
    assortments = recommend.starter_ranges(
        cold_start_stores, common_items, chain.prices, sold_items
    )
    published = Outputs(spark, output_dir, selection).publish(
        assortments, "starter_ranges", [period]
    )
    return published.select(*ITEM_KEY, "rank", "reach", "mean_share", "already_sold")


def advice_evidence(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    schedule: Schedule = DEFAULT_SCHEDULE,
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top `k` peers by contribution to each incoming swap item's prediction, with their sales of it."""
    scoring = ScoringPipeline(
        spark, data_dir, schedule, rules, ADVICE_TABLES, selection=selection
    )
    incoming_items = scoring.scored.swaps.selectExpr(
        *STORE_KEY, "in_item_id AS item_id"
    )
    top_peers = find_top_supporters(
        filter_periods(scoring.peers.tuned_vectors, schedule.score_period),
        incoming_items,
        rules,
        k,
    )
    peer_names = scoring.chain.stores.selectExpr(
        "store_id AS peer_id", "store_name AS peer_name"
    )
    return lookup_join(top_peers, peer_names, ["peer_id"], "left").select(
        *ITEM_KEY,
        "rank",
        "peer_id",
        "peer_name",
        "cosine",
        "peer_daily_qty",
        "share",
        "n_supporters",
    )


def advice_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether each store and line with a store type gets recommendations, or which stage filters it out.

    To qualify, it must have sales, weights and enough peers in both periods, be open after the training period, and
    have a model.
    """
    scoring = ScoringPipeline(spark, data_dir, schedule, rules, ADVICE_TABLES)
    chain, peers = scoring.chain, scoring.peers

    def get_store_lines_in_both_periods(df: DataFrame) -> DataFrame:
        store_keys = filter_periods(df, *peers.periods).select(*STORE_KEY).distinct()
        return store_keys.groupBy(*STORE_LINE_KEY).count().filter("count = 2")

    sales = lookup_join(peers.sales.lines, chain.items, ["item_id"])
    stores_with_sales = sales.selectExpr(
        "store_id", "line_id", f"{period_start_of('oper_date')} AS period_start"
    ).distinct()
    funnel_stages = {
        "no_sales": get_store_lines_in_both_periods(
            stores_with_sales.join(chain.types, ["store_id", "line_id"])
        ),
        "no_weights": get_store_lines_in_both_periods(peers.vectors),
        "few_peers": get_store_lines_in_both_periods(peers.predictions),
        "not_open": chain.open_after(schedule.train_period),
        "no_model": scoring.scored.rows,
    }
    recommendations = scoring.scored.advice
    funnel = recommend.build_store_funnel(
        chain.types, funnel_stages, recommendations
    ).join(chain.stores, "store_id", "left")
    return funnel.select(
        *TYPE_LINE_KEY, "store_id", "store_name", "outcome", "n_add", "n_keep"
    )


def best_items(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the items to keep: predicted top sellers in the top quartile of a store's carried items."""
    return ScoringPipeline(spark, data_dir, schedule, rules).scored.best.selectExpr(
        *ITEM_KEY, "pred_qty", "real_qty", "q3"
    )


def swap_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank the available items a store could add per shelf, excluding new, rare and reserved items."""
    candidates = ScoringPipeline(
        spark, data_dir, schedule, rules, ADVICE_TABLES
    ).scored.candidates
    return candidates.selectExpr(
        *ITEM_KEY, rules.shelf_column, "rank", "pred_qty", "pred_profit", "carry_rate"
    )


def weakest_items(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank each store's carried items per shelf by removal priority, weakest first."""
    weakest = ScoringPipeline(
        spark, data_dir, schedule, rules, (*PREPARATION_TABLES, "item_detail")
    ).scorable.weakest
    return weakest.selectExpr(
        *ITEM_KEY, rules.shelf_column, "rank", "pred_qty", "real_qty", "pred_profit"
    )


def swap_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write swaps that pair a low-performing item with the replacement candidate of the same rank."""
    swaps = swap_table(
        ScoringPipeline(
            spark, data_dir, schedule, rules, ADVICE_TABLES, selection=selection
        ).scored
    )
    return (
        Outputs(spark, output_dir, selection)
        .publish(swaps, "swaps", [schedule.score_period])
        .drop("period_start")
    )


def swap_recommendations_by_class(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return class-level swaps, for lines such as fresh food where subclasses need not stay balanced."""
    scoring = ScoringPipeline(
        spark, data_dir, schedule, replace(rules, shelf_level="class"), ADVICE_TABLES
    )
    return swap_table(scoring.scored).drop("period_start")


def swap_recommendations_profit(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return swaps that increase predicted profit without removing items with high sell-through."""
    swaps = ScoringPipeline(
        spark, data_dir, schedule, rules, ADVICE_TABLES
    ).scored.profitable_swaps
    return swaps.selectExpr(*get_swap_columns(rules), "out_sell_through")


def candidate_limits(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the number of candidates per shelf and their maximum predicted quantity."""
    candidates = ScoringPipeline(
        spark, data_dir, schedule, rules, ADVICE_TABLES
    ).scored.candidates
    limits = recommend.with_max_candidate_count(
        recommend.compute_shelf_limits(candidates, rules)
    )
    return limits.selectExpr(
        *TYPE_LINE_KEY,
        "store_id",
        rules.shelf_column,
        "n_candidates",
        "max_pred_qty",
        "n_most",
    )


def replaceable_items(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return carried items that their shelf's best candidate would match or outperform, for planner review."""
    shelves = ScoringPipeline(spark, data_dir, schedule, rules, ADVICE_TABLES).scored
    return recommend.filter_replaceable_items(
        shelves.weakest,
        recommend.compute_shelf_limits(shelves.candidates, rules),
        rules,
    ).selectExpr(
        *ITEM_KEY,
        rules.shelf_column,
        "rank",
        "pred_qty",
        "real_qty",
        "pred_profit",
        "max_pred_qty",
    )


def swap_gain_by_item(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the change in daily demand that buyers should expect from the swaps, per region and item."""
    return recommend.compute_demand_change(
        ScoringPipeline(spark, data_dir, schedule, rules, ADVICE_TABLES).scored.swaps
    )


def recommendation_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate add and keep recommendations against actual sales in the half-month after the scoring period."""
    scoring = ScoringPipeline(
        spark, data_dir, schedule, rules, ADVICE_TABLES, outcomes=True
    )
    return labels.evaluate_advice_outcomes(
        scoring.scored.advice, scoring.outcomes, scoring.peers.n_tasks
    ).drop("period_start")
