"""Top-seller labels and prediction errors, based on actual sales in the half-month period after a prediction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peershelf.functions import aliased_exprs
from peershelf.functions.calendar import period_end_of, previous_period_start
from peershelf.functions.stats import window_clause
from peershelf.keys import GROUP_KEY, STORE_KEY, STORE_ITEM_KEY
from peershelf.operators.joins import sort_merge_join
from peershelf.tuning import repartition_if_large


def label_top_sellers(
    item_daily: DataFrame, top_share: float, n_tasks: int = 1
) -> DataFrame:
    """Add `running_share`, the cumulative share of the store's units by descending quantity, and a binary `label`.

    The label is 1 while the share is within `top_share`, so the item that crosses the cutoff gets 0. If the share
    cannot be computed, the label defaults to 1 to avoid penalizing the store.
    """
    share_expr = f"try_divide(sum(qty) {window_clause(STORE_KEY, 'qty DESC, item_id')}, sum(qty) {window_clause(STORE_KEY)})"
    sales = repartition_if_large(item_daily, *STORE_KEY, n_tasks=n_tasks)
    return sales.selectExpr(
        "*", f"nvl2(sale_days, round({share_expr}, 9), NULL) AS running_share"
    ).selectExpr("*", f"if(running_share > {top_share}, 0, 1) AS label")


def with_next_period_columns(
    df: DataFrame,
    actuals: DataFrame,
    *columns: str,
    how: str = "inner",
    n_tasks: int = 1,
) -> DataFrame:
    """Add `columns` from the row of `actuals` for the same store and item in the next period."""
    outcomes = actuals.withColumn(
        "period_start", expr(previous_period_start("period_start"))
    ).selectExpr(*STORE_ITEM_KEY, *columns)
    return sort_merge_join(df, outcomes, STORE_ITEM_KEY, how, n_tasks=n_tasks)


def attach_labels(
    predictions: DataFrame, labels: DataFrame, stores: DataFrame, n_tasks: int = 1
) -> DataFrame:
    """Add the next period's `label` and `target_qty`.

    Keeps only items sold in the next period, in stores that stay open past the end of the current one.
    """
    labelled = with_next_period_columns(
        predictions, labels, "label", "daily_qty AS target_qty", n_tasks=n_tasks
    )
    # Repartition the stores too: if they are too large to broadcast, the join would inherit their partition count.
    close_dates = repartition_if_large(
        stores.select("store_id", "close_date"), "store_id", n_tasks=n_tasks
    )
    return (
        repartition_if_large(labelled, "store_id", n_tasks=n_tasks)
        .join(close_dates, "store_id")
        .filter(f"close_date IS NULL OR close_date > {period_end_of('period_start')}")
        .drop("close_date")
    )


def summarize_label_balance(labelled: DataFrame) -> DataFrame:
    """Return each store's row count, minimum `label` and whether it has both classes (`mixed`)."""
    return labelled.groupBy(*STORE_KEY).agg(
        *aliased_exprs(
            n_rows="count(*)", mixed="min(label) < max(label)", label="min(label)"
        )
    )


def filter_trainable_stores(labelled: DataFrame) -> DataFrame:
    """Keep the rows of stores that have both label classes, which training requires."""
    has_both_classes = (
        f"min(label) {window_clause(STORE_KEY)} < max(label) {window_clause(STORE_KEY)}"
    )
    return (
        labelled.withColumn("mixed", expr(has_both_classes))
        .filter("mixed")
        .drop("mixed")
    )


def compute_backtest_errors(
    predictions: DataFrame, item_daily: DataFrame, n_tasks: int = 1
) -> DataFrame:
    """Compute errors against the next period's daily sales, separately for carried and newly stocked items.

    `naive_rmse` is the error of a baseline that assumes a carried item's daily sales stay the same.
    """
    return (
        with_next_period_columns(
            predictions,
            item_daily,
            "daily_qty AS next_qty",
            how="left",
            n_tasks=n_tasks,
        )
        .groupBy(*GROUP_KEY, "carried")
        .agg(
            *aliased_exprs(
                n_predicted="count(*)",
                n_matched="count(next_qty)",
                rmse="round(sqrt(avg(pow(pred_qty - next_qty, 2))), 9)",
                mae="round(avg(abs(pred_qty - next_qty)), 9)",
                naive_rmse="round(sqrt(avg(pow(real_qty - next_qty, 2))), 9)",
            )
        )
    )


def evaluate_advice_outcomes(
    advice: DataFrame, labels: DataFrame, n_tasks: int = 1
) -> DataFrame:
    """Count the items that sold and that became top sellers in the next period, per group and advice kind.

    `pred_qty` and `next_qty` sum the predicted and actual daily units of the items for which both are known.
    """
    return (
        with_next_period_columns(
            advice, labels, "label", "daily_qty", how="left", n_tasks=n_tasks
        )
        .groupBy(*GROUP_KEY, "kind")
        .agg(
            *aliased_exprs(
                n_listed="count(*)",
                n_sold="count(label)",
                n_top="count_if(label = 1)",
                pred_qty="sum(pred_qty) FILTER (WHERE daily_qty IS NOT NULL)",
                next_qty="sum(daily_qty)",
            )
        )
    )
