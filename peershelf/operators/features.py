"""Build the model frame used to compare per-store models: training and test rows with promotion features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.functions.numeric import rounded
from peershelf.functions.stats import window_clause
from peershelf.keys import STORE_LINE_KEY
from peershelf.operators.joins import sort_merge_join
from peershelf.operators.masterdata import PROMO_KINDS
from peershelf.periods import next_period
from peershelf.tuning import repartition_if_large

PROMO_FEATURES = [*PROMO_KINDS, *(f"{kind}_next" for kind in PROMO_KINDS)]
MODEL_FEATURES = ("pred_qty", *PROMO_FEATURES)
# Target labels assigned by planners: worth keeping, good seller, outstanding.
PLANNER_LABELS = ["label2", "label3", "label4"]
FRAME_KEY = ["split", "store_type", "line_id", "store_id", "item_id"]
FRAME_COLUMNS = [
    *FRAME_KEY,
    *(
        "store_name",
        "class_name",
        "item_name",
        "pred_tfidf",
        "pred_qty",
        "real_tfidf",
        "real_qty",
        "label",
    ),
    *PLANNER_LABELS,
    *PROMO_FEATURES,
]


def validate_model_columns(features: Sequence[str], *targets: str) -> None:
    """Raise ValueError unless `features` are distinct, always-populated feature columns and `targets` are labels."""
    allowed_features = ["pred_tfidf", *MODEL_FEATURES]
    if (
        not features
        or len(set(features)) < len(features)
        or not set(features) <= set(allowed_features)
    ):
        raise ValueError(
            f"features must be distinct names out of {allowed_features}, got {features!r}"
        )
    if not set(targets) <= {"label", *PLANNER_LABELS}:
        raise ValueError(
            f"a target must be one of {['label', *PLANNER_LABELS]}, got {targets!r}"
        )


def build_promo_indicators(
    items: DataFrame, calendar: DataFrame, train_period: date, test_period: date
) -> DataFrame:
    """Flag, per split and item, the promotions active in the months of the split's period and of its label period."""

    def build_split_struct(split: str, period: date) -> str:
        flags = ", ".join(
            f"coalesce(max(if({kind} > 0, 1D, {kind})) FILTER (WHERE yyyymm = '{month:%Y%m}'), 0D) AS {kind}{suffix}"
            for month, suffix in ((period, ""), (next_period(period), "_next"))
            for kind in PROMO_KINDS
        )
        return f"struct('{split}' AS split, {flags})"

    splits = f"array({build_split_struct('train', train_period)}, {build_split_struct('test', test_period)})"
    return (
        items.select("item_id")
        .join(calendar, "item_id", "left")
        .groupBy("item_id")
        .agg(*aliased_exprs(splits=splits))
        .selectExpr("item_id", "inline(splits)")
        .selectExpr("split", "item_id", *PROMO_FEATURES)
    )


def build_frame(
    labelled: DataFrame,
    indicators: DataFrame,
    planner_labels: DataFrame,
    train_period: date,
    n_tasks: int = 1,
) -> DataFrame:
    """Join the labelled rows of `train_period` and of the test period with all features and targets.

    Training rows with nulls are dropped. A store is kept only if both splits contain both classes, so that its
    model can be both trained and evaluated.
    """
    join_key = ["store_id", "item_id", "period_start"]
    label_aggs = {label: f"max({label})" for label in PLANNER_LABELS}
    deduplicated_labels = (
        repartition_if_large(planner_labels, *join_key, n_tasks=n_tasks)
        .groupBy(*join_key)
        .agg(*aliased_exprs(**label_aggs))
    )
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in FRAME_COLUMNS)
    has_both_classes = " AND ".join(
        f"bool_or(split = '{split}' AND label = {label}) {window_clause(STORE_LINE_KEY)}"
        for split in ("train", "test")
        for label in (0, 1)
    )
    joined = (
        sort_merge_join(
            repartition_if_large(labelled, *join_key, n_tasks=n_tasks),
            deduplicated_labels,
            join_key,
            "left",
        )
        .selectExpr(
            "*", f"if(period_start = DATE '{train_period}', 'train', 'test') AS split"
        )
        .join(indicators, ["item_id", "split"], "left")
        .filter(f"split = 'test' OR ({is_complete})")
    )
    return (
        repartition_if_large(joined, *STORE_LINE_KEY, n_tasks=n_tasks)
        .selectExpr(*FRAME_COLUMNS, f"{has_both_classes} AS usable")
        .filter("usable")
        .drop("usable")
    )


def profile_frame(frame: DataFrame) -> DataFrame:
    """Compute row counts, distinct counts, positive label counts and total quantities per split and store."""
    return frame.groupBy("split", "store_type", "line_id", "store_id").agg(
        *aliased_exprs(
            n_rows="count(*)",
            n_classes="bigint(size(collect_set(class_name)))",
            n_item_names="bigint(size(collect_set(item_name)))",
            **{
                f"n_{label}": f"count_if({label} = 1)"
                for label in ["label", *PLANNER_LABELS]
            },
            pred_qty="coalesce(sum(pred_qty), 0D)",
            real_qty="coalesce(sum(real_qty), 0D)",
        )
    )


def standardise(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `z_<feature>`, scaled by the mean and population standard deviation of the store's own training rows.

    A feature that is constant in training is only centred.
    """

    def z_score(feature: str) -> str:
        over_train_rows = (
            f"(if(is_train, {feature}, NULL)) {window_clause(STORE_LINE_KEY)}"
        )
        minimum, maximum, mean, stddev = (
            statistic + over_train_rows
            for statistic in ("min", "max", "avg", "stddev_pop")
        )
        return rounded(
            f"if({minimum} = {maximum}, {feature} - {minimum}, ({feature} - {mean}) / {stddev})",
            9,
        )

    z_scores = aliased_exprs(
        **{f"z_{feature}": z_score(feature) for feature in features}
    )
    return (
        frame.selectExpr("*", "split = 'train' AS is_train")
        .select("*", *z_scores)
        .drop("is_train")
    )
