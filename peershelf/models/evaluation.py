"""Evaluate classifiers against ground-truth labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.keys import TYPE_LINE_KEY


def accuracy(
    predictions: DataFrame, label_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return row, positive, false positive and false negative counts, and accuracy, per store and `group_by`.

    Rows with a null `label_col` are excluded.
    """
    return (
        predictions.filter(f"{label_col} IS NOT NULL")
        .groupBy(*group_by, *TYPE_LINE_KEY, "store_id")
        .agg(
            *aliased_exprs(
                n_rows="count(*)",
                n_positive=f"count_if({label_col} = 1)",
                n_false_positive=f"count_if(predicted = 1 AND {label_col} = 0)",
                n_false_negative=f"count_if(predicted = 0 AND {label_col} = 1)",
            )
        )
        .selectExpr(
            "*", "1 - (n_false_positive + n_false_negative) / n_rows AS accuracy"
        )
    )
