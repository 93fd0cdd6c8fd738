"""Moments of the outlier groups in a form that can be stored and merged (Chan, Golub and LeVeque, 1983).

Each group and measure has a non-null count (`_n`), a mean (`_mean`), and a sum of squared deviations from the
mean (`_squares`). Unlike raw sums of squares, these are numerically stable when amounts are large.
"""

from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.functions.stats import (
    window_clause,
    weighted_mean,
    weighted_sum_of_squares,
)
from peershelf.operators.cleaning import MEASURES, OUTLIER_GROUP_KEY


def compute_moments(df: DataFrame) -> DataFrame:
    """Compute each group's moments from prepared rows, weighting each row by its receipt count `n`."""
    moment_exprs = {}
    for measure in MEASURES:
        moment_exprs |= {
            f"{measure}_n": f"sum(nvl2({measure}, n, 0))",
            f"{measure}_mean": weighted_mean(measure, "n"),
            f"{measure}_squares": weighted_sum_of_squares(measure, "n"),
        }
    return df.groupBy(*OUTLIER_GROUP_KEY).agg(*aliased_exprs(**moment_exprs))


def merge(partial_moments: DataFrame) -> DataFrame:
    """Merge each group's partial moments, computed over a small number of disjoint subsets of its rows."""
    pooled_mean_exprs, moment_exprs = {}, {}
    for measure in MEASURES:
        n, mean, squares, pooled = (
            f"{measure}_{suffix}" for suffix in ("n", "mean", "squares", "pooled")
        )
        pooled_mean_exprs[pooled] = weighted_mean(
            mean, n, window_clause(OUTLIER_GROUP_KEY)
        )
        between_squares = f"coalesce(sum({n} * pow({mean} - {pooled}, 2)), 0)"
        moment_exprs |= {
            n: f"sum({n})",
            mean: f"any_value({pooled})",
            squares: f"sum({squares}) + {between_squares}",
        }
    return (
        partial_moments.select("*", *aliased_exprs(**pooled_mean_exprs))
        .groupBy(*OUTLIER_GROUP_KEY)
        .agg(*aliased_exprs(**moment_exprs))
    )


def compute_mean_and_stddev(moments: DataFrame) -> DataFrame:
    """Return each measure's mean and sample standard deviation (null for fewer than two values) for outlier detection."""
    stddev_exprs = {
        f"{name}_sd": f"if({name}_n > 1, sqrt({name}_squares / ({name}_n - 1)), NULL)"
        for name in MEASURES
    }
    return moments.select(
        *OUTLIER_GROUP_KEY,
        *(f"{name}_mean" for name in MEASURES),
        *aliased_exprs(**stddev_exprs),
    )
