"""Aggregate expressions for use in a `groupBy` or, given a `window_clause`, as window functions."""

from collections.abc import Sequence


def window_clause(partition_cols: Sequence[str], order_by: str | None = None) -> str:
    """Build an OVER clause covering the whole partition or, with `order_by`, the rows up to the current row."""
    frame = (
        f" ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        if order_by
        else ""
    )
    partition = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"OVER ({partition}{frame})"


def weighted_mean(value: str, weight: str, window: str = "") -> str:
    """Compute the weighted mean of the non-null values, counting each row as `weight` observations."""
    return f"(sum({weight} * {value}) {window} / {_observation_count(value, weight, window)})"


def weighted_sd_from_mean(mean: str, value: str, weight: str, window: str = "") -> str:
    """Compute the weighted sample standard deviation from a precomputed group `mean`.

    The result is null for fewer than two observations.
    """
    return _sample_sd(
        f"sum({weight} * ({value} - {mean}) * ({value} - {mean})) {window}",
        value,
        weight,
        window,
    )


def weighted_sd(value: str, weight: str) -> str:
    """Compute the weighted sample standard deviation in a single aggregation."""
    return _sample_sd(weighted_sum_of_squares(value, weight), value, weight, "")


def weighted_sum_of_squares(value: str, weight: str) -> str:
    """Compute the weighted sum of squared deviations from the mean, or 0 if there are no non-null values.

    Over k rows, sum(w * (x - mean)^2) equals k * (cov(w * x, x) - mean * cov(w, x)). Spark updates
    covariances around running means, so this avoids the catastrophic cancellation of summing raw squares.
    """
    mean = weighted_mean(value, weight)
    covariances = f"covar_pop({weight} * {value}, {value}) - {mean} * covar_pop({weight}, {value})"
    return f"greatest(count({value}) * ({covariances}), 0D)"


def quantile(value: str, p: float, method: str, window: str = "") -> str:
    """Compute an exact quantile of a bounded group. For unbounded groups, use `operators.skew.compute_summary_stats`.

    "linear" interpolates at position (n - 1) * p. "averaged" takes the value at position ceil(n * p),
    averaging it with the next value when n * p is an integer.
    """
    if method == "linear":
        return f"percentile({value}, {p}D) {window}"
    lower = f"percentile_disc({p}D) WITHIN GROUP (ORDER BY {value}) {window}"
    upper = f"percentile_disc({1 - p}D) WITHIN GROUP (ORDER BY {value} DESC) {window}"
    return f"(({lower} + {upper}) / 2)"


def _sample_sd(sum_of_squares: str, value: str, weight: str, window: str) -> str:
    return f"sqrt(try_divide({sum_of_squares}, {_observation_count(value, weight, window)} - 1))"


def _observation_count(value: str, weight: str, window: str) -> str:
    return f"sum(nvl2({value}, {weight}, NULL)) {window}"
