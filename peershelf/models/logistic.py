"""L2-regularised logistic regression, one model per key.

Fitting minimises the summed log loss plus `penalty` times half the squared weights; the intercept is not penalised.
`terms` maps each weight name to its feature column.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from peershelf.functions import aliased_exprs
from peershelf.functions.numeric import sigmoid
from peershelf.functions.sampling import uniform
from peershelf.models.batches import GroupBatch, map_groups
from peershelf.operators.joins import lookup_join
from peershelf.sources.scratch import materialize
from peershelf.tuning import limit

# Newton's method converges quadratically, so the error left after a step this small is floating-point noise.
TOLERANCE = 1e-7
MAX_STEPS = 200


def fit_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, str],
    target: str,
    penalty: float,
    n_tasks: int = 1,
) -> DataFrame:
    """Fit one model per bounded-size group that has both classes of `target`, using at least `n_tasks` tasks.

    Returns the keys, `n_rows`, `n_top` (rows with target 1), `intercept` and the weights.
    """
    features = list(terms.values())

    def fit_batch(batch: GroupBatch) -> tuple[np.ndarray, dict]:
        x = batch.matrix(features)
        y = batch.column(target)
        n_positive = _sum_by_group(y, batch.sizes).astype(np.int64)
        has_both_classes = (n_positive > 0) & (n_positive < batch.sizes)
        train_mask = np.repeat(has_both_classes, batch.sizes)
        coefficients = fit_newton(
            x[train_mask], y[train_mask], batch.sizes[has_both_classes], penalty
        )
        counts = {
            "n_rows": batch.sizes[has_both_classes],
            "n_top": n_positive[has_both_classes],
        }
        return np.flatnonzero(has_both_classes), counts | dict(
            zip(["intercept", *terms], coefficients.T)
        )

    schema = ", ".join(
        [
            "n_rows bigint",
            "n_top bigint",
            *(f"{name} double" for name in ["intercept", *terms]),
        ]
    )
    return map_groups(
        df.selectExpr(*keys, *features, target), keys, fit_batch, schema, n_tasks
    )


def fit_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, str],
    target: str,
    penalty: float,
    row_id: str,
) -> DataFrame:
    """Fit one model per group of any size that has both classes of `target`. `df` is scanned several times.

    A fit on a bounded-size pilot sample, drawn by `row_id`, provides the initial coefficients. Groups larger than
    the sample then take Newton steps over all their rows, with one aggregation per step.
    """
    coef_names = ["intercept", *terms]
    pilot_size = limit(df.sparkSession, "pilotRows")
    groups = (
        df.groupBy(*keys)
        .agg(*aliased_exprs(size="count(*)", mixed=f"min({target}) < max({target})"))
        .where("mixed")
    )
    pilot_df = lookup_join(df, groups, keys).where(
        f"{uniform(row_id, 'pilot')} * size < {pilot_size}"
    )
    initial_point = (
        f"array({', '.join(f'coalesce({name}, 0D)' for name in coef_names)})"
    )
    state = groups.join(
        fit_small_groups(pilot_df, keys, terms, target, penalty), list(keys), "left"
    ).select(
        *keys,
        *aliased_exprs(
            point=initial_point,
            best=initial_point,
            best_loss="double('inf')",
            done=f"size <= {pilot_size}",
        ),
    )
    for _ in range(MAX_STEPS):
        state = materialize(state, "coefficients")
        pending = state.where("NOT done")
        if pending.isEmpty():
            return state.selectExpr(
                *keys,
                *(f"point[{index}] AS {name}" for index, name in enumerate(coef_names)),
            )
        state = state.where("done").unionByName(
            _distributed_newton_step(
                df, pending, keys, list(terms.values()), target, penalty
            )
        )
    raise RuntimeError(f"the logistic fit did not converge in {MAX_STEPS} steps")


def score(
    df: DataFrame, models: DataFrame, keys: Sequence[str], terms: Mapping[str, str]
) -> DataFrame:
    """Add `probability` and the `predicted` class. Rows without a model are dropped."""
    logit = " + ".join(
        ["intercept", *(f"{weight} * {feature}" for weight, feature in terms.items())]
    )
    return (
        lookup_join(df, models.selectExpr(*keys, "intercept", *terms), keys)
        .selectExpr(*df.columns, f"{sigmoid(logit)} AS probability")
        .selectExpr("*", f"{predicted_class('probability')} AS predicted")
    )


def predicted_class(probability: str) -> str:
    """Return SQL that is 1 where the probability exceeds 0.5, after rounding away numerical noise from the fit."""
    return f"int(round({probability}, 6) > 0.5)"


def score_batch(
    x: np.ndarray, y: np.ndarray, is_test: np.ndarray, sizes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit on each group's training rows and return its test probabilities; NaN if training lacks either class."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    n_train, n_positive = (
        np.bincount(group_idx[mask], minlength=len(sizes))
        for mask in (~is_test, ~is_test & (y > 0))
    )
    has_both_classes = (n_positive > 0) & (n_positive < n_train)
    train_mask = ~is_test & has_both_classes[group_idx]
    coefficients = np.zeros((len(sizes), x.shape[1] + 1))
    coefficients[has_both_classes] = fit_newton(
        x[train_mask], y[train_mask], n_train[has_both_classes], penalty
    )
    logits = coefficients[group_idx, 0] + np.einsum(
        "ij,ij->i", x, coefficients[group_idx, 1:]
    )
    return np.where(
        has_both_classes[group_idx], np.exp(-np.logaddexp(0, -logits)), np.nan
    )[is_test]


def _distributed_newton_step(
    df: DataFrame,
    state: DataFrame,
    keys: Sequence[str],
    features: list[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Advance each group's `point` by a Newton step, or backtrack halfway to `best` if the loss has increased."""
    x = list(enumerate(["1D", *features]))
    ridge = [0.0] + [penalty] * len(features)
    l2_term = " + ".join(f"{ridge[i]}D * pow(first(point[{i}]), 2) / 2" for i, _ in x)
    gradient = [
        f"sum((p - {target}) * {a}) + {ridge[i]}D * first(point[{i}])" for i, a in x
    ]
    hessian = [
        f"sum(p * (1 - p) * {a} * {b}) + {ridge[i] * (i == j)}D"
        for i, a in x
        for j, b in x
    ]
    aggregates = (
        lookup_join(df, state.select(*keys, "point"), keys)
        .selectExpr("*", " + ".join(f"point[{i}] * {a}" for i, a in x) + " AS z")
        .selectExpr("*", f"{sigmoid('z')} AS p")
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                loss=f"sum(greatest(z, 0D) + log1p(exp(-abs(z))) - {target} * z) + {l2_term}",
                gradient=f"array({', '.join(gradient)})",
                hessian=f"array({', '.join(hessian)})",
            )
        )
    )

    @pandas_udf("array<double>")
    def solve(hessians: pd.Series, gradients: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _solve_linear_systems(
                    np.stack(hessians).reshape(-1, len(x), len(x)), np.stack(gradients)
                )
            )
        )

    next_point = "zip_with(point, step, (b, s) -> b - s)"
    backtracked_point = "zip_with(point, best, (a, b) -> (a + b) / 2)"
    converged = f"array_max(zip_with(point, step, (b, s) -> abs(s) / (1 + abs(b)))) < {TOLERANCE}"
    return (
        aggregates.withColumn("step", solve("hessian", "gradient"))
        .join(state, list(keys))
        .selectExpr("*", "loss <= best_loss * (1 + 1e-10) AS improved")
        .select(
            *keys,
            *aliased_exprs(
                point=f"if(improved, {next_point}, {backtracked_point})",
                best="if(improved, point, best)",
                best_loss="if(improved, loss, best_loss)",
                done=f"improved AND {converged}",
            ),
        )
    )


def fit_newton(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the intercept and weights of many small models at once. Groups are contiguous runs of `sizes` rows."""
    coefficients = np.zeros((len(sizes), x.shape[1] + 1))
    if not len(sizes):
        return coefficients
    # Centring changes only the intercept, and keeps the equations well conditioned.
    means = _sum_by_group(x, sizes) / sizes[:, None]
    signed_x = (
        np.column_stack([np.ones(len(x)), x - np.repeat(means, sizes, axis=0)])
        * (2 * y - 1)[:, None]
    )
    ridge = np.array([0.0] + [penalty] * x.shape[1])

    pending = np.arange(len(sizes))
    for _ in range(MAX_STEPS):
        step = _damped_newton_step(signed_x, sizes, coefficients[pending], ridge)
        coefficients[pending] -= step
        unconverged = (
            np.abs(step) > TOLERANCE * (1 + np.abs(coefficients[pending]))
        ).any(axis=1)
        if not unconverged.any():
            coefficients[:, 0] -= (coefficients[:, 1:] * means).sum(axis=1)
            return coefficients
        pending = pending[unconverged]
        signed_x = signed_x[np.repeat(unconverged, sizes)]
        sizes = sizes[unconverged]
    raise RuntimeError(
        f"{len(pending)} logistic fits did not converge in {MAX_STEPS} steps"
    )


def _damped_newton_step(
    signed_x: np.ndarray, sizes: np.ndarray, point: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Return each group's Newton step, halved until the loss does not increase. `signed_x` is negated for target 0."""

    def compute_loss(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_losses = np.logaddexp(
            0, -np.einsum("ij,ij->i", signed_x, np.repeat(coefficients, sizes, axis=0))
        )
        return (
            row_losses,
            _sum_by_group(row_losses, sizes) + coefficients**2 @ ridge / 2,
        )

    row_losses, group_losses = compute_loss(point)
    p_correct = np.exp(-row_losses)
    p_incorrect = -np.expm1(-row_losses)
    weighted_x = signed_x * (p_correct * p_incorrect)[:, None]
    hessian = np.stack(
        [_sum_by_group(weighted_x * column[:, None], sizes) for column in signed_x.T],
        axis=1,
    ) + np.diag(ridge)
    step = _solve_linear_systems(
        hessian, point * ridge - _sum_by_group(signed_x * p_incorrect[:, None], sizes)
    )
    while (
        loss_increased := compute_loss(point - step)[1] > group_losses * (1 + 1e-10)
    ).any():
        step[loss_increased] /= 2
    return step


def _solve_linear_systems(hessians: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Solve a batch of linear systems. Diagonal jitter keeps them non-singular without changing the optimum."""
    identity = np.eye(hessians.shape[1])
    return np.linalg.solve(
        hessians * (1 + 1e-13 * identity) + 1e-30 * identity, gradients[..., None]
    )[..., 0]


def _sum_by_group(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)
