"""A small random forest per store. MLlib trains one forest per job, which does not scale to thousands of stores."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from peershelf.models.trials import ModelSpec, score_test_rows


@dataclass(frozen=True)
class RandomForest:
    """Trees trained on bootstrap samples, with each split minimising Gini impurity on one random feature."""

    n_trees: int = 30
    depth: int = 2
    seed: int = 123

    def score_stores(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        keep: Sequence[str],
        n_tasks: int = 1,
    ) -> DataFrame:
        """Train on each store's "train" rows and score its "test" rows with a `probability` and `predicted` class."""
        scores = score_test_rows(
            df,
            {"probability": ModelSpec(self.score_batch, features, target)},
            keep,
            n_tasks,
        )
        return scores.selectExpr("*", "int(probability > 0.5) AS predicted")

    def score_batch(
        self, x: np.ndarray, y: np.ndarray, is_test: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return test-row probabilities for a batch of stores, where `sizes` holds each store's consecutive row count."""
        stores = zip(
            *(np.split(values, np.cumsum(sizes)[:-1]) for values in (x, y, is_test))
        )
        store_scores = [
            self.probabilities(rows[~test_mask], labels[~test_mask], rows[test_mask])
            for rows, labels, test_mask in stores
        ]
        return np.concatenate(store_scores)

    def probabilities(
        self, x: np.ndarray, y: np.ndarray, x_test: np.ndarray
    ) -> np.ndarray:
        """Fit on `x` and `y`, and return each `x_test` row's leaf fraction of label 1, averaged over the trees.

        All trees are grown together, level by level. Each node is a row of `sample_counts`, which holds how many
        times each training example occurs in that node.
        """
        rng = np.random.default_rng(self.seed)
        sample_counts = rng.multinomial(
            len(x), np.full(len(x), 1 / len(x)), self.n_trees
        )
        test_in_node = np.ones((self.n_trees, len(x_test)), bool)
        for _ in range(self.depth):
            feature = _sample_non_constant_feature(x, sample_counts, rng)
            threshold = find_best_splits(x.T[feature], y, sample_counts)[:, None]
            train_left = x.T[feature] <= threshold
            test_left = x_test.T[feature] <= threshold
            sample_counts = np.vstack(
                [sample_counts * train_left, sample_counts * ~train_left]
            )
            test_in_node = np.vstack(
                [test_in_node & test_left, test_in_node & ~test_left]
            )
        positive_rate = sample_counts @ y / np.maximum(sample_counts.sum(axis=1), 1)
        return (positive_rate[:, None] * test_in_node).sum(axis=0) / self.n_trees


def _sample_non_constant_feature(
    x: np.ndarray, sample_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each node, sample one feature that is not constant within it."""
    differs = x != x[sample_counts.argmax(axis=1), None]
    is_non_constant = (sample_counts[:, None, :] @ differs)[:, 0] > 0
    return (is_non_constant + rng.random(is_non_constant.shape)).argmax(axis=1)


def find_best_splits(
    values: np.ndarray, y: np.ndarray, sample_counts: np.ndarray
) -> np.ndarray:
    """Return each node's midpoint between adjacent `values` with the lowest Gini impurity, or infinity if none exists."""
    nodes = np.arange(len(sample_counts))
    values = np.where(sample_counts > 0, values, np.inf)
    order = values.argsort(axis=1, kind="stable")
    values = values[nodes[:, None], order]
    sample_counts = sample_counts[nodes[:, None], order]
    next_values = np.column_stack([values[:, 1:], np.full(len(nodes), np.inf)])

    n_left = sample_counts.cumsum(axis=1)
    n_pos_left = (sample_counts * y[order]).cumsum(axis=1)
    n_right = n_left[:, -1:] - n_left
    n_pos_right = n_pos_left[:, -1:] - n_pos_left
    impurity = sum(
        n_pos * (n - n_pos) / np.maximum(n, 1)
        for n, n_pos in ((n_left, n_pos_left), (n_right, n_pos_right))
    )
    impurity[(n_right == 0) | (values == next_values)] = np.inf
    best_split = nodes, impurity.argmin(axis=1)
    return np.where(
        np.isfinite(impurity[best_split]),
        (values[best_split] + next_values[best_split]) / 2,
        np.inf,
    )


DEFAULT_FOREST = RandomForest()
