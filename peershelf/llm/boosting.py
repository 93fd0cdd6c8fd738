"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001), fitted on a bounded sample."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_N_BINS = 32
# Approximate upper bound on the fraction of samples used to grow each tree.
_SUBSAMPLE_FRACTION = 0.25


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per row, in level order. Inputs have shape (n_features, n_samples)."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        target: np.ndarray,
        n_trees: int = 100,
        depth: int = 7,
        learning_rate: float = 0.25,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Fit the ensemble. Each tree takes a Newton step on the logistic loss, using a random half of the features.

        Samples with small residuals are downsampled and reweighted, which saves most of the computation.
        """
        bin_edges = np.quantile(
            inputs, np.linspace(0, 1, _N_BINS), axis=1, method="lower"
        ).T
        binned = np.array(
            [
                np.searchsorted(edges, values).astype(np.uint8)
                for edges, values in zip(bin_edges, inputs)
            ]
        )
        rng = np.random.default_rng(seed)
        logit = np.zeros(len(target))
        trees = []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-logit))
            residual = target - probs
            sample_prob = np.clip(
                _SUBSAMPLE_FRACTION * np.abs(residual) / np.abs(residual).mean(),
                0.01,
                1,
            )
            sample_idx = np.flatnonzero(rng.random(len(target)) < sample_prob)
            feature_idx = rng.permutation(len(inputs))[: -(-len(inputs) // 2)]
            gradient, hessian = (
                values[sample_idx] / sample_prob[sample_idx]
                for values in (residual, probs * (1 - probs))
            )
            split_features, split_bins, leaf_values = _grow_tree(
                binned[feature_idx].take(sample_idx, axis=1), gradient, hessian, depth
            )
            trees.append(
                (
                    feature_idx[split_features],
                    bin_edges[feature_idx[split_features], split_bins],
                    learning_rate * leaf_values,
                )
            )
            logit += cls(*(array[None] for array in trees[-1])).logits(inputs)
        return cls(*map(np.array, zip(*trees)))

    @classmethod
    def from_lists(cls, data: Mapping) -> "BoostedTrees":
        """Deserialize a model from the output of `to_lists`."""
        return cls(
            np.array(data["features"]),
            np.array(data["thresholds"], np.float32),
            np.array(data["leaves"]),
        )

    def to_lists(self) -> dict:
        """Return the trees as a JSON-serializable dict."""
        return {name: values.tolist() for name, values in vars(self).items()}

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each sample (column) of `inputs`."""
        n_samples = inputs.shape[1]
        n_splits = self.features.shape[1]
        flat_inputs = inputs.ravel()
        sample_idx = np.arange(n_samples)
        logit = np.zeros(n_samples)
        for row_starts, thresholds, leaves in zip(
            self.features * n_samples, self.thresholds, self.leaves
        ):
            node = np.zeros(n_samples, np.int64)
            for _ in range(n_splits.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (
                        flat_inputs.take(row_starts.take(node) + sample_idx)
                        > thresholds.take(node)
                    )
                )
            logit += leaves.take(node - n_splits)
        return logit


def _grow_tree(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return the split features, the split bins (last bin of each left child) and the leaf values."""
    node, splits = np.zeros(len(gradient), np.int64), []
    for level in range(depth):
        gains = [
            _split_gains(node, bins, gradient, hessian, 1 << level) for bins in binned
        ]
        split_features, split_bins = np.divmod(np.hstack(gains).argmax(axis=1), _N_BINS)
        splits.append((split_features, split_bins))
        node = 2 * node + (
            binned[split_features[node], np.arange(len(node))] > split_bins[node]
        )
    grad_sum, hess_sum = (
        np.bincount(node, values, 1 << depth) for values in (gradient, hessian)
    )
    return *np.hstack(splits), grad_sum / (hess_sum + 1)


def _split_gains(
    node: np.ndarray,
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    n_nodes: int,
):
    """Return the loss reduction, up to a constant, from splitting each node (row) after each bin (column)."""
    hist_idx = node * _N_BINS + bins
    grad_left, hess_left = (
        np.bincount(hist_idx, values, n_nodes * _N_BINS)
        .reshape(-1, _N_BINS)
        .cumsum(axis=1)
        for values in (gradient, hessian)
    )
    return grad_left**2 / (hess_left + 1) + (grad_left[:, -1:] - grad_left) ** 2 / (
        hess_left[:, -1:] - hess_left + 1
    )
