"""Exact maximum inner product search within one tile, based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are bucketed by descending norm. A query's current score threshold implies a minimum cosine similarity for
each bucket. If that exceeds 1, the bucket is skipped. Otherwise it bounds each coordinate of the unit vector to an
interval, which maps to a contiguous range of the bucket's sorted list for that coordinate. Only vectors within range
on every focus coordinate (the query's largest coordinates by magnitude) are scored.
"""

from collections.abc import Iterator

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# A bucket ends where norms drop below this fraction of its largest norm, subject to these (min, max) row counts.
_LENGTH_SHARE, _BUCKET_ROWS = 0.9, (64, 2048)
_SEARCHES_PER_STEP = 256
# Candidates are scored individually up to this fraction of all pairs, and by dense matrix multiplication above it.
_SPARSE_THRESHOLD = 1 / 32
# Widens the pruning bounds so that rounding error cannot exclude a valid candidate.
_BOUND_TOLERANCE = 1e-6


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norms and unit vectors of the integer `vectors`. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return norms, vectors / np.maximum(norms, 1)[:, None]


class NormBucket:
    """Vectors of similar norm in id order, with a sorted list for each coordinate of their unit vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.labels = labels
        self.vectors = vectors
        norms, unit_vectors = normalise_vectors(vectors)
        self.shortest = norms.min()
        self.longest = norms.max()
        order = np.argsort(unit_vectors.T, axis=1)
        # Concatenate the lists, offset into disjoint value ranges, so that one binary search covers them all.
        self._lists = (
            np.take_along_axis(unit_vectors.T, order, axis=1)
            + 4 * np.arange(len(order))[:, None]
        ).ravel()
        self._places = np.empty(order.shape, np.int16)
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def feasible(
        self, focus_dims: np.ndarray, focus_values: np.ndarray, min_cosine: np.ndarray
    ) -> np.ndarray:
        """Return a (query, vector) mask of pairs that may reach `min_cosine`, given `focus_values` at `focus_dims`.

        By the triangle inequality, two vectors' angles to an axis differ by at most the angle between them.
        """
        axis_angle = np.arccos(focus_values)
        max_angle = np.arccos(np.clip(min_cosine, -1, 1))[:, None]
        bounds = (
            np.cos(np.minimum(axis_angle + max_angle, np.pi)) - _BOUND_TOLERANCE,
            np.cos(np.maximum(axis_angle - max_angle, 0)) + _BOUND_TOLERANCE,
        )
        start, end = (
            np.searchsorted(self._lists, bound + 4 * focus_dims)
            - focus_dims * len(self.ids)
            for bound in bounds
        )
        ranks = self._places[focus_dims]
        return (
            (ranks >= start.astype(np.int16)[..., None])
            & (ranks < end.astype(np.int16)[..., None])
        ).all(axis=1)


def bucket_by_norm(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
) -> Iterator[NormBucket]:
    """Split vectors into buckets by descending norm. The input must be sorted by id."""
    norms, _ = normalise_vectors(vectors)
    remaining = np.argsort(-norms, kind="stable")
    while len(remaining):
        top_norms = norms[remaining[: _BUCKET_ROWS[1]]]
        size = max(
            np.count_nonzero(top_norms >= _LENGTH_SHARE * top_norms[0]), _BUCKET_ROWS[0]
        )
        members = np.sort(remaining[:size])
        remaining = remaining[size:]
        yield NormBucket(ids[members], labels[members], vectors[members])


class TopKSearches:
    """Running top `k` matches per query with scores in [`lowest`, `highest`], ranked by highest score, then lowest id.

    A query matches vectors with its own label if `same_label` is true, and with other labels otherwise. It never
    matches itself. `n_verified` counts the candidates that remain after pruning.
    """

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        lowest: np.ndarray,
        highest: np.ndarray,
        same_label: bool,
        k: int,
        n_focus: int,
    ):
        self._ids = ids
        self._labels = labels
        self._vectors = vectors
        self._same_label = same_label
        self._needed = lowest.copy()
        self._highest = highest
        self._lengths, unit_vectors = normalise_vectors(vectors)
        self._focus = np.argsort(-np.abs(unit_vectors), axis=1)[:, :n_focus]
        self._focus_values = np.clip(
            np.take_along_axis(unit_vectors, self._focus, axis=1), -1, 1
        )
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.zeros((len(ids), k), np.int64)
        self.n_verified = 0

    def consider(self, bucket: NormBucket) -> None:
        """Update each query's top-k results with the vectors in `bucket`."""
        best_case_norm = np.where(self._needed > 0, bucket.longest, bucket.shortest)
        min_cosine = self._needed / np.maximum(
            self._lengths * best_case_norm, _BOUND_TOLERANCE
        )
        active_queries = np.flatnonzero(min_cosine <= 1 + _BOUND_TOLERANCE)
        for start in range(0, len(active_queries), _SEARCHES_PER_STEP):
            query_idx = active_queries[start : start + _SEARCHES_PER_STEP]
            candidates = bucket.feasible(
                self._focus[query_idx],
                self._focus_values[query_idx],
                min_cosine[query_idx],
            )
            candidates &= (
                self._labels[query_idx, None] == bucket.labels
            ) == self._same_label
            candidates &= self._ids[query_idx, None] != bucket.ids
            scores = self._verify(query_idx, bucket, candidates)
            candidates &= (scores >= self._needed[query_idx, None]) & (
                scores <= self._highest[query_idx, None]
            )
            matched = np.flatnonzero(candidates.any(axis=1))
            self._keep_best(
                query_idx[matched],
                np.where(candidates[matched], scores[matched], NO_SCORE),
                bucket.ids,
            )

    def _verify(
        self, query_idx: np.ndarray, bucket: NormBucket, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a matrix with the exact score of every candidate. float64 is exact for integers below 2^53."""
        n_candidates = np.count_nonzero(candidates)
        self.n_verified += n_candidates
        if n_candidates > _SPARSE_THRESHOLD * candidates.size:
            dtype = (
                np.float64
                if self._lengths[query_idx].max() * bucket.longest < 2**52
                else np.int64
            )
            return (
                self._vectors[query_idx].astype(dtype) @ bucket.vectors.astype(dtype).T
            ).astype(np.int64)
        scores, (rows, cols) = np.zeros(candidates.shape, np.int64), np.nonzero(
            candidates
        )
        scores[rows, cols] = np.einsum(
            "ij,ij->i", self._vectors[query_idx[rows]], bucket.vectors[cols]
        )
        return scores

    def _keep_best(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge `scores` into the top-k results.

        On ties `argmax` returns the first entry, which has the lowest id, so duplicate vectors add no extra cost.
        """
        rows = np.arange(len(query_idx))
        k = self.scores.shape[1]
        all_scores = [self.scores[query_idx]]
        all_ids = [self.found[query_idx]]
        for _ in range(k):
            best = scores.argmax(axis=1)
            all_scores.append(scores[rows, best])
            all_ids.append(ids[best])
            scores[rows, best] = NO_SCORE
        all_scores = np.column_stack(all_scores)
        all_ids = np.column_stack(all_ids)
        top_k_idx = rows[:, None], np.lexsort((all_ids, ~all_scores))[:, :k]
        self.scores[query_idx], self.found[query_idx] = (
            all_scores[top_k_idx],
            all_ids[top_k_idx],
        )
        self._needed[query_idx] = np.maximum(
            self._needed[query_idx], self.scores[query_idx, -1]
        )
