"""Plan a bin packing from a histogram of lengths using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Large pieces are sorted by length, split into groups of equal cardinality, and rounded up to their group's maximum.
2. With few distinct sizes left, a linear program chooses how many times to use each sequence configuration.
3. The rounded lengths are replaced with the actual ones, which frees some capacity.
4. Pieces left over from rounding down the fractional solution, then the small pieces, are packed by best fit.

Sequences with identical lengths are represented as one run, so time and memory depend only on the capacity,
not on the number of documents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Pairs of (small-piece threshold as a fraction of capacity, number of groups for the large pieces). The more
# pieces a configuration can hold, the fewer distinct sizes the linear program can handle efficiently.
GROUPINGS = ((1 / 3, 512), (1 / 4, 256), (1 / 8, 100))
# Relative optimality gap at which the linear program stops.
_TOLERANCE = 1e-4


class SequenceRun(NamedTuple):
    """`n_sequences` identical sequences, each with `room` free tokens and the (length, count) pairs in `contents`."""

    room: int
    n_sequences: int
    contents: tuple[tuple[int, int], ...]


def plan_packing(
    histogram: np.ndarray, groupings: Sequence[tuple[float, int]] = GROUPINGS
) -> list[SequenceRun]:
    """Pack `histogram[length]` pieces of each length >= 1 into sequences of `len(histogram) - 1` tokens.

    Tries each of `groupings` and returns the plan with the fewest sequences. Rounding adds at most as many sequences
    as there are pieces in one group. Pieces that fill a whole sequence need no rounding and are not grouped.
    """
    plans = (_plan_for_grouping(histogram, *grouping) for grouping in groupings)
    return min(plans, key=lambda runs: sum(run.n_sequences for run in runs))


def _plan_for_grouping(
    histogram: np.ndarray, small_fraction: float, n_groups: int
) -> list[SequenceRun]:
    capacity = len(histogram) - 1
    large_lengths = np.arange(capacity - 1, int(capacity * small_fraction), -1)
    runs = (
        list(
            _pack_large_pieces(
                large_lengths, np.cumsum(histogram[large_lengths]), capacity, n_groups
            )
        )
        if histogram[large_lengths].any()
        else []
    )
    remaining = histogram.copy()
    for run in runs:
        for length, count in run.contents:
            remaining[length] -= count * run.n_sequences
    return best_fit_decreasing(runs, remaining)


def _pack_large_pieces(
    lengths: np.ndarray, end_ranks: np.ndarray, capacity: int, n_groups: int
) -> Iterator[SequenceRun]:
    """Run steps 1 to 3. Pieces are ranked by descending `lengths`; `end_ranks` holds each length's exclusive end rank."""

    def length_at(ranks: np.ndarray) -> np.ndarray:
        return lengths[np.searchsorted(end_ranks, ranks, side="right")]

    group_starts = np.arange(0, end_ranks[-1], -(-end_ranks[-1] // n_groups))
    # Merge groups that round to the same size, so the linear program sees each size once.
    next_ranks = group_starts[np.diff(length_at(group_starts), prepend=0) != 0]
    configurations, usage_counts = choose_configurations(
        length_at(next_ranks), np.diff(next_ranks, append=end_ranks[-1]), capacity
    )

    for configuration, n_sequences in zip(configurations, usage_counts.tolist()):
        start_ranks = []
        for group in np.repeat(np.arange(len(next_ranks)), configuration):
            start_ranks.append(next_ranks[group])
            next_ranks[group] += n_sequences
        boundaries = np.clip(np.subtract.outer(end_ranks, start_ranks), 0, n_sequences)
        for start, end in pairwise(np.union1d(boundaries, [0]).tolist()):
            actual_lengths = length_at(np.add(start_ranks, start)).tolist()
            yield SequenceRun(
                capacity - sum(actual_lengths),
                end - start,
                tuple((length, 1) for length in actual_lengths),
            )


def choose_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of counts per size) and integer usage counts whose totals never exceed `demand`.

    The LP relaxation is solved by the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    inverse = np.linalg.inv(basis)
    # Equal demands make most pivots degenerate; a small perturbation prevents cycling.
    perturbed_demand = demand / demand.max() + np.random.default_rng(0).uniform(
        0, 1e-7, len(sizes)
    )
    while True:
        candidates = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if (candidates @ inverse.sum(axis=0)).max() <= 1 + _TOLERANCE:
            break
        while (values := candidates @ inverse.sum(axis=0)).max() > 1 + _TOLERANCE:
            entering = candidates[values.argmax()]
            direction = inverse @ entering
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (
                    (inverse @ perturbed_demand)[eligible_rows]
                    / direction[eligible_rows]
                ).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            inverse[leaving], basis[leaving] = pivot_row, entering

    usage_counts = np.floor(np.linalg.solve(basis.T, demand).clip(0) + 1e-6).astype(
        np.int64
    )
    remaining = demand.copy()
    for i, configuration in enumerate(basis):
        has_size = configuration > 0
        usage_counts[i] = min(
            usage_counts[i], (remaining[has_size] // configuration[has_size]).min()
        )
        remaining -= usage_counts[i] * configuration
    return basis, usage_counts


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-priced configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity - min_size + 1, min_size):
        free_space = np.arange(start, start + min_size)
        residual = free_space[:, None] - sizes
        totals = np.where(residual >= 0, best_value[residual] + prices, 0)
        best_value[free_space] = totals.max(axis=1).clip(0)
        best_item[free_space] = np.where(
            best_value[free_space] > 0, totals.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(best_item[free_space] >= 0)):
        added_items = best_item[free_space[active_rows]]
        configurations[active_rows, added_items] += 1
        free_space[active_rows] -= sizes[added_items]
    return configurations


def best_fit_decreasing(
    runs: list[SequenceRun], histogram: np.ndarray
) -> list[SequenceRun]:
    """Add the pieces in `histogram`, longest first, each to the fullest sequence that has room for it."""
    capacity = len(histogram) - 1
    by_room = attrgetter("room")
    runs = sorted(runs, key=by_room)
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            best_fit_idx = bisect_left(runs, length, key=by_room)
            run = (
                runs.pop(best_fit_idx)
                if best_fit_idx < len(runs)
                else SequenceRun(capacity, remaining, ())
            )
            # After taking one piece, a sequence remains the best fit for this length until it runs out of room.
            per_sequence = min(run.room // length, remaining)
            n_filled = min(run.n_sequences, remaining // per_sequence)
            insort(
                runs,
                SequenceRun(
                    run.room - per_sequence * length,
                    n_filled,
                    (*run.contents, (length, per_sequence)),
                ),
                key=by_room,
            )
            if run.contents and n_filled < run.n_sequences:
                insort(
                    runs,
                    run._replace(n_sequences=run.n_sequences - n_filled),
                    key=by_room,
                )
            remaining -= n_filled * per_sequence
    return runs
