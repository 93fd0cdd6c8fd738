"""BPE merging with a priority queue of adjacent symbol pairs: highest score first, leftmost pair on ties."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pandas as pd

# Sentinel ids: the marker before each word, and the tombstone for a symbol merged into its left neighbor.
WORD_START, MERGED_AWAY = -1, -2

_POSITION_BITS = 32


def merge_word(word: str, scores: Mapping[str, float]) -> list[str]:
    """Apply all merges to one word and return its symbols. Handles any length and any characters in O(n log n).

    Each symbol is stored at the index of its first character. The heap uses lazy deletion: entries invalidated
    by a merge are skipped when popped.
    """
    symbols = [*word, ""]
    prev_pos = list(range(-1, len(word)))
    heap = [
        (-scores[pair], left, pair)
        for left, pair in enumerate(map(add, word, word[1:]))
        if pair in scores
    ]
    heapify(heap)
    while heap:
        _, left, pair = heappop(heap)
        right = left + len(symbols[left])
        next_pos = left + len(pair)
        if symbols[right] and right + len(symbols[right]) == next_pos:
            symbols[left], symbols[right], prev_pos[next_pos] = pair, "", left
            if left and (new_pair := symbols[prev_pos[left]] + pair) in scores:
                heappush(heap, (-scores[new_pair], prev_pos[left], new_pair))
            if symbols[next_pos] and (new_pair := pair + symbols[next_pos]) in scores:
                heappush(heap, (-scores[new_pair], left, new_pair))
    return list(filter(None, symbols))


class MergeTable:
    """Lookup table from each mergeable pair of pieces to the merged piece and the rank of its score."""

    def __init__(self, piece_ids: Mapping[str, int], scores: Mapping[str, float]):
        merges = [
            (
                piece_ids[piece[:split]] << 32 | piece_ids[piece[split:]],
                piece_id,
                -scores[piece],
            )
            for piece, piece_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        ]
        pairs, merged_ids, costs = zip(*merges)
        self._pairs = pd.Index(pairs)
        # The last entry is the fallback for pairs that cannot be merged (lookup index -1).
        self._merged = np.array([*merged_ids, MERGED_AWAY])
        self._rank = (
            np.unique([*costs, np.inf], return_inverse=True)[1] << _POSITION_BITS
        )

    def merge_words(self, symbols: np.ndarray) -> np.ndarray:
        """Vectorized `merge_word` for many short words, given as piece ids with a `WORD_START` before each word.

        Each iteration applies the best merge in every word and updates the two affected pairs.
        """
        symbols, active = symbols.astype(np.int64), np.arange(len(symbols))
        pair_indices = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
        while len(active):
            word_starts = np.flatnonzero(symbols[active] == WORD_START)
            best = np.minimum.reduceat(
                self._rank[pair_indices[active]] + np.arange(len(active)), word_starts
            )
            has_merge = best < self._rank[-1]
            merge_pos = best[has_merge] % 2**_POSITION_BITS
            prev_pos, left, right, next_pos = (
                active.take(merge_pos + offset, mode="wrap") for offset in range(-1, 3)
            )
            symbols[left], symbols[right] = (
                self._merged[pair_indices[left]],
                MERGED_AWAY,
            )
            for first, second in ((prev_pos, left), (left, next_pos)):
                pair_indices[first] = self._pairs.get_indexer(
                    symbols[first] << 32 | symbols[second]
                )
            keep_mask = np.repeat(has_merge, np.diff(word_starts, append=len(active)))
            keep_mask[merge_pos + 1] = False
            active = active[keep_mask]
        return symbols[symbols != MERGED_AWAY]
