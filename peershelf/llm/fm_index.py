"""A word-level FM-index over one shard of documents (Ferragina and Manzini, 2000)."""

import numpy as np

from peershelf.llm.bits import RankedBits

# Symbol codes: the end-of-shard sentinel, the text separator, and the offset added to word ids.
_END, _SEPARATOR, _FIRST_WORD = 0, 1, 2


class WaveletTree:
    """Answers rank queries over a symbol sequence, using one bit vector per symbol bit.

    Uses the wavelet matrix layout (Claude and Navarro, 2012): each level's nodes are stored contiguously, zeros
    first. Partitioning from the least significant bit leaves the last level sorted, so a traversal returns the
    count of all smaller symbols plus the rank, which is exactly the FM-index LF-mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[RankedBits, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = (symbols & (1 << level)) != 0
            zero_symbols = symbols.compress(~is_one)
            self._levels.append((RankedBits.of(is_one), len(zero_symbols)))
            symbols = np.concatenate([zero_symbols, symbols.compress(is_one)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols smaller than each query symbol, plus its occurrences before the given position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, (bits, n_zeros) in enumerate(self._levels):
            is_one = bits.at(positions) if symbols is None else (symbols >> level) & 1
            n_ones = bits.rank(positions)
            positions = np.where(is_one, n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """A phrase search index over texts given as word `ids` and text `bounds`. Matches never cross text boundaries.

    The suffix array is sampled at every `sample_rate`-th text position. Other positions are recovered by stepping
    back to the nearest sample.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, sample_rate: int = 16):
        symbols = np.append(
            np.insert(ids + _FIRST_WORD, bounds[1:], _SEPARATOR), _END
        ).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(symbols)
        self._text_starts = bounds + np.arange(len(bounds))
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankedBits.of(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and occurrence count, using backward search.

        The first `lengths[i]` entries in row `i` of `phrases` are its word ids. A negative id never matches.
        """
        start = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), self._size)
        active = np.arange(len(phrases))
        for step in range(phrases.shape[1]):
            active = active[(lengths[active] > step) & (start[active] < end[active])]
            word = phrases[active, lengths[active] - 1 - step]
            start[active] = self._preceding.sorted_rank(
                start[active], word + _FIRST_WORD
            )
            end[active] = np.where(
                word < 0,
                start[active],
                self._preceding.sorted_rank(end[active], word + _FIRST_WORD),
            )
        return start, end - start

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map each suffix array row to the position in `ids` where its suffix starts."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        n_separators = np.searchsorted(self._text_starts, positions, side="right") - 1
        return positions - n_separators


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be the unique minimum.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    base = max(n, int(symbols.max()) + 1)
    order = np.arange(n)
    tied = np.arange(n)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.append(is_group_start[1:], True)))
        prefix_length *= 2
    return order
