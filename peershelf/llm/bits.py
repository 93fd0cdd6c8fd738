"""Bit vectors with constant-time rank queries."""

import numpy as np


class RankedBits:
    """Packed bit vector with a precomputed count of the set bits before each 64-bit word."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._words = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def of(cls, bits: np.ndarray) -> "RankedBits":
        return cls(np.packbits(bits, bitorder="little").tobytes())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & _bit_mask(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. The position just past the last bit is also valid."""
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & (_bit_mask(positions) - np.uint64(1))
        )


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)
