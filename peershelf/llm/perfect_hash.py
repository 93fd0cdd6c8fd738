"""Counts of 128-bit hashes, indexed by a minimal perfect hash function (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

import numpy as np

from peershelf.llm.bits import RankedBits
from peershelf.llm.hashing import mix

# Schema of a serialised CountTable. The column order matches the constructor's parameters.
COUNT_TABLE_SCHEMA = (
    "level_sizes array<bigint>, level_bits binary, fingerprints binary, counts binary"
)


class CountTable:
    """Maps each of n keys to a unique slot from 0 to n - 1, which stores its fingerprint and count.

    Keys are rows of two uint64 values. At each level, keys that do not collide set their bit and colliding keys move
    to the next level; a key's slot is the rank of its bit. This takes about 3.3 bits per key. An unknown key may also
    map to a slot, but is rejected by the 64-bit fingerprint. Counts are exact and use the smallest dtype that fits.
    """

    def __init__(
        self,
        level_sizes: list[int],
        level_bits: bytes,
        fingerprints: bytes,
        counts: bytes,
    ):
        self._level_sizes = level_sizes
        self._bits = RankedBits(level_bits)
        self._fingerprints = np.frombuffer(fingerprints, "<u8")
        self._counts = np.frombuffer(
            counts, f"<u{len(counts) // len(self._fingerprints)}"
        )

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray) -> dict:
        """Build a table and return its serialised fields. `keys` must be non-empty and distinct."""
        levels, remaining_keys = [], keys
        while len(remaining_keys):
            size = 2 * len(remaining_keys)
            positions = _hash_position(remaining_keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining_keys = remaining_keys[~levels[-1][positions]]
        level_sizes = [len(level) for level in levels]
        bits = RankedBits.of(np.concatenate(levels))
        slot_order = np.argsort(_lookup_slots(keys, level_sizes, bits))
        return {
            "level_sizes": level_sizes,
            "level_bits": bits.packed,
            "fingerprints": keys[slot_order, 1].astype("<u8").tobytes(),
            "counts": counts[slot_order]
            .astype(np.min_scalar_type(counts.max()).newbyteorder("<"))
            .tobytes(),
        }

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot that each key maps to, or -1 if there is none."""
        return _lookup_slots(keys, self._level_sizes, self._bits)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, or 0 for keys that are not in the table."""
        slots = self.slots(keys)
        return np.where(
            (slots >= 0) & (self._fingerprints[slots] == keys[:, 1]),
            self._counts[slots],
            0,
        )


def _lookup_slots(
    keys: np.ndarray, level_sizes: list[int], bits: RankedBits
) -> np.ndarray:
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    level_offset = 0
    for level, size in enumerate(level_sizes):
        positions = level_offset + _hash_position(keys[pending], level, size)
        is_set = bits.at(positions)
        slots[pending[is_set]] = bits.rank(positions[is_set])
        pending = pending[~is_set]
        level_offset = level_offset + size
    return slots


def _hash_position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)
