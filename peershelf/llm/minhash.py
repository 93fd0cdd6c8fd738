"""Compute shingle sets and MinHash signatures for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from peershelf.llm.hashing import mix
from peershelf.llm.words import Words, lengths_to_offsets, chunk_by_size

# Each signature value stores its coordinate index in the lowest byte.
MAX_COORDINATES = 256
# Shingles hashed per chunk; small enough to stay in the CPU cache across all coordinates.
_SHINGLE_CHUNK_SIZE = 16_384


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent` / 100. The false negative probability for a pair exactly at the threshold is below `miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= MAX_COORDINATES
        ):
            raise ValueError(f"{self} is out of range")
        if self.min_collisions < 1:
            raise ValueError(f"{self} needs more coordinates to keep its miss rate")

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that satisfies `miss_rate`, derived from the binomial CDF."""
        n = self.coordinates
        p = self.percent / 100
        cdf = 0.0
        for k in range(n):
            cdf += comb(n, k) * p**k * (1 - p) ** (n - k)
            if cdf > self.miss_rate:
                return k
        return n

    def reached(self, overlap, size, other_size):
        """Return whether sets of the given sizes with `overlap` shared shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than `width` words is one shingle."""
    words = Words.split(texts)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]
    shingles = _chain(hashes, width)
    return [
        (
            _sorted_unique(shingles[start : stop - width + 1])
            if stop - start >= width
            else _chain(hashes[start:stop], width)
        )
        for start, stop in pairwise(words.bounds.tolist())
    ]


def compute_signatures(shingle_sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Return one MinHash signature per set, as coordinate-value pairs packed into int64s. Sets must be non-empty.

    Each coordinate permutes the hashes by multiplying them by an odd constant and takes the minimum.
    """
    coordinate_ids = np.arange(coordinates, dtype=np.uint64)
    multipliers = mix(coordinate_ids + np.uint64(1)) | np.uint64(1)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    min_hashes = np.empty((len(shingle_sets), coordinates), np.uint64)
    for chunk in chunk_by_size(sizes, _SHINGLE_CHUNK_SIZE):
        shingles, starts = (
            np.concatenate(shingle_sets[chunk]),
            lengths_to_offsets(sizes[chunk])[:-1],
        )
        permuted = np.empty_like(shingles)
        for coordinate, multiplier in enumerate(multipliers):
            min_hashes[chunk, coordinate] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
    return (mix(min_hashes) * np.uint64(MAX_COORDINATES) + coordinate_ids).view(
        np.int64
    )


def _chain(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, or the whole array if it is shorter than `width`."""
    combined = hashes
    for offset in range(1, min(width, len(hashes))):
        combined = mix(combined[:-1]) + hashes[offset:]
    return mix(combined)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
