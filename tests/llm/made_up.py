"""Synthetic text generators for tests."""

from random import Random

import pyarrow as pa


def prose(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a text of `n_words` random words. Different seeds produce unrelated texts."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(20)}"
    return " ".join(words)


def to_binary_array(texts) -> pa.Array:
    return pa.array(list(texts), pa.string()).cast(pa.binary())
