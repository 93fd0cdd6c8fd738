"""Split batches of UTF-8 texts into dictionary-encoded words, without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Bytes of text processed per chunk. The intermediate arrays are about twenty times as large.
CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text `i` spans word positions `bounds[i]` to `bounds[i + 1]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    _edges: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
    ) -> "Words":
        """Split binary `texts` on spaces and ASCII `separators`, optionally lower-casing A-Z. Nulls yield no words."""
        raw_texts = [text or b"" for text in texts.to_pylist()]
        letters = ascii_lowercase if lower else ascii_uppercase
        translation = bytes.maketrans(
            separators + ascii_uppercase.encode(),
            b" " * len(separators) + letters.encode(),
        )
        normalised = b" ".join([b"", *raw_texts, b""]).translate(translation)

        is_word_byte = np.frombuffer(normalised, np.uint8) != ord(" ")
        word_spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(
            -1, 2
        )
        buffers = [
            lengths_to_offsets(word_spans[:, 1] - word_spans[:, 0]),
            normalised.translate(None, b" "),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_spans), [None, *map(pa.py_buffer, buffers)]
        )
        encoded = words.dictionary_encode()
        text_starts = lengths_to_offsets([len(text) + 1 for text in raw_texts])
        bounds = np.searchsorted(word_spans[:, 0], text_starts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            bounds,
            word_spans,
            text_starts,
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def byte_range(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets, within its text, of each span from word `first` to word `last`."""
        text_start = self._text_starts[self.text_of(first)]
        return self._edges[first, 0] - text_start, self._edges[last, 1] - text_start


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive chunks that exceed `target_size` by at most the size of their last row."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group whole texts into consecutive chunks of about `target_bytes` bytes."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)
