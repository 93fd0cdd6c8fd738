"""Batch encoding and decoding with a SentencePiece BPE model (Kudo and Richardson, 2018)."""

import re
from collections.abc import Mapping, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from peershelf.llm.agenda import WORD_START, MergeTable, merge_word
from peershelf.llm.words import lengths_to_offsets

# SentencePiece's marker for a space in normalised text and in pieces. This module converts it back to a plain space.
_SPACE_MARKER = "▁"
_WORD_PATTERN = re.compile(" *[^ ]*")
# Maximum word length for vectorised merging. Longer words would add too many iterations for the whole batch.
_SHORT_WORD_LIMIT = 40
# A worker clears its word cache once the cached words exceed this many characters in total.
_MEMORY_CHARS = 5_000_000
# Neither byte occurs in valid UTF-8. The first is a placeholder for control pieces during decoding.
_CONTROL_MARK, _INVALID_BYTE = b"\xff", b"\xfe"
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�") | {
    0xDC00 + _CONTROL_MARK[0]: ""
}


class WordCache:
    """Caches the packed token ids of each word. `fresh` lists the cache misses of the last lookup."""

    def __init__(
        self,
        piece_ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
    ):
        self._piece_ids = piece_ids
        self._scores = scores
        self._byte_ids = byte_ids
        self._pairs = MergeTable(piece_ids, scores)
        id_by_codepoint = {
            ord(piece): piece_id
            for piece, piece_id in piece_ids.items()
            if len(piece) == 1
        }
        self._letter_ids = np.full(0x110000, -1, np.int32)
        self._letter_ids[list(id_by_codepoint)] = list(id_by_codepoint.values())
        self._n_chars = 0
        self.known: dict[str, bytes] = {}
        self.fresh: list[str] = []

    def look_up(self, words: list[str]) -> pa.Array:
        """Return the packed token ids of distinct `words`, encoding and caching any misses."""
        if self._n_chars > _MEMORY_CHARS:
            self.known, self._n_chars = {}, 0
        packed = pa.array(list(map(self.known.get, words)), pa.large_binary())
        self.fresh = list(
            compress(words, packed.is_null().to_numpy(zero_copy_only=False).tolist())
        )
        merged = self._merge(self.fresh)
        self.known.update(zip(self.fresh, merged))
        return pc.replace_with_mask(
            packed, packed.is_null(), pa.array(merged, pa.large_binary())
        )

    def _merge(self, words: list[str]) -> list[bytes]:
        """Apply BPE merges in bulk. Long words and words with out-of-vocabulary characters are merged individually."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        char_ids = self._letter_ids[
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ]
        self._n_chars += len(char_ids)
        batchable = (lengths <= _SHORT_WORD_LIMIT) & (
            np.minimum.reduceat(char_ids, lengths_to_offsets(lengths)[:-1]) >= 0
        )
        symbols = np.insert(
            char_ids[np.repeat(batchable, lengths)],
            lengths_to_offsets(lengths * batchable)[:-1],
            WORD_START,
        )
        symbols = self._pairs.merge_words(symbols)
        ids = symbols[symbols != WORD_START].astype(np.int32)
        word_offsets = np.append(
            np.flatnonzero(symbols == WORD_START) - np.arange(len(words)), len(ids)
        )
        packed = (
            _array_from_buffer(ids, word_offsets * ids.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        for i in np.flatnonzero(~batchable):
            word_symbols = merge_word(words[i], self._scores)
            packed[i] = np.int32(
                [piece_id for symbol in word_symbols for piece_id in self._ids(symbol)]
            ).tobytes()
        return packed

    def _ids(self, symbol: str) -> list[int]:
        if symbol in self._piece_ids:
            return [self._piece_ids[symbol]]
        return [self._byte_ids[byte] for byte in symbol.encode()]


class PieceModel:
    """Encodes and decodes text using the pieces and scores of a SentencePiece model.

    `library` is the underlying SentencePieceProcessor, which parses the model and normalises text.
    """

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        pieces = [
            piece.replace(_SPACE_MARKER, " ")
            for piece in processor.id_to_piece(list(range(processor.vocab_size())))
        ]
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("the vocabulary has no byte pieces to fall back on")
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in range(len(pieces))]
        )
        special_pieces = {
            piece_id: bytes([byte]).replace(_CONTROL_MARK, _INVALID_BYTE)
            for byte, piece_id in enumerate(byte_ids)
        }
        special_pieces |= dict.fromkeys(
            np.flatnonzero(self._is_control).tolist(), _CONTROL_MARK
        )
        special_pieces[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()

        piece_ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special_pieces
        }
        self.words = WordCache(
            piece_ids,
            dict(zip(piece_ids, processor.get_score(list(piece_ids.values())))),
            byte_ids,
        )
        # If no piece spans a word boundary, no merge does either, so words can be encoded independently.
        self._by_word = all(map(_WORD_PATTERN.fullmatch, piece_ids))
        # If no piece contains a newline, each newline is treated as a separate word.
        self.parting = "" if any("\n" in piece for piece in piece_ids) else "\n"

        # Each piece has a second surface form for the start of a text, without the space that normalisation prepends.
        dummy_prefix = " " * processor.normalize("a").startswith(_SPACE_MARKER)
        surfaces = [
            special_pieces.get(piece_id) or piece.removeprefix(prefix).encode()
            for prefix in ("", dummy_prefix)
            for piece_id, piece in enumerate(pieces)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text to token ids, without truncation or BOS/EOS ids."""
        normalised = [
            self.library.normalize(text).replace(_SPACE_MARKER, " ").encode()
            for text in texts
        ]
        joined = b"".join(normalised)
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        is_space, is_newline = (
            np.frombuffer(joined, np.uint8) == byte for byte in b" \n"
        )
        is_word_start = np.zeros(len(joined) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1] & self._by_word
        is_word_start[1:-1] |= (is_newline[1:] | is_newline[:-1]) & bool(self.parting)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _array_from_buffer(
            joined, word_offsets, pa.large_string()
        ).dictionary_encode()
        packed = self.words.look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        offsets, data = _array_to_buffer(packed.take(words.indices))
        ids = np.frombuffer(data, np.int32)
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(word_offsets, text_offsets)] // ids.itemsize, ids
        )

    def decode(self, lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Control pieces are dropped and invalid UTF-8 bytes become U+FFFD."""
        ids = lists.flatten().to_numpy().copy()
        list_offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, list_offsets[:-1])
        ]
        ids[first_indices[first_indices < list_offsets[1:]]] += len(self._is_control)
        offsets, data = _array_to_buffer(self._surfaces.take(ids))
        return list(
            map(
                _decode_utf8,
                _array_from_buffer(data, offsets[list_offsets]).to_pylist(),
            )
        )


def _array_from_buffer(
    data, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build a zero-copy Arrow array of the slices of `data` between consecutive byte `offsets`."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _array_to_buffer(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return the offsets and data buffer of a newly built (unsliced) array. Inverse of `_array_from_buffer`."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64), data


def _decode_utf8(joined: bytes) -> str:
    try:
        return joined.decode()
    except UnicodeDecodeError:
        return joined.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
