"""Encode full texts with a pretrained tokenizer from the `tokenizers` library."""

import os
from itertools import chain
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from peershelf.llm.corpus import WorkerSingleton
from peershelf.llm.words import Words, lengths_to_offsets, concat_ranges, chunk_texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Per-worker word cache: the number of slots, and the maximum token IDs per slot.
_MEMORY_SLOTS, _SLOT_IDS = 1_200_000, 8
# Target input size of one tokenizer call.
_BYTES_PER_CALL = 64 * 2**10
# Many short texts are slower to tokenize than a few long ones, so uncached words are joined with a separator word.
_WORDS_PER_STRING = 32
# In UTF-8, no combining character starts with a lower byte.
_FIRST_COMBINING_BYTE = 0xCC
# Covers every kind of ASCII whitespace, between letters, digits, punctuation, contractions and a combining accent.
_SPACING_PROBE = " It's  a\ttest:\n\n12 34 ,. 's\re \u0301x\vÄÖ\fof the end "
# Covers every ASCII letter at the start of a word, inside a word and before punctuation.
_NORMALISATION_PROBE = " ".join(
    f"{upper}{lower}, {lower}{lower}..."
    for upper, lower in zip(ascii_uppercase, ascii_lowercase)
)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> WorkerSingleton["Encoder"]:
    """Broadcast an encoder for use in tasks.

    The tokenizer file, by default in `TOKENIZER_DIR`, is read on the driver and need not exist on the executors.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return WorkerSingleton(spark, Encoder, path.read_text(encoding="utf-8"))


class Encoder:
    """Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A tokenizer that discards whitespace encodes each word independently, so token IDs can be cached per word
    (`by_word`), which avoids most of the tokenization work. Other tokenizers receive the full texts.

    If it is also case-insensitive and splits punctuation from letters (`by_spelling`), "Word," is cached as "word"
    and ",", and words containing only a-z go directly to its model. Both properties are detected with probe texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model_only = Tokenizer(tokenizer.model)
        model_only.pre_tokenizer = WhitespaceSplit()
        self._whole = _BatchTokenizer(tokenizer, b" \x01 ")
        self._model_only = _BatchTokenizer(model_only, b" 0 ")
        self._fingerprints = np.zeros(_MEMORY_SLOTS, np.uint64)
        self._lengths = np.zeros(_MEMORY_SLOTS, np.uint8)
        self._ids = np.zeros(
            (_MEMORY_SLOTS, _SLOT_IDS),
            np.min_scalar_type(max(tokenizer.get_vocab().values())),
        )

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        spelling_probes = [
            _NORMALISATION_PROBE,
            *(f" {token} {token.capitalize()}" for token in added_tokens),
        ]
        self.by_word = self._agrees_on([_SPACING_PROBE], by_spelling=False)
        self.by_spelling = self._agrees_on(
            [_SPACING_PROBE, *spelling_probes], by_spelling=True
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the uint32 token IDs of each binary text. Nulls yield no IDs; invalid UTF-8 is treated as U+FFFD."""
        return (
            self._encode_by_word(texts, self.by_spelling)
            if self.by_word
            else self._whole.texts(texts)
        )

    def _agrees_on(self, probes: list[str], by_spelling: bool) -> bool:
        """Check whether per-word encoding matches the tokenizer's own output on `probes`, then clear the cache."""
        texts = pa.array([probe.encode() for probe in probes])
        ids_match = self._encode_by_word(texts, by_spelling).equals(
            self._whole.texts(texts)
        )
        self._fingerprints.fill(0)
        return ids_match

    def _encode_by_word(self, texts: pa.Array, by_spelling: bool) -> pa.LargeListArray:
        words = Words.split(
            _normalise_texts(texts) if by_spelling else texts, lower=False
        )
        ids_per_word = self._look_up(words.vocabulary, by_spelling).take(words.ids)
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(words.bounds), ids_per_word.values
        )

    def _look_up(self, vocabulary: pa.Array, by_spelling: bool) -> pa.LargeListArray:
        """Return the token IDs of distinct words, tokenizing and caching any cache misses.

        Half of a word's hash selects its cache slot, and the other half is the fingerprint used to verify a hit.
        """
        digests = b"".join(
            map(xxhash.xxh3_128_digest, vocabulary.to_numpy(zero_copy_only=False))
        )
        slot, fingerprint = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        slot = (slot % np.uint64(len(self._lengths))).astype(np.int64)
        is_cached = self._fingerprints[slot] == fingerprint
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)

        lengths = self._lengths[slot[hits]]
        cached_ids = self._ids.take(
            concat_ranges(slot[hits] * _SLOT_IDS, lengths)
        ).astype(np.uint32)
        new_ids = (self._tokenize_by_spelling if by_spelling else self._whole.words)(
            vocabulary.take(misses)
        )
        self._remember(slot[misses], fingerprint[misses], new_ids)
        position = np.empty(len(vocabulary), np.int64)
        position[np.append(hits, misses)] = np.arange(len(vocabulary))
        return pa.concat_arrays(
            [
                pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), cached_ids),
                new_ids,
            ]
        ).take(position)

    def _remember(
        self, slot: np.ndarray, fingerprint: np.ndarray, token_ids: pa.LargeListArray
    ) -> None:
        """Cache the words whose token IDs fit in a slot. If several map to the same slot, keep the first."""
        lengths = token_ids.value_lengths().to_numpy()
        cacheable = np.flatnonzero(lengths <= _SLOT_IDS)
        unique_slots, first_indices = np.unique(slot[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._fingerprints[unique_slots], self._lengths[unique_slots] = (
            fingerprint[selected],
            lengths[selected],
        )
        self._ids.put(
            concat_ranges(unique_slots * _SLOT_IDS, lengths[selected]),
            token_ids.take(selected).flatten().to_numpy(),
        )

    def _tokenize_by_spelling(self, words: pa.Array) -> pa.LargeListArray:
        is_plain = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        ids = pa.concat_arrays(
            [
                self._model_only.words(words.take(plain_indices)),
                self._whole.words(words.take(other_indices)),
            ]
        )
        return ids.take(np.argsort(np.append(plain_indices, other_indices)))


class _BatchTokenizer:
    """Tokenizes arrays of binary texts. `separator` is a space-padded word that should be rare in the input."""

    def __init__(self, tokenizer: Tokenizer, separator: bytes):
        self._tokenizer = tokenizer
        self._parting = separator
        self._parting_ids = self.texts(pa.array([separator])).values.to_numpy()

    def words(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenize words in concatenated batches, falling back to one text per word if the separator is ambiguous."""
        word_array = words.to_numpy(zero_copy_only=False)
        batches = (
            word_array[start : start + _WORDS_PER_STRING]
            for start in range(0, len(words), _WORDS_PER_STRING)
        )
        strings = [self._parting.join([*batch, b""]) for batch in batches]
        ids = self.texts(pa.array(strings, pa.large_binary())).values.to_numpy()
        separator_indices = np.flatnonzero(np.isin(ids, self._parting_ids))
        if len(self._parting_ids) != 1 or len(separator_indices) != len(words):
            return self.texts(words)
        return pa.LargeListArray.from_arrays(
            np.append(0, separator_indices - np.arange(len(words))),
            np.delete(ids, separator_indices),
        )

    def texts(self, texts: pa.Array) -> pa.LargeListArray:
        lengths, ids = [], [np.empty(0, np.uint32)]
        for chunk in chunk_texts(texts, _BYTES_PER_CALL):
            strings = [
                (text or b"").decode(errors="replace")
                for text in texts[chunk].to_pylist()
            ]
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case capitals that follow a space, and insert a space between a-z and a following "." or ",".

    A capital is left unchanged if the next character could be a combining accent.
    """
    raw_texts = [text or b"" for text in texts.to_pylist()]
    data = np.frombuffer(bytearray(b" ").join([*raw_texts, b""]), np.uint8)
    capitals = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    should_lower = (data[capitals - 1] == ord(" ")) & (
        data[capitals + 1] < _FIRST_COMBINING_BYTE
    )
    data[capitals[should_lower]] += ord("a") - ord("A")
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punctuation = punctuation[
        (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
    ]
    offsets = lengths_to_offsets([len(text) + 1 for text in raw_texts])
    buffers = [
        offsets + np.searchsorted(punctuation, offsets),
        np.insert(data, punctuation, ord(" ")),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(raw_texts), [None, *map(pa.py_buffer, buffers)]
    )
