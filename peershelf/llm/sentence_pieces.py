"""SentencePiece encoding and decoding, validated against the sentencepiece library.

Texts are processed in Arrow batches within their input partitions, without a shuffle. Each worker encodes a word the
first time it sees it and caches the token ids. For every batch, the library re-encodes all newly cached words and one
full text, and re-decodes every list of ids. Any mismatch fails the job, so a non-BPE model cannot silently produce
wrong ids.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from peershelf.llm.corpus import WorkerSingleton, map_batches, map_texts
from peershelf.llm.piece_model import PieceModel
from peershelf.llm.words import lengths_to_offsets, chunk_by_size

DEFAULT_MODEL = "piece_bpe_32k.model"

# Number of token ids to decode per chunk.
_IDS_PER_CHUNK = 2**18


class PieceMismatchError(RuntimeError):
    """Raised when a result differs from the sentencepiece library's result for the same model."""


class SentencePieceTokenizer:
    """Tokenizer for a model with byte fallback. The model file (by default in `TOKENIZER_DIR`) is read on the driver only.

    Each input row produces one output row, including duplicates and rows with a null id, and empty input gives empty
    output. Only `doc_id` is passed through, so other column names cannot collide. A very long text is processed in a
    chunk of its own and is never split.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        self._model = WorkerSingleton(spark, PieceModel, path.read_bytes())

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Return doc_id and the token `ids` of each text, without BOS/EOS ids, plus `decoded` text if `round_trip`.

        Null or empty text produces no ids, and invalid UTF-8 bytes are treated as U+FFFD.
        """
        model = self._model

        def encode_chunk(texts: pa.Array) -> dict:
            ids = checked_encode(model.get(), texts)
            return (
                {"ids": ids, "decoded": checked_decode(model.get(), ids)}
                if round_trip
                else {"ids": ids}
            )

        schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
        return map_texts(
            docs.selectExpr("doc_id", "binary(text) AS text"), encode_chunk, schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return doc_id and the decoded `text` of each `ids` array.

        A null array decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown token.
        """
        model = self._model

        def decode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            for chunk in chunk_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_CHUNK
            ):
                yield {
                    "doc_id": batch["doc_id"][chunk],
                    "text": checked_decode(model.get(), batch["ids"][chunk]),
                }

        ids_df = encoded.selectExpr("bigint(doc_id) AS doc_id", "ids")
        return map_batches(ids_df, decode_batch, "doc_id bigint, text string")


def checked_encode(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode a batch of binary texts, validating the first text and all newly cached words against the library."""
    strings = [(text or b"").decode(errors="replace") for text in texts.to_pylist()]
    encoded = model.encode(strings)
    samples = [*strings[:1], model.parting.join([".", *model.words.fresh])]
    if not model.encode(samples).equals(
        pa.array(map(model.library.encode, samples), encoded.type)
    ):
        raise PieceMismatchError(
            "the library encodes differently; the model may not be of the merge type"
        )
    return encoded


def checked_decode(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode a batch of token id lists, validating every text against the library."""
    processor = model.library
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < processor.vocab_size()), ids, processor.unk_id()
    ).astype(np.int32)
    texts = model.decode(pa.ListArray.from_arrays(offsets, ids))
    if texts != [
        processor.decode(row.tolist()) for row in np.split(ids, offsets[1:-1])
    ]:
        raise PieceMismatchError("the library decodes differently")
    return pa.array(texts, pa.string())
