"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

Only a histogram of lengths is collected to the driver. `packing_plan` turns it into slots, and the n-th piece of
each length is assigned to the n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, crc32, expr, when

from peershelf.functions import aliased_exprs
from peershelf.llm import corpus
from peershelf.llm.packing_plan import SequenceRun, plan_packing
from peershelf.llm.tokens import broadcast_encoder
from peershelf.llm.words import lengths_to_offsets, concat_ranges, chunk_texts
from peershelf.sources.scratch import materialize

CONTEXT_TOKENS = 2048

# Pieces of equal length are ranked in buckets. Target bucket size as a fraction of all pieces, and its (min, max).
_BUCKET_SHARE = 1 / 4096
_BUCKET_PIECES = (64, 1_000_000)
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = CONTEXT_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split it into pieces of `capacity` tokens plus a remainder.

    Returns one row per piece: doc_id, `piece` (zero-based), `start` (token offset in the document), `length`, `ids`
    (little-endian uint32) and their checksum `ids_crc32`. A null or empty text yields only `end_id`. Every row is
    tokenized, including duplicates and rows with a null id; other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in chunk_texts(batch["text"]):
            encoded = encoder.get().encode(batch["text"][rows])
            doc_lengths = encoded.value_lengths().to_numpy() + 1
            token_ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
            ).astype("<u4", copy=False)
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(piece_lengths) * token_ids.itemsize),
                pa.py_buffer(token_ids),
            ]
            yield {
                "doc_id": batch["doc_id"][rows].take(doc_idx),
                "piece": piece_idx,
                "start": piece_idx * capacity,
                "length": piece_lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(piece_idx), buffers
                ),
            }

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    pieces = corpus.map_batches(
        texts,
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_pieces(
    pieces: DataFrame, capacity: int = CONTEXT_TOKENS, **plan_options
) -> DataFrame:
    """Add `sequence_id` and `offset`, both contiguous from 0, to the output of `tokenize_into_pieces` (`ids` is optional).

    Pieces of equal length are placed in hash order, so the result is independent of partitioning and adjacent
    documents are spread across sequences. Empty input returns no rows. Other columns are preserved regardless of name.
    """
    spark = pieces.sparkSession
    with corpus.limit_arrow_batch_bytes(spark):
        pieces = materialize(pieces, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces do not have 1 to {capacity} tokens")
        histogram[length] = count

    # Safe to broadcast: the plan size is bounded by the capacity, regardless of corpus size.
    placements = broadcast(
        spark.createDataFrame(_places(plan_packing(histogram, **plan_options)))
    )
    rows = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row", "doc_id", "piece", "length", "ids_crc32"
    )
    joined = _rank_within_length(rows, histogram).join(placements, "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").select(
        "row.*",
        *aliased_exprs(
            sequence_id="first_sequence + (rank - first_rank) DIV times",
            offset="first_offset + (rank - first_rank) % times * length",
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with `n_tokens`, the concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    grouped = packed_pieces.groupBy("sequence_id").agg(
        *aliased_exprs(parts="array_sort(collect_list(struct(offset, doc_id, ids)))")
    )
    ids_expr = "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))"
    sequences = grouped.select(
        "sequence_id",
        *aliased_exprs(ids=ids_expr, doc_ids="parts.doc_id", offsets="parts.offset"),
    )
    return sequences.withColumn("n_tokens", expr("length(ids) DIV 4"))


def _places(runs: list[SequenceRun]) -> pa.Table:
    """Build the placement table: for each entry of each run, its range of piece ranks and first sequence and offset."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for run in runs:
        offset = 0
        for length, count in run.contents:
            first_rank = next_rank[length]
            next_rank[length] += count * run.n_sequences
            placements.append(
                (length, first_rank, next_rank[length], count, first_sequence, offset)
            )
            offset += count * length
        first_sequence += run.n_sequences
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` within each length. Frequent lengths are ranked in parallel buckets to avoid skew."""
    bucket_size = np.clip(int(histogram.sum() * _BUCKET_SHARE), *_BUCKET_PIECES)
    n_buckets_expr = (
        f"array({', '.join(map(str, histogram // bucket_size + 1))})[int(length)]"
    )
    hash_expr = "xxhash64(doc_id, piece, ids_crc32)"
    bucketed = pieces.withColumn("bucket", expr(f"pmod({hash_expr}, {n_buckets_expr})"))
    bucket_offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY bucket) - count AS before"
    )
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .selectExpr("length", "bucket", bucket_offset_expr)
    )
    local_rank_expr = f"row_number() OVER (PARTITION BY length, bucket ORDER BY {hash_expr}, doc_id, piece) - 1"
    ranked = bucketed.withColumn("in_bucket", expr(local_rank_expr))
    return ranked.join(bucket_offsets, ["length", "bucket"]).withColumn(
        "rank", expr("before + in_bucket")
    )
