"""Detect and remove benchmark contamination in a training corpus.

Each task splits its documents into shards, builds an FM-index over each shard's words, and searches it for every
benchmark window (word n-gram), block by block. The search does not shuffle document text. The benchmark is
broadcast in size-bounded batches of many blocks each, and the corpus is scanned once per batch.

Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z lower-cased.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peershelf.functions import aliased_exprs
from peershelf.llm import corpus
from peershelf.llm.fm_index import FMIndex
from peershelf.llm.words import (
    NOT_ALPHANUMERIC,
    CHUNK_BYTES,
    Words,
    lengths_to_offsets,
    concat_ranges,
    chunk_texts,
)
from peershelf.sources.scratch import materialize
from peershelf.tuning import spread

_SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint, first_byte: bigint, end_byte: bigint>>"
_SEARCH_RESULT_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"

# Merge a document's overlapping or adjacent spans across all passes.
_MERGE_SPANS_EXPR = f"""
    aggregate(array_sort(flatten(collect_set(spans))), CAST(array() AS {_SPANS_TYPE}), (united, span) ->
        if(span.first_word <= try_element_at(united, -1).end_word,
           array_append(slice(united, 1, size(united) - 1), named_struct(
               'first_word', element_at(united, -1).first_word,
               'end_word', greatest(element_at(united, -1).end_word, span.end_word),
               'first_byte', element_at(united, -1).first_byte,
               'end_byte', greatest(element_at(united, -1).end_byte, span.end_byte))),
           array_append(united, span)))
"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 2**20,
    pass_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return each document's doc_id, text_hash, n_words, n_hit, sorted matching `item_ids` and merged `spans`.

    A window is `window` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it is shorter.
    Every word inside a matched window counts as a hit. Spans are the half-open word and UTF-8 byte ranges to remove.

    A null or empty text has no words. A text longer than `shard_bytes` is still indexed whole. An item with a null id
    produces hits but is omitted from `item_ids`. Rows are deduplicated by id, which may be null, and text.
    An empty corpus returns no rows, an empty benchmark produces no hits, and extra columns in either table are ignored.

    Each shard is indexed once per `pass_bytes` of the benchmark, which are searched `block_bytes` at a time. Neither
    setting affects the result.
    """
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "binary(text) AS text"
    ).filter("text IS NOT NULL")
    item_bytes = "length(text) + coalesce(length(item_id), 0) + 8"
    texts = corpus.select_keyed_texts(docs)

    pass_results = []
    for batch in corpus.blocks(items, ["xxhash64(text)"], item_bytes, pass_bytes):
        windows = corpus.WorkerSingleton(
            docs.sparkSession, window_blocks, batch, window, block_bytes
        )
        matches = corpus.map_texts(
            texts,
            partial(_search_shard_kernel, windows),
            _SEARCH_RESULT_SCHEMA,
            shard_bytes,
        )
        with corpus.limit_arrow_batch_bytes(docs.sparkSession):
            pass_results.append(
                materialize(
                    matches.filter("size(spans) > 0") if pass_results else matches,
                    "overlaps",
                )
            )
        windows.release()
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy(*corpus.TEXT_KEY, "n_words")
        .agg(
            *aliased_exprs(
                item_ids="array_sort(array_distinct(flatten(collect_set(item_ids))))",
                spans=_MERGE_SPANS_EXPR,
            )
        )
        .withColumn(
            "n_hit",
            expr(
                "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
            ),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents in which `find_overlaps` finds a match and return the rest unchanged."""
    return corpus.without(docs, _find_contaminated(docs, benchmark, **options))


def remove_spans(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return all documents with the spans from `find_overlaps` removed, leaving the remaining text unchanged."""
    match_col = corpus.temp_column_name()
    bytes_col = corpus.temp_column_name()
    contaminated = _find_contaminated(docs, benchmark, **options)
    joined = corpus.join_text_results(
        docs.withColumn(bytes_col, expr("binary(text)")), contaminated, match_col
    )
    starts = f"array_prepend({match_col}.spans.end_byte, 0L)"
    ends = f"array_append({match_col}.spans.first_byte, length({bytes_col}))"
    segments = f"zip_with({starts}, {ends}, (start, stop) -> string(substring({bytes_col}, start + 1, stop - start)))"
    clean_text = expr(f"if({match_col} IS NULL, text, array_join({segments}, ''))")
    return corpus.replace_text(joined, clean_text).drop(match_col, bytes_col)


def _find_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    contaminated = find_overlaps(docs, benchmark, **options).filter("n_hit > 0")
    return materialize(
        spread(contaminated.select(*corpus.TEXT_KEY, "spans")), "contaminated"
    )


class BenchmarkWindows:
    """The distinct windows in a block of benchmark items, mapped to the items that contain them.

    Windows are stored as offsets into the block's words, so a block uses about four times its text size in memory.
    """

    def __init__(self, items: pa.Table, width: int):
        words = Words.split(items["text"], NOT_ALPHANUMERIC)
        n_words = np.diff(words.bounds)
        n_windows = np.maximum(n_words - width + 1, n_words > 0)
        item_idx = np.repeat(np.arange(len(n_words)), n_windows)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        padded_ids = np.pad(words.ids, (0, width))
        phrases = np.column_stack(
            [
                np.where(i < n_words[item_idx], padded_ids[starts + i], -1)
                for i in range(width)
            ]
        )
        _, first_idx, window_idx = np.unique(
            phrases, axis=0, return_index=True, return_inverse=True
        )
        self._width = width
        self._vocabulary = words.vocabulary
        self._ids = words.ids
        self._starts, self.lengths = np.int32(
            [starts[first_idx], np.minimum(n_words[item_idx[first_idx]], width)]
        )
        self.item_ids = items["item_id"].combine_chunks()

        has_id = self.item_ids.is_valid().to_numpy(zero_copy_only=False)[item_idx]
        window_idx, owners = np.unique(
            np.stack([window_idx.ravel(), item_idx])[:, has_id], axis=1
        )
        self._owners = owners.astype(np.int32)
        self._owner_bounds = np.searchsorted(
            window_idx, np.arange(len(first_idx) + 1)
        ).astype(np.int32)

    def spelt_with(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of windows fully covered by `vocabulary`, and a padded row of its word ids for each."""
        ids = (
            pc.index_in(self._vocabulary, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()[self._ids]
        )
        cumulative_oov = lengths_to_offsets(ids < 0)
        window_idx = np.flatnonzero(
            cumulative_oov[self._starts] == cumulative_oov[self._starts + self.lengths]
        )
        return window_idx, ids.take(
            self._starts[window_idx, None] + np.arange(self._width), mode="clip"
        )

    def owners(self, window_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of items containing each given window, and the concatenated indices of those items."""
        counts = self._owner_bounds[window_idx + 1] - self._owner_bounds[window_idx]
        return (
            counts,
            self._owners[concat_ranges(self._owner_bounds[window_idx], counts)],
        )


def window_blocks(
    items: pa.Table, width: int, block_bytes: int
) -> list[BenchmarkWindows]:
    """Build the windows of `items` in one or more blocks, each covering about `block_bytes` of text."""
    return [
        BenchmarkWindows(items[rows], width)
        for rows in chunk_texts(items["text"], block_bytes)
    ] or [BenchmarkWindows(items, width)]


def _search_shard_kernel(
    blocks: corpus.WorkerSingleton[list[BenchmarkWindows]], texts: pa.Array
) -> dict:
    return search_shard(texts, *blocks.get())


def search_shard(texts: pa.Array, *blocks: BenchmarkWindows) -> dict:
    """Index one shard and return each text's word count, matching item ids and merged spans."""
    words = Words.split(texts, NOT_ALPHANUMERIC)
    index = FMIndex(words.ids, words.bounds)
    starts, ends, text_idx_by_block, item_ids = zip(
        *(_search_block(words, index, windows) for windows in blocks)
    )
    text_idx = np.concatenate(text_idx_by_block)
    order = np.argsort(text_idx, kind="stable")
    return {
        "n_words": np.diff(words.bounds),
        "item_ids": _group_by_text(
            words, text_idx[order], pa.concat_arrays(item_ids).take(order)
        ),
        "spans": _merge_spans(words, np.concatenate(starts), np.concatenate(ends)),
    }


def _search_block(words: Words, index: FMIndex, windows: BenchmarkWindows) -> tuple:
    """Return the start and end of every window match, and the matching (text index, item id) pairs as two arrays."""
    candidates, phrases = windows.spelt_with(words.vocabulary)
    first_rows, counts = index.search(phrases, windows.lengths[candidates])
    starts = index.locate(concat_ranges(first_rows, counts))
    window_idx = np.repeat(candidates, counts)
    text_idx, matched_windows = np.unique(
        np.stack([words.text_of(starts), window_idx]), axis=1
    )
    n_owners, item_idx = windows.owners(matched_windows)
    text_idx, item_idx = np.unique(
        np.stack([np.repeat(text_idx, n_owners), item_idx]), axis=1
    )
    return (
        starts,
        starts + windows.lengths[window_idx],
        text_idx,
        windows.item_ids.take(item_idx),
    )


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_idx = words.text_of(starts)
    is_new_span = (starts > np.roll(max_ends, 1)) | (np.diff(text_idx, prepend=-1) != 0)
    first = starts[is_new_span]
    end = max_ends[np.roll(is_new_span, -1)]
    offset = words.bounds[text_idx[is_new_span]]
    fields = [first - offset, end - offset, *words.byte_range(first, end - 1)]
    spans = pa.StructArray.from_arrays(
        fields, ["first_word", "end_word", "first_byte", "end_byte"]
    )
    return _group_by_text(words, text_idx[is_new_span], spans)


def _group_by_text(words: Words, text: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Group `values` into one list per text. `text` holds each value's text index and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text, np.arange(len(words.bounds))).astype(np.int32), values
    )
