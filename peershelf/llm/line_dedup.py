"""Remove boilerplate lines that occur in many documents, such as menus, footers and notices.

Lines are normalised (ASCII whitespace trimmed, A-Z lower-cased) and counted by their 128-bit hash. The counts are
stored in a sharded minimal perfect hash table that documents probe, which avoids a self-join on lines. An index
within the size threshold is broadcast, so the corpus is not shuffled. A larger index stays distributed, and the
line hashes are shuffled to its shards instead.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod

from peershelf.functions import aliased_exprs
from peershelf.llm import corpus, perfect_hash
from peershelf.llm.corpus import TEXT_KEY
from peershelf.llm.perfect_hash import CountTable
from peershelf.llm.words import lengths_to_offsets, chunk_texts
from peershelf.operators.joins import lookup_join
from peershelf.sources.scratch import Scratch, materialize
from peershelf.tuning import spread

_STRIPPED_SCHEMA = "struct<text: binary, n_lines: bigint, n_dropped: bigint>"


@dataclass(frozen=True)
class LineIndex:
    """A materialised table with one `CountTable` per `shard`, and the total size of its arrays in bytes."""

    shards: DataFrame
    n_shards: int
    n_bytes: int


def build_line_index(
    docs: DataFrame, shard_lines: int = 1_000_000, min_shards: int = 8
) -> LineIndex:
    """Build an index of each line's document frequency, in shards of about `shard_lines` lines.

    Most lines occur in only one document. These are not stored, since a fingerprint mismatch implies a count of one.
    """

    def count_lines(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in chunk_texts(batch["text"]):
            doc_counts = Counter()
            for text in batch["text"][chunk].to_pylist():
                doc_counts.update(
                    {
                        xxhash.xxh3_128_digest(key)
                        for key in map(_normalise_line, _split_lines(text))
                        if key
                    }
                )
            hashes = _digests_to_hashes(doc_counts)
            yield {
                "high": hashes[:, 0],
                "low": hashes[:, 1],
                "n_docs": list(doc_counts.values()),
            }

    def build_shard(lines: pa.Table) -> pa.Table:
        table = CountTable.build(
            _get_line_hashes(lines).view(np.uint64), lines["n_docs"].to_numpy()
        )
        return pa.Table.from_pylist([{"shard": lines["shard"][0].as_py(), **table}])

    partial_counts = corpus.map_batches(
        docs.selectExpr("binary(text) AS text"),
        count_lines,
        "high long, low long, n_docs long",
    )
    counts = partial_counts.groupBy("high", "low").agg(
        *aliased_exprs(n_docs="sum(n_docs)")
    )
    with Scratch(docs.sparkSession, "lines") as scratch, corpus.limit_arrow_batch_bytes(
        docs.sparkSession
    ):
        repeated_lines = scratch.store(spread(counts.filter("n_docs > 1")))
        n_shards = max(min_shards, -(-repeated_lines.count() // shard_lines))
        by_shard = repeated_lines.withColumn(
            "shard", pmod("high", lit(n_shards))
        ).groupBy("shard")
        tables = by_shard.applyInArrow(
            build_shard, f"shard bigint, {perfect_hash.COUNT_TABLE_SCHEMA}"
        )
        shards = materialize(tables.coalesce(n_shards), "line-index")
    n_bytes = shards.selectExpr(
        "coalesce(sum(length(level_bits) + length(fingerprints) + length(counts)), 0)"
    ).first()
    return LineIndex(shards, n_shards, n_bytes[0])


def strip_common_lines(docs: DataFrame, min_docs: int = 10, **options) -> DataFrame:
    """Return doc_id, the original `n_lines`, `n_dropped` and the `text` without common lines for each row.

    Texts are split on line feeds. A non-blank line whose normalised form occurs in at least `min_docs` documents is
    removed everywhere. A null or empty text counts as one empty line. Every row counts as a document, including
    duplicates and rows with a null id. Texts and lines are never truncated, empty input returns no rows, and extra
    columns are ignored. `options` are passed to `with_stripped_lines`.
    """
    stripped = with_stripped_lines(
        docs.select("doc_id", "text"), "stripped", min_docs, **options
    )
    return stripped.selectExpr(
        "doc_id",
        "stripped.n_lines",
        "stripped.n_dropped",
        "string(stripped.text) AS text",
    )


def remove_common_lines(
    docs: DataFrame, min_docs: int = 10, drop_emptied: bool = False, **options
) -> DataFrame:
    """Return `docs` with common lines removed from `text`, as in `strip_common_lines`. Null texts stay null.

    If `drop_emptied` is set, drop documents that had lines removed and are now empty or whitespace-only.
    """
    stripped_col = corpus.temp_column_name()
    stripped_df = with_stripped_lines(docs, stripped_col, min_docs, **options)
    if drop_emptied:
        keep_condition = (
            rf"{stripped_col}.n_dropped = 0 OR string({stripped_col}.text) RLIKE r'\S'"
        )
        # Filter with explode: Spark would push a plain filter below the UDF projection and probe every text twice.
        stripped_df = stripped_df.withColumn(
            stripped_col,
            expr(f"explode(if({keep_condition}, array({stripped_col}), NULL))"),
        )
    return corpus.replace_text(
        stripped_df, expr(f"nvl2(text, string({stripped_col}.text), NULL)")
    ).drop(stripped_col)


def with_stripped_lines(
    docs: DataFrame,
    output_col: str,
    min_docs: int,
    index: LineIndex | None = None,
    broadcast_bytes: int = 64 * 2**20,
    task_probes: int = 2_000_000,
) -> DataFrame:
    """Add the struct column `output_col` with the remaining text, n_lines and n_dropped.

    If `index` is not given, it is built from `docs`. An index larger than `broadcast_bytes` is not broadcast;
    instead, each task handles one shard and about `task_probes` of its probes.
    """
    index = index or build_line_index(docs)
    if index.n_bytes <= broadcast_bytes:
        return _probe_broadcast_index(docs, output_col, min_docs, index)
    return _probe_sharded_index(docs, output_col, min_docs, index, task_probes)


def _probe_broadcast_index(
    docs: DataFrame, output_col: str, min_docs: int, index: LineIndex
) -> DataFrame:
    tables = corpus.WorkerSingleton(
        docs.sparkSession, _load_shards, index.shards.toArrow()
    )
    n_shards = index.n_shards

    @arrow_udf(_STRIPPED_SCHEMA)
    def strip_lines(texts: pa.Array) -> pa.Array:
        def strip_chunk(lines: LineBatch) -> pa.Array:
            positions, hashes = lines.hashes()
            return lines.without(
                positions[
                    _lookup_doc_counts(hashes, tables.get(), n_shards) >= min_docs
                ]
            )

        return pa.concat_arrays(
            [strip_chunk(LineBatch(texts[chunk])) for chunk in chunk_texts(texts)]
        )

    return docs.withColumn(output_col, strip_lines(expr("binary(text)")))


def _probe_sharded_index(
    docs: DataFrame, output_col: str, min_docs: int, index: LineIndex, task_probes: int
) -> DataFrame:
    """Probe a distributed index, salting probes and replicating shards so that frequent lines do not cause skew."""
    n_shards = index.n_shards

    def generate_probes(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in chunk_texts(batch["text"]):
            lines = LineBatch(batch["text"][chunk])
            positions, hashes = lines.hashes()
            doc_indices = np.searchsorted(lines.bounds, positions, side="right") - 1
            doc_keys = {name: batch[name][chunk].take(doc_indices) for name in TEXT_KEY}
            yield doc_keys | {
                "line": positions - lines.bounds[doc_indices],
                "high": hashes[:, 0],
                "low": hashes[:, 1],
            }

    def find_common_lines(probes: pa.Table, shard: pa.Table) -> pa.Table:
        is_common = (
            _lookup_doc_counts(
                _get_line_hashes(probes),
                _load_shards(shard.drop_columns("copy")),
                n_shards,
            )
            >= min_docs
        )
        return probes.select([*TEXT_KEY, "line"]).filter(pa.array(is_common))

    @arrow_udf(_STRIPPED_SCHEMA)
    def strip_lines(texts: pa.Array, lines_to_drop: pa.Array) -> pa.Array:
        def strip_chunk(lines: LineBatch, line_numbers: pa.ListArray) -> pa.Array:
            doc_offsets = np.repeat(
                lines.bounds[:-1], line_numbers.value_lengths().fill_null(0).to_numpy()
            )
            return lines.without(doc_offsets + line_numbers.flatten().to_numpy())

        return pa.concat_arrays(
            [
                strip_chunk(LineBatch(texts[chunk]), lines_to_drop[chunk])
                for chunk in chunk_texts(texts)
            ]
        )

    line_schema = "doc_id bigint, text_hash bigint, line bigint"
    with Scratch(docs.sparkSession, "probes") as scratch:
        probes = corpus.map_batches(
            corpus.select_keyed_texts(docs),
            generate_probes,
            f"{line_schema}, high bigint, low bigint",
        )
        probes = scratch.store(probes.withColumn("shard", pmod("high", lit(n_shards))))
        replica_counts = scratch.store(
            probes.groupBy("shard").agg(
                *aliased_exprs(n_copies=f"ceil(count(*) / {task_probes})")
            )
        )
        salted_probes = lookup_join(probes, replica_counts, ["shard"]).withColumn(
            "copy", expr("pmod(xxhash64(doc_id, text_hash, line), n_copies)")
        )
        shards = index.shards.join(
            replica_counts.selectExpr(
                "shard", "explode(sequence(0, n_copies - 1)) AS copy"
            ),
            "shard",
        )
        common_lines = (
            salted_probes.groupBy("shard", "copy")
            .cogroup(shards.groupBy("shard", "copy"))
            .applyInArrow(find_common_lines, line_schema)
        )
        lines_by_text = materialize(
            common_lines.groupBy(*TEXT_KEY).agg(
                *aliased_exprs(lines="collect_set(line)")
            ),
            "dropped",
        )
    joined = corpus.join_text_results(docs, lines_by_text, output_col)
    return joined.withColumn(
        output_col, strip_lines(expr("binary(text)"), col(f"{output_col}.lines"))
    )


class LineBatch:
    """The flattened lines of a batch of texts. Text `i` spans lines `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    def __init__(self, texts: pa.Array):
        lines_per_text = [_split_lines(text) for text in texts.to_pylist()]
        self._lines = [line for lines in lines_per_text for line in lines]
        self.bounds = lengths_to_offsets([len(lines) for lines in lines_per_text])

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of non-blank lines and the hashes of their normalised forms."""
        keys = [_normalise_line(line) for line in self._lines]
        return np.flatnonzero([len(key) for key in keys]), _digests_to_hashes(
            map(xxhash.xxh3_128_digest, filter(None, keys))
        )

    def without(self, positions: np.ndarray) -> pa.StructArray:
        """Return each text without the lines at `positions`, along with its original and dropped line counts."""
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[positions] = False
        keep_flags = keep_mask.tolist()
        texts = [
            b"\n".join(compress(self._lines[a:b], keep_flags[a:b]))
            for a, b in pairwise(self.bounds.tolist())
        ]
        fields = [
            pa.array(texts, pa.binary()),
            np.diff(self.bounds),
            np.diff(lengths_to_offsets(~keep_mask)[self.bounds]),
        ]
        return pa.StructArray.from_arrays(fields, ["text", "n_lines", "n_dropped"])


def _split_lines(text: bytes | None) -> list[bytes]:
    return (text or b"").split(b"\n")


def _normalise_line(line: bytes) -> bytes:
    return line.strip().lower()


def _digests_to_hashes(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def _get_line_hashes(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])


def _load_shards(shards: pa.Table) -> dict[int, CountTable]:
    records = shards.drop_columns("shard").to_pylist()
    return {
        shard: CountTable(**record)
        for shard, record in zip(shards["shard"].to_pylist(), records)
    }


def _lookup_doc_counts(
    hashes: np.ndarray, tables: dict[int, CountTable], n_shards: int
) -> np.ndarray:
    """Look up each line's document frequency in its shard, with a minimum of 1 for the current document."""
    counts = np.zeros(len(hashes), np.int64)
    shard_ids = hashes[:, 0] % n_shards
    for shard, table in tables.items():
        indices = np.flatnonzero(shard_ids == shard)
        counts[indices] = table.counts(hashes[indices].view(np.uint64))
    return np.maximum(counts, 1)
