"""Report queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text), `labels`
(doc_id, quality), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Reports return checksums
instead of texts and token ids, so that results are cheap to store and compare.
"""

from pyspark.sql import DataFrame, SparkSession

from peershelf.functions import aliased_exprs
from peershelf.llm.corpus import read_table
from peershelf.llm.decontamination import find_overlaps
from peershelf.llm.html_extraction import (
    extract_main_text,
    standard_extractor,
    load_or_fit_extractor,
)
from peershelf.llm.licenses import find_licenses, summarise_licenses
from peershelf.llm.line_dedup import strip_common_lines
from peershelf.llm.minhash import SimilarityConfig
from peershelf.llm.near_duplicates import group_near_duplicates
from peershelf.llm.neighbours import find_nearest_neighbours
from peershelf.llm.packing import pack_pieces, tokenize_into_pieces
from peershelf.llm.quality import fit_quality, score_quality
from peershelf.llm.sentence_pieces import SentencePieceTokenizer
from peershelf.llm.sharding import with_shards
from peershelf.llm.token_counts import (
    summarise_context_limits,
    compute_length_histogram,
)
from peershelf.sources.scratch import materialize

# Selects a 20% holdout set of documents whose labels are never used for training.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
MIN_QUALITY = 0.3


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_exprs(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
        ),
        *aliased_exprs(contaminated="n_hit > 0"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, across the full table, of each embedding whose id is a multiple of 100."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    return pack_pieces(
        tokenize_into_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per context limit, the documents that fit and the tokens kept and dropped by truncation."""
    return summarise_context_limits(
        compute_length_histogram(read_table(spark, data_dir, "documents"))
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and remaining-text checksum."""
    stripped = strip_common_lines(read_table(spark, data_dir, "documents"), min_docs=10)
    return stripped.select(
        "doc_id", "n_lines", "n_dropped", *aliased_exprs(kept_sha256="sha2(text, 256)")
    )


def page_texts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract the main text of every page, using the model stored in `model_dir` if one is given."""
    model = (
        load_or_fit_extractor(spark, model_dir) if model_dir else standard_extractor()
    )
    return extract_main_text(read_table(spark, data_dir, "pages"), model)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of equal row count, clustered by language, source and size.

    Duplicate texts with the same language and source are adjacent. Shards are recomputed when the shard count changes,
    so `grown_shard` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    stat_cols = aliased_exprs(
        size="coalesce(bigint(octet_length(text)), 0) + 1",
        text_crc32="crc32(coalesce(text, ''))",
    )
    doc_stats = materialize(
        docs.select("doc_id", "lang", "source", *stat_cols), "sizes"
    )
    sharded = with_shards(
        doc_stats,
        ["lang", "source", "size"],
        n_shards=16,
        ties=["text_crc32", "doc_id"],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have a Jaccard similarity of at least 0.8."""
    config = SimilarityConfig(shingle_words=2, percent=80)
    return group_near_duplicates(read_table(spark, data_dir, "documents"), config).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, with a model trained without the `held_out` labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    )
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and the most restrictive licence category among them."""
    docs = read_table(spark, data_dir, "documents")
    return summarise_licenses(docs, find_licenses(docs))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and checksums of its token ids and decoded text."""
    encoded = SentencePieceTokenizer(spark).encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    )
    joined_ids = "concat_ws(',', CAST(ids AS array<string>))"
    digests = aliased_exprs(
        ids_sha256=f"sha2({joined_ids}, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return encoded.select(
        "doc_id", *aliased_exprs(n_tokens="bigint(size(ids))"), *digests
    )
