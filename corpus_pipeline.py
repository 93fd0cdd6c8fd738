"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py hdfs:///tables hdfs:///packed

The input directory holds the Parquet tables `documents`, `labels` and `benchmark`. Each stage takes the session, the
previous stage's output and that directory. Every stage except the last returns the columns of `documents`.

Stages process texts of any length without truncation and return no rows for empty input. Extra columns, regardless
of name, pass through the first four stages unchanged and are dropped by the last.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peershelf.llm.corpus import read_table, limit_arrow_batch_bytes
from peershelf.llm.decontamination import drop_contaminated
from peershelf.llm.line_dedup import remove_common_lines
from peershelf.llm.minhash import SimilarityConfig
from peershelf.llm.near_duplicates import drop_near_duplicates
from peershelf.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from peershelf.llm.quality import fit_quality, filter_by_quality
from peershelf.llm.queries import IS_HELD_OUT, MIN_QUALITY
from peershelf.session import RECOMMENDED_SPARK_CONF, start_session
from peershelf.sources.scratch import IterationCheckpointer


def _ensure_arrow_batch_limit(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit if unset, so it applies to results evaluated after a stage returns.

    This is a no-op under `run` or `start_session`; it only matters when a stage is called directly.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(
        conf_key, spark.conf.get(conf_key, None) or RECOMMENDED_SPARK_CONF[conf_key]
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier.

    Null and blank texts are dropped, and duplicate texts all get the same decision.
    """
    _ensure_arrow_batch_limit(spark)
    model = fit_quality(
        docs, read_table(spark, sf_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    )
    return filter_by_quality(docs, model, MIN_QUALITY)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and drop documents left empty. Null texts stay null."""
    _ensure_arrow_batch_limit(spark)
    return remove_common_lines(docs, min_docs=10, drop_emptied=True)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id. Texts without words are never clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece with its position in a 2048-token sequence and its token `ids`.

    An empty text yields a single end token.
    """
    packed_df = pack_pieces(tokenize_into_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output to shared storage for the next stage to read.

    Once a checkpoint is written, the stage's intermediate data and the previous checkpoint are released.
    """
    checkpointer = IterationCheckpointer("corpus")
    docs = read_table(spark, sf_dir, "documents")
    with limit_arrow_batch_bytes(spark):
        for _, stage in STAGES:
            docs = checkpointer.run(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--master", help="Spark master; leave it to spark-submit on a cluster"
    )
    args = parser.parse_args()
    assemble_sequences(run(start_session(args.master), args.input)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
