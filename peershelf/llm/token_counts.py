"""Exact corpus token counts, computed for all context limits at once.

The corpus is tokenized once and aggregated into a histogram of document lengths. Totals, quantiles and truncation
statistics are all derived from suffix sums of that histogram.
"""

from pyspark.sql import DataFrame

from peershelf.functions import aliased_exprs
from peershelf.llm import corpus
from peershelf.llm.tokens import broadcast_encoder
from peershelf.operators.skew import with_range_partitioned_running_total
from peershelf.sources.scratch import materialize


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the document count `n_docs` for each distinct token count `n_tokens`.

    Texts are encoded in full, without special tokens. Null and empty texts have length 0, duplicate rows are
    counted, and columns other than `text` are ignored. Histograms of parts of a corpus can be unioned and passed to
    `summarise_context_limits`.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    lengths = corpus.map_texts(
        docs.selectExpr("binary(text) AS text"),
        lambda texts: {"n_tokens": encoder.get().encode(texts).value_lengths()},
        "n_tokens bigint",
    )
    return lengths.groupBy("n_tokens").agg(*aliased_exprs(n_docs="count(*)"))


def summarise_context_limits(histogram: DataFrame) -> DataFrame:
    """Return one row per `context_limit` from 0 to the maximum document length, or no rows for an empty corpus.

    - `n_docs`, `docs_cut`: the number of documents of exactly that length, and the number that exceed it.
    - `tokens_kept`, `tokens_cut`: the tokens retained and dropped when every document is truncated to the limit.
    - `share_whole`: the fraction of documents that fit without truncation.
    - `percentiles`: the length percentiles (1 to 100) that `share_whole` first reaches at this limit.
    - `total_docs`, `total_tokens`: corpus totals.
    """
    with corpus.limit_arrow_batch_bytes(histogram.sparkSession):
        histogram = materialize(
            histogram.groupBy("n_tokens").agg(*aliased_exprs(n_docs="sum(n_docs)")),
            "lengths",
        )
    n_limits = histogram.selectExpr("coalesce(max(n_tokens) + 1, 0)").first()[0]
    limits = (
        histogram.sparkSession.range(n_limits)
        .toDF("n_tokens")
        .join(histogram, "n_tokens", "left")
    )
    counts = limits.selectExpr(
        "n_tokens AS context_limit", "coalesce(n_docs, 0) AS n_docs"
    )

    truncation_counts = _suffix_sum(counts, "n_docs").selectExpr(
        "context_limit", "n_docs", "running - n_docs AS docs_cut", "total AS total_docs"
    )
    lower_pct, upper_pct = (
        f"int(100 * (total_docs - {excluded}) DIV total_docs)"
        for excluded in ("docs_cut - n_docs", "docs_cut")
    )
    # Lowering the limit by one drops one more token from every truncated document.
    return _suffix_sum(truncation_counts, "docs_cut").select(
        "context_limit",
        "n_docs",
        "docs_cut",
        *aliased_exprs(
            tokens_kept="total - running",
            tokens_cut="running",
            share_whole="(total_docs - docs_cut) / total_docs",
        ),
        *aliased_exprs(
            percentiles=f"slice(sequence(1, 100), {lower_pct} + 1, {upper_pct} - {lower_pct})"
        ),
        "total_docs",
        *aliased_exprs(total_tokens="total"),
    )


def _suffix_sum(limits: DataFrame, column: str) -> DataFrame:
    return with_range_partitioned_running_total(limits, [], ["-context_limit"], column)
