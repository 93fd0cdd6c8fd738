"""Mine (anchor, positive, hard negative) training triples from labelled embeddings.

A hard negative scores almost as high as the positive. One that scores as high or higher is likely to be
mislabelled, so negatives are selected from a score range below the positive's score.

Scores are inner products of integer-quantised vectors, so scores and ties are reproducible across machines.
Positives and negatives each need one exact search with `coordinate_pruning`, where every anchor-vector pair is assigned
to one tile (see `vector_tiles`). Each tile emits only its top-k rows per search.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from peershelf.functions import aliased_exprs
from peershelf.llm.coordinate_pruning import NO_SCORE, TopKSearches, bucket_by_norm
from peershelf.llm.vector_tiles import ALL_FINITE, Grid, to_padded_matrix, map_tiles
from peershelf.sources.scratch import Scratch, materialize

_UNBOUNDED_SCORE_RANGE = {"lowest": f"{-(2**63) + 1}L", "highest": f"{2**63 - 1}L"}


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining. `n_focus` and `tile_numbers` affect performance only, not the result."""

    # Positives per anchor, and negatives per positive.
    n_positives: int = 5
    n_negatives: int = 3
    # Inclusive bounds on a negative's score, as a percentage of its positive's score.
    min_percent: int = 50
    max_percent: int = 95
    # Each component x is quantised to floor(scale * x).
    scale: int = 256
    # Number of coordinates used to prune candidates, and approximate number of vector components per tile side.
    n_focus: int = 4
    tile_numbers: int = 2**21

    def __post_init__(self):
        counts = (
            self.n_positives,
            self.n_negatives,
            self.scale,
            self.n_focus,
            self.tile_numbers,
        )
        if min(counts) < 1 or not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError(f"{self} is out of range")


def mine_hard_negatives(
    vectors: DataFrame, anchor_filter: str, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triples for the rows of `vectors` (vec_id, embedding, integer label) whose id satisfies `anchor_filter`.

    Columns: anchor_id, positive_id, `rank` (1-based per anchor and positive), negative_id, positive_score and
    negative_score. Positives are the anchor's top-scoring rows with the same label, excluding itself. Each positive's
    negatives are the anchor's top-scoring rows with a different label within the score range. Rows are ranked by
    descending score, then ascending id. If there are fewer candidates than requested, all are returned, so an anchor
    with none yields no rows, as does an empty table. A positive that scores below zero has an empty score range. See
    `quantise_vectors` for which rows are eligible. Extra columns are ignored.
    """
    with Scratch(vectors.sparkSession, "negatives") as scratch:
        candidates = scratch.store(quantise_vectors(vectors, config.scale))
        anchors = candidates.filter(anchor_filter).selectExpr(
            "vec_id AS query_id", "label AS query_label", "vector AS query"
        )
        positive_searches = anchors.select(
            "*", *aliased_exprs(search="0L", **_UNBOUNDED_SCORE_RANGE)
        )
        matches = top_k_inner_products(
            candidates, positive_searches, config.n_positives, config, same_label=True
        )
        positives = scratch.store(
            matches.selectExpr(
                "query_id", "vec_id AS search", "score AS positive_score"
            )
        )

        one_percent = "CAST(positive_score AS decimal(19)) * 0.01"
        score_range = aliased_exprs(
            lowest=f"bigint(ceil({one_percent} * {config.min_percent}))",
            highest=f"bigint(floor({one_percent} * {config.max_percent}))",
        )
        negative_searches = (
            positives.select("query_id", "search", *score_range)
            .filter("lowest <= highest")
            .join(anchors, "query_id")
        )
        negatives = top_k_inner_products(
            candidates,
            scratch.store(negative_searches),
            config.n_negatives,
            config,
            same_label=False,
        )
        triples = negatives.join(positives, ["query_id", "search"]).selectExpr(
            *(
                "query_id AS anchor_id",
                "search AS positive_id",
                "rank",
                "vec_id AS negative_id",
            ),
            *("positive_score", "score AS negative_score"),
        )
        return materialize(triples, "triples")


def quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Return vec_id, label and the integer-quantised `vector` for each valid row.

    Drops rows with a null id or label, and vectors that are null, contain a null or non-finite value, or have a
    squared norm that overflows 64 bits. Rows are deduplicated by id, keeping the smallest (label, vector). Shorter
    vectors are treated as zero-padded during the search.
    """
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    valid_rows = vectors.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {ALL_FINITE} AND {squared_norm} < 9.2e18"
    )
    row_expr = f"struct(bigint(label) AS label, transform(embedding, x -> floor({scale} * double(x))) AS vector)"
    return (
        valid_rows.groupBy(*aliased_exprs(vec_id="bigint(vec_id)"))
        .agg(*aliased_exprs(least=f"min({row_expr})"))
        .select("vec_id", "least.*")
    )


def top_k_inner_products(
    candidates: DataFrame,
    searches: DataFrame,
    k: int,
    config: MiningConfig,
    *,
    same_label: bool,
) -> DataFrame:
    """Return the top `k` candidates for each search as query_id, search, rank, vec_id and score.

    `candidates` is the materialised output of `quantise_vectors`. Each search has a query_id, a query_label, a `query`
    vector, a caller-defined numeric `search` id, and the inclusive score bounds `lowest` and `highest`.
    """
    n_rows, n_dims = candidates.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    tile_rows = max(config.tile_numbers // n_dims, 1)
    rows_per_core = (
        n_rows // candidates.sparkSession.sparkContext.defaultParallelism + 1
    )
    grid = Grid.covering(
        n_rows, min(tile_rows, rows_per_core), searches.count(), tile_rows
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> dict:
        ids, labels, *score_range = (
            block[name].to_numpy()
            for name in ("query_id", "query_label", "lowest", "highest")
        )
        top_k = TopKSearches(
            ids,
            labels,
            to_padded_matrix(block["query"], n_dims, np.int64),
            *score_range,
            same_label,
            k,
            config.n_focus,
        )
        vectors = to_padded_matrix(shard["vector"], n_dims, np.int64)
        for bucket in bucket_by_norm(
            shard["vec_id"].to_numpy(), shard["label"].to_numpy(), vectors
        ):
            top_k.consider(bucket)
        match_idx = query_idx, _ = np.nonzero(top_k.scores != NO_SCORE)
        return {
            "query_id": ids[query_idx],
            "search": block["search"].take(query_idx),
            "vec_id": top_k.found[match_idx],
            "score": top_k.scores[match_idx],
        }

    schema = "query_id bigint, search bigint, vec_id bigint, score bigint"
    matches = map_tiles(
        grid.deal_rows(candidates), grid.deal_queries(searches), search_tile, schema
    )
    rank = expr(
        "row_number() OVER (PARTITION BY query_id, search ORDER BY score DESC, vec_id)"
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)
