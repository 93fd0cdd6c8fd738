"""Near-duplicate text grouping using an inverted-index self-join on MinHash signature coordinates.

1. Texts with identical shingle sets are deduplicated into one node, indexed by each of its coordinate-value pairs.
2. Prefix filtering: two nodes that collide in T of K posting lists must share one of the K - T + 1 shortest lists of
   each. Only those lists are merged. Collisions in the longer ones are counted from a sketch of the signature (Li, Lu
   and Lu, 2008), so frequent shingles generate no candidates.
3. In a large cluster of duplicates, even the shortest lists are long. Members are first compared with a hub (the most
   representative node), and pairs that are already connected are then skipped. The remainder of a long list is merged
   in tiles of bounded size; no list is truncated.
4. Pages built from the same template collide often without being near-duplicates. For lists that are still long, each
   text's unique shingles are counted, which bounds the size of any text it can match. Texts whose bound is below
   their own size cannot match each other, so their tiles are pruned.
5. Pairs with T collisions are verified against their full shingle sets. Tasks return spanning edges, not all pairs.

Texts that fall just below the threshold for a large cluster, and are not pruned by this bound, must still be compared
with every member. That work is quadratic in the cluster size, but the number of tiles grows with it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    nvl,
    posexplode,
)

from peershelf.functions import aliased_exprs
from peershelf.llm import corpus
from peershelf.llm.list_merging import (
    BOTH,
    LEFT,
    RIGHT,
    verify_candidate_pairs,
    count_collisions,
    whole_tiles,
)
from peershelf.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from peershelf.llm.words import chunk_texts
from peershelf.operators.graph import resolve_component_roots
from peershelf.operators.joins import broadcast_if_small, lookup_join
from peershelf.sources.scratch import Scratch, materialize
from peershelf.tuning import spread

# The canonical row of a group has the smallest id. Null ids sort last, and the text hash breaks ties.
_CANONICAL_ORDER = "struct(doc_id IS NULL AS anonymous, doc_id, text_hash)"
# Cost of a node within a tile, in shingles. The fixed overhead caps the number of short texts per tile.
_NODE_COST_EXPR = "size + 1024"
_POSTING_COLUMNS = ["node", "label", *corpus.TEXT_KEY, "size", "n_shared", "sketch"]
_TEXT_JOIN_OPTIONS = {"keys": ["text_hash"], "nullable": ["doc_id"]}


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    short_list: int = 32,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return doc_id, text_hash, `n_shingles`, `component_id` (the smallest connected doc_id) and `kept` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words match nothing. Rows
    with a null id are grouped as usual but kept only if every id in their group is null. Rows with the same id and
    text get the same result; rows with the same id but different texts are separate documents. Texts are never
    truncated, empty input returns no rows, and other columns are ignored.

    Posting lists longer than `short_list` are split into blocks of about `block_shingles`. Neither affects the result.
    """
    texts = corpus.select_keyed_texts(docs)
    with Scratch(
        docs.sparkSession, "minhash"
    ) as scratch, corpus.limit_arrow_batch_bytes(docs.sparkSession):
        signatures = scratch.store(_compute_text_signatures(texts, similarity))
        nodes = scratch.store(_deduplicate_sets(signatures))
        prefixes = scratch.store(_build_prefixes(nodes, similarity))

        def verify(requests: DataFrame) -> DataFrame:
            return _verify_candidates(
                scratch.store(spread(requests)), texts, similarity
            )

        hub_edges = scratch.store(
            spread(verify(_build_hub_requests(prefixes, similarity, short_list)))
        )
        labelled = prefixes.join(
            broadcast_if_small(hub_edges), "node", "left"
        ).withColumn("label", nvl("link", "node"))
        hot_nodes = scratch.store(
            _find_hot_list_nodes(labelled, short_list, block_shingles)
        )
        bounded = _with_shared_sizes(
            labelled,
            scratch.store(_count_unique_shingles(hot_nodes, texts, similarity)),
            similarity,
        )
        tile_edges = verify(
            _count_collisions(
                _assign_tiles(bounded, short_list, block_shingles), similarity
            )
        )
        edges = hub_edges.union(tile_edges).selectExpr(
            "greatest(node, link) AS node", "least(node, link) AS link"
        )
        return materialize(
            spread(
                _assign_components(
                    signatures, nodes, resolve_component_roots(edges, "node")
                )
            ),
            "components",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig(), **options
) -> DataFrame:
    """Keep one unmodified document per `group_near_duplicates` group, even if several rows share its id and text."""
    groups = group_near_duplicates(docs, similarity, **options)
    canonical_docs = corpus.without(docs, groups.filter("NOT kept"))
    duplicate_keys = (
        groups.filter("kept").groupBy(*corpus.TEXT_KEY).count().filter("count > 1")
    )
    if duplicate_keys.isEmpty():
        return canonical_docs
    key_col = corpus.temp_column_name()
    deduplicated = (
        corpus.join_text_results(docs, duplicate_keys, key_col)
        .filter(col(key_col).isNotNull())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return corpus.without(canonical_docs, duplicate_keys).union(deduplicated)


def _compute_text_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each text's shingle set `size`, 128-bit set `digest`, `signature` and `sketch` (one byte per coordinate)."""

    def hash_chunk(chunk: pa.Array) -> dict:
        shingle_sets = compute_shingle_sets(chunk, similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = np.zeros((len(shingle_sets), similarity.coordinates), np.int64)
        signatures[sizes > 0] = compute_signatures(
            [shingles for shingles in shingle_sets if len(shingles)],
            similarity.coordinates,
        )
        return {
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": pa.FixedSizeListArray.from_arrays(
                signatures.ravel(), similarity.coordinates
            ),
            "sketch": [row.tobytes() for row in (signatures >> 56).astype(np.int8)],
        }

    return corpus.map_texts(
        texts,
        hash_chunk,
        "size bigint, digest binary, signature array<bigint>, sketch binary",
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Keep the canonical text of each shingle set and assign it a `node` id. Ids are stable only once materialized."""
    canonical_expr = f"min_by(struct(doc_id, text_hash, size, signature, sketch), {_CANONICAL_ORDER})"
    distinct_sets = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(*aliased_exprs(foremost=canonical_expr))
    )
    return distinct_sets.select(
        monotonically_increasing_id().alias("node"), "digest", "foremost.*"
    )


def _build_prefixes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build each node's `prefix` of (n, token), sorted by posting list length n and excluding singleton lists.

    `typicality` is the total length of the node's shared lists, which is highest for the text others were copied from.
    """
    postings = nodes.selectExpr("node", "explode(signature) AS token")
    list_lengths = (
        postings.groupBy("token").agg(*aliased_exprs(n="count(*)")).filter("n > 1")
    )
    # Each join task sees only one or two postings per node, so partial aggregation before the shuffle would not help.
    postings_by_node = (
        lookup_join(postings, list_lengths, ["token"])
        .repartition("node")
        .groupBy("node")
    )
    sorted_lists = postings_by_node.agg(
        *aliased_exprs(
            lists="sort_array(collect_list(struct(n, token)))", typicality="sum(n)"
        )
    )
    prefix_expr = (
        f"slice(lists, 1, size(lists) - {similarity.min_collisions - 1}) AS prefix"
    )
    candidates = sorted_lists.filter(
        f"size(lists) >= {similarity.min_collisions}"
    ).selectExpr("node", "typicality", prefix_expr)
    return candidates.join(
        nodes.select("node", *corpus.TEXT_KEY, "size", "sketch"), "node"
    )


def _build_hub_requests(
    prefixes: DataFrame, similarity: SimilarityConfig, short_list: int
) -> DataFrame:
    """Build requests to verify each node in a long list against its hub, the highest-`typicality` node of its long lists."""
    member_expr = "struct(typicality, node, doc_id, text_hash, size, sketch) AS member"
    long_postings = prefixes.selectExpr("node", member_expr, "inline(prefix)").filter(
        f"n > {short_list}"
    )
    hubs = long_postings.groupBy("token").agg(*aliased_exprs(hub="max(member)"))
    pairs = (
        lookup_join(long_postings, hubs, ["token"])
        .groupBy("node")
        .agg(*aliased_exprs(member="max(member)", hub="max(hub)"))
    )
    match_predicate = (
        "at -> substring(member.sketch, at, 1) = substring(hub.sketch, at, 1)"
    )
    collisions_expr = (
        f"size(filter(sequence(1, {similarity.coordinates}), {match_predicate}))"
    )
    candidates = pairs.filter(
        f"node != hub.node AND {collisions_expr} >= {similarity.min_collisions}"
    )
    return candidates.selectExpr(
        "node AS tile", "inline(array(member, hub))"
    ).selectExpr(
        "tile",
        "node",
        "node AS label",
        *corpus.TEXT_KEY,
        "if(node = tile, array(), array(tile)) AS partners",
    )


def _find_hot_list_nodes(
    prefixes: DataFrame, short_list: int, block_shingles: int
) -> DataFrame:
    """Return the nodes in hot posting lists: those that exceed one block even without their highest-cost label."""
    postings = prefixes.selectExpr("*", "inline(prefix)").filter(f"n > {short_list}")
    label_costs = postings.groupBy("token", "label").agg(
        *aliased_exprs(load=f"sum({_NODE_COST_EXPR})")
    )
    hot_tokens = (
        label_costs.groupBy("token")
        .agg(*aliased_exprs(rest="sum(load) - max(load)"))
        .filter(f"rest > {block_shingles}")
    )
    return (
        lookup_join(postings, hot_tokens, ["token"], "left_semi")
        .select("node", *corpus.TEXT_KEY)
        .distinct()
    )


def _count_unique_shingles(
    hot_nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `n_own` for each of the `hot_nodes`: the number of its shingles that occur in no other hot node."""

    def find_shingle_owners(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in chunk_texts(batch["text"]):
            shingle_sets = compute_shingle_sets(
                batch["text"][rows], similarity.shingle_words
            )
            unique_shingles, first_indices, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            owners = np.repeat(
                batch["node"][rows].to_numpy(), list(map(len, shingle_sets))
            )[first_indices]
            yield {
                "shingle": unique_shingles.view(np.int64),
                "owner": pa.array(owners, mask=counts > 1),
            }

    node_counts = hot_nodes.selectExpr("node", "0 AS n")
    if not hot_nodes.isEmpty():
        # Duplicate rows make their shingles appear shared, which only loosens the bound.
        hot_texts = lookup_join(
            texts, broadcast_if_small(hot_nodes), **_TEXT_JOIN_OPTIONS
        )
        shingles = corpus.map_batches(
            hot_texts.select("node", "text"),
            find_shingle_owners,
            "shingle bigint, owner bigint",
        )
        unique_owners = shingles.groupBy("shingle").agg(
            *aliased_exprs(node="if(count(*) = 1, max(owner), NULL)")
        )
        node_counts = node_counts.union(
            unique_owners.filter("node IS NOT NULL").selectExpr("node", "1")
        )
    return node_counts.groupBy("node").agg(*aliased_exprs(n_own="sum(n)"))


def _with_shared_sizes(
    prefixes: DataFrame, unique_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `n_shared`, an upper bound on a hot node's shingle overlap with any other hot node (null for other nodes).

    Also add `aloof`, true when that overlap is too small to match a set of the same size, and hence any larger set.
    """
    bounded = prefixes.join(
        broadcast_if_small(unique_counts), "node", "left"
    ).withColumn("n_shared", expr("size - n_own"))
    return bounded.withColumn(
        "aloof", ~similarity.reached(nvl("n_shared", "size"), col("size"), col("size"))
    )


def _assign_tiles(
    prefixes: DataFrame, short_list: int, block_shingles: int
) -> DataFrame:
    """Assign prefix postings to tiles so that any two postings of a list that may need an edge share a tile.

    A short list is a single tile. A long list is split into three kinds of blocks. Blocks of its highest-cost label
    (`core`) are not paired with each other, and neither are blocks of `aloof` nodes. The remaining blocks are numbered
    first and paired with every block. A long list with a single label produces no tiles.
    """
    postings = prefixes.select(
        "*", posexplode("prefix").alias("place", "list")
    ).selectExpr(
        "list.*", *_POSTING_COLUMNS, "aloof", "slice(prefix.token, 1, place) AS earlier"
    )
    short_tiles = postings.filter(f"n <= {short_list}").select(
        "*", *aliased_exprs(tile="token", side=str(BOTH))
    )

    long_postings = postings.filter(f"n > {short_list}")
    label_costs = long_postings.groupBy("token", "label").agg(
        *aliased_exprs(
            load=f"sum({_NODE_COST_EXPR})",
            apart=f"sum(if(aloof, {_NODE_COST_EXPR}, 0))",
        )
    )
    layouts = label_costs.groupBy("token").agg(
        *aliased_exprs(
            core="max_by(label, (load, label))",
            n_rest=f"ceil((sum(load - apart) - max_by(load - apart, (load, label))) / {block_shingles})",
            n_aloof=f"ceil((sum(apart) - max_by(apart, (load, label))) / {block_shingles})",
            n_core=f"ceil(max(load) / {block_shingles})",
        )
    )
    first_block_expr = (
        "CASE WHEN label = core THEN n_rest + n_aloof WHEN aloof THEN n_rest ELSE 0 END"
    )
    n_blocks_expr = (
        "CASE WHEN label = core THEN n_core WHEN aloof THEN n_aloof ELSE n_rest END"
    )
    long_tiles = (
        lookup_join(long_postings, layouts.filter("n_rest + n_aloof > 0"), ["token"])
        .select(
            "*",
            *aliased_exprs(
                first_alike=first_block_expr,
                n_skipped=f"if(label = core OR aloof, {n_blocks_expr}, 0)",
            ),
        )
        .withColumn(
            "block", expr(f"first_alike + pmod(xxhash64(node), {n_blocks_expr})")
        )
        .withColumn(
            "turn",
            expr("explode(sequence(0, n_rest + n_aloof + n_core - n_skipped - 1))"),
        )
        .withColumn("met", expr("if(turn < first_alike, turn, turn + n_skipped)"))
        .withColumn(
            "tile", expr("xxhash64(token, least(block, met), greatest(block, met))")
        )
        .withColumn(
            "side",
            expr(
                f"CASE WHEN block = met THEN {BOTH} WHEN block < met THEN {LEFT} ELSE {RIGHT} END"
            ),
        )
    )
    return short_tiles.unionByName(long_tiles.select(*short_tiles.columns))


def _count_collisions(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build per-tile verification requests for pairs with enough collisions. Each pair is listed in one node's `partners`."""
    postings = tiles.select("tile", "side", *_POSTING_COLUMNS, "earlier")
    return corpus.map_batches(
        postings.repartition("tile").sortWithinPartitions("tile", "side"),
        lambda batch: [count_collisions(batch, similarity)],
        "tile bigint, node bigint, label bigint, doc_id bigint, text_hash bigint, partners array<bigint>",
        whole_tiles,
    )


def _verify_candidates(
    requests: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and return edges between labels, from partner (`node`) to `link`."""

    def shingle_and_rebatch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def with_shingle_sets(chunk: pa.RecordBatch) -> pa.RecordBatch:
            serialized_sets = [
                shingles.tobytes()
                for shingles in compute_shingle_sets(
                    chunk["text"], similarity.shingle_words
                )
            ]
            return chunk.drop_columns("text").append_column(
                "members", pa.array(serialized_sets, pa.large_binary())
            )

        return whole_tiles(
            with_shingle_sets(batch[rows])
            for batch in batches
            for rows in chunk_texts(batch["text"])
        )

    candidate_texts = lookup_join(
        texts,
        broadcast_if_small(requests.select(*corpus.TEXT_KEY)),
        how="left_semi",
        **_TEXT_JOIN_OPTIONS,
    )
    requests_with_text = (
        lookup_join(requests, candidate_texts, **_TEXT_JOIN_OPTIONS)
        .repartition("tile")
        .dropDuplicates(["tile", "node"])
    )
    return corpus.map_batches(
        requests_with_text.sortWithinPartitions("tile", "node"),
        lambda batch: [verify_candidate_pairs(batch, similarity)],
        "node bigint, link bigint",
        shingle_and_rebatch,
    )


def _assign_components(
    signatures: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    """Map each text to the canonical text of its connected component."""
    node_roots = roots.selectExpr("explode(array(node, link)) AS node", "link AS root")
    members = nodes.join(broadcast_if_small(node_roots.distinct(), node_roots), "node")
    canonical_by_root = broadcast_if_small(
        members.groupBy("root").agg(*aliased_exprs(keeper=f"min({_CANONICAL_ORDER})")),
        roots,
    )
    nodes_with_root = nodes.join(broadcast_if_small(roots), "node", "left").withColumn(
        "root", nvl("link", "node")
    )
    canonical_by_digest = lookup_join(
        nodes_with_root, canonical_by_root, ["root"], "left"
    ).selectExpr("digest", f"nvl(keeper, {_CANONICAL_ORDER}) AS keeper")
    return lookup_join(signatures, canonical_by_digest, ["digest"], "left").select(
        *corpus.TEXT_KEY,
        *aliased_exprs(
            n_shingles="size",
            component_id="nvl2(keeper, keeper.doc_id, doc_id)",
            kept="keeper IS NULL OR (doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash)",
        ),
    )
