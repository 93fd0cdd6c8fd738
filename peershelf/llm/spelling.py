"""Group spelling variants under a canonical form, using only DataFrame operations.

Node IDs are assigned for a trie of all words and a trie of the reversed words. A position in a word is then a pair
of integers: the node ID of its prefix and the node ID of its suffix. Each word emits one pair for every letter that
could be deleted and one for every position where a letter could be inserted:

    colour, deleting its u     (colo, r)
    color, inserting before r  (colo, r)

Two words with the same deletion pair differ by one substitution, and a word whose deletion pair matches another's
insertion pair is one letter longer. Equal IDs imply equal strings, so the matches are exactly the words at edit
distance 1 and need no verification. A pair is emitted by at most (alphabet size + 1) words, so there are no hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    split,
)

from peershelf.functions import aliased_exprs
from peershelf.operators.joins import lookup_join
from peershelf.operators.skew import with_range_partitioned_running_total
from peershelf.sources.scratch import Scratch, materialize

LATIN_LETTERS = "[A-Za-zÀ-ÿ]"

_NODE_PAIR_KEY = ["prefix_node", "suffix_node"]
_ROOT_NODE = "0L"
_LOWER_CASED = """
    if(length(run) = octet_length(run), lower(run),
       translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
"""


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` matches of `letter_pattern`.

    A-Z are lower-cased and texts are never truncated. Null or empty texts yield no words, and duplicate rows are
    not removed.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    return docs.select("doc_id", explode(matches).alias("run")).select(
        "doc_id", *aliased_exprs(word=_LOWER_CASED)
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Return one row per distinct `word` with at least `min_length` code points and `n` >= `min_count` occurrences.

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` is the
    neighbour count. A word's `form` is its most frequent neighbour (ties go to the first in sort order), provided
    that the neighbour's count `form_n` is at least `ratio` times the word's own. Otherwise both are null. `root` is
    the last word in the chain of `form` links.

    Null and empty words are excluded, empty input returns no rows, and other columns are ignored. The cost per word
    is linear in its length, even for very long words.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "ratio must exceed 1, so that forms lead to an end, and min_length must be positive"
        )
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(*aliased_exprs(n="count(*)"))
    )
    with Scratch(occurrences.sparkSession, "spelling") as scratch:
        frequent_words = counts.filter(col("n") >= min_count)
        # The generated IDs are only stable once the rows are materialized.
        words = scratch.store(
            frequent_words.withColumn("word_id", monotonically_increasing_id())
        )
        neighbours = _find_near_words(scratch.store(with_trie_paths(words, scratch)))
        meets_ratio = f"best_n >= {ratio} * n"
        forms = neighbours.select(
            "word",
            "n",
            "n_near",
            *aliased_exprs(
                form=f"if({meets_ratio}, best, NULL)",
                form_n=f"if({meets_ratio}, best_n, NULL)",
            ),
        )
        variants = _with_roots(scratch.store(forms), scratch)
        return materialize(
            variants.select("word", "form", "root", "n", "n_near", "form_n"), "variants"
        )


def with_trie_paths(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `prefixes` and `suffixes`, arrays of trie node IDs indexed by length from 0.

    `words` must be distinct and have a `word_id`. The trie is never built explicitly. In sorted order, a word creates
    a node at every depth beyond its common prefix with the previous word, and reuses the most recently created node
    at all other depths. A running count of new nodes, ordered by depth and then spelling, therefore assigns IDs
    breadth-first. `place` is the word's rank in code-point order.
    """
    spellings = words.selectExpr(
        "word_id", "stack(2, true, word, false, reverse(word)) AS (forward, spelling)"
    )
    ranked = with_range_partitioned_running_total(
        spellings, ["forward"], ["spelling"], scratch=scratch
    )
    ranked = scratch.store(
        ranked.selectExpr("word_id", "forward", "spelling", "running AS place")
    )
    previous = ranked.selectExpr(
        "forward", "place + 1 AS place", "spelling AS previous"
    )
    char_matches = "zip_with(split(spelling, ''), split(previous, ''), (own, other) -> own <=> other)"
    path_steps = (
        ranked.join(previous, ["place", "forward"], "left")
        .withColumn("fork", expr(f"array_position({char_matches}, false)"))
        .withColumn("depth", expr("explode(sequence(1, length(spelling)))"))
        .select(
            "word_id",
            "forward",
            "place",
            "depth",
            *aliased_exprs(opens="int(fork IS NULL OR depth >= fork)"),
        )
    )
    nodes = with_range_partitioned_running_total(
        path_steps, ["forward"], ["depth", "place"], "opens", scratch
    )
    path_exprs = {
        name: f"array_prepend(sort_array(collect_list(running) FILTER (WHERE {condition})), {_ROOT_NODE})"
        for name, condition in {
            "prefixes": "forward",
            "suffixes": "NOT forward",
        }.items()
    }
    paths = (
        nodes.repartition("word_id")
        .groupBy("word_id")
        .agg(*aliased_exprs(place="max_by(place, forward)", **path_exprs))
    )
    return words.join(paths, "word_id")


def build_node_pairs(paths: DataFrame) -> DataFrame:
    """Return each word's node pairs: one per deletion (`skips` is true) and one per insertion position.

    Deleting either of two identical adjacent letters gives the same word, so `shortens` is only set for the first.
    """

    def build_pairs_expr(n_deleted: int, shortens_expr: str) -> str:
        key_fields = f"prefixes[at] AS prefix_node, suffixes[size(letters) - at - {n_deleted}] AS suffix_node"
        fields = (
            f"{key_fields}, {bool(n_deleted)} AS skips, {shortens_expr} AS shortens"
        )
        return f"transform(sequence(0, size(letters) - {n_deleted}), at -> struct({fields}))"

    all_pairs = f"concat({build_pairs_expr(1, 'NOT letters[at] <=> get(letters, at - 1)')}, {build_pairs_expr(0, 'false')})"
    return paths.withColumn("letters", split("word", "")).selectExpr(
        "place", "n", f"inline({all_pairs})"
    )


def _find_near_words(paths: DataFrame) -> DataFrame:
    """Return each word's `n_near` and, if it outranks the word, its most frequent neighbour as `best` and `best_n`.

    Words are pre-aggregated by node pair, so neighbours are counted without being enumerated.
    """
    pairs = (
        build_node_pairs(paths)
        .withColumn("rank", expr("struct(-n AS rarity, place)"))
        .repartition(*_NODE_PAIR_KEY)
    )
    pair_stats = pairs.groupBy(*_NODE_PAIR_KEY).agg(
        *aliased_exprs(
            n_skipping="count_if(skips)",
            n_longer="count_if(shortens)",
            n_shorter="count_if(NOT skips)",
            foremost="min(rank)",
        )
    )
    neighbour_count = "if(skips, n_skipping - 1 + if(shortens, n_shorter, 0), n_longer)"
    neighbour_stats = (
        pairs.join(pair_stats.filter("n_skipping + n_shorter > 1"), _NODE_PAIR_KEY)
        .groupBy("place")
        .agg(
            *aliased_exprs(
                n_near=f"sum({neighbour_count})",
                best_place="nullif(min(foremost).place, place)",
            )
        )
    )
    words = paths.select("place", "word", "n")
    best_lookup = words.selectExpr("place AS best_place", "word AS best", "n AS best_n")
    return words.join(
        lookup_join(neighbour_stats, best_lookup, ["best_place"], "left"),
        "place",
        "left",
    ).fillna(0, "n_near")


def _with_roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `root` by pointer jumping, which halves the remaining chain of forms in each iteration.

    Chains are short because counts grow geometrically along them.
    """
    roots = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots.filter("moved").isEmpty():
        next_hop = lookup_join(
            roots, roots.selectExpr("word AS root", "root AS ahead"), ["root"], "left"
        )
        roots = scratch.store(
            next_hop.select(
                "word",
                *aliased_exprs(root="coalesce(ahead, root)", moved="ahead IS NOT NULL"),
            )
        )
    return forms.join(roots, "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
