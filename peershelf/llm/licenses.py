"""Detect licence notices in documents using only native DataFrame operations.

Texts are split into sliding windows with 50% overlap, at one scale per template size. MinHash LSH retrieves
candidate templates for each window, which are verified by exact containment: the fraction of the template's
shingles present in the window.

Shingles that appear in no template of a given scale cannot contribute to containment, so they are filtered out
before signatures are computed. This loses no matches, can only raise the collision probability, and leaves almost
all windows empty, so the corpus is scanned once and very little data is shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    expr,
    from_json,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from peershelf.functions import aliased_exprs
from peershelf.llm import corpus
from peershelf.llm.license_templates import TEMPLATES, LicenseTemplate
from peershelf.operators.joins import lookup_join
from peershelf.sources.scratch import materialize

# A dotted number, such as a version, is a single token.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:(?<=\d)\.\d++){0,3}"
# Normalise spelling variants in lower-cased text: "version 3.0", "v. 3" and the suffix of "gplv3" all become "3".
_NORMALISATION_RULES = {
    r"v(?<=\bv|gplv)(?:er(?:sion)?)?[\s.]{0,9}(?=\d)|\.0(?<=\d\.0)(?!\.?\d)": " ",
    "licence": "license",
    "(non|share|no)[ -](commercial|alike|deriv)": "$1$2",
    "noderiv(?:s|ative works)": "noderivatives",
}
# A passage can be longer than its template by this factor and still fit in one window.
_WINDOW_SLACK_FACTOR = 1.25
_TEMPLATE_LIST_TYPE = (
    "array<struct<license: string, terms: string, text: string, yields_to: string>>"
)
_SCALE_COLUMNS = ["width", "stride", "n_bands", "least_needed"]

# Among overlapping matches, keep the one with the most matched words, since long notices contain shorter ones.
_BEST_MATCHES_EXPR = """
    filter(matches, own -> NOT exists(matches, other ->
        other.first_word < own.end_word AND own.first_word < other.end_word
        AND (other.n_matched + other.width, other.containment) > (own.n_matched + own.width, own.containment)))
"""
_IS_OVERRULED_EXPR = """
    exists(matches, other -> other.yields_to IS NULL AND startswith(other.license, own.yields_to)) IS TRUE AS overruled
"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    percent: int = 80,
    band_rows: int = 2,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return the most complete match for each text and template, breaking ties by earliest position.

    Output columns: doc_id, `template` (index into `templates`), license, terms, `containment`, `n_matched` (shingle
    count), the half-open range [`first_word`, `end_word`), and `overruled` (whether a grant elsewhere in the text
    takes precedence). A template matches if one window contains at least `percent` percent of its shingles and all
    of its bracketed phrases, unless an overlapping match has more words; tied matches are both kept. The LSH false
    negative probability for such a window is below `miss_rate`.

    Texts are lower-cased and tokenised into alphanumeric words without truncation. Null and empty texts have no
    matches, empty input returns no rows, and extra columns are ignored. Rows with the same id (possibly null) and
    the same text are deduplicated.
    """
    template_plan = materialize(
        plan_templates(docs.sparkSession, templates, percent, band_rows, miss_rate),
        "templates",
    )
    vocabulary = template_plan.selectExpr(
        "explode(hashes) AS hash", *_SCALE_COLUMNS
    ).distinct()
    template_bands = template_plan.selectExpr(
        "template", f"explode({_lsh_band_keys('hashes', band_rows)}) AS band"
    )

    texts = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    known_shingles = _explode_shingles(texts, "explode(array(2, 3))").join(
        corpus.broadcast_if_small(vocabulary.drop("width")), "hash"
    )
    windows = (
        known_shingles.withColumn(
            "window",
            expr("explode(array(position DIV stride - 1, position DIV stride))"),
        )
        .groupBy(*corpus.TEXT_KEY, *_SCALE_COLUMNS, "window")
        .agg(*aliased_exprs(held="collect_set(struct(position, hash, shingle))"))
        .filter("size(held) >= least_needed")
    )
    window_bands = windows.selectExpr(
        "*", f"explode({_lsh_band_keys('held.hash', band_rows)}) AS band"
    )
    candidates = (
        window_bands.join(corpus.broadcast_if_small(template_bands), "band")
        .drop("band")
        .distinct()
    )

    verified = (
        candidates.join(template_plan.drop(*_SCALE_COLUMNS), "template")
        .withColumn("n_matched", expr("size(array_intersect(shingles, held.shingle))"))
        .filter(
            "n_matched >= n_needed AND size(array_except(essential, held.shingle)) = 0"
        )
        .withColumn(
            "positions",
            expr("filter(held, hit -> array_contains(shingles, hit.shingle)).position"),
        )
    )
    match_expr = """struct(
        template, license, terms, n_matched / size(shingles) AS containment, n_matched,
        array_min(positions) AS first_word, array_max(positions) + width AS end_word, width, yields_to)"""
    best_match_expr = f"min_by({match_expr}, (-n_matched, array_min(positions), array_max(positions)))"
    matches = verified.groupBy(*corpus.TEXT_KEY, "template").agg(
        *aliased_exprs(best=best_match_expr)
    )
    matches_by_text = matches.groupBy(*corpus.TEXT_KEY).agg(
        *aliased_exprs(matches="collect_list(best)")
    )
    best_matches = matches_by_text.selectExpr(
        "doc_id", f"{_BEST_MATCHES_EXPR} AS matches"
    ).withColumn("own", explode("matches"))
    return best_matches.selectExpr("doc_id", "own.*", _IS_OVERRULED_EXPR).drop(
        "width", "yields_to"
    )


def summarise_licenses(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return doc_id, `n_matches`, sorted comma-separated `licenses` and the strictest `terms` for each row of `docs`.

    Overruled matches are excluded, and rows with the same id get the same summary. For documents without matches,
    `licenses` is empty and `terms` is "undeclared".
    """
    strictness_expr = "array_position(array('permissive', 'copyleft', 'unknown', 'restricted'), terms)"
    licenses_by_doc = (
        matches.filter("NOT overruled")
        .groupBy("doc_id")
        .agg(
            *aliased_exprs(
                n_matches="count(*)",
                licenses="array_join(array_sort(collect_set(license)), ',')",
                terms=f"max_by(terms, ({strictness_expr}, terms))",
            )
        )
    )
    summary = lookup_join(docs.select("doc_id"), licenses_by_doc, ["doc_id"], "left")
    return summary.fillna({"n_matches": 0, "licenses": "", "terms": "undeclared"})


def plan_templates(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    percent: int,
    band_rows: int,
    miss_rate: float,
) -> DataFrame:
    """Compute each template's shingles, its window `stride`, and the number of LSH bands its scale requires.

    A window spans two strides. If it contains `n_needed` of the template's shingles, the Jaccard similarity is at
    least `least_similarity` regardless of its other content, and the probability that no band collides is
    (1 - similarity ^ band_rows) ^ n_bands. Shingles are word trigrams, or bigrams for two-word templates.
    Single-word templates never match.
    """
    templates_col = from_json(
        lit(json.dumps([template._asdict() for template in templates])),
        _TEMPLATE_LIST_TYPE,
    )
    templates_df = spark.range(0, 1, 1, 1).select(
        posexplode(templates_col).alias("template", "fields")
    )
    scale_window = "OVER (PARTITION BY width, stride)"
    # Part 0 is the full template text; the remaining parts are its bracketed phrases.
    parts_expr = r"posexplode(array_prepend(regexp_extract_all(fields.text, r'\[(.*?)\]'), fields.text)) AS (part, text)"
    set_specs = {
        "shingles": ("shingle", "="),
        "hashes": ("hash", "="),
        "essential": ("shingle", ">"),
    }
    set_aggs = {
        name: f"collect_set({column}) FILTER (WHERE part {op} 0)"
        for name, (column, op) in set_specs.items()
    }
    return (
        _explode_shingles(
            templates_df.selectExpr("template", "fields", parts_expr),
            "if(size(words) = 2, 2, 3)",
        )
        .groupBy("template", "fields.license", "fields.terms", "fields.yields_to")
        .agg(*aliased_exprs(**set_aggs, span="count_if(part = 0)", width="max(width)"))
        .withColumn(
            "stride",
            expr(f"shiftleft(1, int(ceil(log2({_WINDOW_SLACK_FACTOR} * span))))"),
        )
        .withColumn("n_needed", expr(f"(size(shingles) * {percent} + 99) DIV 100"))
        .withColumn(
            "least_similarity",
            expr("n_needed / (2 * stride + size(shingles) - n_needed)"),
        )
        .select(
            "*",
            *aliased_exprs(
                n_bands=f"int(ceil(max(ln({miss_rate}D) / ln(1 - pow(least_similarity, {band_rows}))) {scale_window}))",
                least_needed=f"min(n_needed) {scale_window}",
            ),
        )
    )


def _explode_shingles(texts: DataFrame, width_expr: str) -> DataFrame:
    """Explode `text` into one row per shingle of `width_expr` words (2 or 3), with its word `position` and `hash`."""
    text = lower("text")
    for pattern, replacement in _NORMALISATION_RULES.items():
        text = regexp_replace(text, pattern, replacement)
    passthrough_cols = texts.drop("text").columns
    words = texts.select(
        *passthrough_cols,
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
    )
    shifted_exprs = (f"slice(words, {start}, size(words))" for start in (2, 3))
    trigrams_expr = f"posexplode(arrays_zip(words, {', '.join(shifted_exprs)})) AS (position, triple)"
    shingle_expr = "struct(triple.words AS one, triple.`1` AS two, if(width = 3, triple.`2`, '') AS three) AS shingle"
    return (
        words.selectExpr("*", trigrams_expr)
        .selectExpr(*passthrough_cols, "position", "triple", f"{width_expr} AS width")
        .selectExpr(*passthrough_cols, "position", "width", shingle_expr)
        .filter("shingle.two IS NOT NULL AND shingle.three IS NOT NULL")
        .withColumn("hash", xxhash64("shingle.one", "shingle.two", "shingle.three"))
    )


def _lsh_band_keys(hashes_col: str, band_rows: int) -> str:
    """Build a SQL expression for a set's `n_bands` LSH band keys, each hashed from `band_rows` MinHash values."""
    minhash_exprs = ", ".join(
        f"array_min(transform({hashes_col}, h -> xxhash64(h, number, {row})))"
        for row in range(band_rows)
    )
    return f"transform(sequence(1, n_bands), number -> xxhash64(width, stride, number, {minhash_exprs}))"
