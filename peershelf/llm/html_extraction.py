"""Extract the main text from web pages.

A boosted tree model predicts the log-odds that each DOM node contains main text, based on its subtree's text
density, attribute tokens, depth and siblings. Decoding then selects the most likely labelling in which a node
is kept only if its parent is. Pages are processed within their input partitions, without a shuffle.
"""

from collections.abc import Callable, Sequence
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from peershelf.llm import corpus
from peershelf.llm.boosting import BoostedTrees
from peershelf.llm.dom import DomForest
from peershelf.llm.page_layouts import generate_labelled_pages
from peershelf.llm.words import CHUNK_BYTES, chunk_by_size
from peershelf.sources.publishing import PublishedPath


def fit_extractor(
    pages: Sequence[str] = (), n_synthetic_pages: int = 2400, seed: int = 0
) -> BoostedTrees:
    """Train an extractor on labelled `pages` plus `n_synthetic_pages` generated by `page_layouts`.

    In a labelled page, the `data-main` attribute marks elements containing main text, and `data-main="0"` excludes
    elements nested inside them. The attribute is never used as a feature.
    """
    examples = [*pages, *generate_labelled_pages(n_synthetic_pages, seed)]
    features = []
    labels = []
    for chunk in chunk_by_size(np.array([len(page) for page in examples]), CHUNK_BYTES):
        forest = DomForest(examples[chunk])
        has_text = forest.below(forest.chars) > 0
        features.append(forest.features().compress(has_text, axis=1))
        labels.append(forest.below(forest.label)[has_text] > 0)
    return BoostedTrees.fit(np.hstack(features), np.hstack(labels), seed=seed)


@cache
def standard_extractor() -> BoostedTrees:
    """Return the default model, trained on synthetic pages only and cached per process."""
    return fit_extractor()


def load_or_fit_extractor(
    spark: SparkSession, path: str, fit: Callable[[], BoostedTrees] = standard_extractor
) -> BoostedTrees:
    """Load the model from the directory `path`. If none exists, train one with `fit` and save it there first."""
    model_path = PublishedPath(spark, path)
    if not model_path.notes:
        model_path.stage()
        model_path.swap([], [], fit().to_lists())
    return BoostedTrees.from_lists(model_path.notes)


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's `passthrough_cols`, the main `text` extracted from its full `html`, and its length `n_chars`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space in document
    order. A null or empty page, or one without main text, yields an empty string. Malformed markup is repaired where
    possible, and nesting depth is unlimited. Rows are not deduplicated, an empty table returns no rows, and other
    columns are ignored.
    """

    def extract_batch(htmls: pa.Array) -> dict:
        return {
            "text": extract_page_texts(
                [(html or b"").decode(errors="replace") for html in htmls.to_pylist()],
                model,
            )
        }

    extracted = corpus.map_texts(
        pages.select(*passthrough_cols, expr("binary(html) AS text")),
        extract_batch,
        "text string",
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page. `pages` must not be empty."""
    forest = DomForest(pages)
    keep_mask = classify_nodes(forest, model)
    bounds = pairwise([*forest.roots.tolist(), len(keep_mask)])
    return [
        " ".join(filter(None, compress(forest.texts[start:end], keep_mask[start:end])))
        for start, end in bounds
    ]


def classify_nodes(forest: DomForest, model: BoostedTrees) -> list[bool]:
    """Score the nodes and decode the scores into a keep mask.

    Nodes in a chain of wrappers cover the same text, so their logits are divided by the chain length to count it once.
    """
    chars = forest.below(forest.chars)
    nonempty_nodes = np.flatnonzero(chars)
    chain_ids = np.cumsum(
        ((chars != chars[forest.parent]) | (forest.depth == 0))[nonempty_nodes]
    )
    logits = np.zeros(len(chars))
    logits[nonempty_nodes] = (
        model.logits(forest.features().take(nonempty_nodes, axis=1))
        / np.bincount(chain_ids)[chain_ids]
    )
    return decode(forest.parent.tolist(), logits.tolist())


def decode(parents: list[int], logits: list[float]) -> list[bool]:
    """Return the keep mask that maximises the sum of log-odds, given that a node is kept only if its parent is.

    Parents must precede their children, and a root is its own parent. A bottom-up pass adds each node's gain to its
    parent's if it is positive. A top-down pass then keeps a node if its gain is positive and its parent is kept.
    """
    gain = list(logits)
    for node in reversed(range(len(gain))):
        if gain[node] > 0 and parents[node] != node:
            gain[parents[node]] += gain[node]
    keep_mask = [total > 0 for total in gain]
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[node] and keep_mask[parent]
    return keep_mask
