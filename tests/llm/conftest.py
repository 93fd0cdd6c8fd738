"""Fixtures that provide small corpora for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from peershelf.llm.tokens import DEFAULT_TOKENIZER
from tests.compare import SqlResults

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "text_hash",
    "size",
    "score",
    "n_lines",
    "node",
    "spans",
    "kept",
    "hash",
    "weight",
    "row",
    "a.b",
]


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that turns texts or (doc_id, text) pairs into a partitioned corpus with conflicting columns."""

    def create_corpus(rows):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        extra_cols = [f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
        return (
            frame("doc_id bigint, text string", pairs)
            .selectExpr("*", *extra_cols)
            .coalesce(3)
        )

    return create_corpus


@pytest.fixture(scope="session")
def corpus_sql(data_dir):
    """Return a function that runs DuckDB SQL against the sample corpus."""
    return SqlResults(
        data_dir, ("documents", "benchmark", "labels", "embeddings", "pages")
    ).run


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets a text's token IDs directly from the tokenizer."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
