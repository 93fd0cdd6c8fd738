"""Test word-cached encoding and token counts per context limit against uncached encoding."""

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers

from peershelf.llm import tokens
from peershelf.llm.queries import token_budget
from peershelf.llm.token_counts import (
    summarise_context_limits,
    compute_length_histogram,
)
from tests.compare import values
from tests.llm.made_up import to_binary_array, prose

edge_case_fragments = st.sampled_from(
    [
        *" \n\v\x01\x1c\xa0\N{COMBINING ACUTE ACCENT}eİ",
        "'s",
        "ΟΔΟΣ",
        "12",
        "<|endoftext|>",
    ]
)
# A combining caron composes into a single code point with "j", but not with "J".
case_variant_fragments = st.sampled_from(
    [
        *" .,'!0aJjzZé\N{COMBINING CARON}",
        " J",
        " The",
        "'S",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
)


def read_tokenizer_file(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(read_tokenizer_file())


@given(
    st.lists(
        st.none() | st.lists(edge_case_fragments | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_word_level_encoding_preserves_token_ids(encoder, plain_ids, texts):
    assert encoder.by_word
    assert encoder.encode(to_binary_array(texts)).to_pylist() == [
        plain_ids(text) for text in texts
    ]


@given(
    st.lists(
        st.none() | st.lists(case_variant_fragments).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_cache_sharing_across_case_and_punctuation_preserves_token_ids(
    encoder, plain_ids, texts
):
    assert encoder.by_spelling
    assert encoder.encode(to_binary_array(texts)).to_pylist() == [
        plain_ids(text) for text in texts
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("Shelf", normalized=False)]),
        lambda tokenizer: tokenizer.add_tokens(["peershelf"]),
        lambda tokenizer: tokenizer.add_tokens(["e.g."]),
    ],
    ids=["keeps case", "added capital", "added word", "added marks"],
)
def test_spelling_sensitive_tokenizer_receives_unmodified_words(change):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    text = "A Shelf, e.g. the peershelf. Or Two."
    change(tokenizer)
    encoder = tokens.Encoder(tokenizer.to_str())
    assert not encoder.by_spelling
    assert encoder.encode(to_binary_array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_cache_collisions_preserve_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_SLOTS", 16)
    encoder = tokens.Encoder(read_tokenizer_file())
    for text in (f"{prose(300, seed, 120)} 0123456789" for seed in range(5)):
        assert encoder.encode(to_binary_array([text])).to_pylist() == [plain_ids(text)]


def test_whitespace_preserving_tokenizer_receives_full_texts():
    byte_level_json = read_tokenizer_file("byte_bpe_50k.json")
    text = "Two  spaces\n\nand lines"
    expected = (
        Tokenizer.from_str(byte_level_json).encode(text, add_special_tokens=False).ids
    )
    assert tokens.Encoder(byte_level_json).encode(
        to_binary_array([text, None])
    ).to_pylist() == [expected, []]


def test_token_budget_matches_per_document_truncation(
    spark, data_dir, corpus_sql, plain_ids
):
    lengths = np.array(
        [
            len(plain_ids(text))
            for text in corpus_sql("FROM documents")["text"].to_pylist()
        ]
    )
    actual_pdf = token_budget(spark, data_dir).toPandas().sort_values("context_limit")
    limits = np.arange(lengths.max() + 1)[:, None]
    expected = {
        "context_limit": limits[:, 0],
        "n_docs": (lengths == limits).sum(axis=1),
        "docs_cut": (lengths > limits).sum(axis=1),
        "tokens_kept": np.minimum(lengths, limits).sum(axis=1),
        "tokens_cut": np.maximum(lengths - limits, 0).sum(axis=1),
        "share_whole": (lengths <= limits).mean(axis=1),
        "total_docs": len(lengths),
        "total_tokens": lengths.sum(),
    }
    assert [
        name for name in expected if (actual_pdf[name] != expected[name]).any()
    ] == []
    percentiles = [
        (percent, row.context_limit)
        for row in actual_pdf.itertuples()
        for percent in row.percentiles
    ]
    assert percentiles == [
        (p, np.sort(lengths)[(p * len(lengths) - 1) // 100]) for p in range(1, 101)
    ]


def test_histograms_count_edge_case_rows_and_can_be_unioned(corpus):
    histogram_df = compute_length_histogram(
        corpus(
            [
                (1, None),
                (2, ""),
                (None, "a a"),
                (4, "a"),
                (4, "a"),
                (5, "a " * 1_500_000),
            ]
        )
    )
    assert values(histogram_df, "n_tokens", "n_docs") == [
        (0, 2),
        (1, 2),
        (2, 1),
        (1_500_000, 1),
    ]
    limits_df = summarise_context_limits(histogram_df.union(histogram_df)).where(
        "context_limit NOT BETWEEN 3 AND 1499999"
    )
    assert values(limits_df, "context_limit", "tokens_kept") == [
        (0, 0),
        (1, 8),
        (2, 12),
        (1_500_000, 3_000_008),
    ]


def test_empty_corpus_returns_no_context_limits(corpus):
    assert summarise_context_limits(compute_length_histogram(corpus([]))).isEmpty()
