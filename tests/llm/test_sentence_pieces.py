"""Tests that token IDs and decoded texts match the sentencepiece library. All texts are synthetic."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peershelf.llm import piece_model
from peershelf.llm.agenda import WORD_START, MergeTable, merge_word
from peershelf.llm.piece_model import PieceModel
from peershelf.llm.queries import piece_round_trip
from peershelf.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceMismatchError,
    SentencePieceTokenizer,
    checked_decode,
    checked_encode,
)
from tests.compare import values
from tests.llm.made_up import to_binary_array, prose

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " " * 41,
        "\n\n\t x  \r\n",
        "a\x00b",
        "▁ ▁▁x▁",
        "<s> <unk></s> <0x41>",
    ),
    *(
        "우유 é é 🥛\U0010ffff�",
        "aaaaaaa ....... ababababab",
        "x" * 30_000,
        prose(400_000, 1),
        "same",
        "same",
    ),
]


def load_model() -> PieceModel:
    return PieceModel(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes())


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_model()


def reference_bpe_merge(word: str, scores: dict) -> list[str]:
    symbols = list(word)
    while pairs := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        _, pos = min(pairs)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", max_size=25)),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
)
def test_single_word_and_batch_merges_match_reference_bpe(words, scores):
    scores = {"a": 0, "b": 0, "aa": 1} | scores
    expected = [reference_bpe_merge(word, scores) for word in words]
    vocab = dict(zip(scores, range(99)))
    assert [merge_word(word, scores) for word in words] == expected

    def to_token_ids(symbol_sequences) -> list[int]:
        return [
            token_id
            for symbols in symbol_sequences
            for token_id in (WORD_START, *map(vocab.get, symbols))
        ]

    assert MergeTable(vocab, scores).merge_words(
        np.array(to_token_ids(words))
    ).tolist() == to_token_ids(expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.text(" ▁\ntheing.é", max_size=60), min_size=1, max_size=4)
)
def test_encode_matches_sentencepiece(model, texts):
    assert model.encode(texts).to_pylist() == [
        model.library.encode(text) for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 229, 153, 132, 258, 28705, 259])
            | st.integers(0, 31_999)
        )
    )
)
def test_decode_matches_sentencepiece(model, id_lists):
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))) == [
        model.library.decode(ids) for ids in id_lists
    ]


def test_round_trips_edge_case_rows_and_long_texts(spark, corpus, model):
    tokenizer = SentencePieceTokenizer(spark)
    rows = [(None, "no id"), (0, None), *enumerate(EDGE_CASE_TEXTS)]
    encoded_df = tokenizer.encode(corpus(rows).selectExpr("*", "'mine' AS ids"))
    assert values(encoded_df, "doc_id", "ids") == [
        (doc_id, model.library.encode(text or "")) for doc_id, text in rows
    ]
    decoded_df = tokenizer.decode(encoded_df.selectExpr("*", "'mine' AS text"))
    assert values(decoded_df, "doc_id", "text") == [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    ]
    assert tokenizer.decode(tokenizer.encode(corpus([]))).isEmpty()


def test_handles_null_ids_out_of_range_ids_and_invalid_utf8(model):
    id_lists = pa.array([None, [], [None, 264], [-1, 32_000]], pa.list_(pa.int64()))
    assert checked_decode(model, id_lists).to_pylist() == ["", "", " ⁇  a", " ⁇  ⁇ "]
    assert checked_encode(model, pa.array([b"a\xffb"])).to_pylist() == [
        model.library.encode("a�b")
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(piece_model, "_MEMORY_CHARS", 100)
    small_cache_model = load_model()
    for text in (prose(50, seed, vocabulary=200) for seed in range(10)):
        assert checked_encode(
            small_cache_model, to_binary_array([text])
        ).to_pylist() == [small_cache_model.library.encode(text)]
    assert len(small_cache_model.words.known) < 60


def test_merge_mismatch_with_sentencepiece_fails_batch(monkeypatch):
    monkeypatch.setattr(piece_model, "merge_word", lambda word, scores: list(word))
    with pytest.raises(PieceMismatchError):
        checked_encode(
            load_model(), to_binary_array(["a sound text", f"and a {'long' * 20} word"])
        )


def test_piece_round_trip_checksums_match_sentencepiece(
    spark, data_dir, corpus_sql, model
):
    def compute_sha256(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    docs = corpus_sql(
        "SELECT doc_id, coalesce(text, '') AS text FROM documents ORDER BY doc_id"
    ).to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            compute_sha256(",".join(map(str, ids))),
            compute_sha256(model.library.decode(ids)),
        )
        for doc_id, ids in zip(docs["doc_id"], model.library.encode(docs["text"]))
    ]
    assert (
        values(
            piece_round_trip(spark, data_dir),
            "doc_id",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
