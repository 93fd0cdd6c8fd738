"""Tests for the compression-based quality classifier on held-out labels."""

import math
import zlib

import pytest
from zstandard import ZstdCompressionDict, ZstdCompressor

from peershelf.llm.corpus import read_table
from peershelf.llm.quality import (
    FRAME_BYTES,
    LEVEL,
    NEUTRAL_BYTES,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from peershelf.llm.queries import IS_HELD_OUT, quality_scores
from tests.compare import assert_same_rows, values
from tests.llm.made_up import prose


def junk(n_words: int, seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(n_words, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def labels(frame):
    return lambda rows: frame("doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(corpus, labels):
    docs_df = corpus(
        [(prose if doc_id % 3 else junk)(150, doc_id) for doc_id in range(120)]
        + [None, ""]
    )
    label_rows = [(doc_id, min(doc_id % 3, 1)) for doc_id in range(122)]
    return fit_quality(
        docs_df,
        labels([*label_rows, (1, 0), (2, 1), (4, None), (None, 0), (5, 7), (999, 0)]),
    )


def test_held_out_accuracy_and_score_calibration(spark, data_dir, corpus_sql):
    scores_pdf = quality_scores(spark, data_dir).toPandas()
    assert (
        len(scores_pdf) == corpus_sql("FROM documents").num_rows
        and scores_pdf.score.between(0, 1).all()
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()

    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        corpus_sql("FROM labels").to_pandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    assert (
        (held_out_pdf.score - held_out_pdf.quality) ** 2
    ).mean() < 0.25 * held_out_pdf.quality.var()


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_dir, tmp_path
):
    labels_df = read_table(spark, data_dir, "labels")
    labels_df.selectExpr(
        "doc_id", f"if({IS_HELD_OUT}, 1 - quality, quality) AS quality"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        quality_scores(spark, str(tmp_path)),
        quality_scores(spark, data_dir),
        rtol=0,
        atol=0,
    )


def test_scores_long_texts_without_truncation(corpus, model):
    texts = [
        f"{prose(3000, 1)} {junk(300_000, 2)}",
        f"{junk(3000, 1)} {prose(300_000, 2)}",
    ]
    assert values(score_quality(corpus(texts), model), "doc_id", "round(score)") == [
        (0, 0),
        (1, 1),
    ]


def test_score_matches_logistic_function_of_compressed_frame_sizes(corpus, model):
    def get_compressed_size(frame: bytes, dictionary: bytes) -> int:
        return len(
            ZstdCompressor(
                LEVEL, ZstdCompressionDict(dictionary), write_dict_id=False
            ).compress(frame)
        )

    def compute_reference_score(text: str) -> float:
        frame_size = len(text) // (len(text) // FRAME_BYTES + 1) + 1
        frames = [
            text[start : start + frame_size].encode()
            for start in range(0, len(text), frame_size)
        ]
        bad_size, good_size = (
            sum(get_compressed_size(frame, dictionary) for frame in frames)
            for dictionary in model.dictionaries
        )
        length_weight = len(text) / (len(text) + NEUTRAL_BYTES)
        return 1 / (
            1
            + math.exp(
                -length_weight
                * (model.intercept + model.slope * (bad_size - good_size) / len(text))
            )
        )

    texts = [
        f"{prose(200 - 20 * junk_tenths, 700)} {junk(20 * junk_tenths, 701)}"
        for junk_tenths in range(11)
    ]
    expected = [
        (doc_id, pytest.approx(compute_reference_score(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert values(score_quality(corpus(texts), model), "doc_id", "score") == expected


@pytest.mark.parametrize("task_bytes", [2**24, 2**16], ids=["one task", "distilled"])
def test_learns_classes_that_differ_only_after_long_line_prefix(
    corpus, labels, task_bytes
):
    def make_text(doc_id: int) -> str:
        return f"{prose(120, doc_id)} {(prose if doc_id % 2 else junk)(200, 1000 + doc_id)}"

    docs_df = corpus(map(make_text, range(400)))
    labels_df = labels([(doc_id, doc_id % 2) for doc_id in range(300)])
    fitted_model = fit_quality(
        docs_df, labels_df, dictionary_bytes=2**13, task_bytes=task_bytes
    )
    assert [b"!! W" in dictionary for dictionary in fitted_model.dictionaries] == [
        True,
        False,
    ]
    held_out_df = score_quality(docs_df.where("doc_id >= 300"), fitted_model)
    assert set(values(held_out_df, "doc_id % 2", "round(score)")) == {(0, 0), (1, 1)}


def test_rejects_short_junk_and_blank_texts_but_keeps_most_short_clean_texts(
    spark, data_dir, corpus
):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_quality(docs_df, labels_df)
    # Synthetic low-quality texts.
    junk_df = corpus([None, "", " \n\u3000", "$$$ ### !!!", "BUY NOW!!! CLICK HERE!!!"])
    assert filter_by_quality(junk_df, fitted_model, 0.3).isEmpty()
    clean_df = docs_df.where("length(text) < 100").join(
        labels_df.where("quality = 1"), "doc_id", "semi"
    )
    assert (
        filter_by_quality(clean_df, fitted_model, 0.3).count()
        >= 0.8 * clean_df.count()
        > 0
    )


def test_trains_valid_zstd_dictionaries_on_tiny_corpus(corpus, labels):
    fitted_model = fit_quality(
        corpus(list("abcdefghijkl")),
        labels([(doc_id, doc_id % 2) for doc_id in range(12)]),
    )
    assert all(
        ZstdCompressionDict(dictionary).dict_id()
        for dictionary in fitted_model.dictionaries
    )


def test_filters_edge_case_rows_and_preserves_columns(corpus, model):
    docs_df = corpus(
        [
            (1, None),
            (2, ""),
            (None, prose(99, 500)),
            *[(4, prose(99, 501))] * 2,
            (5, junk(99, 9)),
        ]
    )
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in (None, 4, 4)
    ]
    assert score_quality(corpus([]), model).isEmpty()


def test_scores_are_constant_when_a_training_class_is_missing(corpus, labels):
    docs_df = corpus([prose(50, seed) for seed in range(20)])
    assert set(
        values(score_quality(docs_df, fit_quality(corpus([]), labels([]))), "score")
    ) == {0.5}
    positive_only_model = fit_quality(
        docs_df, labels([(doc_id, 1) for doc_id in range(20)])
    )
    (score,) = set(values(score_quality(docs_df, positive_only_model), "score"))
    assert 0.5 < score < 1
