"""Tests that each pipeline stage handles its target documents and leaves the others unchanged."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from peershelf.sources.scratch import materialize, get_shared_folder
from tests.compare import values
from tests.llm.made_up import replace_random_words, prose

# The corpus, including its low-quality documents, and the benchmark item are synthetic.
CLEAN_DOCS = {doc_id: prose(200, doc_id) for doc_id in range(60)}
BENCHMARK_QUESTION = prose(25, 1000)
LOW_QUALITY_DOCS = {
    doc_id: prose(200, doc_id).upper().replace(" ", "### ")
    for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: replace_random_words(CLEAN_DOCS[2], 1, 0)}
CONTAMINATED_DOCS = {300: f"{prose(100, 300)} {BENCHMARK_QUESTION} {prose(100, 301)}"}
BOILERPLATE_DOCS = dict.fromkeys(range(310, 322), prose(200, 310))
BLANK_DOCS = {400: None, 401: ""}
EDGE_CASE_DOCS = {None: prose(200, 402), 403: prose(300_000, 403)}


@pytest.fixture(scope="module")
def folder(frame, corpus, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    docs_with_footers = {
        doc_id: f"{text}\n{prose(6, 2000)}" if doc_id % 2 else text
        for doc_id, text in CLEAN_DOCS.items()
    }
    tables = {
        "documents": corpus(
            [
                *(
                    docs_with_footers
                    | LOW_QUALITY_DOCS
                    | BOILERPLATE_DOCS
                    | DUPLICATE_DOCS
                    | CONTAMINATED_DOCS
                    | BLANK_DOCS
                    | EDGE_CASE_DOCS
                ).items(),
                (4, CLEAN_DOCS[4]),
            ]
        ),
        "labels": frame(
            "doc_id bigint, quality int",
            [
                (doc_id, int(doc_id in CLEAN_DOCS))
                for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
            ],
        ),
        "benchmark": frame("item_id bigint, text string", [(0, BENCHMARK_QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, folder), "stage")
        assert filtered_docs.dtypes == docs.dtypes
        removed_ids.append(
            set(values(docs, "doc_id")) - set(values(filtered_docs, "doc_id"))
        )
        docs = filtered_docs
    assert removed_ids == [
        set(LOW_QUALITY_DOCS | BLANK_DOCS),
        set(BOILERPLATE_DOCS),
        set(DUPLICATE_DOCS),
        set(CONTAMINATED_DOCS),
    ]
    assert (
        docs.count() == len(CLEAN_DOCS | EDGE_CASE_DOCS)
        and dict(values(docs, "doc_id", "text")) == CLEAN_DOCS | EDGE_CASE_DOCS
    )


def test_run_packs_only_clean_documents_and_cleans_up(spark, folder, plain_ids):
    session = spark.newSession()
    batch_size_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.unset(batch_size_key)
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in values(
        corpus_pipeline.run(session, folder), "doc_id", "piece", "ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 0]
        for doc_id, text in (CLEAN_DOCS | EDGE_CASE_DOCS).items()
    }
    assert len(set(Path(get_shared_folder(spark)).iterdir()) - paths_before) == 1
    assert session.conf.get(batch_size_key, None) is None


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_corpus(spark, corpus, folder, stage):
    assert dict(corpus_pipeline.STAGES)[stage](spark, corpus([]), folder).isEmpty()
