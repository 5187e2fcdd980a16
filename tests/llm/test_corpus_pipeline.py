"""Test the pipeline stages on a synthetic corpus seeded with one example of each defect."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.building import make_arrow_table, row_multiset
from tests.llm.building import (
    BENCHMARK_COLUMNS,
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    PAGE_COLUMNS,
    documents,
    reference_token_ids,
    make_prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = make_prose("item", 20).rstrip(".") + "."


def write_corpus(folder, rows) -> str:
    for name, columns, table_rows in [
        ("documents", DOCUMENT_COLUMNS, rows),
        ("pages", PAGE_COLUMNS, []),
        ("benchmark", BENCHMARK_COLUMNS, [(1, BENCHMARK_ITEM)]),
    ]:
        pq.write_table(
            make_arrow_table(columns, table_rows), folder / f"{name}.parquet"
        )
    return str(folder)


def test_packed_tokens_match_cleaned_corpus(spark, tmp_path):
    clean_texts = {doc_id: make_prose(doc_id, 120) for doc_id in range(10)}
    dirty_texts = {
        10: "12345 67890",
        11: None,
        12: clean_texts[1],
        13: clean_texts[2] + " and more",
        14: f"{make_prose(14, 90)} {BENCHMARK_ITEM}",
        15: BENCHMARK_ITEM,
        16: f"{make_prose(16, 90)} nobody@example.org",
    }
    corpus_dir = write_corpus(
        tmp_path,
        [
            (doc_id, text, "en", "crawl")
            for doc_id, text in (clean_texts | dirty_texts).items()
        ],
    )
    segments = (
        corpus_pipeline.run(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    expected = [
        *clean_texts.values(),
        f"{make_prose(14, 90)} .",
        f"{make_prose(16, 90)} [EMAIL]",
    ]
    assert [token for segment in segments for token in segment.ids] == [
        token for text in expected for token in reference_token_ids(text, 1)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_clean_document(
    spark, tmp_path, name, stage
):
    clean_text = make_prose("clean", 50_000)
    rows = [
        (1, clean_text, "en", "crawl", len(clean_text)),
        *((None, text) for text in EDGE_CASE_TEXTS),
        *[(2, "twice")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "keep row group contamination spans range"
    )
    result = materialize(stage(spark, docs, write_corpus(tmp_path, [])))
    if name == "packing":
        assert result.filter("start = 0").count() == len(rows)
    else:
        assert result.dtypes == list(DOCUMENT_COLUMNS.items()) and row_multiset(
            result.filter("doc_id = 1")
        ) == Counter(rows[:1])


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        return name, lambda spark, docs, sf_dir: started_stages.append(
            name
        ) or materialize(docs).filter(condition)

    corpus_dir = write_corpus(tmp_path, [(doc_id, "text") for doc_id in range(5)])
    work_dir = str(tmp_path / "work")
    first_stage = make_stage("first", "doc_id > 0")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "isnull(assert_true(doc_id < 4))")],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, corpus_dir, work_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id < 4")]
    )
    assert row_multiset(
        corpus_pipeline.run(spark, corpus_dir, work_dir), "doc_id"
    ) == Counter([(1,), (2,), (3,)])
    assert started_stages == ["first", "second", "second"]

    (tmp_path / "other").mkdir()
    other_corpus_dir = write_corpus(tmp_path / "other", [(2, "text")])
    assert row_multiset(
        corpus_pipeline.run(spark, other_corpus_dir, work_dir), "doc_id"
    ) == Counter([(2,)])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
