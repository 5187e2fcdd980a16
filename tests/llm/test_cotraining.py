"""Test co-training accuracy on held-out labels and pseudo-labelling across views. The spam texts are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.cotraining import CoTrainingConfig, score_quality
from tests.building import row_multiset, make_df
from tests.llm.building import (
    LABEL_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_pages,
    make_prose,
    with_conflicting_columns,
)


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, small_extract):
    labels = corpus.read_labels(spark, small_extract)
    tables = (
        corpus.documents(spark, small_extract),
        corpus.read_pages(spark, small_extract),
        labels.filter("doc_id % 3 != 0"),
    )
    held_out = score_quality(*tables).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    accuracy, brier = held_out.selectExpr(
        "avg(int(int(keep) = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy > 0.95 and brier < 0.04


def test_content_view_learns_new_spam_type_from_metadata_pseudo_labels(spark):
    def make_uppercase_spam(seed):
        return make_prose(seed, 60).upper()

    def make_keyword_spam(seed):
        return make_prose(seed, 45).replace(" ", " casino ", 15)

    labelled = [
        (
            (n, make_prose(n, 60), "en", "library")
            if n % 2
            else (n, make_uppercase_spam(n), "en", "farm")
        )
        for n in range(200)
    ]
    unlabelled = [
        (
            (n, make_prose(n, 60), "en", "library")
            if n % 2
            else (n, make_keyword_spam(n), "en", "farm")
        )
        for n in range(200, 600)
    ]
    unseen_source_spam = [
        (n, make_keyword_spam(n), "en", "unseen") for n in range(600, 640)
    ]
    labels = make_df(spark, LABEL_COLUMNS, [(n, n % 2) for n in range(200)])
    tables = (
        documents(spark, labelled + unlabelled + unseen_source_spam),
        make_pages(spark),
        labels,
    )

    def count_undetected_spam(rounds):
        return (
            score_quality(*tables, CoTrainingConfig(rounds=rounds))
            .filter("doc_id >= 600 AND keep")
            .count()
        )

    assert count_undetected_spam(0) >= 36 and count_undetected_spam(3) <= 4


def test_scores_every_edge_case_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, make_prose(1, 100_000), None, None, -7)] * 2,
        (None, "no id"),
    ]
    labels = make_df(
        spark,
        LABEL_COLUMNS,
        [(3, 1), (3, 0), (4, None), (None, 1), (5, 1), (20, 1), (99, 0)],
    )
    pages = make_pages(
        spark,
        [
            (1, None, None, 3),
            (1, "http://a/", "<title></title>", 3),
            (2, "x", "y", None),
        ],
    )
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows), "content label page score"),
        pages,
        labels,
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score == 0} == {0, 1, 2}


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    scored = score_quality(
        documents(spark, rows), make_pages(spark), make_df(spark, LABEL_COLUMNS, [])
    )
    assert list(row_multiset(scored.filter(F.col("keep")), "score")) == [(0.5,)] * len(
        rows
    )
