"""Tests for language identification: held-out accuracy and the metadata signals that resolve ambiguous text."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.language_id import (
    PRIOR_STRENGTH,
    with_posteriors,
    identify_languages,
    filter_by_language,
)
from tallyhouse.llm.language_model import LanguageModel
from tests.building import row_multiset
from tests.llm.building import (
    SYLLABLES,
    documents,
    make_pages,
    make_prose,
    with_conflicting_columns,
)

SHARED_WORD = "taxi"


@pytest.fixture(scope="module")
def labelled(spark):
    languages = [*SYLLABLES] * 30
    texts = (
        f"{make_prose(seed, 90, language)[:400]} {SHARED_WORD}"
        for seed, language in enumerate(languages)
    )
    return documents(
        spark,
        zip(
            range(90),
            texts,
            languages,
            (f"{language}.example.org" for language in languages),
        ),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled)


def test_classifies_held_out_documents_from_text(spark, small_extract):
    docs_df = corpus.documents(spark, small_extract)
    held_out_df = docs_df.filter("doc_id % 3 = 0")
    model = LanguageModel.fit(docs_df.filter("doc_id % 3 != 0"))
    predictions_df = identify_languages(
        held_out_df.withColumn("lang", F.lit(None).cast("string")),
        make_pages(spark),
        model,
    )
    assert (
        predictions_df.join(held_out_df, "doc_id")
        .select(F.avg(F.expr("int(language = lang)")))
        .first()[0]
        > 0.98
    )


def test_markup_tld_and_host_determine_language_of_short_text_only(
    spark, labelled, model
):
    unlabelled_df = documents(
        spark,
        [
            *((doc_id, SHARED_WORD) for doc_id in (100, 101, 102, 103)),
            (104, make_prose(0, 60, "en")),
        ],
    )
    page_rows = [
        (1, None, "<!doctype html><HTML class=x xml:lang='fr-CA'>", 100),
        (2, "https://Unseen.example.de:8080/", None, 101),
        (3, "http://fr.example.org/a", "<html>", 102),
        (4, "http://de.example.org/a", '<html lang="de">', 104),
    ]
    predictions_df = identify_languages(
        labelled.union(unlabelled_df),
        make_pages(spark, page_rows),
        model,
        min_confidence=0.6,
    )
    assert {
        row.doc_id: row.keep and row.language
        for row in predictions_df.filter("doc_id >= 100").collect()
    } == {
        100: "fr",
        101: "de",
        102: "fr",
        103: False,
        104: "en",
    }


def test_prior_is_smoothed_leave_one_out_estimate(spark):
    rows = [(1, [0.0, 0.0], None, "host"), (2, [0.0, -999.0], None, "host")]
    evidence_df = spark.createDataFrame(
        rows, "id int, log_likelihoods array<double>, declared string, host string"
    )
    global_prior = (1.5 + 1) / (2 + 2)
    expected = (1 + PRIOR_STRENGTH * global_prior) / (1 + PRIOR_STRENGTH)
    assert with_posteriors(evidence_df, ["aa", "bb"]).filter(
        "id = 1"
    ).first().posterior == pytest.approx([expected, 1 - expected])


def test_rejects_texts_with_unknown_language(spark, model):
    valid_rows = [
        (None, make_prose(1, 30, "de")),
        (1, make_prose(2, 100_000), "not a tag"),
        *[(2, make_prose(3, 30, "fr"), "en")] * 2,
    ]
    invalid_rows = [
        (None, None, "en"),
        (1, ""),
        (3, "12345 !!!", "en"),
        (4, "совсем другой язык и другие буквы", "en"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, valid_rows + invalid_rows),
        "language keep host row_key vote page",
    )
    filtered_df = filter_by_language(docs_df, make_pages(spark), model)
    assert filtered_df.columns == docs_df.columns and row_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(row[:2] for row in valid_rows)
    predictions_df = identify_languages(
        docs_df, make_pages(spark), model, wanted=["fr"]
    )
    assert row_multiset(predictions_df, "language", "keep") == {
        ("de", False): 1,
        ("en", False): 1,
        ("fr", True): 2,
        ("und", False): 4,
    }


def test_identifies_rare_languages_when_language_count_exceeds_block_size(spark):
    # The languages, their codes and their words are synthetic.
    def make_text(code):
        return "".join(random.Random(code).choices(ascii_lowercase + "    ", k=300))

    codes = ["".join(letters) for letters in product("abcd", ascii_lowercase)]
    rows = [
        (doc_id, make_text(code), code)
        for doc_id, code in enumerate(codes + codes[:100])
    ]
    docs_df = documents(spark, rows)
    predictions_df = identify_languages(
        docs_df, make_pages(spark), LanguageModel.fit(docs_df)
    )
    assert row_multiset(predictions_df, "doc_id", "language", "keep") == Counter(
        (doc_id, code, True) for doc_id, _, code in rows
    )


def test_log_likelihoods_do_not_depend_on_block_size(spark, labelled, model):
    docs_df = documents(
        spark,
        enumerate(
            [None, "", "123", make_prose(1, 20, "fr"), *[make_prose(2, 20, "de")] * 2]
        ),
    )
    blockwise_rows = (
        LanguageModel.fit(labelled, block_size=2).scored(docs_df, "doc_id").collect()
    )
    for actual, expected in zip(
        sorted(blockwise_rows),
        sorted(model.scored(docs_df, "doc_id").collect()),
        strict=True,
    ):
        assert actual.log_likelihoods == pytest.approx(
            expected.log_likelihoods, abs=1e-3
        )


@pytest.mark.parametrize("rows", [[], [(1, "no label")]])
def test_language_is_undetermined_without_training_labels(spark, rows):
    docs_df = documents(spark, rows)
    predictions_df = identify_languages(
        docs_df, make_pages(spark), LanguageModel.fit(docs_df)
    )
    assert [(row.language, row.keep) for row in predictions_df.collect()] == [
        ("und", False)
    ] * len(rows)
