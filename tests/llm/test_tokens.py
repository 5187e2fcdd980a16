"""Tests that word caching preserves token IDs and that document ID ranges follow corpus order."""

from __future__ import annotations

import weakref
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import runtime, tokens
from tallyhouse.llm.id_ranges import IdRanges
from tests.building import get_executed_plan
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_prose,
    tokenizer,
)

FRAGMENTS = [*" \n\t\r.,'asé1!\xa0\x85 　\x1c日", "'s", "the", "<|endoftext|>", "  "]


@cache
def encoder(name: str = tokens.DEFAULT_VOCABULARY) -> tokens.Encoder:
    return tokens.Encoder(tokenizer(name).to_str())


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference_tokenizer(texts):
    assert [ids.tolist() for ids in encoder().encode(pa.array(texts), 1)] == [
        reference_token_ids(text, 1) for text in texts
    ]


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encodes_edge_cases_and_long_texts_with_full_cache(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 5)
    texts = [*EDGE_CASE_TEXTS, make_prose(1, 5000), "x" * 20_000]
    assert encoder(name).remembers_words == (name == tokens.DEFAULT_VOCABULARY)
    encoded = encoder(name).encode(pa.array(["skipped", *texts])[1:], 2)
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(text, 2, name) for text in texts
    ]


def test_ranges_are_balanced_ordered_and_independent_of_partitioning(spark):
    doc_ids = [
        *[None] * 2000,
        -(2**63),
        *range(3000),
        *[5000] * 3000,
        *range(2**62, 2**62 + 1000),
    ]
    docs_df = documents(
        spark, ((doc_id, f"text {i}") for i, doc_id in enumerate(doc_ids))
    )
    ranges = IdRanges.of(docs_df, 320)
    assert ranges == IdRanges.of(docs_df.repartition(3), 320)
    partitioned_df = ranges.in_order(docs_df, "text").withColumn(
        "task", F.spark_partition_id()
    )
    assert [row.doc_id for row in partitioned_df.collect()] == doc_ids
    assert partitioned_df.filter("task != range").isEmpty()
    assert partitioned_df.groupBy("range").count().agg(F.max("count")).first()[0] < 700


@pytest.mark.usefixtures("as_if_large")
def test_broadcasts_only_tables_within_size_threshold(spark):
    def get_join_plan(row_bytes):
        return get_executed_plan(
            spark.range(9).join(
                runtime.broadcast_if_small(spark.range(2), row_bytes), "id"
            )
        )

    assert "Broadcast" in get_join_plan(16) and "Broadcast" not in get_join_plan(
        runtime.BROADCAST_BYTES
    )


def test_worker_caches_encoder_until_step_changes():
    tokenizer_json = tokenizer(tokens.DEFAULT_VOCABULARY).to_str()
    runtime.begin_step("packing")
    encoder_ref = weakref.ref(tokens.encoder_for(tokenizer_json))
    runtime.begin_step("packing")
    assert tokens.encoder_for(tokenizer_json) is encoder_ref()
    runtime.begin_step("sketching")
    assert encoder_ref() is None
