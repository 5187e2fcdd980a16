"""Test anchors against the closed syncmer definition, and check fingerprint density and similarity."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    SyncmerScheme,
    fingerprint,
    fingerprint_similarity,
    shared_passages,
    with_fingerprints,
)
from tests.building import make_df
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.text("abé\U0001f4e6", min_size=30, max_size=90),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_anchors_are_closed_syncmers(text, s, max_gap):
    scheme = SyncmerScheme(s + max_gap, s)

    def is_closed_syncmer(kmer):
        smer_hashes = scheme.inner_hashes(
            np.array([ord(char) + 1 for char in kmer], np.uint32)
        )
        return smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])

    hashes, positions = scheme.anchors(text)
    assert positions.tolist() == [
        start
        for start in range(len(text) - scheme.k + 1)
        if is_closed_syncmer(text[start : start + scheme.k])
    ]
    assert hashes.tolist() == [
        scheme.anchors(text[start : start + scheme.k])[0][0] for start in positions
    ]
    assert np.diff(positions).max(initial=0) <= max_gap


def test_anchor_density_matches_theoretical_value():
    text = make_prose(1, 20_000)
    assert len(SyncmerScheme().anchors(text)[0]) / len(text) == pytest.approx(
        2 / 25, rel=0.1
    )


def test_fingerprints_every_edge_case_row(spark):
    texts = [*EDGE_CASE_TEXTS, make_prose(1, 200_000), "a" * 5000, "a" * 5001]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2]),
        "fingerprint code hashes",
    )
    fingerprinted = with_fingerprints(docs)
    codes = dict(
        fingerprinted.groupBy("text").agg(F.collect_set("fingerprint.code")).collect()
    )
    assert fingerprinted.columns == docs.columns and fingerprinted.count() == 2 * len(
        texts
    )
    assert (
        codes[None] == codes[""] == [""]
        and len({code for (code,) in codes.values()}) == len(texts) - 1
    )
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_similarity_and_shared_passages(spark):
    passage = make_prose("shared", 150)
    other_passage = make_prose("other", 150)
    pairs = [
        (passage, passage),
        (None, ""),
        (passage, other_passage),
        ("é" * 7 + passage, other_passage + passage),
        ("short", None),
    ]
    pairs_df = make_df(spark, {"one": "string", "other": "string"}, pairs)
    fingerprints = pairs_df.select(
        fingerprint(F.col("one")).alias("one"),
        fingerprint(F.col("other")).alias("other"),
    )
    results = fingerprints.select(
        fingerprint_similarity(fingerprints.one, fingerprints.other),
        shared_passages(fingerprints.one, fingerprints.other),
    ).collect()

    assert [similarity for similarity, _ in results] == [
        1,
        1,
        0,
        pytest.approx(0.5, abs=0.1),
        0,
    ]
    assert [len(passages) for _, passages in results] == [1, 0, 0, 1, 0]
    ((start, other_start, length),) = results[3][1]
    assert other_start - start == len(other_passage) - 7 and length > len(passage) - 50
