"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jaccard_join, rare_signatures, runtime
from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tallyhouse.llm.parity_sketch import SimilarityConfig, bit_sketches
from tallyhouse.llm.queries import near_duplicate_components
from tests.building import row_multiset
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)


def shingles(text, width=5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_pairs_components(rows, config=SimilarityConfig()) -> Counter:
    doc_shingles = [
        (doc_id, shingles(text, config.shingle_words)) for doc_id, text in rows
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in doc_shingles if doc[0] is not None and doc[1]], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= config.percent * (len(left) + len(right) - overlap):
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: min_id if root == max_id else root
                for doc_id, root in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in doc_shingles
    )


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate edit chains, clusters and length variants near the similarity threshold, some mostly boilerplate."""
    rng = random.Random(seed)
    boilerplate = make_prose("common", 60)
    texts = []
    for size in (6, 9, 14, 40, 200, 250, 270, 500):
        words = make_prose((seed, size), size).split()
        for step in range(25):
            edited = list(words)
            for _ in range(rng.randint(0, size // 25 + 1)):
                edited[rng.randrange(size)] = f"edit{rng.random()}"
            texts.append(
                " ".join(
                    edited[: rng.randint(size * 3 // 4, size)]
                    if step % 3 == 0
                    else edited
                )
            )
            words = edited if step % 4 == 0 else words
    texts += [f"{boilerplate} {make_prose(i, 1 + i % 25)}" for i in range(80)] + [
        boilerplate.upper()
    ] * 30
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [60, 75, 90, 100])
def test_similar_sets_meet_minimum_signature_overlap(percent):
    config = SimilarityConfig(percent=percent)
    rng = np.random.default_rng(percent)
    for num_shared in [*range(1, 40), *range(150, 1100, 7)]:
        num_differing = num_shared * (100 - percent) // percent
        # A narrow hash range skews the hashes into a few cells.
        hashes = rng.integers(
            0, 2 ** int(rng.choice([58, 64])), num_shared + num_differing, np.uint64
        )
        split = rng.integers(0, num_differing + 1)
        left, right = np.sort(hashes[: num_shared + split]), np.sort(hashes[split:])
        band = config.bands(max(len(left), len(right)))[0]
        assert band in config.bands(min(len(left), len(right)))
        (left_sigs, left_min_overlap), (right_sigs, right_min_overlap) = (
            config.signatures(side, band) for side in (left, right)
        )
        assert len(np.intersect1d(left_sigs, right_sigs)) >= max(
            left_min_overlap, right_min_overlap
        )
        assert (
            np.bitwise_count(np.bitwise_xor(*bit_sketches([left, right]))).sum()
            <= num_differing
        )


def test_components_match_brute_force_on_edge_cases(spark):
    long_text = make_prose("long", 150_000)
    rows = generate_near_duplicates(1) + [
        (1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (2000, "a b c d e f g h"),
        (2001, "a b c d e f g"),
        (2002, "a b c d e f"),
        (2003, long_text),
        (2004, long_text[5000:]),
    ]
    rows += [
        (None, "a b c d e f"),
        (2002, "a b c d e f"),
        (-5, "two texts"),
        (-5, "ONE"),
        (3000, "Two\ttexts"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "group signature n_shingles digest component_id"
    )
    assert row_multiset(jaccard_components(docs_df)) == all_pairs_components(rows)


@pytest.mark.usefixtures("as_if_large")
def test_small_cells_and_shards_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 600)
    monkeypatch.setattr(rare_signatures, "SHARD_BYTES", 900)
    monkeypatch.setattr(rare_signatures, "SLICE_BYTES", 2000)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    rows = generate_near_duplicates(2)
    config = SimilarityConfig(3, 80)
    assert row_multiset(
        jaccard_components(documents(spark, rows), config)
    ) == all_pairs_components(rows, config)


def test_returns_each_link_between_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 2000)
    text = make_prose("twice", 100)
    rows = generate_near_duplicates(3) + [
        (1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (None, text),
        (2000, f"{text} a"),
        (2000, f"{text} a"),
        (2000, f"{text} b c d"),
        (2001, f"{text} a e"),
    ]
    doc_shingles = [
        (doc_id, shingle_set)
        for doc_id, text in rows
        if doc_id is not None and (shingle_set := shingles(text))
    ]
    min_doc_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(doc_shingles, key=lambda row: -row[0])
    }
    expected = {}
    for left, right in combinations(min_doc_ids, 2):
        pair, jaccard = tuple(sorted((min_doc_ids[left], min_doc_ids[right]))), len(
            left & right
        ) / len(left | right)
        if jaccard >= 0.75 and pair[0] != pair[1]:
            expected[pair] = max(expected.get(pair, 0), jaccard)

    members_df, links_df = jaccard_links(
        with_conflicting_columns(
            documents(spark, rows), "one other similarity representative"
        )
    )
    assert row_multiset(members_df) == Counter(
        {(doc_id, min_doc_ids[shingle_set]) for doc_id, shingle_set in doc_shingles}
    )
    assert len(expected) > 500 and row_multiset(links_df) == Counter(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = make_prose(1, 80)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (2, "short"),
        (4, None),
        (5, None),
        (None, text),
        (6, "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "count row component_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and row_multiset(
        deduped_df, "doc_id", "text"
    ) == Counter([rows[1], *rows[4:]])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in jaccard_links(documents(spark, [])))


def test_full_corpus_matches_brute_force(spark, small_extract):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_extract}/documents.parquet").to_pylist()
    ]
    assert row_multiset(
        near_duplicate_components(spark, small_extract)
    ) == all_pairs_components(rows)
