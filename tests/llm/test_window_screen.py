"""Tests that the word-window Bloom filter has no false negatives and a low false positive rate."""

from __future__ import annotations

import pyarrow as pa

from tallyhouse.llm.text_arrays import word_alphabet
from tallyhouse.llm.window_screen import WindowBloomFilter
from tests.building import make_df
from tests.llm.building import BENCHMARK_COLUMNS, EDGE_CASE_TEXTS, make_prose

ALPHABET = word_alphabet(b" .")


def test_no_false_negatives_and_low_false_positive_rate(spark):
    items = [make_prose(seed, 3 + seed % 40) for seed in range(400)]
    benchmark_df = make_df(
        spark, BENCHMARK_COLUMNS, enumerate([None, "", *items, *items])
    )
    bloom_filter = WindowBloomFilter.of(
        benchmark_df, 10, ALPHABET, sum(map(len, items))
    )
    assert bloom_filter.lengths == set(range(3, 11))

    windows = [item.split()[-10:] for item in items]
    assert bloom_filter.suspects(pa.array([" ".join(words) for words in windows])).all()
    assert bloom_filter.suspects(
        pa.array([f"before {'. '.join(words)} after" for words in windows])
    ).all()
    # A window split across adjacent rows must not match across the row boundary.
    split_windows = [
        " ".join(part) for words in windows for part in (words[:2], words[2:])
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *split_windows,
        *(make_prose(("clean", seed), 200) for seed in range(400)),
    ]
    assert bloom_filter.suspects(pa.array(clean_texts)).mean() < 0.01


def test_empty_bloom_filter_matches_nothing(spark):
    bloom_filter = WindowBloomFilter.of(
        make_df(spark, BENCHMARK_COLUMNS, []), 10, ALPHABET, 0
    )
    assert not bloom_filter.suspects(pa.array(EDGE_CASE_TEXTS)).any()
