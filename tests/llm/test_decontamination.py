"""Test suffix-automaton decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.definitions import get_query_sql
from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import decontaminate, with_contamination
from tallyhouse.llm.queries import benchmark_overlap
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.building import row_multiset, make_df
from tests.llm.building import (
    BENCHMARK_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)


def brute_force_occurrences(items, words, window):
    return {
        (start, start + size, item_id)
        for item_id, item_words in items
        for size in [min(window, len(item_words))]
        for offset in range(len(item_words) - size + 1)
        for start in range(len(words))
        if size and words[start : start + size] == item_words[offset : offset + size]
    }


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5),
    st.lists(st.integers(0, 3)),
    st.integers(1, 5),
)
def test_automaton_finds_every_ngram_and_longest_match(items, words, window):
    automaton = SuffixAutomaton(list(enumerate(items)), window)
    matches = set()
    ngrams = [
        item_words[start:end]
        for item_words in items
        for end in range(len(item_words) + 1)
        for start in range(end)
    ]
    for end, state, match_length in automaton.occurrences(words):
        matches |= {
            (end - automaton.window_size[state], end, item_id)
            for item_id in automaton.items[state]
        }
        assert match_length == max(
            size for size in range(end + 1) if words[end - size : end] in ngrams
        )
    assert matches == brute_force_occurrences(enumerate(items), words, window)


@pytest.mark.parametrize("automaton_bytes", [120, 10**6])
def test_contamination_matches_brute_force_search(spark, automaton_bytes):
    def make_text(seed, size):
        return "".join(
            random.Random(seed).choices(
                ["a ", "B,", "b_", "É\n", "é ", "1-", "zz "], k=size
            )
        )

    items = [
        (10, make_text(1, 30)),
        (9, make_text(2, 3)),
        (9, make_text(2, 3)),
        (None, make_text(3, 9)),
        (2, None),
        (3, "..."),
        (4, "ONE"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(make_text(seed, seed) for seed in range(120))]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "contamination item_id"
    )
    results = (
        with_contamination(
            docs, make_df(spark, BENCHMARK_COLUMNS, items), 4, automaton_bytes
        )
        .orderBy("doc_id")
        .collect()
    )
    for doc_text, row in zip(texts, results, strict=True):
        hits = brute_force_occurrences(
            [(item_id, split_words(item_text)) for item_id, item_text in items],
            split_words(doc_text),
            4,
        )
        covered = {position for start, end, _ in hits for position in range(start, end)}
        assert row.contamination[:2] == (len(split_words(doc_text)), len(covered))
        assert row.contamination.item_ids == sorted(
            {str(item_id) for *_, item_id in hits if item_id is not None}
        )


def test_removes_contaminated_spans_and_drops_heavily_contaminated_documents(spark):
    item = make_prose("item", 30)
    clean_text = make_prose("clean", 100_000)
    words = item.split()
    # Removing the inner span joins the two halves of another benchmark n-gram.
    nested = " ".join([*words[:5], *words[15:27], *words[5:10]])
    rows = [
        (1, f"{clean_text} «« {item.upper()} end"),
        (2, f"so {item}"),
        (3, f"{make_prose(3, 50)} {nested}"),
        (4, " ".join(words[:9])),
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS * 2]
    benchmark = make_df(spark, BENCHMARK_COLUMNS, [(1, item)])
    docs = with_conflicting_columns(documents(spark, rows), "contamination row")
    decontaminated = decontaminate(docs, benchmark)

    assert (
        decontaminated.columns == docs.columns
        and decontaminated.first().contamination == "theirs"
    )
    texts = [row.text for row in decontaminated.collect()]
    assert texts[0] == f"{clean_text} «« . end" and texts[1].strip(" .") == make_prose(
        3, 50
    ).strip(".")
    assert texts[2:] == [text for _, text in rows[3:]]


def test_scans_corpus_once_per_group_of_automata(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATA_PER_SCREEN", 2)
    items = [make_prose(seed, 12) for seed in range(20)]
    rows_read = spark.sparkContext.accumulator(0)
    rows = [
        (doc_id, f"{make_prose(('own', doc_id), 30)} {item} {items[doc_id - 1]}")
        for doc_id, item in enumerate(items)
    ]
    counting_udf = F.udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    docs = documents(spark, rows).withColumn("text", counting_udf("text"))
    shard_bytes = len("".join(items).encode()) // 5 + 1

    results = with_contamination(
        docs,
        make_df(spark, BENCHMARK_COLUMNS, enumerate(items)),
        automaton_bytes=shard_bytes,
    ).collect()
    assert [row.contamination.n_hit for row in results] == [24] * len(rows)
    assert rows_read.value == 3 * len(rows)


def test_all_automata_but_one_are_built_in_tasks(spark, monkeypatch):
    broadcast_types = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_types.append(type(value)) or original_broadcast(value),
    )
    monkeypatch.setattr(decontamination, "SHARE_BYTES", 500, raising=False)
    items = [make_prose(seed, 12) for seed in range(12)]
    docs = documents(
        spark, ((doc_id, f"so {item} end") for doc_id, item in enumerate(items))
    )

    results = with_contamination(
        docs, make_df(spark, BENCHMARK_COLUMNS, enumerate(items)), automaton_bytes=300
    ).collect()
    assert {row.doc_id: row.contamination.item_ids for row in results} == {
        doc_id: [str(doc_id)] for doc_id in range(12)
    }
    assert broadcast_types.count(decontamination._Matcher) == 1


def test_empty_tables(spark):
    benchmark = make_df(spark, BENCHMARK_COLUMNS, [(1, "a b")])
    assert decontaminate(documents(spark, []), benchmark).isEmpty()
    assert (
        decontaminate(documents(spark, [(1, "a b")]), benchmark.limit(0)).first().text
        == "a b"
    )


def test_benchmark_overlap_matches_reference_sql(spark, small_extract):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{small_extract}/{table}.parquet").create_view(
                table
            )
        expected = Counter(connection.sql(get_query_sql(benchmark_overlap)).fetchall())
    assert row_multiset(benchmark_overlap(spark, small_extract)) == expected and any(
        row[-1] for row in expected
    )
