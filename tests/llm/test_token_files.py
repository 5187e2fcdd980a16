"""Tests for Huffman code optimality (against brute force) and lossless token file round trips."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import token_files
from tallyhouse.llm.huffman import LONGEST_CODE, CanonicalCode, code_lengths
from tallyhouse.llm.queries import token_file_contents
from tallyhouse.llm.token_files import read_token_range, read_tokens, write_tokens
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_prose,
    with_conflicting_columns,
)


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).astype(int)
    candidates = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    )
    assert (
        lengths[0] == 0 and lengths.max() <= max_bits and sum(0.5 ** lengths[1:]) <= 1
    )
    assert lengths[1:] @ counts == min(
        sum(map(int.__mul__, candidate, counts)) for candidate in candidates
    )


def test_codes_are_canonical():
    payload, checkpoints = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8)).encode(
        np.array([1, 0, 3, 4]), 2
    )
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3],
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 39), min_size=1, max_size=300), st.integers(1, 40))
def test_blocks_decode_independently_at_max_code_length(symbols, block_size):
    code = CanonicalCode(code_lengths(2 ** np.arange(40), LONGEST_CODE))
    payload, checkpoints = code.encode(np.array(symbols), block_size)
    reversed_blocks = code.decode(payload, checkpoints[::-1], block_size).reshape(
        -1, block_size
    )
    assert (
        code.width == LONGEST_CODE
        and reversed_blocks[::-1].ravel()[: len(symbols)].tolist() == symbols
    )


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="Cannot code 5 symbols"):
        code_lengths(np.ones(5, int), 2)


def test_round_trip_preserves_order_and_supports_range_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 700)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (21, make_prose(0, 30_000)),
    ]
    rows += [(doc_id, make_prose(doc_id, 60)) for doc_id in range(30, 90)]
    docs_df = with_conflicting_columns(
        documents(spark, reversed(rows)), "ids range n_tokens"
    )
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        docs_df, output_dir, 2, max_bits=11, block_tokens=50, documents_per_file=16
    )

    token_stream = [token for _, text in rows for token in reference_token_ids(text, 2)]
    decoded_rows = read_tokens(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in decoded_rows] == [
        (doc_id, reference_token_ids(text, 2)) for doc_id, text in rows
    ]
    assert all(
        token_stream[row.start :][: row.n_tokens] == row.ids for row in decoded_rows
    )

    tables = [
        pq.read_table(path)
        for path in sorted(tmp_path.glob("tokens/segments/*.parquet"))
    ]
    assert len(tables) > 2
    assert [
        doc_id
        for table in tables
        for doc_ids in table["doc_ids"].to_pylist()
        for doc_id in doc_ids
    ] == [doc_id for doc_id, _ in rows]
    assert sum(
        len(payload) for table in tables for payload in table["payload"].to_pylist()
    ) < len(token_stream)

    start = len(token_stream) - 2345
    end = len(token_stream) - 67
    slices = sorted(read_token_range(spark, output_dir, start, end).collect())
    assert [token for row in slices for token in row.ids] == token_stream[start:end]


def test_corrupt_segment_raises_on_read(spark, tmp_path):
    write_tokens(documents(spark, [(1, make_prose(1, 50))]), f"{tmp_path}/good", 2)
    spark.read.parquet(f"{tmp_path}/good/code").write.parquet(f"{tmp_path}/bad/code")
    corrupt_df = spark.read.parquet(f"{tmp_path}/good/segments").withColumn(
        "payload", F.substring("payload", 2, 999)
    )
    corrupt_df.write.parquet(f"{tmp_path}/bad/segments")
    with pytest.raises(Exception, match="is damaged"):
        read_tokens(spark, f"{tmp_path}/bad").collect()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_text_round_trips(spark, tmp_path, rows):
    write_tokens(documents(spark, rows), str(tmp_path / "tokens"), 2)
    assert [
        row.ids for row in read_tokens(spark, str(tmp_path / "tokens")).collect()
    ] == [[2]] * len(rows)


def test_full_corpus_round_trips(spark, small_extract):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{small_extract}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = np.array(reference_token_ids(row["text"], 2), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, token_file_contents(spark, small_extract).collect()))
        == expected
    )
