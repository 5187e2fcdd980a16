"""Tests for sequence packing, checking cuts against brute force and pieces against the reference tokenizer."""

from __future__ import annotations

import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import (
    PackingCosts,
    find_optimal_cuts,
    pack_documents,
    assemble_sequences,
)
from tallyhouse.llm.queries import packed_pieces
from tests.building import row_multiset
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_prose,
    tokenizer,
    with_conflicting_columns,
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else 1e9
            for start, end in pairwise(cuts)
        )

    candidates = (
        [0, *inner, positions[-1]]
        for size in range(len(steps))
        for inner in combinations(positions[1:-1], size)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), 10)
    ) == min(map(compute_cost, candidates))


def test_packs_each_token_once_in_corpus_order(spark):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a"),
        (20, "b"),
        (20, "b"),
        (21, "x y" * 9000),
    ]
    rows += [(doc_id, make_prose(doc_id, doc_id * 7 % 400)) for doc_id in range(30, 90)]
    docs_df = with_conflicting_columns(
        documents(spark, reversed(rows)), "range start ids offset"
    )
    pieces = (
        pack_documents(docs_df, 1, PackingCosts(length=256), documents_per_range=16)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    assert [token for piece in pieces for token in piece.ids] == [
        token for _, text in rows for token in reference_token_ids(text, 1)
    ]
    doc_token_counts = [
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ]
    assert doc_token_counts == [
        (doc_id, len(reference_token_ids(text, 1))) for doc_id, text in rows
    ]
    assert all(
        next_piece.start in (0, piece.start + piece.length)
        for piece, next_piece in pairwise(pieces)
    )
    assert all(
        piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4")) for piece in pieces
    )
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 256


def test_sequences_end_at_sentence_boundaries_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    rows = enumerate(
        " ".join(f"Sentence {'very ' * (n % 5)}number {n}." for n in range(size))
        for size in range(40)
    )
    sequences = assemble_sequences(
        pack_documents(documents(spark, rows), 1, PackingCosts(length=70)),
        pad_id=0,
        length=70,
    ).collect()
    assert {row.ids[row.n_tokens - 1] for row in sequences} == {
        1,
        tokenizer().token_to_id("."),
    }
    assert all(
        len(row.ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 70)
        for row in sequences
    )


def test_packing_does_not_depend_on_partitioning(spark):
    docs_df = documents(
        spark, ((doc_id, make_prose(doc_id, 90)) for doc_id in range(100))
    )
    assert row_multiset(
        pack_documents(docs_df, 1, with_ids=False, documents_per_range=32)
    ) == row_multiset(
        pack_documents(
            docs_df.repartition(3), 1, with_ids=False, documents_per_range=32
        )
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), 1).isEmpty()


def test_full_corpus_has_low_padding_overhead(spark, small_extract):
    num_tokens, num_sequences = (
        packed_pieces(spark, small_extract)
        .selectExpr("sum(length)", "count(DISTINCT sequence_id)")
        .first()
    )
    assert num_tokens / (num_sequences * 2048) > 0.985
