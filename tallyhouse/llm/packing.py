"""Order-preserving packing of documents into training sequences, with cuts chosen by dynamic programming.

The token ids of all documents form one stream. A cut has no penalty at a document boundary, a small one at a
sentence boundary, and a larger one inside a long sentence. Each padding token costs one. The minimum-cost
cuts are found in linear time, since the best predecessor of a cut is a sliding-window minimum.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.id_ranges import DOCUMENTS_PER_RANGE, IdRanges
from tallyhouse.llm.runtime import kept_for_step, map_batches
from tallyhouse.llm.text_arrays import row_ranges
from tallyhouse.llm.token_runs import TokenBatch, iter_token_batches
from tallyhouse.llm.tokens import (
    TEXT_BYTES_PER_CALL,
    Encoder,
    encoder_for,
    broadcast_vocabulary,
)

# Cuts are optimised over batches of whole documents with about this many tokens, which bounds task memory.
RUN_TOKENS = 2_000_000

PIECES_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
)

_SENTENCE_END = re.compile(r"""(?:[.!?…。！？]["')\]”’»]*|\n)\s*$""")


@dataclass(frozen=True)
class PackingCosts:
    """The sequence length and the cut penalties, which are measured in padding tokens.

    A sentence longer than ``stride`` tokens may be cut every ``stride`` tokens.
    """

    length: int = 2048
    between_sentences: int = 16
    within_sentence: int = 128
    stride: int = 64

    def __post_init__(self) -> None:
        if self.length < 1 or self.stride < 1:
            raise ValueError("length and stride must be positive")


def pack_documents(
    documents: DataFrame,
    eos_id: int,
    costs: PackingCosts = PackingCosts(),
    vocabulary: str | None = None,
    with_ids: bool = True,
    documents_per_range: int = DOCUMENTS_PER_RANGE,
) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``text``) in ascending id order, each followed by ``eos_id``.

    Document id ranges are packed in parallel, so only the last sequence of a token batch may be underfilled.

    A null or empty text produces only the EOS token, and a long text spans as many sequences as it needs. Every row is
    packed, including duplicates: null ids sort first, and rows with the same id are ordered by text. Other columns are
    ignored, and empty input returns no rows.

    Returns:
        One row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32`` of its token ids as
        little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` (increasing but not consecutive), ``offset`` in
        that sequence and, if ``with_ids``, the token ``ids``.
    """
    vocabulary_bc = broadcast_vocabulary(documents.sparkSession, vocabulary)
    schema = (
        PIECES_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else PIECES_SCHEMA
    )

    def pack_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (first_batch := next(batches, None)) is None:
            return
        encoder = encoder_for(vocabulary_bc.value)
        next_sequence_id = first_batch["range"][0].as_py() << 32
        for token_batch in iter_token_batches(
            _encode_documents(chain([first_batch], batches), encoder, eos_id),
            RUN_TOKENS,
        ):
            positions, penalties = find_candidate_cuts(
                token_batch.ends, _sentence_end_mask(encoder)[token_batch.ids], costs
            )
            cuts = np.array(
                find_optimal_cuts(positions.tolist(), penalties.tolist(), costs.length)
            )
            yield _build_pieces_batch(token_batch, cuts, next_sequence_id, schema)
            next_sequence_id += len(cuts) - 1

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        IdRanges.of(texts, documents_per_range).in_order(texts, "text"),
        pack_range,
        schema,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = PackingCosts.length
) -> DataFrame:
    """Assemble pieces with token ids into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded to ``length``, unless its token count is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    num_tokens = F.size("ids")
    pad_length = F.when(F.bit_count(num_tokens) == 1, 0).otherwise(length - num_tokens)
    padded_ids = F.concat("ids", F.array_repeat(F.lit(pad_id), pad_length))
    sequences = pieces.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids")
    )
    return sequences.select(
        "sequence_id", num_tokens.alias("n_tokens"), padded_ids.alias("ids")
    )


def find_candidate_cuts(
    document_ends: np.ndarray, is_sentence_end: np.ndarray, costs: PackingCosts
) -> tuple[np.ndarray, ...]:
    """Return candidate cut positions (ascending from 0, at most one sequence length apart) and their penalties."""
    penalties = np.full(len(is_sentence_end) + 1, -1, np.int32)
    penalties[1:][is_sentence_end] = costs.between_sentences
    # Avoid cutting between a document's final punctuation and its EOS token.
    penalties[document_ends - 1] = -1
    penalties[document_ends] = penalties[0] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(costs.stride, costs.length)
    for gap_index in np.flatnonzero(np.diff(boundaries) > stride).tolist():
        penalties[
            boundaries[gap_index] + stride : boundaries[gap_index + 1] : stride
        ] = costs.within_sentence
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the subset of ``positions``, including the first and last, that minimizes padding plus penalties.

    Total padding up to a cut is ``length`` per sequence minus the cut's position. Tracking cost plus position therefore
    makes each cut depend only on the minimum over the preceding ``length`` tokens, which is the head of a monotonic queue.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0] + length, 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position + length, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, end in row_ranges(batch["text"], TEXT_BYTES_PER_CALL):
            yield from zip(
                batch["doc_id"][start:end].to_pylist(),
                encoder.encode(batch["text"][start:end], eos_id),
            )


@kept_for_step
def _sentence_end_mask(encoder: Encoder) -> np.ndarray:
    decoded_tokens = encoder.tokenizer.decode_batch(
        [[token_id] for token_id in range(encoder.size)]
    )
    return np.array([bool(_SENTENCE_END.search(token)) for token in decoded_tokens])


def _build_pieces_batch(
    batch: TokenBatch, cuts: np.ndarray, first_sequence_id: int, schema: pa.Schema
) -> pa.RecordBatch:
    boundaries = np.union1d(cuts, batch.ends)
    ids = batch.ids.astype("<i4")
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(batch.ends, starts, "right")
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    columns = {
        "doc_id": pa.array(batch.doc_ids, pa.int64()).take(doc_indices),
        "start": starts - (batch.ends - batch.lengths)[doc_indices],
        "length": np.diff(boundaries),
        "ids_crc32": [
            zlib.crc32(ids[start:end]) for start, end in pairwise(boundaries.tolist())
        ],
        "doc_tokens": batch.lengths[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
        "ids": pa.ListArray.from_arrays(boundaries, ids),
    }
    return pa.RecordBatch.from_pydict(columns, schema)
