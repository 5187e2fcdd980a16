"""First pass of the Jaccard join: count signature frequencies and apply prefix filtering to each set.

If two matching sets must share ``n`` signatures, the rarest shared one is not among either set's ``n - 1`` most
frequent. Each set therefore keeps only its non-unique signatures, minus the ``n - 1`` most frequent. Most keep none.

Each slice of texts sends one packed count request to each shard of the signature space, and the response covers only
signatures that occur more than once. Requests are deduplicated within a slice, so frequent signatures do not cause
shard skew, and responses only need to be grouped per slice.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tallyhouse.llm.parity_sketch import SimilarityConfig
from tallyhouse.llm.runtime import map_batches
from tallyhouse.llm.text_arrays import (
    slice_by_offsets,
    row_ranges,
    run_starts,
    to_utf8_buffers,
)
from tallyhouse.sources.scratch import materialize

# Bytes of input text per slice and per signature shard.
SLICE_BYTES = 4 << 20
SHARD_BYTES = 8 << 20

# An owner identifies a (set, band) pair within a slice. A value of -n means the signature has n owners.
_REQUEST_DTYPE = np.dtype([("key", "<u4"), ("owner", "<i2")])
_RESPONSE_DTYPE = np.dtype([("key", "<u4"), ("owner", "<i2"), ("count", "<u2")])
_MESSAGES_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "shard": pa.int64(),
        "entries": pa.binary(),
        "ledger": pa.binary(),
    }
)
_PROFILES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signatures": pa.list_(pa.int64()),
    }
)


class _SliceState(NamedTuple):
    """Per-slice state needed to interpret responses, carried through the shuffles in the ``ledger`` column.

    Attributes:
        documents: The id, set size and set digest of each row.
        rows: The row index of each owner. ``must_share`` holds the owner's minimum signature overlap.
        repeated: Signatures with multiple owners, listed once per owner and aligned with ``repeaters``.
    """

    documents: list[tuple[int | None, int, bytes]]
    rows: np.ndarray
    must_share: np.ndarray
    repeated: np.ndarray
    repeaters: np.ndarray


def profile_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map ``texts`` (``doc_id``, ``text``) to ``doc_id``, ``n_shingles``, set ``digest`` and prefix ``signatures``.

    Among rows with the same digest, only the one with the smallest id is guaranteed to have its signatures.
    """
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / SHARD_BYTES)
    slice_bytes = SLICE_BYTES

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start:end]
            for batch in batches
            for start, end in row_ranges(batch["text"], slice_bytes)
        )
        for slice_id, text_slice in enumerate(
            slices, TaskContext.get().partitionId() << 32
        ):
            state, signatures, owners = _sketch_slice(
                text_slice, similarity, num_shards
            )
            shard_ids, entries = _pack_messages(
                signatures >> 32,
                np.rec.fromarrays([signatures, owners], _REQUEST_DTYPE),
            )
            yield pa.record_batch(
                [
                    np.full(len(shard_ids), slice_id),
                    shard_ids,
                    entries,
                    [None] * len(shard_ids),
                ],
                _MESSAGES_SCHEMA,
            )
            yield pa.record_batch(
                [
                    [slice_id],
                    [hash((slice_id,)) % num_shards],
                    [None],
                    [pickle.dumps(state)],
                ],
                _MESSAGES_SCHEMA,
            )

    # Sort so that a retried task produces the same slices.
    requests = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), build_requests, _MESSAGES_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        _count_signatures, from_arrow_schema(_MESSAGES_SCHEMA)
    )
    return materialize(
        responses.groupBy("slice").applyInArrow(
            _select_signatures, from_arrow_schema(_PROFILES_SCHEMA)
        )
    )


def _sketch_slice(
    texts: pa.RecordBatch, similarity: SimilarityConfig, num_shards: int
) -> tuple[_SliceState, np.ndarray, np.ndarray]:
    """Return a slice's state, its distinct signatures in ascending order, and their owners."""
    shingle_sets = similarity.shingle_sets(texts["text"])
    documents = [
        (doc_id, len(shingles), xxh3_128_digest(shingles))
        for doc_id, shingles in zip(texts["doc_id"].to_pylist(), shingle_sets)
    ]
    rows = []
    sketches = []
    min_overlaps = []
    seen_digests = set()
    for row, (doc_id, size, digest) in enumerate(documents):
        if doc_id is not None and digest not in seen_digests:
            seen_digests.add(digest)
            for band in similarity.bands(size):
                signatures, min_overlap = similarity.signatures(shingle_sets[row], band)
                rows.append(row)
                sketches.append(signatures.view(np.int64))
                min_overlaps.append(min_overlap)

    # Reduce each signature to a shard id and a 32-bit key. Collisions add comparisons but never lose a match.
    signatures = np.concatenate([np.empty(0, np.int64), *sketches]) % (num_shards << 32)
    owners = np.repeat(
        np.arange(len(sketches), dtype=np.int16), list(map(len, sketches))
    )
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    starts = run_starts(signatures)
    counts = np.diff(starts, append=len(signatures))
    is_repeated = np.repeat(counts > 1, counts)
    state = _SliceState(
        documents,
        np.array(rows, int),
        np.array(min_overlaps, int),
        signatures[is_repeated],
        owners[is_repeated],
    )
    return state, signatures[starts], np.where(counts > 1, -counts, owners[starts])


def _count_signatures(messages: pa.Table) -> pa.Table:
    requests, sender_ids = _unpack_messages(messages, _REQUEST_DTYPE, "slice")
    _, key_indices = np.unique(requests["key"], return_inverse=True)
    counts = (
        np.bincount(key_indices, np.maximum(-requests["owner"], 1))
        .clip(max=0xFFFF)
        .astype(np.uint16)[key_indices]
    )
    shared = np.flatnonzero(counts > 1)
    responses = np.rec.fromarrays(
        [requests["key"][shared], requests["owner"][shared], counts[shared]],
        _RESPONSE_DTYPE,
    )
    slice_ids, entries = _pack_messages(sender_ids[shared], responses)
    columns = [
        slice_ids,
        np.full(len(slice_ids), messages["shard"][0].as_py()),
        entries,
        [None] * len(slice_ids),
    ]
    state_messages = messages.filter(messages["ledger"].is_valid()).cast(
        _MESSAGES_SCHEMA
    )
    return pa.concat_tables(
        [pa.table(columns, schema=_MESSAGES_SCHEMA), state_messages]
    )


def _select_signatures(messages: pa.Table) -> pa.Table:
    state: _SliceState = pickle.loads(messages["ledger"].drop_null()[0].as_py())
    responses, shard_ids = _unpack_messages(messages, _RESPONSE_DTYPE, "shard")
    signatures = shard_ids << 32 | responses["key"]
    has_single_owner = responses["owner"] >= 0
    order = np.argsort(signatures)
    repeated_counts = responses["count"][
        order[np.searchsorted(signatures, state.repeated, sorter=order)]
    ]

    owners = np.append(responses["owner"][has_single_owner], state.repeaters)
    signatures = np.append(signatures[has_single_owner], state.repeated)
    order = np.lexsort(
        (
            signatures,
            np.append(responses["count"][has_single_owner], repeated_counts),
            owners,
        )
    )
    owners = owners[order]
    signatures = signatures[order]
    in_prefix = (
        np.searchsorted(owners, owners, "right") - np.arange(len(owners))
        >= state.must_share[owners]
    )
    offsets = np.searchsorted(
        state.rows[owners[in_prefix]], np.arange(len(state.documents) + 1)
    )
    prefixes = pa.ListArray.from_arrays(offsets, signatures[in_prefix])
    return pa.table(
        [*map(list, zip(*state.documents)), prefixes], schema=_PROFILES_SCHEMA
    )


def _pack_messages(
    recipient_ids: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack consecutive entries with the same recipient into one binary message."""
    starts = run_starts(recipient_ids)
    offsets = np.append(starts, len(entries)) * entries.itemsize
    return recipient_ids[starts], slice_by_offsets(entries.tobytes(), offsets).cast(
        pa.binary()
    )


def _unpack_messages(
    messages: pa.Table, entry_dtype: np.dtype, sender_column: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(messages["entries"].combine_chunks())
    return data.view(entry_dtype), np.repeat(
        messages[sender_column].to_numpy(), np.diff(offsets) // entry_dtype.itemsize
    )
