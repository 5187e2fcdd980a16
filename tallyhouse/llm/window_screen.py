"""A Bloom filter over the word n-grams of test items, used to skip texts that cannot contain any of them.

An automaton needs many times the memory of its items' text, while a Bloom filter needs no more than the text itself.
Large test sets therefore take one corpus scan per filter, and their many automata only process the few candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.runtime import map_batches, make_text_udf
from tallyhouse.llm.text_arrays import row_ranges, split_words

# With one byte of filter per byte of text, the false positive rate is about one window in a million.
_NUM_PROBES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELLS_SCHEMA = pa.schema({"cell": pa.int32(), "bits": pa.int64()})


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter stored as 64-bit ``cells``, with its window ``lengths`` in words and tokenizer ``alphabet``."""

    cells: np.ndarray
    lengths: frozenset[int]
    alphabet: bytes

    @classmethod
    def of(
        cls, items: DataFrame, window_size: int, alphabet: bytes, size_bytes: int
    ) -> WindowBloomFilter:
        """Build a filter of ``size_bytes`` bytes from all windows of ``window_size`` words in the ``text`` column.

        Shorter texts are added whole. Bits are set on the executors, and one row per cell is collected to the driver.
        """
        cell_count = max(size_bytes // 8, 1)

        def emit_cell_bits(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in (
                batch["text"][start:end]
                for batch in batches
                for start, end in row_ranges(batch["text"])
            ):
                for length, hashes, _, word_counts in _iter_window_hashes(
                    texts, alphabet, range(1, window_size + 1)
                ):
                    if not len(
                        window_hashes := hashes[
                            np.minimum(word_counts, window_size) == length
                        ]
                    ):
                        continue
                    # A negative cell index is a sentinel recording that windows of this length exist.
                    yield pa.record_batch([[-length], [0]], _CELLS_SCHEMA)
                    for probe in range(_NUM_PROBES):
                        cells, bits = _probe_positions(window_hashes, probe, cell_count)
                        yield pa.record_batch(
                            [cells, bits.view(np.int64)], _CELLS_SCHEMA
                        )

        cell_table = (
            map_batches(items.select("text"), emit_cell_bits, _CELLS_SCHEMA)
            .groupBy("cell")
            .agg(F.bit_or("bits"))
            .toArrow()
        )
        indices, bits = (column.to_numpy() for column in cell_table.columns)
        cells = np.zeros(cell_count, np.int64)
        cells[indices[indices >= 0]] = bits[indices >= 0]
        return cls(
            cells.view(np.uint64), frozenset((-indices[indices < 0]).tolist()), alphabet
        )

    def suspects(self, texts: pa.Array) -> np.ndarray:
        """Return whether each text may contain a window, with no false negatives. Null and empty texts never match."""
        is_candidate = np.zeros(len(texts), bool)
        for _, hashes, rows, _ in _iter_window_hashes(
            texts, self.alphabet, self.lengths
        ):
            for probe in range(_NUM_PROBES):
                cells, bits = _probe_positions(hashes, probe, len(self.cells))
                hits = np.flatnonzero(self.cells[cells] & bits)
                hashes, rows = hashes[hits], rows[hits]
            is_candidate[rows] = True
        return is_candidate

    def is_suspect(self, text: Column) -> Column:
        """Broadcast the filter and apply :meth:`suspects` to a text column."""
        broadcast_filter = SparkSession.active().sparkContext.broadcast(self)
        return make_text_udf(
            lambda texts: broadcast_filter.value.suspects(texts), pa.bool_()
        )(text)


def _iter_window_hashes(
    texts: pa.Array, alphabet: bytes, lengths: Iterable[int]
) -> Iterator[tuple]:
    """Yield each window length with the hash, row index and row word count of every window of that length."""
    words = split_words(texts, alphabet)
    target_lengths = set(lengths)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
    )[words.codes]
    word_counts = np.diff(words.offsets)
    rows = np.repeat(np.arange(len(texts)), word_counts)
    hashes = word_hashes
    for length in range(1, max(target_lengths, default=0) + 1):
        if length in target_lengths:
            valid_starts = np.flatnonzero(rows[: len(hashes)] == rows[length - 1 :])
            yield length, hashes[valid_starts], rows[valid_starts], word_counts[
                rows[valid_starts]
            ]
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]


def _probe_positions(
    hashes: np.ndarray, probe: int, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask of each hash for the given probe."""
    mixed = (hashes ^ (hashes >> np.uint64(23 + probe))) * (
        _HASH_MULTIPLIER + np.uint64(probe << 33)
    )
    cells = (mixed >> np.uint64(32)) * np.uint64(cell_count) >> np.uint64(32)
    return cells.astype(np.int32), np.uint64(1) << (
        mixed >> np.uint64(26) & np.uint64(63)
    )
