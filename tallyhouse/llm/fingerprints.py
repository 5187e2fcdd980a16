"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is a closed syncmer if its first or last s-mer has the minimum hash. Selection depends only on the k-mer
itself, so a passage yields the same anchors regardless of its position, and every ``k - s`` consecutive k-mers include
an anchor. Anchors that two texts share at a constant offset identify duplicated passages.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import bind_once, make_text_udf

FINGERPRINT_TYPE = pa.struct(
    {
        "code": pa.string(),
        "hashes": pa.list_(pa.int32()),
        "positions": pa.list_(pa.int32()),
    }
)
PASSAGES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "other_start": pa.int32(), "length": pa.int32()})
)

_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class SyncmerScheme:
    """The k-mer and s-mer lengths, in code points. About ``2 / (k - s + 1)`` of all k-mers are selected as anchors."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor hashes and positions. A text too short to contain a syncmer is hashed as a single anchor."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint32(1)
        if len(code_points) >= self.k:
            smer_hashes = self.inner_hashes(code_points)
            span = self.k - self.s
            min_hashes = _reduce_windows(
                smer_hashes, span + 1, lambda left, right, _: np.minimum(left, right)
            )
            positions = np.flatnonzero(
                np.minimum(smer_hashes[:-span], smer_hashes[span:]) == min_hashes
            )
            if len(positions):
                return (
                    _mix_hashes(
                        _reduce_windows(code_points, self.k, _combine_hashes)[positions]
                    ),
                    positions,
                )
        text_hash = _mix_hashes(
            _reduce_windows(code_points, len(code_points), _combine_hashes)
        )
        return text_hash, np.zeros(len(text_hash), np.int64)

    def inner_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Return the hash used to rank each s-mer."""
        return _mix_hashes(_reduce_windows(code_points, self.s, _combine_hashes))


def with_fingerprints(
    documents: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the :func:`fingerprint` of ``text``. Requires no shuffle."""
    return documents.withColumn("fingerprint", fingerprint(F.col("text"), scheme))


def fingerprint(text: Column, scheme: SyncmerScheme = SyncmerScheme()) -> Column:
    """Return the full text's anchors, in order, as a struct of ``code``, ``hashes`` and code point ``positions``.

    ``code`` is the Base64 encoding of the hashes as little-endian 32-bit integers. Identical texts have identical
    fingerprints. Null or empty text has no anchors; any other text has at least one. Runtime and output size are
    linear in the text length.
    """

    def compute_fingerprint(value: str | None) -> tuple:
        hashes, positions = scheme.anchors(value or "")
        return (
            base64.b64encode(hashes.astype("<u4")),
            hashes.view(np.int32),
            positions.astype(np.int32),
        )

    return make_text_udf(
        lambda texts: list(map(compute_fingerprint, texts.to_pylist())),
        FINGERPRINT_TYPE,
    )(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor hashes, or 1 if both are empty."""
    total_size = F.size(F.array_distinct(left["hashes"])) + F.size(
        F.array_distinct(right["hashes"])
    )
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return bind_once(
        intersection_size,
        lambda size: F.coalesce(F.try_divide(size, total_size - size), F.lit(1.0)),
    )


def shared_passages(
    left_col: Column, right_col: Column, scheme: SyncmerScheme = SyncmerScheme()
) -> Column:
    """Return the passages common to two fingerprints as an array of ``start``, ``other_start`` and ``length``.

    A passage is a run of two or more anchors that are consecutive in both texts at a constant offset. Matching is
    greedy: it takes the longest passage from each start, and each anchor of ``left_col`` belongs to at most one
    passage. The array is empty if either fingerprint is null.
    """

    def match_batch(_: pa.Array, left_batch: pa.Array, right_batch: pa.Array) -> list:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return [
            _find_shared_passages(left, right, scheme.k) if left and right else []
            for left, right in pairs
        ]

    return make_text_udf(match_batch, PASSAGES_TYPE)(
        left_col["code"], left_col, right_col
    )


def _find_shared_passages(
    left: dict, right: dict, k: int
) -> list[tuple[int, int, int]]:
    def build_bigrams(anchors: dict) -> list[tuple]:
        return list(
            zip(
                anchors["hashes"],
                anchors["hashes"][1:],
                np.diff(anchors["positions"]).tolist(),
            )
        )

    left_bigrams = build_bigrams(left)
    right_bigrams = build_bigrams(right)
    inverted_index = defaultdict(list)
    for j, bigram in enumerate(right_bigrams):
        inverted_index[bigram].append(j)
    passages, i = [], 0
    while i < len(left_bigrams):
        best_len = best_start = 0
        for j in inverted_index.get(left_bigrams[i], ()):
            max_len = min(len(left_bigrams) - i, len(right_bigrams) - j)
            if max_len <= best_len:
                break
            match_len = next(
                (
                    n
                    for n in range(max_len)
                    if left_bigrams[i + n] != right_bigrams[j + n]
                ),
                max_len,
            )
            if match_len > best_len:
                best_len, best_start = match_len, j
        if best_len:
            start = left["positions"][i]
            passages.append(
                (
                    start,
                    right["positions"][best_start],
                    left["positions"][i + best_len] + k - start,
                )
            )
        i += best_len + 1
    return passages


def _reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling.

    ``combine`` receives the results for two adjacent windows and the width of the right one.
    """
    reduced, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        reduced = combine(
            reduced[:-current_width], reduced[current_width:], current_width
        )
        current_width = 2 * current_width
        if bit == "1":
            reduced = combine(reduced[:-1], values[current_width:], 1)
            current_width = current_width + 1
    return reduced


def _combine_hashes(
    left: np.ndarray, right: np.ndarray, right_width: int
) -> np.ndarray:
    return left * np.uint32(pow(_HASH_BASE, right_width, 1 << 32)) + right


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
