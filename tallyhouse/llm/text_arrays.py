"""Helpers for converting Arrow text arrays to NumPy arrays of bytes and words."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SPACE = 0x20

# Minimum size counted per row, which bounds the number of rows in a slice.
_MIN_ROW_BYTES = 512


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    Word ``i`` is ``distinct[codes[i]]``. Text ``t`` spans words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def row_ranges(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return consecutive row ranges of about ``target_bytes`` each. Rows are never split."""
    sizes = (
        pc.binary_length(values)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
        .clip(min=_MIN_ROW_BYTES)
    )
    return list(
        pairwise(
            [
                *run_starts((np.cumsum(sizes) - sizes) // target_bytes).tolist(),
                len(values),
            ]
        )
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_offsets(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def word_alphabet(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Normalize ``texts`` with ``translation_table``, then split them into words on spaces."""
    data, offsets = to_utf8_buffers(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.append(np.frombuffer(normalized, np.uint8) != SPACE, False)
    prev_in_word = np.roll(in_word, 1)
    continues_word = in_word & prev_in_word
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word ^ continues_word)
    ends = np.flatnonzero(prev_in_word ^ continues_word)
    encoded = slice_by_offsets(
        normalized.translate(None, b" "), np.append(0, np.cumsum(ends - starts))
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
