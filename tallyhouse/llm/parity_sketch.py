"""Parity sketches of shingle sets.

Each shingle is XOR-ed into one cell of a sketch. Shingles that two sets share cancel out, so the number of cells in
which their sketches differ is at most the size of their symmetric difference. Sketches with 64-bit cells provide the
signatures used as join keys; sketches with 1-bit cells provide a cheap prefilter before the exact comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.text_arrays import run_starts, split_words, word_alphabet

_ALPHABET = word_alphabet(b" \t\n\v\f\r")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)
# A set belongs to the lowest size band b for which it has at most 2 ** b shingles.
_LOWEST_BAND = 8
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: texts match if their word shingles have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 60 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and percent must be from 60 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``shingle_words`` words form one shingle."""
        words = split_words(texts, _ALPHABET)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
        )[words.codes]
        shingles = _shingle_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                sets.append(_shingle_hashes(hashes[start:end], max(end - start, 1)))
            else:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[run_starts(sorted_shingles)])
        return sets

    def bands(self, size: int) -> range:
        """Return the size bands of a set and of all larger sets that it could match."""
        min_band, max_band = (
            max((n - 1).bit_length(), _LOWEST_BAND)
            for n in (size, size * 100 // self.percent)
        )
        return range(min_band, max_band + 1) if size else range(0)

    def signatures(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return a set's signatures in a band, one per non-empty sketch cell, and how many a matching set must share.

        By the pigeonhole principle, the minimum overlap is the number of non-empty cells minus the maximum symmetric
        difference. Two matching sets can have no cell in common only if this is below 1 for both, so all such sets
        get an extra sentinel signature.
        """
        cell_ids = (
            (shingles >> _HALF_HASH_BITS)
            * np.uint64(_cells_in_band(band, self.percent))
        ) >> _HALF_HASH_BITS
        cell_values = np.bitwise_xor.reduceat(shingles, run_starts(cell_ids))
        min_overlap = (
            len(cell_values) - len(shingles) * (100 - self.percent) // self.percent
        )
        if min_overlap < 1:
            cell_values = np.append(cell_values, np.uint64(0))
        return (cell_values + np.uint64(band)) * _HASH_MULTIPLIER, max(min_overlap, 1)

    def spanning_links(
        self,
        sets: Sequence[np.ndarray],
        groups: Sequence[int],
        left_indices: Sequence[int],
        right_indices: Sequence[int],
    ) -> Iterator[tuple[int, int]]:
        """Yield ``groups`` pairs forming a spanning forest of the matches between ``left_indices`` and ``right_indices``.

        Sets whose groups are already connected are not compared.
        """
        sizes = np.array(list(map(len, sets)))
        sketches = bit_sketches(sets)
        labels = np.array(groups)
        right_indices = np.array(right_indices, np.int64)
        for i in left_indices:
            for j, max_diff in self._candidates(
                sizes, sketches, i, right_indices[labels[right_indices] != labels[i]]
            ):
                if (
                    labels[j] != labels[i]
                    and len(np.setxor1d(sets[i], sets[j], True)) <= max_diff
                ):
                    labels[labels == labels[j]] = labels[i]
                    yield groups[i], groups[j]

    def all_links(
        self,
        sets: Sequence[np.ndarray],
        groups: Sequence[int],
        left_indices: Sequence[int],
        right_indices: Sequence[int],
    ) -> Iterator[tuple[int, int, float]]:
        """Return each matching ``groups`` pair between the left and right sets, smaller first, with its highest similarity."""
        sizes = np.array(list(map(len, sets)))
        sketches = bit_sketches(sets)
        labels = np.array(groups)
        right_indices = np.array(right_indices, np.int64)
        max_similarity = {}
        for i in left_indices:
            for j, max_diff in self._candidates(
                sizes, sketches, i, right_indices[labels[right_indices] != labels[i]]
            ):
                if (diff_size := len(np.setxor1d(sets[i], sets[j], True))) <= max_diff:
                    pair, total = tuple(sorted((groups[i], groups[j]))), len(
                        sets[i]
                    ) + len(sets[j])
                    max_similarity[pair] = max(
                        max_similarity.get(pair, 0),
                        (total - diff_size) / (total + diff_size),
                    )
        return ((*pair, similarity) for pair, similarity in max_similarity.items())

    def _candidates(
        self,
        sizes: np.ndarray,
        sketches: np.ndarray,
        query_index: int,
        other_indices: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Return the ``other_indices`` that pass the sketch prefilter, each with its maximum symmetric difference."""
        max_diffs = (
            (sizes[other_indices] + sizes[query_index])
            * (100 - self.percent)
            // (100 + self.percent)
        )
        is_candidate = (
            np.bitwise_count(sketches[other_indices] ^ sketches[query_index]).sum(
                axis=1
            )
            <= max_diffs
        )
        return zip(
            other_indices[is_candidate].tolist(), max_diffs[is_candidate].tolist()
        )


def bit_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of parity bits per set, with the row width determined by the largest set."""
    num_bits = max(1 << (_BITS_PER_SHINGLE * max(map(len, sets))).bit_length(), 64)
    parities = (
        np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
        for shingles in sets
    )
    return np.array([np.packbits(row.astype(bool)) for row in parities]).view(np.uint64)


def _shingle_hashes(hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    num_shingles = max(len(hashes) - shingle_words + 1, 0)
    return reduce(
        lambda acc, x: acc * _HASH_MULTIPLIER + x,
        (hashes[i : i + num_shingles] for i in range(shingle_words)),
    )


@cache
def _cells_in_band(band: int, percent: int) -> int:
    """Return a cell count at which the band's largest sets are expected to fill 1.25x their maximum symmetric difference."""
    max_size, num_cells = 1 << band, 128
    while (
        num_cells * -math.expm1(-max_size / num_cells)
        < 1.25 * max_size * (100 - percent) / percent
    ):
        num_cells += num_cells // 16
    return num_cells
