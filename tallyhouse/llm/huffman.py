"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tallyhouse.llm.text_arrays import run_starts

# A code that starts on a byte's last bit must still fit in a 32-bit read.
LONGEST_CODE = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Unused symbols get length 0. If only one symbol occurs, it gets length 1.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= LONGEST_CODE or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"Cannot code {len(used_symbols)} symbols in at most {max_bits} bits"
        )
    symbols_by_count = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[symbols_by_count].astype(np.int64)
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate((leaves, packages))
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[symbols_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code. Codes are assigned in (length, symbol) order, so the lengths fully define it."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        self._table_shares = 1 << (self.width - lengths[self._symbols].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._symbols] = np.cumsum(self._table_shares) - self._table_shares
        return codes << np.uint64(64 - self.width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each ``width``-bit pattern to the symbol whose code is its prefix."""
        return np.repeat(self._symbols.astype(np.int32), self._table_shares)

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty symbol array MSB-first, returning the payload and the bit offset of each block."""
        bit_lengths = self.lengths.take(symbols)
        codes = self.codes.take(symbols)
        if not bit_lengths.all():
            raise ValueError("A symbol has no code")
        offsets = np.cumsum(bit_lengths, dtype=np.uint64) - bit_lengths
        shifts = offsets & np.uint64(63)
        first_indices = run_starts(offsets >> np.uint64(6))
        words = np.append(
            np.bitwise_or.reduceat(codes >> shifts, first_indices), np.uint64(0)
        )
        # Only the last code that starts in a word can overflow into the next word.
        last_indices = np.append(first_indices[1:], len(symbols)) - 1
        words[1:] |= (
            codes[last_indices]
            << (np.uint64(63) - shifts[last_indices])
            << np.uint64(1)
        )
        total_bits = int(offsets[-1]) + int(bit_lengths[-1])
        return words.astype(">u8").tobytes()[: (total_bits + 7) // 8], offsets[
            ::block_size
        ].astype(np.int64)

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` symbols from each bit offset, vectorized across blocks.

        Symbols decoded past the end of the payload are arbitrary.
        """
        padded = payload + bytes(4 * block_size + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        offsets = np.array(block_offsets, np.int64)
        symbols = np.empty((block_size, len(offsets)), np.int32)
        for row in symbols:
            pattern = (
                windows.take(offsets >> 3) >> (32 - self.width - (offsets & 7))
            ) & ((1 << self.width) - 1)
            self._table.take(pattern, out=row, mode="clip")
            offsets += self.lengths.take(row)
        return symbols.T.ravel()
