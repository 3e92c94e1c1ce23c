"""Length-limited canonical Huffman coding for long sequences of token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from forumlake.llm import arrays

# Bounds the decoding table, which has 2**n entries when the longest code has n bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths, each at most ``max_bits``.

    Uses the package-merge algorithm of Larmore and Hirschberg. When counts tie, the earlier
    symbol never gets the shorter code.
    """
    if not max(1, (len(counts) - 1).bit_length()) <= max_bits <= MAX_CODE_BITS:
        raise ValueError(f"cannot code {len(counts)} ids with up to {max_bits} bits")
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    count_order = np.argsort(counts, kind="stable")
    packages, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[count_order], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(counts))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[count_order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codewords assigned from zero in (code length, id) order."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self._ids = ids[order].astype(np.int64)
        self._lengths = lengths[order].astype(np.int64)
        self._width = int(lengths.max(initial=1))
        self._entries = 1 << (self._width - self._lengths)
        self._length_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint8)
        self._length_of[self._ids] = self._lengths
        table_offsets = arrays.lengths_to_bounds(self._entries)[:-1].astype(np.uint64)
        self._bits_of = np.zeros(len(self._length_of), np.uint64)
        self._bits_of[self._ids] = table_offsets << (64 - self._width)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the MSB-first bitstream and each block's bit offset."""
        bit_offsets = arrays.lengths_to_bounds(self._length_of[ids])[:-1]
        # Align each code in a 64-bit window that begins at the 32-bit word holding its first bit.
        aligned_codes = self._bits_of[ids] >> (bit_offsets & 31).view(np.uint64)
        windows = np.bitwise_or.reduceat(
            aligned_codes, arrays.run_bounds(bit_offsets >> 5)[:-1]
        )
        words = np.zeros(len(windows) + 1, np.uint32)
        words[:-1] = windows >> 32
        words[1:] |= windows.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[::block_tokens].copy()

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode one block per bit offset, vectorized across blocks, with one table lookup per id.

        Returns one row per block. Callers must ignore any values after the last encoded id in the
        final block of ``bitstream``.
        """
        words = np.frombuffer(bitstream, ">u4").astype(np.int64)
        windows = words << 32 | np.append(words[1:], 0)
        bit_offsets = block_offsets.astype(np.int64)
        mask = (1 << self._width) - 1
        decoded = np.empty((block_tokens, len(block_offsets)), self._table.dtype)
        for entries in decoded:
            lookahead = windows.take(bit_offsets >> 5, mode="clip") >> (
                64 - self._width - (bit_offsets & 31)
            )
            self._table.take(lookahead & mask, mode="clip", out=entries)
            bit_offsets += (entries & 31).astype(np.uint8)
        return (decoded.T >> 5).astype("<u4", order="C")

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each bit pattern to its first id, with the code length in the low 5 bits."""
        entries = self._ids << 5 | self._lengths
        return np.repeat(
            entries.astype(np.min_scalar_type(entries.max())), self._entries
        )
