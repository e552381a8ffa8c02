"""Canonical length-limited Huffman codes for token ids, with decoding vectorized across independent blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from starlot.llm.arrays import enumerate_runs, lengths_to_offsets, run_starts

# A code, plus up to seven preceding bits in its first byte, must fit in one 32-bit word.
MAX_CODE_BITS = 24

# Each decoding table entry stores the code length in this many low bits and the token id in the high bits.
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, limited to ``max_bits``, or 0 for ids that never occur.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Cannot code {len(used_ids)} different ids in at most {max_bits} of {MAX_CODE_BITS} bits."
        )
    rarest_first = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[rarest_first]
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[:-1:2]] + weights[order[1::2]]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[rarest_first[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def block_sizes(
    n_tokens: np.ndarray, block_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and token count of each block. Blocks never cross document boundaries."""
    doc_indices, block_indices = enumerate_runs(-(-n_tokens // block_tokens))
    return doc_indices, np.minimum(
        n_tokens[doc_indices] - block_indices * block_tokens, block_tokens
    )


class CanonicalCode:
    """A canonical Huffman code, defined by its lengths alone: codewords are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_entries = 1 << self._bits - lengths[self._ids].astype(np.int64)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty documents. Return the bytes and the bit offset of each id, followed by the end offset.

        Bits are packed MSB first. Documents are byte-aligned, so they can be copied without bit shifting.
        """
        ids = ids.astype(np.intp)
        widths = self.lengths[ids].astype(np.int64)
        widths[offsets[1:] - 1] += -np.add.reduceat(widths, offsets[:-1]) % 8
        bit_offsets = lengths_to_offsets(widths)

        # Codes that start in the same 32-bit word are summed into 64 bits, whose low half belongs to the next word.
        word_indices = bit_offsets[:-1] >> 5
        starts = run_starts(word_indices)
        packed = np.add.reduceat(
            self._left_aligned[ids] >> (bit_offsets[:-1] & 31).view(np.uint64), starts
        )
        words = np.zeros(bit_offsets[-1] // 32 + 2, np.uint32)
        words[word_indices[starts]] = packed >> 32
        words[word_indices[starts] + 1] |= packed.astype(np.uint32)
        return words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8], bit_offsets

    def decode(
        self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that start at the bit offsets in ``checkpoints`` and return their concatenated ids."""
        steps = int(sizes.max(initial=0))
        # Every block is decoded for as many steps as the longest; ids decoded past a block's end are discarded.
        padded = data + bytes(steps * self._bits // 8 + 8)
        words = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((steps, len(sizes)), np.uint32)
        for step in range(steps):
            lookahead = words.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            entries[step] = self._table.take(lookahead >> 32 - self._bits)
            bit_offsets += entries[step] & (1 << _LENGTH_BITS) - 1
        return entries.T[np.arange(steps) < sizes[:, None]] >> _LENGTH_BITS

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = (
            lengths_to_offsets(self._table_entries)[:-1].astype(np.uint64)
            << 64 - self._bits
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each bit pattern of the maximum code length to its first code's id and length."""
        entries = np.repeat(
            self._ids << _LENGTH_BITS | self.lengths[self._ids], self._table_entries
        )
        return np.pad(entries, (0, (1 << self._bits) - len(entries))).astype(np.uint32)
