"""Split a batch of texts into words, represented as flat arrays of offsets and hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starlot.llm.arrays import (
    enumerate_runs,
    from_binary,
    lengths_to_offsets,
    run_starts,
)

# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

SHINGLE_BITS = 56


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``content[starts[i]:ends[i]]``. Text ``t`` contains words ``offsets[t]:offsets[t + 1]``."""

    content: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. A null text has no words."""
        content, bounds = from_binary(texts)
        in_word = (content != 0x20) & (content - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(content, bounds[:-1], starts, ends, np.searchsorted(starts, bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        word_index, chunk_index = enumerate_runs(n_chunks)
        chunk_starts = self.starts[word_index] + 8 * chunk_index
        chunks = (
            uint64_view[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_index] - chunk_starts, 8)]
        )
        chunk_hashes = mix64(chunks + chunk_index.astype(np.uint64) * _GOLDEN)
        return mix64(
            np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1])
            + lengths.astype(np.uint64)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted ``SHINGLE_BITS``-bit hashes, with their offsets.

    A text shorter than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that windows never cross into the next text and a short text still fills one window.
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], width - 1), 0
    )
    windows = np.zeros(max(len(padded_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows = (windows ^ windows >> 32) * _GOLDEN + padded_hashes[
            shift : shift + len(windows)
        ]

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    text_index, window_index = enumerate_runs(n_windows)
    shingles = (
        mix64(
            windows[lengths_to_offsets(n_words + width - 1)[text_index] + window_index]
        )
        >> 64 - SHINGLE_BITS
    )
    bounds = lengths_to_offsets(n_windows)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = run_starts(shingles, text_index)
    return shingles[distinct_indices].view(np.int64), np.searchsorted(
        distinct_indices, bounds
    )
