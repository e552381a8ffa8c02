"""Batched sentence segmentation and extraction of the sentence spans used for corpus-wide deduplication."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash

from starlot.llm.arrays import run_starts
from starlot.llm.words import Words

_STOPS = np.frombuffer(b".!?", np.uint8)
_CLOSERS = np.frombuffer(b"\"')]", np.uint8)

# Longer sentences are split into segments of at most this many words.
MAX_SENTENCE_WORDS = 12


def sentence_bounds(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count.

    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``, optionally followed by a closing quote
    or bracket. Long sentences are split by content-defined chunking, so a passage is split consistently wherever it
    appears, even inside another sentence or without any punctuation.
    """
    last = words.content[words.ends - 1]
    second_last = words.content[np.maximum(words.ends - 2, words.starts)]
    is_start = np.append(
        True,
        np.isin(last, _STOPS) | np.isin(last, _CLOSERS) & np.isin(second_last, _STOPS),
    )
    is_start[
        np.searchsorted(words.starts, np.flatnonzero(words.content == ord("\n")))
    ] = True
    is_start[words.offsets] = True
    is_start[1:] |= _winnow(hashes, ~is_start[1:])
    return np.flatnonzero(is_start)


def _winnow(hashes: np.ndarray, sentence_continues: np.ndarray) -> np.ndarray:
    """Flag the minimum-hash words in each window of ``MAX_SENTENCE_WORDS`` words that has no sentence-ending word.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003). All ties are selected, so the result does not depend on
    where a repetitive sequence starts.
    """
    n_windows = max(len(hashes) - MAX_SENTENCE_WORDS + 1, 0)
    shifted_slices = [
        slice(shift, shift + n_windows) for shift in range(MAX_SENTENCE_WORDS)
    ]
    min_hashes = reduce(np.minimum, (hashes[shifted] for shifted in shifted_slices))
    no_boundary = reduce(
        np.logical_and, (sentence_continues[shifted] for shifted in shifted_slices)
    )
    is_selected = np.zeros(len(hashes), bool)
    for shifted in shifted_slices:
        is_selected[shifted] |= no_boundary & (hashes[shifted] == min_hashes)
    return is_selected


def sentence_spans(
    texts: pa.Array, sentences: int, least_words: int
) -> dict[str, np.ndarray]:
    """Find the shortest spans that start or end at each sentence and satisfy both ``sentences`` and ``least_words``.

    Returns each span's ``text`` index, ``start`` and ``end`` byte offsets (including trailing whitespace), a 96-bit
    hash of its words as ``high`` and ``low``, and whether it duplicates an earlier span in the same text (``again``).
    These duplicates need no further comparison, so overlapping ones are merged.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    bounds = sentence_bounds(words, hashes)
    bound_idx = np.arange(len(bounds))
    end_idx = np.maximum(
        bound_idx + sentences, np.searchsorted(bounds, bounds + least_words)
    )
    start_idx = np.minimum(
        bound_idx - sentences,
        np.searchsorted(bounds, bounds - least_words, "right") - 1,
    )
    fwd_mask = end_idx < len(bounds)
    bwd_mask = (start_idx >= 0) & (end_idx[np.maximum(start_idx, 0)] != bound_idx)
    start_words = bounds[np.append(bound_idx[fwd_mask], start_idx[bwd_mask])]
    end_words = bounds[np.append(end_idx[fwd_mask], bound_idx[bwd_mask])]
    text_idx = np.searchsorted(words.offsets, start_words, "right") - 1
    valid_idx = np.flatnonzero(end_words <= words.offsets[text_idx + 1])
    valid_idx = valid_idx[np.argsort(start_words[valid_idx], kind="stable")]
    text_idx, start_words, end_words = (
        text_idx[valid_idx],
        start_words[valid_idx],
        end_words[valid_idx],
    )

    hash_view = memoryview(hashes)
    digests = [
        xxhash.xxh3_128_digest(hash_view[a:b])
        for a, b in zip(start_words.tolist(), end_words.tolist())
    ]
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    order = np.lexsort((high, text_idx))
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[order[run_starts(text_idx[order], high[order], low[order])]] = False
    keep = ~is_duplicate
    keep[is_duplicate], end_words[is_duplicate] = _merge_overlaps(
        start_words[is_duplicate], end_words[is_duplicate]
    )

    text_ends = np.append(words.text_starts[1:], len(words.content))
    ends = np.minimum(
        np.append(words.starts, len(words.content))[end_words], text_ends[text_idx]
    )
    spans = {
        "text": text_idx,
        "start": (words.starts[start_words] - words.text_starts[text_idx]).astype(
            np.int32
        ),
        "end": (ends - words.text_starts[text_idx]).astype(np.int32),
        "high": high,
        "low": low.astype(np.int32),
        "again": is_duplicate,
    }
    return {name: values[keep] for name, values in spans.items()}


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given ranges sorted by start, return whether each begins a merged interval and where its merged interval ends."""
    max_ends = np.maximum.accumulate(ends)
    is_first = starts >= np.append(0, max_ends)[:-1]
    return is_first, max_ends[np.roll(is_first, -1)][np.cumsum(is_first) - 1]
