"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split at boundaries that no token can span, and only fragments missing
from the worker process's cache are passed to the library. The resulting ids match those from tokenizing the whole text.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starlot.llm.arrays import from_binary, to_binary
from starlot.llm.shared_files import open_file

TOKEN_ID = np.dtype("<u4")

# Limit the cache to about 100 MB per worker process. Longer fragments rarely repeat and would make its size unbounded.
REMEMBERED_FRAGMENTS = 600_000
LONGEST_REMEMBERED = 64

# Split pattern and normalizers used by tokenizers that drop whitespace and mark word endings.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# UTF-8 encoded Latin-1 letters with an optional leading space. Both tokenizer types treat this as a single word.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xC3[^\x97\xB7])+")

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer definition for ``encoder_for``. It is mostly vocabulary, a few megabytes in size."""
    with open_file(path) as file:
        return spark.sparkContext.broadcast(file.read().decode())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the per-process encoder, whose fragment cache is reused across tasks."""
    return TextEncoder(definition)


class TextEncoder:
    """Encodes without special tokens. Special token strings are treated as plain text to prevent token injection."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _has_known_boundaries(json.loads(definition))
        self._drops_spaces = self._tokenizer.normalizer is not None
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets, appending ``end_id`` to each text. Null texts are treated as empty."""
        content, bounds = from_binary(texts)
        if self._may_cut:
            split_points = _fragment_bounds(content, bounds)
            fragments = to_binary(content, split_points).dictionary_encode()
            encoded = self._recall(
                fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            ids, offsets = from_binary(
                pa.array(encoded, pa.large_binary()).take(fragments.indices), TOKEN_ID
            )
            offsets = offsets[np.searchsorted(split_points, bounds)]
        else:
            encoded = self._tokenize(to_binary(content, bounds).to_pylist())
            ids, offsets = from_binary(pa.array(encoded, pa.large_binary()), TOKEN_ID)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, fragments: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, fragments))
        word_indices, other_indices = [], []
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            (
                word_indices
                if _PLAIN_WORD.fullmatch(fragments[index])
                else other_indices
            ).append(index)
        for indices, tokenize in (
            (word_indices, self._tokenize_words),
            (other_indices, self._tokenize),
        ):
            for index, ids in zip(
                indices, tokenize([fragments[index] for index in indices])
            ):
                encoded[index] = ids
                if len(fragments[index]) <= LONGEST_REMEMBERED:
                    self._known[fragments[index]] = ids
        if len(self._known) > REMEMBERED_FRAGMENTS:
            # Frequent fragments tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - REMEMBERED_FRAGMENTS * 9 // 10):
                self._known.popitem()
        return encoded

    def _tokenize(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _tokenize_words(self, words: list[bytes]) -> list[bytes]:
        """Call the tokenizer model directly, which is three times as fast. Plain words need no pre-tokenization."""
        joined = b"/".join(words)
        if self._drops_spaces:
            joined = joined.decode().lower().replace(" ", "").encode()
        mapped_text, _ = codecs.charmap_decode(joined, "strict", _BYTE_TO_UNICODE)
        tokenize = self._tokenizer.model.tokenize
        return [
            array("I", [token.id for token in tokenize(word)]).tobytes()
            for word in mapped_text.split("/")
        ]


def _has_known_boundaries(definition: dict) -> bool:
    """Check whether the tokenizer uses one of the two pre-tokenization schemes that ``_fragment_bounds`` supports."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    if len(pre_tokenizers) == 1:
        return pre_tokenizers[0].get("use_regex", True) and not normalizers
    return pre_tokenizers[:-1] == [_WORD_SPLIT] and normalizers == _WORD_NORMALIZERS


def _fragment_bounds(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets that are word boundaries regardless of the wider context.

    Splits occur at an ASCII non-letter after an ASCII letter, a space before a non-whitespace character, and a
    non-whitespace character after a single line feed.
    """
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    is_ascii = content < 0x80
    is_visible = content > 0x20
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        is_visible &= content != lead_byte

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & (is_ascii & ~is_letter)[1:]
    is_boundary[:-2] |= (content[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[2:-1] |= (
        (is_visible & is_ascii)[:-2] & (content[1:-1] == ord("\n")) & is_visible[2:]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
