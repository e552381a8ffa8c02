"""Self-describing file format for Huffman-coded token ids, readable without Spark.

All numbers are little-endian::

    codes         one byte-aligned bit stream per document
    code lengths  one byte per token id in the vocabulary
    documents     doc_id (8 bytes), null flag (1), token count (8)
    checkpoints   the bit offset (8 bytes) of each block; each document starts a new block
    footer        codes size in bytes (8), document count (8), vocabulary size (4), tokens per block (4), "SLTOKEN1"
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from starlot.llm.arrays import from_binary, lengths_to_offsets, run_starts
from starlot.llm.huffman import CanonicalCode, block_sizes

_MAGIC = b"SLTOKEN1"
_FOOTER = struct.Struct("<qqii8s")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
CHECKPOINT = np.dtype("<i8")


def write_token_file(
    file: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    code: CanonicalCode,
    block_tokens: int,
) -> int:
    """Write encoded documents in input order and return the total token count.

    Each row must have ``doc_id``, ``n_tokens``, ``codes`` and ``checkpoints`` (bit offsets within the document).
    """
    index = [np.empty(0, _DOCUMENT)]
    checkpoints = []
    bytes_written = 0
    for batch in batches:
        encoded, byte_offsets = from_binary(batch["codes"])
        doc_checkpoints, block_offsets = from_binary(batch["checkpoints"], CHECKPOINT)
        checkpoints.append(
            doc_checkpoints
            + np.repeat(8 * (bytes_written + byte_offsets[:-1]), np.diff(block_offsets))
        )
        fields = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            batch["n_tokens"],
        )
        index.append(
            np.rec.fromarrays([np.asarray(field) for field in fields], dtype=_DOCUMENT)
        )
        bytes_written += file.write(encoded)
    entries = np.concatenate(index)
    for section in (code.lengths, entries, *checkpoints):
        file.write(section.tobytes())
    file.write(
        _FOOTER.pack(
            bytes_written, len(entries), len(code.lengths), block_tokens, _MAGIC
        )
    )
    return int(entries["n_tokens"].sum())


class TokenFile:
    """Random-access token file reader that decodes only the blocks covering the requested range."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(index_end, 0))
        if index_end < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        code_bytes, n_documents, vocab_size, block_tokens, _ = _FOOTER.unpack(footer)
        index = file.read_at(index_end - code_bytes, code_bytes)
        documents = np.frombuffer(index, _DOCUMENT, n_documents, vocab_size)
        checkpoints = np.frombuffer(
            index, CHECKPOINT, offset=vocab_size + documents.nbytes
        )

        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        self.document_starts = lengths_to_offsets(documents["n_tokens"])
        self._file = file
        self._code = CanonicalCode(np.frombuffer(index, np.uint8, vocab_size))
        self._checkpoints = np.append(checkpoints, 8 * code_bytes)
        self._block_starts = lengths_to_offsets(
            block_sizes(documents["n_tokens"], block_tokens)[1]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, with positions counted across all documents in the file."""
        if not 0 <= start <= stop <= self.document_starts[-1]:
            raise IndexError(f"The file has no tokens {start} to {stop}.")
        start_block = np.searchsorted(self._block_starts, start, "right") - 1
        end_block = np.searchsorted(self._block_starts, stop)
        start_byte = self._checkpoints[start_block] // 8
        end_byte = -(-self._checkpoints[end_block] // 8)
        encoded = self._file.read_at(end_byte - start_byte, start_byte)
        sizes = np.diff(self._block_starts[start_block : end_block + 1])
        ids = self._code.decode(
            encoded, self._checkpoints[start_block:end_block] - 8 * start_byte, sizes
        )
        return ids[start - self._block_starts[start_block] :][: stop - start]

    def document_ranges(self, target_blocks: int) -> Iterator[tuple[int, int]]:
        """Return consecutive document index ranges of about ``target_blocks`` blocks each, to limit decoder memory."""
        starts = run_starts(
            np.searchsorted(self._block_starts, self.document_starts[1:])
            // target_blocks
        ).tolist()
        return zip(starts, [*starts[1:], len(self.doc_ids)])
