"""Tokenized corpus storage: files sorted by ``doc_id`` and compressed with one Huffman code built from global counts.

The output directory contains the token files (see ``token_format``) and a Parquet ``manifest`` with each file's offset
in the global token stream. The manifest is written last, so its presence marks the output as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlot.llm.arrays import from_binary, lengths_to_offsets, to_binary
from starlot.llm.documents import select_id_and_text
from starlot.llm.huffman import CanonicalCode, block_sizes, code_lengths
from starlot.llm.shared_files import open_file, publishing
from starlot.llm.tasks import map_batches, spread, text_slices
from starlot.llm.token_format import CHECKPOINT, TokenFile, write_token_file
from starlot.llm.tokens import broadcast_tokenizer, encoder_for
from starlot.operators.running import running_totals
from starlot.operators.sizes import shuffle_partitions
from starlot.storage.files import Folder, escape_glob
from starlot.storage.scratch import materialize, scratch_scope

_MANIFEST_SCHEMA = "file_name string, start long, n_tokens long"
_BLOCKS_PER_READ = 2048

# Each row holds either a tokenized document or one task's partial count for a token id.
_TOKENIZED_SCHEMA = "doc_id long, ids binary, id long, count long"


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    output_dir: str,
    *,
    end_id: int = 0,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize every document, append ``end_id`` and write the ids to ``output_dir``, which must be new or empty.

    Texts are tokenized once, and only the encoded data is shuffled and sorted. The decoding table has
    ``2 ** max_code_bits`` entries, and decoding can start at any multiple of ``block_tokens`` within a document.

    Null or empty texts are stored as just ``end_id``, and long texts are never truncated. Null ids sort first. Rows
    with the same id are all stored, ordered by their encoded bytes. Empty input produces an empty manifest. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, output_dir)
    if folder.children():
        raise FileExistsError(f"{output_dir} is not empty.")
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer.value).get_vocab().values()) + 1
    )

    with scratch_scope(spark):
        tokenize = partial(
            _tokenize, tokenizer=tokenizer, end_id=end_id, vocabulary=vocab_size
        )
        # Skip compression: the ids already use the smallest dtype, so it saves too little for data that is read once.
        staged = materialize(
            map_batches(select_id_and_text(docs), tokenize, _TOKENIZED_SCHEMA),
            compression="none",
        )
        tokenized = staged.filter(F.isnull("id")).select("doc_id", "ids")
        token_counts = _count_ids(staged.filter(F.isnotnull("id")), vocab_size)
        lengths = code_lengths(token_counts, max_code_bits)

        n_files = max(
            shuffle_partitions(docs), ceil(token_counts @ lengths / 8 / file_bytes)
        )
        encode = partial(
            _encode,
            lengths=lengths,
            block_tokens=block_tokens,
            bounds=_file_bounds(tokenized, n_files),
        )
        encoded = map_batches(
            tokenized,
            encode,
            "file int, doc_id long, n_tokens long, codes binary, checkpoints binary",
        )
        sorted_docs = encoded.repartitionById(n_files, "file").sortWithinPartitions(
            "doc_id", "codes"
        )
        write = partial(
            _write_file, folder=folder.uri, lengths=lengths, block_tokens=block_tokens
        )
        file_stats = materialize(
            map_batches(sorted_docs, write, "file_name string, n_tokens long")
        )

        manifest, _ = running_totals(file_stats, ["file_name"], end=F.col("n_tokens"))
        manifest.selectExpr(
            "file_name", "end - n_tokens AS start", "n_tokens"
        ).write.parquet(folder / "manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, path)
    manifest = spread(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(escape_glob(folder / "manifest")),
        "file_name",
    )
    read = partial(_read_files, folder=folder.uri)
    return map_batches(
        manifest, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _id_type(vocabulary: int) -> np.dtype:
    return np.min_scalar_type(vocabulary - 1)


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    vocabulary: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's tokenized documents followed by its token counts, avoiding a separate counting pass."""
    encoder = encoder_for(tokenizer.value)
    token_counts = np.zeros(vocabulary, np.int64)
    for docs in text_slices(batches):
        ids, offsets = encoder.encode(docs["text"], end_id)
        token_counts += np.bincount(ids, minlength=vocabulary)
        packed_ids = to_binary(ids.astype(_id_type(vocabulary)), offsets)
        nulls = pa.nulls(len(docs), pa.int64())
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "ids": packed_ids, "id": nulls, "count": nulls}
        )
    used_ids = np.flatnonzero(token_counts)
    null_doc_columns = {
        "doc_id": pa.nulls(len(used_ids), pa.int64()),
        "ids": pa.nulls(len(used_ids), pa.binary()),
    }
    yield pa.record_batch(
        null_doc_columns | {"id": used_ids, "count": token_counts[used_ids]}
    )


def _count_ids(task_counts: DataFrame, vocabulary: int) -> np.ndarray:
    """Sum per-task counts into corpus-wide frequencies, indexed by token id."""
    totals = task_counts.groupBy("id").sum("count").toArrow()
    counts = np.zeros(vocabulary, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _file_bounds(docs: DataFrame, n_files: int) -> np.ndarray:
    """Return the ``doc_id`` boundaries between files. Unlike range partition sampling, this reads only that column."""
    fractions = F.split(
        F.lit(",".join(str(i / n_files) for i in range(n_files))), ","
    ).cast("array<double>")
    quantiles = docs.agg(
        F.percentile_approx("doc_id", fractions, max(10 * n_files, 1000))
    ).first()[0]
    return np.array(quantiles or [], np.int64)[1:]


def _encode(
    batches: Iterator[pa.RecordBatch],
    lengths: np.ndarray,
    block_tokens: int,
    bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    for docs in text_slices(batches, "ids"):
        ids, offsets = from_binary(docs["ids"], _id_type(len(lengths)))
        encoded, bit_offsets = code.encode(ids, offsets)
        doc_idx, sizes = block_sizes(np.diff(offsets), block_tokens)
        checkpoints = (
            bit_offsets[lengths_to_offsets(sizes)[:-1]] - bit_offsets[offsets[doc_idx]]
        )
        file_idx = np.searchsorted(
            bounds, docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        )
        yield pa.record_batch(
            {
                "file": file_idx.astype(np.int32),
                "doc_id": docs["doc_id"],
                "n_tokens": np.diff(offsets),
                "codes": to_binary(encoded, bit_offsets[offsets] // 8),
                "checkpoints": to_binary(
                    checkpoints.astype(CHECKPOINT),
                    lengths_to_offsets(np.bincount(doc_idx)),
                ),
            }
        )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    lengths: np.ndarray,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"part-{first_batch['file'][0].as_py():08d}.tokens"
    with publishing(f"{folder}/{file_name}") as file:
        n_tokens = write_token_file(
            file, chain([first_batch], batches), CanonicalCode(lengths), block_tokens
        )
    yield pa.record_batch({"file_name": [file_name], "n_tokens": [n_tokens]})


def _read_files(
    manifest: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with open_file(f"{folder}/{entry['file_name']}") as file:
            reader = TokenFile(file)
            for start_doc, end_doc in reader.document_ranges(_BLOCKS_PER_READ):
                offsets = reader.document_starts[start_doc : end_doc + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start_doc:end_doc],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary(
                            reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
