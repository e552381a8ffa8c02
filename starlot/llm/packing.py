"""Pack documents into as few fixed-length training sequences as possible, splitting only those that are too long."""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.llm.arrays import enumerate_runs, lengths_to_offsets, run_starts, to_binary
from starlot.llm.bin_packing import pack
from starlot.llm.documents import select_id_and_text
from starlot.llm.tasks import map_groups, map_texts
from starlot.llm.tokens import broadcast_tokenizer, encoder_for
from starlot.storage.scratch import materialize

CONTEXT_LENGTH = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CONTEXT_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields one chunk containing only ``end_id``. Each row is a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    chunk_fn = partial(_pieces, tokenizer=tokenizer, capacity=capacity, end_id=end_id)
    return map_texts(
        select_id_and_text(docs),
        chunk_fn,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CONTEXT_LENGTH,
    *,
    size_groups: int = 64,
    small_share: float = 0.25,
    shard_pieces: int = 65_536,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, replacing these columns if present.

    Only the lengths are shuffled for packing. They are hashed into shards of about ``shard_pieces`` chunks, so each
    shard reflects the overall distribution and wastes only a sequence or two. See ``bin_packing`` for the algorithm.
    Duplicate rows and equal lengths are packed normally, and empty input produces no sequences. Raises ``ValueError``
    if any ``length`` is null, negative or greater than ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed = materialize(
        chunks.select(
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("piece"),
        )
    )
    lengths = indexed.select(
        "serial", F.col("piece.length").cast("long").alias("length")
    )
    n_chunks, n_valid = lengths.agg(
        F.count("*"), F.count_if(F.col("length").between(0, capacity))
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces have no length from 0 to {capacity}."
        )

    sharded = lengths.withColumn(
        "shard", F.pmod(F.xxhash64("serial"), F.lit(ceil(n_chunks / shard_pieces) or 1))
    )
    pack_fn = partial(
        _pack_shard, capacity=capacity, size_groups=size_groups, small_share=small_share
    )
    assignments = map_groups(
        sharded, ["shard"], pack_fn, "serial long, sequence_id long, offset long"
    )
    return indexed.join(assignments, "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and chunk start ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _pieces(
    docs: pa.RecordBatch, tokenizer: Broadcast, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder_for(tokenizer.value).encode(docs["text"], end_id)
    doc_idx, chunk_idx = enumerate_runs(-(-np.diff(offsets) // capacity))
    bounds = np.append(offsets[doc_idx] + chunk_idx * capacity, len(ids))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": np.diff(bounds),
            "ids": to_binary(ids, bounds),
        }
    )


def _pack_shard(
    shard: pa.Table, capacity: int, size_groups: int, small_share: float
) -> pa.Table:
    """Bin-pack one shard, sorted so task retries are deterministic. A sequence's id is its first chunk's ``serial``."""
    shard = shard.sort_by("serial")
    serials = shard["serial"].to_numpy()
    lengths = shard["length"].to_numpy()
    bins = pack(lengths, capacity, size_groups, small_share)
    order = np.argsort(bins, kind="stable")
    starts = run_starts(bins[order])
    first = np.repeat(starts, np.diff(starts, append=len(order)))
    offset = lengths_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "serial": serials[order],
            "sequence_id": serials[order][first],
            "offset": offset - offset[first],
        }
    )
