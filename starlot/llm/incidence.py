"""Build the sparse document-shingle incidence matrix, pruned to the rows and columns that can contribute to a link.

A column with a single entry contributes to no overlap, and a row with too few shared columns for its size cannot reach
the similarity threshold. On typical text, pruning these removes most of the matrix. It takes two shuffles: by column,
then back by row. Entries are encoded in binary packets at about eight bytes each, a quarter of their size as Spark rows.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm.arrays import from_binary, lengths_to_offsets, run_starts, to_binary
from starlot.llm.tasks import map_groups, map_texts, spread
from starlot.llm.words import SHINGLE_BITS, shingle_sets
from starlot.operators.sizes import shuffle_partitions

ENTRIES_PER_BUCKET = 1 << 20

# To avoid skew, the most frequent shingles are broadcast (4 MB at most) and their entries are bucketed by row key.
HOT_SHINGLES = 1 << 18
_LEAST_COUNT_IN_BATCH, _LEAST_HOT_COUNT = 3, 64

_PACKET_SCHEMA = "bucket long, keys binary, entries binary"
_HASH_MASK = (1 << SHINGLE_BITS) - 1

# Lehmer generator constants, for a hash that gives identical results in Spark and NumPy.
_MODULUS, _MULTIPLIER = 2**31 - 1, 48_271


def summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Compute the shingle set ``size`` and ``fingerprint`` for each row of ``key``, ``doc_id`` and ``text``.

    In the first row of each batch, ``frequent`` also lists the shingles that occur in several rows of that batch.
    """
    schema = "key long, doc_id long, size long, fingerprint binary, frequent array<struct<shingle: long, count: long>>"
    return map_texts(docs, partial(_summarize_batch, width=width), schema)


def find_candidate_rows(
    docs: DataFrame,
    summaries: DataFrame,
    classes: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the rows of ``classes`` (``key``, ``size``, ``weight``) that may link, with their shared ``columns``.

    Columns are sorted in a single global order, rarest first. ``anchor`` is the first column of the highest frequency
    tier in the row's prefix; like a MinHash, it is usually equal for similar rows. ``commonness`` increases with the
    frequency of the row's shingles.
    """
    n_entries = summaries.agg(F.sum("size")).first()[0] or 0
    buckets = max(shuffle_partitions(docs), ceil(n_entries / ENTRIES_PER_BUCKET))
    hot = docs.sparkSession.sparkContext.broadcast(_collect_hot_shingles(summaries))

    partition_fn = partial(_partition_shingles, width=width, hot=hot, buckets=buckets)
    by_column = map_texts(docs.select("key", "text"), partition_fn, _PACKET_SCHEMA)
    by_row = map_groups(
        by_column,
        ["bucket"],
        partial(_keep_shared_columns, hot=hot, buckets=buckets),
        _PACKET_SCHEMA,
    )
    class_rows = classes.select(
        _hash_bucket(F.col("key"), buckets).alias("bucket"), "key", "size", "weight"
    )
    cogrouped = (
        spread(by_row, "bucket")
        .groupBy("bucket")
        .cogroup(spread(class_rows, "bucket").groupBy("bucket"))
    )
    return cogrouped.applyInArrow(
        lambda packets, rows: _assemble_rows(packets, rows, threshold),
        "key long, size long, weight long, anchor long, commonness double, columns array<long>",
    )


def min_overlap(size: np.ndarray | Column, ratio: Fraction) -> np.ndarray | Column:
    """Return ``ceil(size * ratio)`` using integer arithmetic."""
    scaled = size * ratio.numerator + ratio.denominator - 1
    if isinstance(size, Column):
        return F.call_function("div", scaled, F.lit(ratio.denominator))
    return scaled // ratio.denominator


def _summarize_batch(docs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(pc.ascii_lower(docs["text"]), width)
    distinct, counts = np.unique(shingles, return_counts=True)
    is_frequent = counts >= _LEAST_COUNT_IN_BATCH
    frequent = pa.StructArray.from_arrays(
        [distinct[is_frequent], counts[is_frequent]], ["shingle", "count"]
    )
    return pa.record_batch(
        {
            "key": docs["key"],
            "doc_id": docs["doc_id"],
            "size": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ],
            "frequent": pa.ListArray.from_arrays(
                [0] + [len(frequent)] * len(docs), frequent
            ),
        }
    )


def _collect_hot_shingles(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hot shingles in ascending order, ending with a larger sentinel, and lower bounds on their counts."""
    counts = (
        summaries.select(F.inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    hottest = (
        counts.filter(F.col("count") >= _LEAST_HOT_COUNT)
        .orderBy(F.desc("count"), "shingle")
        .limit(HOT_SHINGLES)
    )
    table = hottest.toArrow().sort_by("shingle")
    return np.append(table["shingle"].to_numpy(), _HASH_MASK + 1), np.append(
        table["count"].to_numpy(), 0
    )


def _lookup_hot_counts(shingles: np.ndarray, hot: Broadcast) -> np.ndarray:
    """Return the broadcast count of each shingle, or 0 if it is not hot."""
    hot_shingles, counts = hot.value
    indices = np.searchsorted(hot_shingles, shingles)
    return np.where(hot_shingles[indices] == shingles, counts[indices], 0)


def _hash_bucket(keys: np.ndarray | Column, buckets: int) -> np.ndarray | Column:
    return (keys % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % buckets


def _partition_shingles(
    docs: pa.RecordBatch, width: int, hot: Broadcast, buckets: int
) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(pc.ascii_lower(docs["text"]), width)
    keys = np.repeat(docs["key"].to_numpy(), np.diff(offsets))
    bucket = shingles % buckets
    is_hot = _lookup_hot_counts(shingles, hot) > 0
    bucket[is_hot] = _hash_bucket(keys[is_hot], buckets)
    return _encode_packets(bucket, keys, shingles, SHINGLE_BITS // 8)


def _keep_shared_columns(packets: pa.Table, hot: Broadcast, buckets: int) -> pa.Table:
    """Re-bucket the entries of shared columns by row key, storing the frequency tier in the bits above the hash."""
    keys, shingles = _decode_packets(packets, SHINGLE_BITS // 8)
    order = np.argsort(shingles)
    starts = run_starts(shingles[order])
    local_counts = np.diff(starts, append=len(order))
    hot_counts = _lookup_hot_counts(shingles[order[starts]], hot)
    frequency = np.empty(len(order), np.int64)
    frequency[order] = np.repeat(
        np.where(hot_counts > 0, hot_counts, local_counts), local_counts
    )

    is_shared = frequency > 1
    tiers = np.log2(frequency[is_shared]).astype(np.int64) // 2
    columns = tiers << SHINGLE_BITS | shingles[is_shared]
    return pa.table(
        _encode_packets(
            _hash_bucket(keys[is_shared], buckets), keys[is_shared], columns, 8
        )
    )


def _assemble_rows(packets: pa.Table, rows: pa.Table, threshold: Fraction) -> pa.Table:
    keys, columns = _decode_packets(packets, 8)
    row_idx = pc.index_in(keys, rows["key"]).fill_null(len(rows)).to_numpy()
    shared_counts = np.bincount(row_idx, minlength=len(rows) + 1)[:-1]
    prefix_lengths = shared_counts - min_overlap(rows["size"].to_numpy(), threshold) + 1
    is_candidate = prefix_lengths > 0

    entry_mask = np.append(is_candidate, False)[row_idx]
    row_idx = row_idx[entry_mask]
    columns = columns[entry_mask]
    order = np.lexsort((columns, row_idx))
    row_idx = row_idx[order]
    columns = columns[order]
    offsets = lengths_to_offsets(shared_counts[is_candidate])
    tier_starts = run_starts(row_idx, columns >> SHINGLE_BITS)
    anchors = columns[
        tier_starts[
            np.searchsorted(tier_starts, offsets[:-1] + prefix_lengths[is_candidate])
            - 1
        ]
    ]
    candidates = rows.select(["key", "size", "weight"]).filter(pa.array(is_candidate))
    return pa.table(
        {
            **dict(zip(candidates.column_names, candidates.columns)),
            "anchor": anchors,
            "commonness": np.add.reduceat((columns >> SHINGLE_BITS) + 1, offsets[:-1])
            / candidates["size"].to_numpy(),
            "columns": pa.ListArray.from_arrays(offsets.astype(np.int32), columns),
        }
    )


def _encode_packets(
    bucket: np.ndarray, keys: np.ndarray, entries: np.ndarray, entry_bytes: int
) -> pa.RecordBatch:
    """Encode one packet per bucket. Row keys are delta-encoded and compressed, since most deltas are zero or small."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket, keys = bucket[order], keys[order]
    starts = run_starts(bucket)
    bounds = np.append(starts, len(order))
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = keys[starts]
    compress = zstandard.ZstdCompressor(level=1).compress
    low_bytes = entries[order].view(np.uint8).reshape(-1, 8)[:, :entry_bytes].ravel()
    return pa.record_batch(
        {
            "bucket": bucket[starts],
            "keys": pa.array(
                [compress(deltas[start:end]) for start, end in zip(bounds, bounds[1:])],
                pa.binary(),
            ),
            "entries": to_binary(low_bytes, bounds * entry_bytes),
        }
    )


def _decode_packets(
    packets: pa.Table, entry_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    keys = [
        np.frombuffer(decompress(deltas), np.int64).cumsum()
        for deltas in packets["keys"].to_pylist()
    ]
    low_bytes = from_binary(packets["entries"])[0].reshape(-1, entry_bytes)
    entries = np.pad(low_bytes, ((0, 0), (0, 8 - entry_bytes))).view(np.int64).ravel()
    return np.concatenate(keys or [entries]), entries
