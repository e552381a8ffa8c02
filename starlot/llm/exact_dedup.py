"""Exact deduplication that avoids shuffling unique texts.

Uses the distributed single-shot Bloom filter of Sanders, Schlag and Müller (2013):

1. Each partition sorts short fingerprints of its texts and sends them, Golomb-coded, to the owner of each hash range.
2. The owner replies to each message with a bitmap of the fingerprints it also received from another sender.
3. In a second scan, the partition reads its bitmaps and also flags its local duplicate fingerprints.
4. Only the flagged texts (the duplicate candidates) are shuffled and compared byte by byte.

A heavily skewed text, even one that makes up a third of the table, is sent once per partition and is pre-aggregated
per task before the comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm import golomb
from starlot.llm.arrays import lengths_to_offsets, run_starts
from starlot.llm.documents import select_id_and_text
from starlot.llm.expressions import text_or_empty
from starlot.llm.shared_files import open_file, publishing
from starlot.llm.tasks import map_batches, map_groups
from starlot.operators.joins import lookup
from starlot.operators.sizes import hot_keys_from_counts, shuffle_partitions
from starlot.storage.scratch import materialize, create_scratch_folder

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

_FINGERPRINTS_PER_OWNER = 2_000_000

# Larger partitions are split into several senders, because Spark buffers a sender's rows until its bitmap is read.
_ROWS_PER_SENDER = 1 << 17


def find_exact_duplicates(docs: DataFrame, precision_bits: int = 10) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; the digest is
    computed on this normalized text. The row with the smallest id in each group is kept. The filter's false positive
    rate is about ``2 ** -precision_bits``; false positives cost an extra comparison but never change the result.

    Null text is treated as empty, and long texts are compared in full. Null ids sort last. Identical rows are each
    counted and returned, and only one of them is kept. Empty input returns no rows. Other columns are ignored.
    """
    texts = select_id_and_text(docs).select(
        "doc_id", _normalize_whitespace(text_or_empty()).alias("text")
    )
    is_candidate = exchange_fingerprints(texts, precision_bits)
    flagged = materialize(
        texts.select(
            "doc_id",
            F.monotonically_increasing_id().alias("serial"),
            F.sha2("text", 256).alias("text_sha256"),
            F.when(is_candidate, F.col("text")).alias("text"),
            is_candidate.alias("suspect"),
        )
    )
    candidates = flagged.filter("suspect")
    canonical = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "serial")
    ).alias("keeper")
    groups = candidates.groupBy("text_sha256", "text").agg(
        canonical, F.count("*").alias("group_size")
    )
    groups = materialize(groups.drop("text"))

    hot_keys = hot_keys_from_counts(groups, ["text_sha256"], "group_size")
    matched = lookup(
        candidates.drop("text"), groups, ["text_sha256"], hot_keys
    ).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
        "text_sha256",
    )
    unique = flagged.filter("NOT suspect").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    return matched.unionByName(unique)


def drop_exact_duplicates(docs: DataFrame, precision_bits: int = 10) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns and their original text."""
    texts = docs.select(
        F.struct("*").alias("document"),
        _normalize_whitespace(text_or_empty()).alias("text"),
    )
    is_candidate = exchange_fingerprints(texts, precision_bits)
    flagged = materialize(
        texts.select("document", is_candidate.alias("suspect")), compression="zstd"
    )

    normalized_text = _normalize_whitespace(F.coalesce("document.text", F.lit("")))
    canonical = F.min_by(
        "document", F.struct(F.isnull("document.doc_id"), "document.doc_id")
    ).alias("document")
    deduplicated = (
        flagged.filter("suspect")
        .groupBy(normalized_text)
        .agg(canonical)
        .select("document")
    )
    return (
        flagged.filter("NOT suspect")
        .select("document")
        .unionByName(deduplicated)
        .select("document.*")
    )


def _normalize_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def exchange_fingerprints(texts: DataFrame, precision_bits: int) -> Column:
    """Run the fingerprint exchange and return a boolean column that flags the duplicate candidates in ``texts``."""
    n_rows = max(texts.count(), 1)
    n_owners = max(shuffle_partitions(texts), ceil(n_rows / _FINGERPRINTS_PER_OWNER))
    exchange = _FingerprintExchange(
        ceil((n_rows << precision_bits) / n_owners),
        create_scratch_folder(texts.sparkSession, "bitmaps"),
    )
    fingerprint = F.pmod(F.xxhash64("text"), F.lit(n_owners * exchange.range_per_owner))

    header_schema = "sender string, total long, first long, count long"
    messages = map_batches(
        texts.select(fingerprint),
        exchange.send,
        f"owner long, {header_schema}, code binary",
    )
    replies = map_groups(
        messages, ["owner"], exchange.answer, f"{header_schema}, bitmap binary"
    )
    map_groups(replies, ["sender"], exchange.deliver, "sender string").write.format(
        "noop"
    ).mode("overwrite").save()

    @F.arrow_udf("boolean")
    def is_candidate(fingerprints: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return exchange.receive(fingerprints)

    return is_candidate(fingerprint)


@dataclass(frozen=True)
class _FingerprintExchange:
    """The stages of the exchange. Spark cannot shuffle back into a scan, so bitmaps are returned via a shared folder.

    A sender is identified by a hash of its fingerprints. If a retry or the second scan partitions the rows differently,
    replies may be missing or incomplete. Rows without a reply become candidates, which is slower but misses no duplicate.
    """

    range_per_owner: int
    mailbox: str

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _batch_by_sender(batch[0] for batch in batches):
            distinct = np.unique(fingerprints)
            owners, range_offsets = np.divmod(distinct, self.range_per_owner)
            starts = run_starts(owners)
            yield pa.record_batch(
                {
                    "owner": owners[starts],
                    "sender": [_sender_name(distinct)] * len(starts),
                    "total": [len(distinct)] * len(starts),
                    "first": starts,
                    "count": np.diff(starts, append=len(distinct)),
                    "code": [
                        golomb.encode(part, self.range_per_owner)
                        for part in np.split(range_offsets, starts[1:])
                    ],
                }
            )

    def answer(self, messages: pa.Table) -> pa.Table:
        codes = messages["code"].to_pylist()
        counts = messages["count"].to_pylist()
        received = np.concatenate(
            [
                golomb.decode(*message, self.range_per_owner)
                for message in zip(codes, counts)
            ]
        )
        _, inverse, freqs = np.unique(received, return_inverse=True, return_counts=True)
        bitmaps = [
            np.packbits(part).tobytes()
            for part in np.split(freqs[inverse] > 1, lengths_to_offsets(counts)[1:-1])
        ]
        return messages.drop_columns(["owner", "code"]).append_column(
            "bitmap", pa.array(bitmaps)
        )

    def deliver(self, replies: pa.Table) -> pa.Table:
        candidate_mask = np.ones(replies["total"][0].as_py(), np.uint8)
        for reply in replies.to_pylist():
            bits = np.unpackbits(
                np.frombuffer(reply["bitmap"], np.uint8), count=reply["count"]
            )
            candidate_mask[reply["first"] : reply["first"] + reply["count"]] = bits
        with publishing(f"{self.mailbox}/{replies['sender'][0]}") as file:
            file.write(np.packbits(candidate_mask))
        return replies.select(["sender"])[:1]

    def receive(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for fingerprints in _batch_by_sender(batches):
            distinct, inverse, freqs = np.unique(
                fingerprints, return_inverse=True, return_counts=True
            )
            try:
                with open_file(f"{self.mailbox}/{_sender_name(distinct)}") as file:
                    candidate_mask = np.unpackbits(
                        np.frombuffer(file.read(), np.uint8)
                    ).astype(bool)
            except FileNotFoundError:
                candidate_mask = np.ones(len(distinct), bool)
            yield pa.array(candidate_mask[inverse] | (freqs[inverse] > 1))


def _batch_by_sender(batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    """Rebatch a partition's fingerprints into chunks of ``_ROWS_PER_SENDER``, regardless of Spark's batch size."""
    buffer = np.empty(0, np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, batch.to_numpy()])
        while len(buffer) >= _ROWS_PER_SENDER:
            yield buffer[:_ROWS_PER_SENDER]
            buffer = buffer[_ROWS_PER_SENDER:]
    if len(buffer):
        yield buffer


def _sender_name(fingerprints: np.ndarray) -> str:
    return xxhash.xxh3_128_hexdigest(fingerprints)
