"""Corpus-wide passage deduplication using a sliding window of sentences (based on Raffel et al., 2020)."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.llm.documents import KeyedDocuments, select_id_and_text
from starlot.llm.sentences import sentence_spans
from starlot.llm.tasks import map_texts
from starlot.operators.joins import lookup
from starlot.operators.sizes import hot_keys_from_counts
from starlot.storage.scratch import materialize

_MAX_RANK = 2**63 - 1
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_passages(
    docs: DataFrame, sentences: int = 3, least_words: int = 20
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed`` ranges and ``removed_chars`` count.

    A span is ``sentences`` consecutive sentences, extended to at least ``least_words`` words so that common phrases are
    not treated as duplicates. Spans match if their words are equal. The first occurrence, ordered by id and then by
    position in the text, is kept. Every sentence covered by a later occurrence is removed, along with its trailing
    whitespace. Ranges are end-exclusive code point offsets into the original text.

    With the defaults, every verbatim repeat of 50 or more words is detected, regardless of punctuation or position:
    at most ``MAX_SENTENCE_WORDS`` words remain at either end, and the text between them always contains a span.

    Null texts stay null, and texts too short for a span are unchanged. Long texts are scanned in full. Null ids rank
    last. Rows with the same id have equal rank, so they are not deduplicated against each other. Empty input produces
    empty output. Other columns are ignored.
    """
    keyed_docs = KeyedDocuments(select_id_and_text(docs)).select("text")
    # Spans are used twice, but recomputing their hashes is cheaper than materializing them.
    spans = map_texts(
        keyed_docs,
        partial(_extract_spans, sentences=sentences, least_words=least_words),
        "key long, rank long, start int, end int, high long, low int, again boolean",
    )
    hash_stats = spans.groupBy("high", "low").agg(
        F.min("rank").alias("first"), F.count("*").alias("times")
    )
    dup_hashes = materialize(hash_stats.filter("times > 1"))

    hot_keys = hot_keys_from_counts(dup_hashes, ["high", "low"], "times")
    dup_spans = lookup(
        spans, dup_hashes.drop("times"), ["high", "low"], hot_keys
    ).filter("again OR rank > first")
    removal_ranges = dup_spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )
    schema = "doc_id long, text string, removed array<struct<start: int, end: int>>, removed_chars long"
    return map_texts(
        keyed_docs.join(removal_ranges, "key", "left"), _remove_spans, schema
    )


def _extract_spans(
    docs: pa.RecordBatch, sentences: int, least_words: int
) -> pa.RecordBatch:
    spans = sentence_spans(docs["text"], sentences, least_words)
    doc_idx = spans.pop("text")
    ranks = docs["doc_id"].fill_null(_MAX_RANK)
    return pa.record_batch(
        {"key": docs["key"].take(doc_idx), "rank": ranks.take(doc_idx)} | spans
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = docs["text"].cast(pa.binary()).to_pylist()
    removed = [[] for _ in texts]
    for i, spans in enumerate(docs["cuts"].to_pylist()):
        if spans:
            texts[i], removed[i] = _remove_byte_ranges(
                texts[i], [(span["start"], span["end"]) for span in spans]
            )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "removed": pa.array(removed, _RANGES_TYPE),
            "removed_chars": [
                sum(end - start for start, end in ranges) for ranges in removed
            ],
        }
    )


def _remove_byte_ranges(
    text: bytes, byte_ranges: list[tuple[int, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove possibly overlapping byte ranges, returning the remaining text and the merged ranges in code points."""
    merged: list[list[int]] = []
    for start, end in sorted(byte_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    segments = []
    removed = []
    byte_offset = 0
    char_offset = 0
    for start, end in merged:
        segments.append(text[byte_offset:start])
        char_start = char_offset + len(segments[-1].decode(errors="replace"))
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode(errors="replace"))
        removed.append((char_start, char_offset))
    return b"".join([*segments, text[byte_offset:]]), removed
