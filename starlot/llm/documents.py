"""Sample documents, and join selections computed on narrow projections back to the full documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLE_HASH_RANGE = 1 << 48


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def bounded_sample(docs: DataFrame, max_docs: int) -> DataFrame:
    """Sample at most ``max_docs`` documents from the whole table, deterministically by a hash of ``doc_id``."""
    sample_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_RANGE))
    # Filter first so that each partition does not contribute its own ``max_docs`` candidates to the limit.
    fraction = (1.2 * max_docs + 20) / max(docs.count(), 1)
    return (
        docs.filter(sample_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(sample_hash, "text")
        .limit(max_docs)
    )


class KeyedDocuments:
    """Documents with a ``key`` that identifies each distinct row.

    The key is ``doc_id``, or a hash of the whole row if any ids are null or duplicated.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        self._ids_are_unique = docs.agg(
            F.count("*") == F.count_distinct("doc_id")
        ).first()[0]
        key = (
            F.col("doc_id").cast("long")
            if self._ids_are_unique
            else F.xxhash64(F.to_json(F.struct("*")))
        )
        self._key = key.alias("key")

    def select(self, *columns: str) -> DataFrame:
        """Select ``key``, ``doc_id`` and the given columns, casting the latter to strings."""
        string_columns = (F.col(name).cast("string") for name in columns)
        return self._docs.select(
            self._key, F.col("doc_id").cast("long"), *string_columns
        )

    def take(self, copy_counts: DataFrame) -> DataFrame:
        """Return the full documents, each repeated ``copies`` times. ``copy_counts`` must have one row per ``key``."""
        keyed_docs = self._docs.select(self._key, F.struct("*").alias("document"))
        if not self._ids_are_unique:
            keyed_docs = keyed_docs.dropDuplicates(["key"])
        selected = keyed_docs.join(copy_counts.filter("copies > 0"), "key")
        return selected.select(
            "document", F.explode(F.sequence(F.lit(1), "copies"))
        ).select("document.*")
