"""Tests that exact deduplication finds all duplicates regardless of fingerprint collisions or partitioning."""

from __future__ import annotations

from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from starlot.llm import golomb
from starlot.llm.exact_dedup import (
    drop_exact_duplicates,
    exchange_fingerprints,
    find_exact_duplicates,
)
from starlot.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import NO_BROADCAST, sort_records, rows, settings, values

VERDICT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_exact_duplicates_match_reference_sql(spark, typical_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{typical_dir}/documents.parquet").create_view("documents")
        assert rows(exact_copies(spark, typical_dir)) == sorted(
            conn.sql(EXACT_DUPLICATES_SQL).fetchall()
        )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a\t\r\n b", "a\x0bb", "A b", "a b ", "a b\n\n", "a\u00a0b", "ab"]
    result_df = find_exact_duplicates(documents(spark, enumerate(texts)))
    assert [row[1] for row in rows(result_df, "doc_id", "keep_id")] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
    ]
    assert rows(result_df.filter("doc_id = 1"), "text_sha256") == [
        (sha256(b"a b").hexdigest(),)
    ]


def test_flags_and_drops_duplicates_in_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (-(2**63), 3, 6, 7, 9, 9, 2**63 - 1)
    ]
    empty_text_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    duplicate_rows = [
        (5, 5, 2, True),
        (None, 5, 2, False),
        (8, 8, 2, True),
        (8, 8, 2, False),
    ]
    assert rows(find_exact_duplicates(docs_df), *VERDICT_COLUMNS) == sort_records(
        unique_rows + empty_text_rows + duplicate_rows
    )

    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [-(2**63), 1, 3, 5, 6, 7, 8, 9, 9, 2**63 - 1]
    assert set(rows(deduped_df)) < set(rows(docs_df))


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(find_exact_duplicates(documents(spark, [])))
        == rows(drop_exact_duplicates(documents(spark, [])))
        == []
    )


def test_handles_fingerprint_collisions_and_data_skew(spark):
    docs_df = spark.range(3000, numPartitions=5).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    with settings(spark, NO_BROADCAST):
        actual = rows(
            find_exact_duplicates(docs_df, precision_bits=0), *VERDICT_COLUMNS
        )
    assert actual == [
        (n, 1, 1000, n == 1) if n % 3 == 1 else (n, n, 1, True) for n in range(3000)
    ]


def test_fingerprint_filter_has_few_false_positives_unless_partitioning_changes_between_scans(
    spark,
):
    texts_df = spark.range(300_000, numPartitions=2).select(
        "id", (F.col("id") % 299_000).cast("string").alias("text")
    )
    flagged_df = texts_df.withColumn("suspect", exchange_fingerprints(texts_df, 10))
    candidate_ids = set(values(flagged_df.filter("suspect"), "id"))
    assert {*range(1000), *range(299_000, 300_000)} <= candidate_ids
    assert len(candidate_ids) < 2000 + 500
    assert (
        values(flagged_df.filter("id BETWEEN 995 AND 1004"), "suspect") == [True] * 10
    )


@pytest.mark.parametrize(
    ("count", "universe"), [(1, 1), (1, 2**50), (64, 64), (5000, 2**20), (5000, 2**45)]
)
def test_golomb_coding_round_trips_and_is_near_entropy_bound(count, universe):
    numbers = np.sort(np.random.default_rng(0).choice(universe, count, replace=False))
    encoded = golomb.encode(numbers, universe)
    assert golomb.decode(encoded, count, universe).tolist() == numbers.tolist()
    assert 8 * len(encoded) <= count * (np.log2(universe / count) + 1.7) + 16
