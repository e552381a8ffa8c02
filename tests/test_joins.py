"""Tests that broadcast, shuffle and salted joins return the same rows, and that hot keys are spread across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starlot.operators import sieve, sizes
from starlot.operators.joins import (
    lookup,
    lookup_each,
    semi_join,
    anti_join,
    approx_semi_join,
    join_one_to_one,
)
from starlot.schemas import INT, TEXT, schema
from tests.support import (
    NO_BROADCAST,
    make_df,
    sort_records,
    get_query_plan,
    rows,
    settings,
)

JOIN_KEYS = ["text", "number"]
LEFT = schema(text=TEXT, number=INT, place=INT)
RIGHT = schema(text=TEXT, number=INT, found=TEXT)
LOOKUP_TABLE = {
    ("a", 1): "plain",
    (None, 1): "half null",
    (None, None): "all null",
    ("", 2): None,
    ("unused", 0): "spare",
}

_rng = random.Random(0)
RECORDS = [
    (_rng.choice(["a", "a", "A", "", None]), _rng.choice([1, 1, 2, None]), n % 7)
    for n in range(400)
]


@pytest.fixture(params=["broadcast", "shuffled", "salted"])
def strategy(request, spark, monkeypatch):
    monkeypatch.setattr(
        sizes, "SAMPLE_FRACTION", 1.0 if request.param == "salted" else 0.0
    )
    with settings(spark, {} if request.param == "broadcast" else NO_BROADCAST):
        yield request.param


@pytest.fixture
def left(spark):
    return make_df(spark, RECORDS, LEFT)


@pytest.fixture
def right(spark):
    return make_df(spark, [(*key, value) for key, value in LOOKUP_TABLE.items()], RIGHT)


def test_lookup_is_null_safe_left_join(strategy, left, right):
    result_df = lookup(left, right, JOIN_KEYS)
    assert ("BroadcastHashJoin" in get_query_plan(result_df)) == (
        strategy != "shuffled"
    )
    assert ("_salt" in get_query_plan(result_df)) == (strategy == "salted")
    assert rows(result_df) == sort_records(
        (*record, LOOKUP_TABLE.get(record[:2])) for record in RECORDS
    )


def test_semi_and_anti_joins_are_complementary(strategy, left, right):
    duplicated_df = right.unionByName(right)
    assert rows(semi_join(left, duplicated_df, JOIN_KEYS)) == sort_records(
        record for record in RECORDS if record[:2] in LOOKUP_TABLE
    )
    assert rows(anti_join(left, duplicated_df, JOIN_KEYS)) == sort_records(
        record for record in RECORDS if record[:2] not in LOOKUP_TABLE
    )


@pytest.mark.parametrize("bits_per_key", [1, 4])
def test_sparse_joins_are_exact_with_saturated_bloom_filter(
    strategy, spark, left, right, monkeypatch, bits_per_key
):
    monkeypatch.setattr(sieve, "MOST_WORDS", 1)
    monkeypatch.setattr(sieve, "BITS_PER_KEY", bits_per_key)
    lookup_df = right.unionByName(
        make_df(spark, [("filler", number, None) for number in range(60)], RIGHT)
    )
    assert rows(lookup(left, lookup_df, JOIN_KEYS, sparse=True)) == sort_records(
        (*record, LOOKUP_TABLE.get(record[:2])) for record in RECORDS
    )
    assert rows(semi_join(left, lookup_df, JOIN_KEYS, sparse=True)) == sort_records(
        record for record in RECORDS if record[:2] in LOOKUP_TABLE
    )


def test_approx_semi_join_has_no_false_negatives(strategy, left, right):
    assert rows(approx_semi_join(left, right, JOIN_KEYS)) == sort_records(
        record for record in RECORDS if record[:2] in LOOKUP_TABLE
    )


def test_star_join_does_not_match_null_keys(strategy, spark, left):
    lookup_df = make_df(
        spark, [("a", "first"), (None, "never")], schema(text=TEXT, found=TEXT)
    )
    expected = [(*record, "first" if record[0] == "a" else None) for record in RECORDS]
    assert rows(lookup_each(left, {"text": lookup_df})) == sort_records(expected)


def test_join_one_to_one_coalesces_join_keys(spark):
    old_df = make_df(spark, [("a", 1), (None, 2)], schema(text=TEXT, old=INT))
    new_df = make_df(spark, [("b", 3), (None, 4)], schema(text=TEXT, new=INT))
    assert rows(join_one_to_one(old_df, new_df, ["text"])) == [
        (None, 2, 4),
        ("a", 1, None),
        ("b", None, 3),
    ]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    num_rows, num_partitions = 300_000, 16
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, NO_BROADCAST | no_aqe_conf):
        skewed_df = spark.range(num_rows, numPartitions=32).selectExpr(
            f"if(id % 3 = 0, {hot_key}, id) AS key"
        )
        joined_df = lookup_each(
            skewed_df,
            {"key": spark.range(num_rows).selectExpr("id AS key", "id AS found")},
        )
        rows_per_partition = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_partition) == num_rows
    assert max(rows_per_partition) < 2 * num_rows / num_partitions


def test_detects_hot_keys_for_multiple_columns_and_from_counts(spark, monkeypatch):
    monkeypatch.setattr(sizes, "SAMPLE_FRACTION", 1.0)
    keys_df = spark.range(3200).selectExpr(
        "if(id % 2 = 0, 0, id) AS half", "if(id % 4 = 0, NULL, id) AS quarter", "id"
    )
    assert sizes.find_hot_keys_for_each(keys_df, [["half"], ["quarter"], ["id"]]) == [
        {(0,): 8},
        {(None,): 4},
        {},
    ]
    assert sizes.hot_keys_from_counts(
        keys_df.groupBy("half").count(), ["half"], "count"
    ) == {(0,): 8}
