"""Skew-aware joins. Join keys use null-safe equality unless stated otherwise.

The right side is expected to have one or very few rows per key. It is broadcast when small enough, which avoids
shuffling the left side. Otherwise both sides are shuffled and the left side's hot keys are salted: their rows are
split across salt buckets, and the matching right rows are replicated once per bucket.

Set ``sparse`` when few left rows have a match and the left side is cheap to rescan. It is then prefiltered with a
Bloom filter, so only candidate matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.functions.sales import row_hash
from starlot.operators.frames import literal_frame
from starlot.operators.sieve import split_by_bloom_filter
from starlot.operators.sizes import (
    HotKeys,
    fits_broadcast,
    find_hot_keys,
    find_hot_keys_for_each,
)
from starlot.schemas import INT, schema
from starlot.storage.scratch import materialize

_SALT = "_salt"


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: list[str],
    hot: HotKeys | None = None,
    *,
    sparse: bool = False,
) -> DataFrame:
    """Left join ``table`` to add its non-key columns, which are null for unmatched rows.

    Pass the ``hot`` keys of ``df``, if known, to skip the sampling pass.
    """
    return _skew_aware_join(df, table, on, "left", hot=hot, sparse=sparse)


def lookup_each(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Star join ``df`` to one lookup table per key column. Null keys never match."""
    shuffle_cols = [
        column for column, table in tables.items() if not fits_broadcast(table)
    ]
    hot = (
        dict(
            zip(
                shuffle_cols,
                find_hot_keys_for_each(df, [[column] for column in shuffle_cols]),
            )
        )
        if shuffle_cols
        else {}
    )
    for column, table in tables.items():
        df = _skew_aware_join(
            df, table, [column], "left", equals="=", hot=hot.get(column)
        )
    return df


def semi_join(
    df: DataFrame, other: DataFrame, on: list[str], *, sparse: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return _filter_by_keys(df, other, on, "left_semi", sparse)


def approx_semi_join(df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Return all ``semi_join`` rows plus rare false positives, as a cheap prefilter for an exact join on wide keys.

    The keys of ``other`` are materialized as 8-byte hashes, so far more of them fit in a broadcast.
    """
    hashes = materialize(other.select(row_hash(on).alias("_hash")).distinct())
    return _skew_aware_join(
        df.withColumn("_hash", row_hash(on)), hashes, ["_hash"], "left_semi", "="
    ).drop("_hash")


def anti_join(df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return _filter_by_keys(df, other, on, "left_anti")


def join_one_to_one(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "full"
) -> DataFrame:
    """Join two DataFrames with unique join keys. There is no key skew, so Spark chooses the join strategy."""
    return _join(left, right, on, how)


def _filter_by_keys(
    df: DataFrame, other: DataFrame, on: list[str], how: str, sparse: bool = False
) -> DataFrame:
    """Semi or anti join ``df`` against the distinct keys of ``other``.

    A large table may have few distinct keys. Materializing them reveals their size and can avoid shuffling ``df``.
    """
    keys = other.selectExpr(*on).distinct()
    neither_fits_broadcast = not fits_broadcast(keys) and not fits_broadcast(df)
    return _skew_aware_join(
        df,
        materialize(keys) if neither_fits_broadcast else keys,
        on,
        how,
        sparse=sparse,
    )


def _skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    equals: str = "<=>",
    hot: HotKeys | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Use a broadcast join if ``right`` is small enough, otherwise a shuffle join with any hot keys salted."""
    if fits_broadcast(right):
        return _join(left, F.broadcast(right), on, how, equals)
    if sparse:
        candidates, unmatched = split_by_bloom_filter(left, right, on)
        joined = _skew_aware_join(materialize(candidates), right, on, how, equals, hot)
        return (
            joined
            if how == "left_semi"
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )
    if hot is None:
        hot = find_hot_keys(left, on)
    if not hot:
        return _join(left, right, on, how, equals)
    return _join(*_add_salt(left, right, on, hot), [*on, _SALT], how, equals).drop(
        _SALT
    )


def _add_salt(
    left: DataFrame, right: DataFrame, on: list[str], hot: dict[tuple, int]
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides. The salt is 0 for keys that are not hot.

    A left row's salt is derived from its input partition id. Unlike a row hash, this also spreads exact duplicates;
    unlike a random number, it is stable across task retries.
    """
    counts_schema = schema(left.selectExpr(*on).schema, _pieces=INT)
    salt_counts = F.broadcast(
        literal_frame(
            left.sparkSession,
            [(*key, count) for key, count in hot.items()],
            counts_schema,
        )
    )
    n_salts = F.coalesce("_pieces", F.lit(1))
    left = _join(left, salt_counts, on, "left").withColumn(
        _SALT, F.spark_partition_id() % n_salts
    )
    right = _join(right, salt_counts, on, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return left.drop("_pieces"), right.drop("_pieces")


def _join(
    left: DataFrame, right: DataFrame, on: list[str], how: str, equals: str = "<=>"
) -> DataFrame:
    right_aliases = {column: f"_right_{column}" for column in on}
    condition = F.expr(
        " AND ".join(
            f"{column} {equals} {alias}" for column, alias in right_aliases.items()
        )
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {
                column: F.coalesce(column, alias)
                for column, alias in right_aliases.items()
            }
        )
    return joined.drop(*right_aliases.values())
