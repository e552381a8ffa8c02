"""DataFrame size estimation and hot key detection, used to choose a join strategy."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01

# A key with fewer sampled rows than this is too small to cause skew, regardless of its share.
MIN_SAMPLED_ROWS = 10

# Hot key splits are smaller than a task, because several splits may hash to the same task.
SPLITS_PER_TASK = 4

# Maps each key that would overload a shuffle task to its number of splits.
HotKeys = dict[tuple, int]


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate from the input file sizes. Runs no job and assumes filters drop no rows."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, on: list[str]) -> HotKeys:
    """Detect hot keys from a sample. Sampling can affect how evenly a join is distributed, but never its result."""
    return find_hot_keys_for_each(rows, [on])[0]


def find_hot_keys_for_each(rows: DataFrame, keys: list[list[str]]) -> list[HotKeys]:
    """Detect hot keys for several join keys in one pass, collecting at most ``SPLITS_PER_TASK`` per key and task."""
    num_splits = SPLITS_PER_TASK * shuffle_partitions(rows)
    aliases = [f"key_{i}" for i in range(len(keys))]
    sample = rows.select(
        *(F.struct(*on).alias(name) for name, on in zip(aliases, keys))
    ).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.groupingSets([[], *([name] for name in aliases)], *aliases).count()
    # The grand total row has only null keys and sorts first.
    top_counts = counts.orderBy(F.desc("count"), *aliases).take(
        num_splits * len(keys) + 1
    )
    split_size = max(
        top_counts[0]["count"] / num_splits if top_counts else 0, MIN_SAMPLED_ROWS
    )
    hot_rows = [row for row in top_counts[1:] if row["count"] > split_size]
    return [
        {
            tuple(row[name]): ceil(row["count"] / split_size)
            for row in hot_rows
            if row[name]
        }
        for name in aliases
    ]


def hot_keys_from_counts(counts: DataFrame, on: list[str], count: str) -> HotKeys:
    """Detect hot keys from precomputed row counts. ``counts`` must have one row per key."""
    total = counts.agg(F.sum(count)).first()[0] or 0
    split_size = max(
        total / (SPLITS_PER_TASK * shuffle_partitions(counts)),
        MIN_SAMPLED_ROWS / SAMPLE_FRACTION,
    )
    hot_rows = counts.filter(F.col(count) > split_size).select(count, *on).collect()
    return {tuple(key): ceil(num_rows / split_size) for num_rows, *key in hot_rows}
