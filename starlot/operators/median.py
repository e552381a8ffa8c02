"""Compute exact medians for groups of any size.

Spark's ``median`` collects all of a group's values in one task. This module aggregates them into histograms instead,
repeatedly narrowing the range that contains the median until it is small enough to sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlot.functions.sales import row_count
from starlot.operators.joins import lookup_each
from starlot.storage.scratch import materialize

# The initial log-scale histogram has this many buckets per power of two; later histograms have BUCKETS in total.
BUCKETS_PER_DOUBLING = 256
BUCKETS = 4096
MAX_SORT_ROWS = 1_000_000


def exact_medians(
    df: DataFrame, group_col: str, value_col: str, max_sort_rows: int = MAX_SORT_ROWS
) -> DataFrame:
    """Return the ``median`` of positive values per non-null group, averaging the middle two for an even count."""
    values = df.select(group_col, F.col(value_col).alias("value"))
    brackets = materialize(_initial_brackets(values, group_col))
    needs_narrowing = (F.col("bucket_rows") > max_sort_rows) & (
        F.col("low") < F.col("high")
    )
    while not brackets.filter(needs_narrowing).isEmpty():
        scaled_value = F.try_divide(
            F.col("value") - F.col("low"), F.col("high") - F.col("low")
        )
        brackets = materialize(
            _narrow_brackets(
                values, brackets, group_col, F.floor(scaled_value * BUCKETS)
            )
        )
    return (
        _narrow_brackets(values, brackets, group_col, F.col("value"))
        .groupBy(group_col)
        .agg(F.avg("low").alias("median"))
    )


def approx_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Estimate medians to within 0.3% in one pass. Unlike a quantile sketch, the result is independent of row order."""
    brackets = _initial_brackets(
        df.select(group_col, F.col(value_col).alias("value")), group_col
    )
    return brackets.groupBy(group_col).agg(
        F.avg((F.col("low") + F.col("high")) / 2).alias("median")
    )


def _initial_brackets(values: DataFrame, group_col: str) -> DataFrame:
    """Return the bucket bounds (``low``, ``high``) and in-bucket ``rank`` for each group and ``middle`` position."""
    histogram = _histogram(
        values, [group_col], F.floor(F.log2("value") * BUCKETS_PER_DOUBLING)
    )
    with_size = histogram.withColumn(
        "size", F.sum("bucket_rows").over(Window.partitionBy(group_col))
    )
    with_middle = with_size.withColumn(
        "middle",
        F.explode(F.expr("array_distinct(array((size + 1) div 2, size div 2 + 1))")),
    )
    return _bucket_at_rank(with_middle.withColumn("rank", F.col("middle")), group_col)


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, group_col: str, bucket: Column
) -> DataFrame:
    in_range = lookup_each(values, {group_col: brackets}).filter(
        F.col("value").between(F.col("low"), F.col("high"))
    )
    return _bucket_at_rank(
        _histogram(in_range, [group_col, "middle", "rank"], bucket), group_col
    )


def _histogram(values: DataFrame, group_cols: list[str], bucket: Column) -> DataFrame:
    aggregates = (
        row_count("bucket_rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return values.groupBy(*group_cols, bucket.alias("bucket")).agg(*aggregates)


def _bucket_at_rank(histogram: DataFrame, group_col: str) -> DataFrame:
    cumulative_count = F.sum("bucket_rows").over(
        Window.partitionBy(group_col, "middle").orderBy("low")
    )
    ranked = histogram.withColumn(
        "rank", F.col("rank") - (cumulative_count - F.col("bucket_rows"))
    )
    median_buckets = ranked.filter(F.col("rank").between(1, F.col("bucket_rows")))
    return median_buckets.select(
        group_col, "middle", "rank", "low", "high", "bucket_rows"
    )
