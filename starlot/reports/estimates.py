"""Approximate metrics based on sketches. Tasks exchange small, fixed-size summaries instead of raw ids or prices."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.dates import has_calendar_month
from starlot.functions.sales import (
    is_priced,
    model_category,
    rev_per_unit,
    row_count,
    row_hash,
)
from starlot.operators.frames import union_per_dimension
from starlot.schemas import BRANCH, DEALER, GRAIN, MODEL, Dimension
from starlot.session import run_concurrently
from starlot.sources.dataset import Dataset

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (10, 50, 90, 99)


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of branches, dealers and grains with sales per month, per year (null month) and overall.

    Sketches are built once per month, then merged for the yearly and overall totals.
    """
    hash_columns = {
        "branches": F.when(F.isnotnull(BRANCH.id), F.xxhash64(BRANCH.id)),
        "dealers": F.when(F.isnotnull(DEALER.id), F.xxhash64(DEALER.id)),
        "grains": row_hash(GRAIN),
    }

    def estimate_distinct_count(name: str) -> Column:
        # Self-union the sketch: an unmerged estimate depends on input order, while a merged one uses only the registers.
        return F.hll_sketch_estimate(F.hll_union(name, name)).alias(name)

    return (
        Dataset(spark, data_dir)
        .sales()
        .filter(has_calendar_month())
        .withColumns(hash_columns)
        .groupBy("sale_year", "sale_month")
        .agg(
            row_count(),
            *(
                F.hll_sketch_agg(name, REGISTER_BITS).alias(name)
                for name in hash_columns
            ),
        )
        .rollup("sale_year", "sale_month")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            *(F.hll_union_agg(name).alias(name) for name in hash_columns),
        )
        .select(
            "sale_year",
            "sale_month",
            "sale_rows",
            *map(estimate_distinct_count, hash_columns),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentile of revenue per unit for each year and model category."""
    quantiles = F.percentile_approx(
        "price", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        Dataset(spark, data_dir)
        .sales()
        .filter(is_priced())
        .withColumn("price", rev_per_unit())
        .groupBy("sale_year", model_category().alias("model_category"))
        .agg(
            row_count(),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def approx_hot_members(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the hot keys that skew joins: branches, dealers and models that appear in at least ``share`` of all sales.

    A frequent-items sketch returns at most ``2 / share`` candidates per dimension, with no false negatives. Only the
    candidates are then counted.
    """
    sales_df = Dataset(spark, data_dir).sales()
    dimensions = (BRANCH, DEALER, MODEL)
    frequent_items_df = sales_df.freqItems(
        [dimension.id for dimension in dimensions], support=share / 2
    )
    candidates, total_rows = run_concurrently(
        spark, frequent_items_df.first, sales_df.count
    )

    def count_candidate_sales(dimension: Dimension) -> DataFrame:
        member_id = F.col(dimension.id)
        is_candidate = member_id.isin(candidates[f"{dimension.id}_freqItems"])
        return (
            sales_df.filter(is_candidate)
            .groupBy(member_id.alias("member_id"))
            .agg(row_count("estimated_rows"))
        )

    hot_keys_df = union_per_dimension(count_candidate_sales, dimensions).filter(
        F.col("estimated_rows") >= ceil(Fraction(str(share)) * total_rows)
    )
    return hot_keys_df.withColumn("total_rows", F.lit(total_rows).cast("bigint"))
