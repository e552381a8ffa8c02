"""Data quality checks that compare each delivery with all earlier batches.

The history is much larger than the deliveries, so it is first filtered to the relevant grains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlot.functions.dates import day_number
from starlot.functions.sales import row_count, sum_or_zero
from starlot.operators.frames import literal_frame, with_lineage
from starlot.operators.joins import lookup, approx_semi_join
from starlot.schemas import GRAIN, INT, schema
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize


def delivery_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, unchanged and changed grains per delivery and dealer, with the revenue added or restated.

    A grain is changed if its row count, revenue or units differ from the previous batch that contained it.
    """
    dataset = Dataset(spark, data_dir)
    increments_df = with_lineage(dataset.increments())
    versions_df = with_lineage(
        approx_semi_join(dataset.sales(), increments_df, GRAIN)
    ).unionByName(increments_df)
    totals = F.struct(
        row_count(),
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("units_sold").alias("units"),
    )
    current, previous = F.col("now"), F.col("before")
    return (
        versions_df.groupBy(*GRAIN, "delivery_no")
        .agg(totals.alias("now"))
        .withColumn(
            "before",
            F.lag("now").over(Window.partitionBy(GRAIN).orderBy("delivery_no")),
        )
        .filter(F.isnotnull("delivery_no"))
        .groupBy("delivery_no", "dealer_id")
        .agg(
            F.count_if(previous.isNull()).alias("new_grains"),
            F.count_if(current == previous).alias("unchanged_grains"),
            F.count_if(current != previous).alias("changed_grains"),
            sum_or_zero(F.when(previous.isNull(), current["revenue"])).alias(
                "revenue_added"
            ),
            sum_or_zero(current["revenue"] - previous["revenue"]).alias(
                "revenue_restated"
            ),
        )
    )


def late_rows_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows per delivery and dealer.

    A row is late if it was booked at or before the watermark, so a watermark load skips it. ``unseen_rows`` and
    ``unseen_revenue`` cover late rows whose grain is in no earlier batch; these are missed sales, not corrections.
    """
    dataset = Dataset(spark, data_dir)
    all_sales_df = dataset.all_sales()
    late_df = materialize(
        lookup(
            dataset.increments(),
            _get_delivery_watermarks(all_sales_df),
            ["delivery_no"],
        )
        .select(
            *GRAIN,
            "delivery_no",
            "revenue",
            (F.col("watermark") - day_number()).alias("days_late"),
        )
        .filter(F.col("days_late") >= 0)
    )
    first_seen_df = (
        approx_semi_join(all_sales_df, late_df, GRAIN)
        .groupBy(GRAIN)
        .agg(
            F.bool_or(F.isnull("delivery_no")).alias("in_history"),
            F.min("delivery_no").alias("first_delivery_no"),
        )
    )
    is_unseen = ~F.col("in_history") & (
        F.col("first_delivery_no") == F.col("delivery_no")
    )
    return (
        lookup(late_df, first_seen_df, GRAIN)
        .groupBy("delivery_no", "dealer_id")
        .agg(
            row_count("late_rows"),
            F.count_if(is_unseen).alias("unseen_rows"),
            sum_or_zero(F.when(is_unseen, F.col("revenue"))).alias("unseen_revenue"),
            F.max("days_late").alias("max_days_late"),
        )
    )


def _get_delivery_watermarks(sales_df: DataFrame) -> DataFrame:
    """Return the maximum day number of all earlier batches for each delivery. Collects one row per delivery."""
    max_day_by_delivery = dict(
        sales_df.groupBy("delivery_no").agg(F.max(day_number())).collect()
    )
    watermark, rows = max_day_by_delivery.pop(None, None), []
    for delivery_no, max_day in sorted(max_day_by_delivery.items()):
        rows.append((delivery_no, watermark))
        watermark = max(
            (day for day in (watermark, max_day) if day is not None), default=None
        )
    return literal_frame(
        sales_df.sparkSession, rows, schema(delivery_no=INT, watermark=INT)
    )
