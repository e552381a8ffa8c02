"""Calendar attributes for the date dimension, whose ids do not encode months or weekdays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.dates import sale_date
from starlot.functions.sales import row_count
from starlot.operators.dimensions import build_key_map
from starlot.operators.facts import with_keys
from starlot.schemas import BOOKING_DATE, schema
from starlot.sources.dataset import Dataset
from starlot.storage.warehouse import Warehouse


def build_calendar(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Map each date id to its surrogate key and most frequent sale date, breaking ties by earliest date."""
    sort_key = F.when(
        F.isnotnull("date"), F.struct((-F.col("sale_rows")).alias("minus_rows"), "date")
    )
    most_frequent_dates = (
        sales.filter(F.isnotnull("date_id"))
        .groupBy("date_id", "sale_year", "sale_month", "sale_day")
        .agg(row_count())
        .withColumn("date", sale_date())
        .groupBy("date_id")
        .agg(
            F.min(sort_key).alias("winner"),
            F.count("date").alias("distinct_dates"),
            F.sum("sale_rows").alias("sale_rows"),
        )
    )
    date = F.col("winner.date")
    return with_keys(
        most_frequent_dates, {BOOKING_DATE: build_key_map(dates, BOOKING_DATE)}
    ).select(
        "date_id",
        BOOKING_DATE.key,
        date.alias("calendar_date"),
        F.quarter(date).alias("calendar_quarter"),
        (F.weekday(date) + 1).alias("iso_weekday"),
        "distinct_dates",
        "sale_rows",
        (F.col("sale_rows") + F.coalesce("winner.minus_rows", F.lit(0))).alias(
            "other_rows"
        ),
    )


def dim_date_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Gold table that maps each date id to its calendar date, quarter and weekday.

    The most frequent sale date is used; ``other_rows`` counts sales with a different or invalid date.
    """
    data = Dataset(spark, data_dir)
    calendar = build_calendar(data.sales(), data.stored_dimension(BOOKING_DATE))
    table = Warehouse(spark, output_dir).table(
        "gold", "calendar", schema(calendar.schema)
    )
    table.overwrite(calendar)
    return table.read_by_name()
