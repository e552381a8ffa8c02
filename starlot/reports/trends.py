"""Trend reports for branches, dealers and model categories.

Each report aggregates first, so its window functions process one row per key and year, month or day, regardless of
sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlot.functions.dates import has_calendar_month, has_valid_date_id, sale_date
from starlot.functions.sales import model_category, row_count, sum_or_zero
from starlot.sources.dataset import Dataset


def branch_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's yearly units and revenue with the prior year, if it had sales that year.

    ``revenue_growth`` is null unless the prior year's revenue is positive.
    """
    branch_window = Window.partitionBy("branch_id").orderBy("sale_year")

    def prior_year_value(column: str) -> Column:
        return F.when(
            F.lag("sale_year").over(branch_window) + 1 == F.col("sale_year"),
            F.lag(column).over(branch_window),
        )

    prior_revenue = F.col("prior_revenue")
    return (
        Dataset(spark, data_dir)
        .sales()
        .filter(F.isnotnull("branch_id") & F.isnotnull("sale_year"))
        .groupBy("branch_id", "sale_year")
        .agg(
            sum_or_zero("units_sold").alias("units"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "prior_units": prior_year_value("units"),
                "prior_revenue": prior_year_value("revenue"),
            }
        )
        .withColumn(
            "revenue_growth",
            F.when(
                prior_revenue > 0, (F.col("revenue") - prior_revenue) / prior_revenue
            ),
        )
    )


def category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model category's units, revenue, distinct dealers, average price and share of units per month."""
    monthly_units = F.sum("units").over(Window.partitionBy("sale_year", "sale_month"))
    return (
        Dataset(spark, data_dir)
        .sales()
        .filter(
            has_calendar_month() & F.isnotnull("revenue") & F.isnotnull("units_sold")
        )
        .groupBy("sale_year", "sale_month", model_category().alias("model_category"))
        .agg(
            F.sum("units_sold").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("dealer_id").alias("dealers"),
        )
        .withColumns(
            {
                "avg_price": F.try_divide("revenue", "units"),
                "unit_share": F.try_divide("units", monthly_units),
            }
        )
    )


def dealer_trailing_revenue(
    spark: SparkSession, data_dir: str, span_days: int = 28
) -> DataFrame:
    """Report each dealer's daily revenue, trailing ``span_days`` revenue and days since its previous sale date."""
    dealer_window = Window.partitionBy("dealer_id").orderBy("day")
    trailing_window = dealer_window.rangeBetween(1 - span_days, 0)
    return (
        Dataset(spark, data_dir)
        .sales()
        .withColumn("sale_date", sale_date())
        .filter(F.isnotnull("dealer_id") & F.isnotnull("sale_date"))
        .groupBy("dealer_id", "sale_date")
        .agg(sum_or_zero("revenue").alias("day_revenue"))
        .withColumn("day", F.unix_date("sale_date"))
        .select(
            "dealer_id",
            "sale_date",
            "day_revenue",
            F.sum("day_revenue").over(trailing_window).alias("trailing_revenue"),
            F.count(F.lit(1)).over(trailing_window).cast("int").alias("trailing_days"),
            (F.col("day") - F.lag("day").over(dealer_window)).alias(
                "days_since_previous"
            ),
        )
    )


def dealer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an SCD Type 2 history of dealer names from sales, since the dealer dimension overwrites old names.

    A dealer's name on a booking day is the most frequent name on that day's sales. A version is valid from
    ``from_date_id`` (inclusive) to ``to_date_id`` (exclusive), which is null for the current version.
    """
    dealer_window = Window.partitionBy("dealer_id").orderBy("date_id")
    return (
        Dataset(spark, data_dir)
        .all_sales()
        .filter(
            F.isnotnull("dealer_id") & F.isnotnull("dealer_name") & has_valid_date_id()
        )
        .groupBy("dealer_id", "date_id", "dealer_name")
        .agg(row_count())
        .groupBy("dealer_id", "date_id")
        .agg(
            F.max(F.struct("sale_rows", "dealer_name"))["dealer_name"].alias(
                "dealer_name"
            )
        )
        .withColumn("previous_name", F.lag("dealer_name").over(dealer_window))
        .filter(~F.col("dealer_name").eqNullSafe(F.col("previous_name")))
        .select(
            "dealer_id",
            F.row_number().over(dealer_window).alias("version_no"),
            "dealer_name",
            F.col("date_id").alias("from_date_id"),
            F.lead("date_id").over(dealer_window).alias("to_date_id"),
        )
    )
