"""Pre-load data quality checks for the source table and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starlot.functions.csv_lines import LINE_STATUSES, is_header, strip_carriage_return
from starlot.functions.dates import day_number
from starlot.functions.sales import (
    is_blank,
    is_priced,
    normalize_text,
    rev_per_unit,
    row_count,
    row_hash,
    sum_or_zero,
)
from starlot.operators.dimensions import find_label_conflicts
from starlot.operators.frames import union_per_dimension, union_all
from starlot.operators.joins import lookup_each
from starlot.operators.median import exact_medians
from starlot.schemas import BRANCH, DEALER, GRAIN, SALES_SCHEMA, TEXT, Dimension
from starlot.sources.csv_files import HEADER_LINE, with_verdicts
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize

# Noise threshold in standard deviations. Counts of independent sales are Poisson, so stddev = sqrt(expected count).
NOISE_DEVIATIONS = 2


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header and count its lines by status: valid, empty or the reason for rejection."""
    line = strip_carriage_return(F.col("line_text"))
    has_header = F.bool_or(
        (F.col("line_no") == HEADER_LINE) & is_header(line, SALES_SCHEMA)
    )
    lines_by_status = with_verdicts(Dataset(spark, data_dir).csv_lines()).groupBy(
        "file_name", "verdict"
    )
    counts = [
        sum_or_zero(F.when(F.col("verdict") == status, F.col("lines"))).alias(
            f"{status}_lines"
        )
        for status in LINE_STATUSES
    ]
    return (
        lines_by_status.agg(row_count("lines"), has_header.alias("header_ok"))
        .groupBy("file_name")
        .agg(F.bool_or("header_ok").alias("header_ok"), *counts)
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: null, blank and exact distinct counts, min and max values, and max string length."""
    sales_df = Dataset(spark, data_dir).sales()
    return union_all(_profile_column(sales_df, field) for field in SALES_SCHEMA)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    """Profile one column from its value counts, reading only that column."""
    is_text = field.dataType == TEXT
    value_counts_df = df.groupBy(F.col(field.name).alias("value")).agg(
        row_count("copies")
    )
    frequency = F.col("copies")
    return value_counts_df.agg(
        F.lit(field.name).alias("source_column"),
        sum_or_zero(frequency).alias("row_count"),
        sum_or_zero(F.when(F.isnull("value"), frequency)).alias("null_rows"),
        sum_or_zero(
            F.when(is_blank("value") if is_text else F.lit(False), frequency)
        ).alias("blank_rows"),
        F.count("value").alias("distinct_values"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"),
        (F.max(F.length("value")) if is_text else F.lit(None).cast("int")).alias(
            "max_length"
        ),
    )


def dim_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the branch and dealer ids that have multiple names, along with the most frequent name.

    A dimension built from distinct (id, name) pairs would give these ids multiple keys and cause join fan-out.
    """
    sales_df = Dataset(spark, data_dir).sales()
    return union_per_dimension(
        lambda dimension: find_label_conflicts(sales_df, dimension), (BRANCH, DEALER)
    )


def member_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids that differ from their canonical spelling (``usual_id``) only in surrounding spaces or ASCII case.

    Loads match ids exactly, so each variant becomes a separate member and splits the canonical member's sales. The
    canonical spelling is the most frequent one, with ties broken by the lowest id.
    """
    sales_df = Dataset(spark, data_dir).sales()

    def count_sales_by_member(dimension: Dimension) -> DataFrame:
        return sales_df.groupBy(F.col(dimension.id).alias("member_id")).agg(row_count())

    normalized_id = F.when(
        F.isnotnull("member_id"),
        F.concat_ws(":", "dimension", normalize_text("member_id")),
    )
    variants_df = materialize(
        union_per_dimension(count_sales_by_member).withColumn("family", normalized_id)
    )
    most_frequent = F.min(
        F.struct((-F.col("sale_rows")).alias("minus_rows"), "member_id")
    )
    canonical_ids_df = variants_df.groupBy("family").agg(
        most_frequent["member_id"].alias("usual_id"),
        F.max("sale_rows").alias("usual_rows"),
    )
    return (
        lookup_each(variants_df, {"family": canonical_ids_df})
        .filter("member_id != usual_id")
        .drop("family")
    )


def booking_day_volumes(
    spark: SparkSession, data_dir: str, weeks: int = 4, factor: float = 1.45
) -> DataFrame:
    """Classify the sales volume of every day in the booking date range to detect missing or duplicated extracts.

    The baseline ``usual_rows`` is the median for the same weekday over the preceding ``weeks``. ``volume`` is
    "missing" for days without sales, "low" or "high" beyond both ``factor`` and the noise threshold, and "usual"
    otherwise. The default factor is about halfway to a doubled or halved volume. Missing days at the end of the range
    indicate a future-dated sale, which would advance the watermark past all real sales.
    """
    sales_df = Dataset(spark, data_dir).sales()
    daily_counts_df = materialize(
        sales_df.groupBy("date_id")
        .agg(row_count())
        .select(day_number().alias("day"), "sale_rows")
    )
    date_spine_df = daily_counts_df.agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    ).select(F.explode("days").alias("day"))

    # There are at most 100,000 day numbers, so each weekday's window partition stays small.
    baseline_window = (
        Window.partitionBy(F.col("day") % 7).orderBy("day").rowsBetween(-weeks, -1)
    )
    median = F.expr(
        "(get(earlier, (size(earlier) - 1) div 2) + get(earlier, size(earlier) div 2)) / 2"
    )
    actual = F.col("sale_rows")
    baseline = F.col("usual_rows")
    is_noise = (actual - baseline) * (
        actual - baseline
    ) <= NOISE_DEVIATIONS**2 * baseline
    volume_status = F.when(actual == 0, "missing").when(is_noise, "usual")
    volume_status = volume_status.when(actual * factor < baseline, "low").when(
        actual > baseline * factor, "high"
    )
    return (
        date_spine_df.join(daily_counts_df, "day", "left")
        .fillna({"sale_rows": 0})
        .withColumn(
            "earlier", F.sort_array(F.collect_list("sale_rows").over(baseline_window))
        )
        .select(
            F.format_string("DT%05d", "day").alias("date_id"),
            "sale_rows",
            median.alias("usual_rows"),
        )
        .withColumn("volume", volume_status.otherwise("usual"))
    )


def duplicate_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grains shared by multiple sales, with their counts of distinct rows and amounts.

    Most grains are unique and are filtered out by counting 8-byte hashes, so full rows are compared only for the
    rest. A hash collision only adds a candidate to the exact count.
    """
    sales_df = (
        Dataset(spark, data_dir).sales().withColumn("grain_hash", row_hash(GRAIN))
    )
    is_duplicate = F.col("sale_rows") > 1
    duplicate_hashes_df = materialize(
        sales_df.groupBy("grain_hash").agg(row_count()).filter(is_duplicate)
    )
    return (
        lookup_each(sales_df, {"grain_hash": duplicate_hashes_df})
        .filter(is_duplicate)
        .groupBy(SALES_SCHEMA.names)
        .agg(row_count("copies"))
        .groupBy(*GRAIN, "revenue", "units_sold")
        .agg(F.sum("copies").alias("copies"), row_count("variants"))
        .groupBy(GRAIN)
        .agg(
            F.sum("copies").alias("sale_rows"),
            F.sum("variants").alias("distinct_rows"),
            row_count("distinct_amounts"),
            F.sum(F.col("revenue") * F.col("copies")).alias("revenue"),
        )
        .filter(is_duplicate)
    )


def model_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """List the sales priced more than ``factor`` times above or below their model's median, such as unit errors."""
    priced_df = (
        Dataset(spark, data_dir)
        .sales()
        .filter(F.isnotnull("model_id") & is_priced())
        .select(*GRAIN, "revenue", "units_sold", rev_per_unit().alias("rev_per_unit"))
    )
    medians_df = materialize(exact_medians(priced_df, "model_id", "rev_per_unit"))
    price = F.col("rev_per_unit")
    median = F.col("median")
    return (
        lookup_each(priced_df, {"model_id": medians_df})
        .filter((price > median * factor) | (price < median / factor))
        .withColumnRenamed("median", "median_price")
    )
