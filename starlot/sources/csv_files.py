"""Read sales CSV files as numbered lines, then parse each line into a typed row or reject it with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlot.functions import csv_lines
from starlot.functions.sales import row_count
from starlot.operators.joins import lookup
from starlot.schemas import (
    CSV_LINES_SCHEMA,
    FILE_POSITION_SCHEMA,
    SALES_SCHEMA,
    TEXT,
    schema,
)
from starlot.storage.scratch import materialize

BAD_LINES_SCHEMA = schema(CSV_LINES_SCHEMA, verdict=TEXT)
HEADER_LINE = 1


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the files at ``path`` as rows of ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel splits. A line's number is its position in its split plus the line count of the
    preceding splits, so no task has to read a whole file.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        F.max("place").alias("last_place"), row_count("split_lines")
    )
    last_line_no = F.sum("split_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = materialize(
        split_stats.select(
            "file_name", "split", (last_line_no - F.col("last_place")).alias("shift")
        )
    )
    numbered_lines = lookup(lines, offsets, ["file_name", "split"]).withColumn(
        "line_no", F.col("place") + F.col("shift")
    )
    return numbered_lines.select(CSV_LINES_SCHEMA.names)


def with_verdicts(lines: DataFrame) -> DataFrame:
    """Add each line's validation result as ``verdict``, which is null for the header."""
    verdict = csv_lines.classify_line(F.col("line_text"), SALES_SCHEMA)
    return lines.withColumn("verdict", F.when(F.col("line_no") != HEADER_LINE, verdict))


def parse_valid_sales(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed sales rows, keeping the file name and line number."""
    line_text = F.col("line_text")
    return (
        lines.filter(
            (F.col("line_no") != HEADER_LINE)
            & csv_lines.is_valid_line(line_text, SALES_SCHEMA)
        )
        .select(
            *FILE_POSITION_SCHEMA.names,
            csv_lines.strip_carriage_return(line_text).alias("line"),
        )
        .select(
            *FILE_POSITION_SCHEMA.names,
            csv_lines.split_fields(F.col("line")).alias("fields"),
        )
        .select(
            *FILE_POSITION_SCHEMA.names,
            *csv_lines.cast_fields(F.col("fields"), SALES_SCHEMA),
        )
    )


def get_bad_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, with their ``verdict``. Headers and empty lines are excluded."""
    return (
        with_verdicts(lines)
        .filter(~F.col("verdict").isin(csv_lines.GOOD, csv_lines.EMPTY))
        .select(BAD_LINES_SCHEMA.names)
    )
