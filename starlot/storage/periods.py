"""Partitioning by booking period, so that a load reads and rewrites only the affected date ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.functions.dates import day_number

PERIOD_COLUMN = "period"
UNDATED_PERIOD = -1

# Four weeks keeps rewrites for corrections small, while decades of sales still produce only hundreds of partitions.
DEFAULT_PERIOD_DAYS = 28

# A period is compacted into one folder when frequent loads push it past this limit. Daily loads stay below it.
MOST_PERIOD_FOLDERS = 64

# Periods already being rewritten are also compacted once they average more than this many small files.
MAX_PERIOD_FILES = 64


def period(period_days: int) -> Column:
    """Bucket ``date_id`` into periods of ``period_days`` days. Null or invalid ids map to ``UNDATED_PERIOD``."""
    return F.coalesce(
        F.floor(day_number() / period_days).cast("int"), F.lit(UNDATED_PERIOD)
    )


def collect_periods(df: DataFrame) -> list[str]:
    """Collect the distinct ``PERIOD_COLUMN`` partition values. The result size is bounded by the date range."""
    return [
        str(period_no) for (period_no,) in df.select(PERIOD_COLUMN).distinct().collect()
    ]
