"""Helpers for booking date ids and calendar dates.

A valid ``date_id`` is ``DT`` followed by a day number of five ASCII digits. Only valid ids sort chronologically as
strings, so invalid ids must never be included in a load window or advance a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NUMBERS = 100_000
FIRST_YEAR, LAST_YEAR = 1900, 2099


def has_valid_date_id() -> Column:
    """Check whether ``date_id`` is valid. The result is never null, so it is safe to negate."""
    return F.expr(r"date_id IS NOT NULL AND date_id RLIKE r'\ADT[0-9]{5}\z'")


def valid_date_id() -> Column:
    """Return ``date_id`` if it is valid, otherwise null."""
    return F.when(has_valid_date_id(), F.col("date_id"))


def day_number() -> Column:
    """Return the numeric part of ``date_id`` as an integer, or null if the id is invalid."""
    return F.substring(valid_date_id(), 3, 5).cast("int")


def delivery_rank() -> Column:
    """Return an integer sort key for ``delivery_no``. Historical rows, where it is null, sort first."""
    return F.coalesce(F.col("delivery_no").cast("bigint"), F.lit(-(2**31) - 1))


def delivery_then_day() -> Column:
    """Return an integer sort key that orders by ``delivery_rank``, then by booking day with invalid ids first."""
    return delivery_rank() * (DAY_NUMBERS + 1) + F.coalesce(day_number(), F.lit(-1))


def subtract_days(date_id: str | None, days: int) -> str | None:
    """Subtract ``days`` from a valid ``date_id``. Return None if the id is None or the result precedes day 0."""
    if date_id is None or int(date_id[2:]) < days:
        return None
    return f"DT{int(date_id[2:]) - days:05d}"


def has_calendar_month() -> Column:
    """Check whether ``sale_year`` and ``sale_month`` are within their valid ranges."""
    return F.col("sale_year").between(FIRST_YEAR, LAST_YEAR) & F.col(
        "sale_month"
    ).between(1, 12)


def sale_date() -> Column:
    """Build the sale date from its year, month and day columns. Invalid or out-of-range dates become null."""
    first_of_month = F.make_date(
        "sale_year", "sale_month", F.when(has_calendar_month(), 1)
    )
    day = F.col("sale_day")
    return F.when(
        day.between(1, F.day(F.last_day(first_of_month))),
        F.date_add(first_of_month, day - 1),
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.trunc(date, "week")


def month_number() -> Column:
    """Return the number of months since year 0, so that consecutive calendar months differ by one."""
    return F.col("sale_year").cast("bigint") * 12 + F.col("sale_month") - 1


def year_and_month(months: Column) -> list[Column]:
    """Convert a ``month_number`` to ``sale_year`` and ``sale_month`` columns."""
    return [
        F.floor(months / 12).cast("int").alias("sale_year"),
        (months % 12 + 1).cast("int").alias("sale_month"),
    ]
