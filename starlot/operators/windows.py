"""Incremental load windows: the source rows between the stored watermark and the latest booking date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.functions.dates import subtract_days, has_valid_date_id, valid_date_id
from starlot.functions.sales import row_count, sum_or_zero

# Windows of up to this many days are filtered with an IN list instead of a range predicate.
MAX_LISTED_DAYS = 400


def is_after(date_id: str | None) -> Column:
    """Return a predicate for valid date ids greater than ``date_id``, if set. The comparison is pushed down."""
    return (
        has_valid_date_id()
        if date_id is None
        else (F.col("date_id") > date_id) & has_valid_date_id()
    )


def max_date_id(*date_ids: str | None) -> str | None:
    """Return the maximum date id, ignoring None values."""
    return max((date_id for date_id in date_ids if date_id is not None), default=None)


@dataclass(frozen=True)
class LoadWindow:
    """The booking dates from ``last_load`` (exclusive) to ``current_load`` (inclusive).

    The upper bound is fixed before copying, so rows that arrive during the copy are deferred to the next load.
    """

    last_load: str | None
    current_load: str | None

    @classmethod
    def pending_in(cls, sales: DataFrame, last_load: str | None) -> LoadWindow:
        """Return the window that ends at the latest valid ``date_id`` in ``sales``."""
        return cls(
            last_load,
            sales.filter(is_after(last_load)).agg(F.max("date_id")).first()[0],
        )

    @property
    def watermark(self) -> str | None:
        """The watermark after the window is loaded. It never decreases."""
        return max_date_id(self.last_load, self.current_load)

    @property
    def is_empty(self) -> bool:
        return self.watermark == self.last_load

    def rows_of(self, sales: DataFrame) -> DataFrame:
        """Filter sales to this window.

        A single malformed id such as ``DT3456`` makes a Parquet row group's min/max statistics overlap nearly every
        range. With an IN list, the reader uses dictionary filtering and skips row groups with none of the listed days.
        """
        if self.is_empty:
            return sales.filter(F.lit(False))
        recent_days = (
            subtract_days(self.current_load, offset)
            for offset in range(MAX_LISTED_DAYS + 1)
        )
        day_literals = [
            f"'{day}'"
            for day in recent_days
            if day is not None and day > (self.last_load or "")
        ]
        if len(day_literals) <= MAX_LISTED_DAYS:
            return sales.filter(f"date_id IN ({', '.join(day_literals)})")
        return sales.filter(
            (F.col("date_id") <= self.current_load) & is_after(self.last_load)
        )


def summarize_window(sales: DataFrame, last_load: str | None) -> DataFrame:
    """Return one row with the next load's bounds and the counts of sales with pending, older and invalid date ids."""
    is_pending = is_after(last_load)
    is_valid = has_valid_date_id()

    def count_sales_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("sale_rows")))

    return (
        sales.groupBy("date_id")
        .agg(row_count())
        .agg(
            F.lit(last_load).cast("string").alias("last_load"),
            F.max(valid_date_id()).alias("current_load"),
            count_sales_where(is_pending).alias("pending_rows"),
            F.count_if(is_pending).alias("pending_dates"),
            count_sales_where(is_valid & ~is_pending).alias("older_rows"),
            count_sales_where(~is_valid).alias("invalid_rows"),
        )
    )
