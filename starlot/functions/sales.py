"""Derived columns and aggregate expressions for sales."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def model_category() -> Column:
    """Return the prefix of ``model_id`` before the first dash, or the whole id if it has no dash."""
    return F.substring_index("model_id", "-", 1)


def rev_per_unit() -> Column:
    """Return revenue per unit sold. Division by zero yields null instead of an error."""
    return F.try_divide("revenue", "units_sold")


def is_priced() -> Column:
    """Check whether revenue and units are both positive, which excludes returns and rows with missing amounts."""
    return (F.col("revenue") > 0) & (F.col("units_sold") > 0)


def parse_units_sold() -> Column:
    """Parse Gold's ``units_sold`` string as an integer; null unless it is an optional minus and one to nine digits."""
    text = F.col("units_sold")
    return F.when(text.rlike(r"\A-?[0-9]{1,9}\z"), text).cast("int")


def is_blank(column: str) -> Column:
    """Check whether the string is empty or contains only spaces. Null input returns null."""
    return F.trim(column) == ""


def normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(column), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def row_hash(columns: list[str]) -> Column:
    """Return a 64-bit hash of the columns. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))


def row_count(name: str = "sale_rows") -> Column:
    """Return a row count aggregate aliased as ``name``."""
    return F.count(F.lit(1)).alias(name)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
