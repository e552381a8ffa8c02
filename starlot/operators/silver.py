"""Bronze-to-Silver transformation and validation of sales."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.functions.dates import has_valid_date_id
from starlot.functions.sales import is_blank, model_category, rev_per_unit


def transform_sales(sales: DataFrame) -> DataFrame:
    """Add ``model_category`` and ``rev_per_unit``, and cast ``units_sold`` to string to match the Gold schema."""
    enriched = sales.withColumns(
        {"model_category": model_category(), "rev_per_unit": rev_per_unit()}
    )
    return enriched.withColumn("units_sold", F.col("units_sold").cast("string"))


def validate_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales into valid and invalid rows. Invalid rows list the columns that failed in ``reasons``."""
    checks = _failed_checks()
    is_invalid = reduce(or_, checks.values())
    reasons = F.concat_ws(
        ",", *(F.when(failed, column) for column, failed in checks.items())
    )
    return sales.filter(~is_invalid), sales.filter(is_invalid).withColumn(
        "reasons", reasons
    )


def _failed_checks() -> dict[str, Column]:
    """Return the failure condition for each validated column. The conditions never evaluate to null."""
    id_checks = {
        column: F.isnull(column) | is_blank(column)
        for column in ("branch_id", "dealer_id", "model_id")
    }
    return id_checks | {
        "date_id": ~has_valid_date_id(),
        "units_sold": F.isnull("units_sold") | (F.col("units_sold") == 0),
    }
