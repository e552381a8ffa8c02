"""The source interface for watermark-based loads, and schema normalization for sales tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starlot.functions.dates import has_valid_date_id
from starlot.operators.windows import LoadWindow
from starlot.schemas import LINEAGE_SCHEMA, SALES_SCHEMA, schema

# Maps lowercased source system column names to the standard sales column names.
COLUMN_ALIASES = {
    "day": "sale_day",
    "month": "sale_month",
    "year": "sale_year",
    "branchname": "branch_name",
    "dealername": "dealer_name",
}


def normalize_column_name(column: str) -> str:
    return COLUMN_ALIASES.get(column.lower(), column.lower())


def conform_to_sales_schema(df: DataFrame) -> DataFrame:
    """Rename and cast the sales columns and any lineage columns to the standard schema, dropping all others."""
    source_columns = {normalize_column_name(column): column for column in df.columns}
    if missing := [name for name in SALES_SCHEMA.names if name not in source_columns]:
        raise ValueError(f"The source lacks the columns {', '.join(missing)}")
    fields = [
        field
        for field in schema(SALES_SCHEMA, LINEAGE_SCHEMA)
        if field.name in source_columns
    ]
    return df.selectExpr(
        *(
            f"CAST({source_columns[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in fields
        )
    )


class SalesSource(Protocol):
    """A cumulative sales table from which each load extracts the new booking days."""

    @property
    def spark(self) -> SparkSession:
        """The session that reads the source."""

    def extract(self, watermark: str | None) -> tuple[LoadWindow, DataFrame]:
        """Return the load window after ``watermark`` and its rows."""

    def undated(self) -> DataFrame:
        """Return the rows without a valid ``date_id``, which fall outside every load window."""


@dataclass(frozen=True)
class FrameSource:
    """Adapts a DataFrame to ``SalesSource``. Spark pushes the load window filter down to the file scan."""

    sales: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.sales.sparkSession

    def extract(self, watermark: str | None) -> tuple[LoadWindow, DataFrame]:
        window = LoadWindow.pending_in(self.sales, watermark)
        return window, window.rows_of(self.sales)

    def undated(self) -> DataFrame:
        return self.sales.filter(~has_valid_date_id())
