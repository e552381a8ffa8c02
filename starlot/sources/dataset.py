"""Input tables for the built-in jobs, stored as ``<name>.parquet`` files or folders in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlot.schemas import (
    CSV_LINES_SCHEMA,
    DELIVERY_SCHEMA,
    DIMENSIONS,
    FACTS,
    LOAD_CONTROL_SCHEMA,
    SALES_SCHEMA,
    Dimension,
    schema,
)
from starlot.sources.parquet_files import ParquetFiles

SALES_TABLE = "car_sales"
INCREMENTS_TABLE = "car_sales_increments"
CSV_TABLE = "car_sales_csv"

TABLE_SCHEMAS = {
    SALES_TABLE: SALES_SCHEMA,
    INCREMENTS_TABLE: schema(SALES_SCHEMA, DELIVERY_SCHEMA),
    CSV_TABLE: CSV_LINES_SCHEMA,
    "load_control": LOAD_CONTROL_SCHEMA,
    "stored_fact_sales": FACTS,
    **{f"stored_{dimension.table}": dimension.schema for dimension in DIMENSIONS},
}

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
MICRO_BATCH_BYTES = 256 << 30


class Dataset:
    """Reads each input table with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def read(self, table: str) -> DataFrame:
        return self._spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self._data_dir}/{table}.parquet"
        )

    def stream(self, table: str) -> DataFrame:
        """Read the table as a file stream. Using a glob pattern lets the path be a single file or a folder."""
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxBytesPerTrigger", MICRO_BATCH_BYTES
        )
        return reader.parquet(f"{self._data_dir}/{{{table}.parquet}}")

    def sales(self) -> DataFrame:
        """Read the source sales table."""
        return self.read(SALES_TABLE)

    def sales_files(self) -> ParquetFiles:
        """Return the sales table as a file source, for loads that track processed files."""
        return ParquetFiles(
            self._spark, f"{self._data_dir}/{SALES_TABLE}.parquet", SALES_SCHEMA
        )

    def increments(self) -> DataFrame:
        """Read the incremental sales, which arrive in numbered deliveries."""
        return self.read(INCREMENTS_TABLE)

    def all_sales(self) -> DataFrame:
        """Return the union of the source sales table and all deliveries."""
        return self.sales().unionByName(self.increments(), allowMissingColumns=True)

    def csv_lines(self) -> DataFrame:
        """Read the CSV data awaiting ingestion, one row per line."""
        return self.read(CSV_TABLE)

    def load_control(self) -> DataFrame:
        """Read the watermarks recorded by previous loads."""
        return self.read("load_control")

    def stored_dimension(self, dimension: Dimension) -> DataFrame:
        """Read a Gold dimension written by previous loads."""
        return self.read(f"stored_{dimension.table}")

    def stored_dimensions(self, *dimensions: Dimension) -> dict[Dimension, DataFrame]:
        """Read the given stored dimensions, or all four by default."""
        return {
            dimension: self.stored_dimension(dimension)
            for dimension in dimensions or DIMENSIONS
        }

    def stored_facts(self) -> DataFrame:
        """Read the Gold fact table written by previous loads."""
        return self.read("stored_fact_sales")
