"""Helpers for creating and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlot.schemas import DIMENSIONS, LINEAGE_SCHEMA, Dimension


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a local relation from a few rows. Using Arrow gives it a known size and avoids starting Python workers."""
    if not rows:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), schema=to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins against it are eliminated from the plan."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).where("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_per_dimension(
    build: Callable[[Dimension], DataFrame],
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Union the results of ``build`` for each dimension, with the dimension name as the first column."""
    return union_all(
        build(dim).select(F.lit(dim.name).alias("dimension"), "*") for dim in dimensions
    )


def with_lineage(sales: DataFrame) -> DataFrame:
    """Add any missing lineage columns as nulls."""
    missing_fields = [
        field for field in LINEAGE_SCHEMA if field.name not in sales.columns
    ]
    return sales.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
