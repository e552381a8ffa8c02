"""Report tables maintained by streaming jobs.

No job uses an event-time watermark, because sales can arrive months late and must still be counted. The state holds
one row per report row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.dates import sale_date, week_start
from starlot.functions.sales import model_category, row_count
from starlot.operators.facts import Dimensions
from starlot.operators.frames import union_per_dimension
from starlot.operators.joins import anti_join
from starlot.schemas import BIGINT, INT, TEXT, schema
from starlot.sources.dataset import INCREMENTS_TABLE, SALES_TABLE, Dataset
from starlot.storage.table import Table
from starlot.storage.warehouse import Warehouse
from starlot.streaming.runner import process_available, process_available_updates

UNKNOWN_MEMBERS_SCHEMA = schema(
    dimension=TEXT,
    member_id=TEXT,
    first_delivery_no=INT,
    last_delivery_no=INT,
    sale_rows=BIGINT,
    revenue=BIGINT,
)


def maintain_report(
    warehouse: Warehouse, name: str, aggregate_df: DataFrame, group_columns: list[str]
) -> Table:
    """Upsert a streaming aggregate into the report table ``name``. Totals are overwritten, so replays are idempotent."""
    table = warehouse.table("reports", name, schema(aggregate_df.schema))

    def upsert_batch(updates_df: DataFrame, batch: str) -> None:
        table.overwrite(
            anti_join(table.read(), updates_df, group_columns).unionByName(updates_df)
        )

    process_available_updates(aggregate_df, warehouse, name, upsert_batch)
    return table


def track_unknown_members(
    warehouse: Warehouse, sales: DataFrame, dimensions: Dimensions
) -> Table:
    """Maintain a table of the streamed ids that are missing from the dimensions.

    Each micro-batch is read once and pre-aggregated to one row per id before any shuffle. The table is the only state,
    so nothing is stored for known ids, which are the vast majority.
    """
    table = warehouse.table("reports", "unknown_members", UNKNOWN_MEMBERS_SCHEMA)
    aggregations = [
        F.min("first_delivery_no").alias("first_delivery_no"),
        F.max("last_delivery_no").alias("last_delivery_no"),
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("revenue").alias("revenue"),
    ]
    key_columns = ["dimension", "member_id"]
    known_members = union_per_dimension(
        lambda dim: dimensions[dim].select(F.col(dim.id).alias("member_id")), dimensions
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if not table.has_batch(batch):
            unknown_members = (
                batch_df.groupBy(key_columns)
                .agg(*aggregations)
                .join(known_members.distinct(), key_columns, "left_anti")
            )
            table.overwrite(
                table.read()
                .unionByName(unknown_members)
                .groupBy(key_columns)
                .agg(*aggregations),
                batch,
            )

    delivery_no = F.col("delivery_no")
    metrics = {
        "first_delivery_no": delivery_no,
        "last_delivery_no": delivery_no,
        "sale_rows": F.lit(1),
    }
    id_columns = [F.col(dimension.id).alias(dimension.name) for dimension in dimensions]
    unpivoted_df = (
        sales.withColumns(metrics)
        .unpivot([*metrics, "revenue"], id_columns, *key_columns)
        .filter(F.isnotnull("member_id"))
    )
    process_available(unpivoted_df, warehouse, "unknown_members", process_batch)
    return table


def stream_units_by_year_branch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain sale counts and units sold per year and branch name from the sales stream."""
    group_columns = ["sale_year", "branch_name"]
    sales = Dataset(spark, data_dir).stream(SALES_TABLE)
    totals = sales.groupBy(group_columns).agg(
        row_count(), F.sum("units_sold").cast("double").alias("total_units_sold")
    )
    return maintain_report(
        Warehouse(spark, output_dir), "live_units_by_year_branch", totals, group_columns
    ).read_by_name()


def stream_weekly_category_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain sale counts, units and revenue per calendar week and model category. Late rows update their sale week."""
    group_columns = {
        "week_start": week_start(sale_date()),
        "model_category": model_category(),
    }
    totals = (
        Dataset(spark, data_dir)
        .stream(INCREMENTS_TABLE)
        .withColumns(group_columns)
        .filter(F.isnotnull("week_start"))
        .groupBy(*group_columns)
        .agg(
            row_count(),
            F.sum("units_sold").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return maintain_report(
        Warehouse(spark, output_dir), "weekly_category_sales", totals, [*group_columns]
    ).read_by_name()


def stream_unknown_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List delivered ids that have no surrogate key in Gold, with their first and last delivery and affected revenue."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return track_unknown_members(
        warehouse, dataset.stream(INCREMENTS_TABLE), dataset.stored_dimensions()
    ).read_by_name()
