"""Load the Silver layer by full refresh, incremental append or validated rebuild."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.operators.frames import with_lineage
from starlot.operators.silver import transform_sales, validate_sales
from starlot.plans.control import (
    RECENT_DAYS,
    has_recent_days,
    get_last_window_end,
    rows_after,
    window_batch_name,
)
from starlot.schemas import REFINED_SALES_SCHEMA, SALES_SCHEMA, TEXT, schema
from starlot.session import run_concurrently
from starlot.sources.dataset import Dataset
from starlot.sources.deliveries import list_deliveries
from starlot.storage.table import BATCH_COLUMN, Table
from starlot.storage.warehouse import FeedType, Warehouse


def rebuild_silver(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Overwrite Silver with the transformed rows of ``bronze``."""
    warehouse.silver.overwrite(
        with_lineage(transform_sales(bronze)), "rebuild", afresh=True
    )


def update_silver(warehouse: Warehouse, overwrite: bool = False) -> None:
    """Incrementally load new days from Bronze into Silver and replace Silver's lookback window.

    Silver is fully rebuilt if ``overwrite`` is set or if it was not built from the current load of Bronze.
    """
    bronze = warehouse.bronze
    silver = warehouse.silver
    batch = window_batch_name(get_last_window_end(bronze))
    reload_id = bronze.version.notes.get("reload")
    watermark = (
        None
        if overwrite or silver.version.notes.get("reload") != reload_id
        else get_last_window_end(silver)
    )
    is_full_refresh = watermark is None

    sales = transform_sales(rows_after(bronze, watermark))
    batches = {}
    if is_full_refresh or not silver.has_batch(batch):
        batches[batch] = sales.filter(F.col(BATCH_COLUMN) != RECENT_DAYS)
    if has_recent_days(bronze):
        batches[RECENT_DAYS] = sales.filter(F.col(BATCH_COLUMN) == RECENT_DAYS)
    if batches:
        retained_folders = {} if is_full_refresh else silver.version.folders
        silver.publish(
            retained_folders | silver.stage_all(batches),
            batch,
            afresh=is_full_refresh,
            reload=reload_id,
        )


def append_to_silver(warehouse: Warehouse, sales: DataFrame, batch: str) -> None:
    """Transform a batch and append it to Silver unless it is already loaded. Existing files are not modified."""
    warehouse.silver.append(with_lineage(transform_sales(sales)), batch)


def rebuild_validated_silver(warehouse: Warehouse, bronze: DataFrame) -> Table:
    """Overwrite Silver with the valid rows of ``bronze``, and the returned quarantine table with the invalid rows."""
    valid_sales, invalid_sales = validate_sales(bronze)
    quarantine = warehouse.table(
        "quarantine", "unusable_sales", schema(SALES_SCHEMA, reasons=TEXT)
    )
    run_concurrently(
        warehouse.spark,
        partial(rebuild_silver, warehouse, valid_sales),
        partial(quarantine.overwrite, invalid_sales),
    )
    return quarantine


def silver_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver with every sale plus its model category and revenue per unit, and read it back by path."""
    warehouse = Warehouse(spark, output_dir)
    rebuild_silver(warehouse, Dataset(spark, data_dir).sales())
    return warehouse.silver.read_by_path().select(REFINED_SALES_SCHEMA.names)


def silver_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver, quarantining sales that lack an id, a valid booking day or a unit count.

    Returns the quarantined sales, each with the comma-separated names of its invalid columns as ``reasons``.
    """
    return rebuild_validated_silver(
        Warehouse(spark, output_dir), Dataset(spark, data_dir).sales()
    ).read_by_name()


def silver_incremental_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each delivery to Silver incrementally, so load cost scales with delivery size rather than table size.

    Returns the full Silver table with each row's ``delivery_no`` (null for historical sales).
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.claim_for(FeedType.DELIVERIES)
    warehouse.silver.append_all(
        {
            delivery.batch: transform_sales(delivery.rows)
            for delivery in list_deliveries(data.sales(), data.increments())
        }
    )
    return warehouse.silver.read_by_name().select(
        *REFINED_SALES_SCHEMA.names, "delivery_no"
    )
