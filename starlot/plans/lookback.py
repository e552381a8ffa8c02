"""Jobs that reprocess a lookback window of recent booking days to capture late-arriving sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.operators.joins import lookup
from starlot.operators.windows import LoadWindow
from starlot.plans.bronze import reload_recent_days
from starlot.plans.control import RUN_LOG_SCHEMA, LogEntry, run_pending_deliveries
from starlot.plans.star import read_star, run_star
from starlot.schemas import MEASURES, MEMBER_COLUMNS, SALES_SCHEMA
from starlot.sources.dataset import Dataset
from starlot.sources.deliveries import Delivery, list_deliveries
from starlot.storage.table import BATCH_COLUMN
from starlot.storage.warehouse import FeedType, Warehouse


def bronze_lookback_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback_days: int = 30,
) -> DataFrame:
    """Load each delivery, reprocessing the last ``lookback_days`` to capture late-arriving sales.

    Returns the delivered rows that reached Bronze; ``recovered`` flags those a watermark-only load would have missed.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def load_delivery(delivery: Delivery, previous_run: LogEntry) -> LogEntry:
        watermark = LoadWindow.pending_in(
            delivery.rows, previous_run["current_load"]
        ).watermark
        reload_recent_days(warehouse, delivery.arrived, watermark, lookback_days)
        return {"current_load": watermark}

    warehouse.claim_for(FeedType.LOOKBACK_SCHEDULE)
    run_log = warehouse.table("control", "lookback_runs", RUN_LOG_SCHEMA, BATCH_COLUMN)
    run_pending_deliveries(
        warehouse,
        run_log,
        list_deliveries(data.sales(), data.increments()),
        load_delivery,
    )
    delivered_sales = warehouse.bronze.read_by_name().filter(F.isnotnull("delivery_no"))
    is_recovered = F.coalesce(F.col("date_id") <= F.col("last_load"), F.lit(False))
    return lookup(
        delivered_sales,
        run_log.read().select("delivery_no", "last_load"),
        ["delivery_no"],
    ).select(*SALES_SCHEMA.names, "delivery_no", is_recovered.alias("recovered"))


def star_lookback_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback_days: int = 30,
) -> DataFrame:
    """Build the star schema from historical sales, then load all deliveries in one run with a ``lookback_days`` window.

    Returns all resulting facts with their ids, labels and measures.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.load_control.exists():
        run_star(data.sales(), warehouse, lookback_days=lookback_days)
    run_star(data.all_sales(), warehouse, lookback_days=lookback_days)
    return read_star(warehouse).select(*MEMBER_COLUMNS, *MEASURES)
