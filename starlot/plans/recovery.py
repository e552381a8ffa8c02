"""Recover quarantined sales by inferring the most likely booking day from their calendar date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.sales import row_count
from starlot.operators.dimensions import latest_members, find_new_members
from starlot.operators.joins import lookup
from starlot.operators.silver import transform_sales
from starlot.plans.control import RECENT_DAYS, get_last_window_end
from starlot.plans.dimensions import get_key_map, upsert_dimensions
from starlot.plans.facts import build_keyed_facts
from starlot.plans.quarantine import (
    QUARANTINE_SCHEMA,
    recovered_sales_table,
    get_pending_recovery_batch,
)
from starlot.plans.star import read_star, run_star
from starlot.schemas import GRAIN, MEASURES, Dimension
from starlot.session import run_concurrently
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize
from starlot.storage.table import BATCH_COLUMN
from starlot.storage.warehouse import FeedType, Warehouse

CALENDAR_DATE_COLUMNS = ["sale_year", "sale_month", "sale_day"]


def get_most_frequent_date_ids(sales: DataFrame) -> DataFrame:
    """Return the most frequent ``date_id`` per complete calendar date as ``given_date_id``, the lowest on ties."""
    date_id_counts = (
        sales.dropna(subset=CALENDAR_DATE_COLUMNS)
        .groupBy(*CALENDAR_DATE_COLUMNS, "date_id")
        .agg(row_count())
    )
    most_frequent_id = F.min(F.struct(-F.col("sale_rows"), "date_id"))["date_id"]
    return date_id_counts.groupBy(CALENDAR_DATE_COLUMNS).agg(
        most_frequent_id.alias("given_date_id")
    )


def replay_quarantine(warehouse: Warehouse) -> None:
    """Infer date ids for quarantined sales and append the recovered sales to every layer.

    Date ids are inferred from Bronze rows outside the lookback window. Existing sales, member labels and the watermark
    are unchanged. Recovered sales are persisted first and removed from quarantine last, so the next run can resume an
    interrupted replay and later loads do not quarantine them again.
    """
    warehouse.claim_for(FeedType.WATERMARK)
    if get_last_window_end(warehouse.facts) != get_last_window_end(warehouse.bronze):
        raise ValueError(
            "A load has stopped midway; finish it before replaying the quarantine"
        )
    quarantine = warehouse.undated_sales
    recovered_table = recovered_sales_table(warehouse)

    batch = get_pending_recovery_batch(warehouse)
    if batch is None:
        date_id_lookup = materialize(
            get_most_frequent_date_ids(
                warehouse.bronze.read().filter(F.col(BATCH_COLUMN) != RECENT_DAYS)
            )
        )
        recoverable_sales = materialize(
            lookup(quarantine.read(), date_id_lookup, CALENDAR_DATE_COLUMNS).dropna(
                subset="given_date_id"
            )
        )
        if recoverable_sales.isEmpty():
            return
        batch = f"recovered-{recovered_table.version.number + 1}"
        recovered_table.amend(
            recovered_table.stage(recoverable_sales, batch), batch, unfinished=batch
        )

    sales = recovered_table.read([batch])
    _append_to_layers(
        warehouse, sales.withColumn("date_id", F.col("given_date_id")), batch
    )
    if not quarantine.has_batch(batch):
        remaining = (
            quarantine.read()
            .select(QUARANTINE_SCHEMA.names)
            .exceptAll(sales.select(QUARANTINE_SCHEMA.names))
        )
        quarantine.overwrite(remaining, batch)
    recovered_table.amend({}, unfinished=None)


def _append_to_layers(warehouse: Warehouse, sales: DataFrame, batch: str) -> None:
    def get_new_members(silver: DataFrame, dimension: Dimension) -> DataFrame:
        return find_new_members(
            latest_members(silver, dimension),
            get_key_map(warehouse, dimension),
            dimension,
        )

    run_concurrently(
        warehouse.spark,
        partial(warehouse.bronze.append, sales, batch),
        partial(warehouse.silver.append, transform_sales(sales), batch),
        partial(
            upsert_dimensions,
            warehouse,
            transform_sales(sales),
            batch,
            members=get_new_members,
        ),
    )
    if not warehouse.facts.has_batch(batch):
        warehouse.facts.amend(
            warehouse.facts.stage(build_keyed_facts(warehouse, transform_sales(sales))),
            batch,
        )


def star_quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales, then recover those without a valid ``date_id`` using their calendar date.

    Returns all resulting facts with their ids and measures. Sales whose date matches no loaded sale stay quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    if get_pending_recovery_batch(warehouse) is None:
        run_star(Dataset(spark, data_dir).sales_files(), warehouse)
    replay_quarantine(warehouse)
    return read_star(warehouse).select(*GRAIN, *MEASURES)
