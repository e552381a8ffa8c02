"""Import legacy tables written by earlier loads. Tables that already exist in the warehouse are skipped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators.facts import Dimensions, with_members
from starlot.operators.frames import with_lineage
from starlot.schemas import BOOKING_DATE, FACT_KEYS
from starlot.session import run_concurrently
from starlot.sources.dataset import Dataset
from starlot.storage.periods import PERIOD_COLUMN, UNDATED_PERIOD, period
from starlot.storage.table import Table
from starlot.storage.warehouse import Warehouse


def adopt_table(table: Table, rows: DataFrame) -> None:
    if not table.exists():
        table.overwrite(rows)


def import_gold(
    warehouse: Warehouse, dimensions: Dimensions, facts: DataFrame | None = None
) -> None:
    """Copy stored dimensions, and optionally their facts, into Gold with all keys unchanged."""
    tasks = [
        partial(adopt_table, warehouse.dimensions[dim], members)
        for dim, members in dimensions.items()
    ]
    if facts is not None and not warehouse.facts.exists():
        tasks.append(partial(_import_facts, warehouse, facts, dimensions[BOOKING_DATE]))
    run_concurrently(warehouse.spark, *tasks)


def adopt_stored_star(warehouse: Warehouse, data: Dataset) -> None:
    """Run ``import_gold`` on the five star schema tables stored in a data directory."""
    import_gold(warehouse, data.stored_dimensions(), data.stored_facts())


def _import_facts(warehouse: Warehouse, facts: DataFrame, dates: DataFrame) -> None:
    """Write the facts partitioned by period and record their maximum keys in the table metadata.

    Imported facts may contain orphan foreign keys, which must not be assigned to new dimension members. Facts written
    later take their keys from the dimensions, so this metadata avoids a fact table scan on every load.
    """
    table = warehouse.facts
    period_days = warehouse.period_days()
    periods = dates.select(BOOKING_DATE.key, period(period_days).alias(PERIOD_COLUMN))
    rows = with_lineage(with_members(facts, {BOOKING_DATE: periods})).fillna(
        {PERIOD_COLUMN: UNDATED_PERIOD}
    )
    max_keys_df = facts.agg(*(F.max(key).alias(key) for key in FACT_KEYS))
    folders, max_keys = run_concurrently(
        warehouse.spark, partial(table.stage, rows), max_keys_df.first
    )
    table.publish(folders, period_days=period_days, highest_keys=max_keys.asDict())
