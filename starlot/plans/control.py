"""Load state tracking: the watermark, the windows ingested by each table, and run logs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators.frames import literal_frame
from starlot.operators.windows import max_date_id
from starlot.schemas import INT, LOAD_CONTROL_SCHEMA, TEXT, schema
from starlot.sources.deliveries import Delivery
from starlot.storage.table import BATCH_COLUMN, Table
from starlot.storage.warehouse import Warehouse

RUN_LOG_SCHEMA = schema(run_no=INT, delivery_no=INT, last_load=TEXT, current_load=TEXT)

# The Bronze and Silver partition for days that a lookback will reprocess. All other days are final.
RECENT_DAYS = "recent-days"

_WINDOW_PREFIX = "through-"

LogEntry = dict[str, Any]


def get_watermark(load_control: DataFrame, source_name: str) -> str | None:
    """Return the maximum ``date_id`` loaded from the source, or None if it has never been loaded."""
    row = load_control.filter(F.col("source_name") == source_name).first()
    return row["last_load"] if row else None


def read_watermark(warehouse: Warehouse) -> str | None:
    return get_watermark(warehouse.load_control.read(), warehouse.source_name)


def store_watermark(warehouse: Warehouse, watermark: str | None) -> None:
    """Set the watermark of the warehouse's source. This is a load's last step, so an interrupted load is retried."""
    table = warehouse.load_control
    if not table.exists() or read_watermark(warehouse) != watermark:
        other_sources = table.read().filter(
            F.col("source_name") != warehouse.source_name
        )
        current_source = literal_frame(
            warehouse.spark, [(warehouse.source_name, watermark)], LOAD_CONTROL_SCHEMA
        )
        table.overwrite(other_sources.unionByName(current_source))


def window_batch_name(watermark: str | None) -> str:
    """Return the batch name for the load window that ends at ``watermark``."""
    return _WINDOW_PREFIX + (watermark or "")


def get_last_window_end(table: Table) -> str | None:
    """Return the end of the table's last ingested window. It is committed with the rows, so it is always in sync."""
    return max_date_id(*map(_parse_window_end, table.version.batches))


def has_window_batches(table: Table) -> bool:
    """Return whether the table has ingested a batch from a watermark-based load."""
    return any(batch.startswith(_WINDOW_PREFIX) for batch in table.version.batches)


def has_recent_days(table: Table) -> bool:
    return RECENT_DAYS in table.version.folders


def rows_after(table: Table, watermark: str | None) -> DataFrame:
    """Read the table's rows after ``watermark``. Partitions of earlier windows are pruned before file listing."""
    if watermark is None:
        return table.read()
    window_ends = {
        partition: _parse_window_end(partition) for partition in table.version.folders
    }
    partitions_to_read = [
        partition
        for partition, end in window_ends.items()
        if end is None or end > watermark
    ]
    return table.read(partitions_to_read).filter(F.col("date_id") > watermark)


def _parse_window_end(batch: str) -> str | None:
    return (
        (batch.removeprefix(_WINDOW_PREFIX) or None)
        if batch.startswith(_WINDOW_PREFIX)
        else None
    )


def run_pending_deliveries(
    warehouse: Warehouse,
    log: Table,
    deliveries: Iterable[Delivery],
    run: Callable[[Delivery, LogEntry], LogEntry],
) -> None:
    """Call ``run(delivery, previous_entry)`` for each delivery not yet logged, and append its result to the log.

    The log has the ``RUN_LOG_SCHEMA`` columns and may have others. Each run starts from the previous run's
    ``current_load``, so a single write commits the run and advances its watermark. The final watermark is also stored
    as the warehouse's watermark.
    """
    entry_schema = schema(
        **{
            field.name: field.dataType
            for field in log.schema
            if field.name != BATCH_COLUMN
        }
    )
    last_row = log.read(log.version.batches[-1:]).first()
    previous = last_row.asDict() if last_row else dict.fromkeys(entry_schema.names)
    for delivery in deliveries:
        if log.has_batch(delivery.batch):
            continue
        entry = run(delivery, previous)
        entry |= {
            "run_no": log.version.number,
            "delivery_no": delivery.number,
            "last_load": previous["current_load"],
        }
        log.append(
            literal_frame(
                log.spark, [[entry[name] for name in entry_schema.names]], entry_schema
            ),
            delivery.batch,
        )
        previous = entry
    store_watermark(warehouse, previous["current_load"])
