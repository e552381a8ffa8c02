"""Quarantine sales that are excluded from loads because they lack a valid ``date_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starlot.functions.dates import has_valid_date_id
from starlot.operators.frames import empty_frame, with_lineage
from starlot.schemas import LINEAGE_SCHEMA, SALES_SCHEMA, TEXT, schema
from starlot.sources.parquet_files import FILE_SUMMARY_SCHEMA, FileScan
from starlot.storage.table import BATCH_COLUMN, Table
from starlot.storage.warehouse import Warehouse

QUARANTINE_SCHEMA = schema(SALES_SCHEMA, LINEAGE_SCHEMA)

_FULL_SOURCE_BATCH = "source"


def source_files_table(warehouse: Warehouse) -> Table:
    """Return the control table summarizing the source files whose undated sales have been quarantined."""
    return warehouse.table("control", "source_files", FILE_SUMMARY_SCHEMA)


def recovered_sales_table(warehouse: Warehouse) -> Table:
    """Return the table of sales recovered from quarantine, with their original values and assigned date id."""
    return warehouse.table(
        "quarantine",
        "recovered_sales",
        schema(QUARANTINE_SCHEMA, given_date_id=TEXT),
        BATCH_COLUMN,
    )


def get_pending_recovery_batch(warehouse: Warehouse) -> str | None:
    """Return the recovery batch left incomplete by an interrupted replay, or None if there is none."""
    return recovered_sales_table(warehouse).version.notes.get("unfinished")


def read_file_summaries(warehouse: Warehouse) -> DataFrame | None:
    """Return the file summaries, or None if they are missing or the quarantine has since been rebuilt without them."""
    table = source_files_table(warehouse)
    is_current = table.exists() and warehouse.undated_sales.has_batch(
        _files_batch_name(table.version.number)
    )
    return table.read() if is_current else None


def quarantine_batch(warehouse: Warehouse, sales: DataFrame, batch: str) -> None:
    """Quarantine the undated sales of one delivery. Reprocessing the same batch replaces its rows."""
    warehouse.undated_sales.replace_batch(
        with_lineage(sales.filter(~has_valid_date_id())), batch
    )


def rebuild_quarantine(
    warehouse: Warehouse, undated_sales: DataFrame, batch: str = _FULL_SOURCE_BATCH
) -> None:
    """Overwrite the quarantine with all undated source sales, excluding those already recovered."""
    undated_sales = with_lineage(undated_sales).select(QUARANTINE_SCHEMA.names)
    recovered_table = recovered_sales_table(warehouse)
    if recovered_table.version.folders:
        undated_sales = undated_sales.exceptAll(
            recovered_table.read().select(QUARANTINE_SCHEMA.names)
        )
    warehouse.undated_sales.overwrite(undated_sales, batch, afresh=True)


def quarantine_new_files(
    warehouse: Warehouse, scan: FileScan, is_first_scan: bool
) -> None:
    """Quarantine the undated sales in new files before marking those files as scanned."""
    if scan.summaries is None and not is_first_scan:
        return
    files_table = source_files_table(warehouse)
    batch = _files_batch_name(files_table.version.number + 1)
    if is_first_scan or scan.starts_over:
        rebuild_quarantine(warehouse, scan.undated, batch)
    else:
        warehouse.undated_sales.replace_batch(with_lineage(scan.undated), batch)
    files_table.overwrite(
        empty_frame(warehouse.spark, FILE_SUMMARY_SCHEMA)
        if scan.summaries is None
        else scan.summaries
    )


def _files_batch_name(version: int) -> str:
    return f"files-{version}"
