"""Helpers for writing a stream to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starlot.storage.scratch import materialize, scratch_scope
from starlot.storage.warehouse import Warehouse

# Takes a micro-batch and its name. After a restart, Spark replays the unfinished micro-batch under the same name.
BatchHandler = Callable[[DataFrame, str], None]


def process_available(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    mode: str = "append",
) -> None:
    """Pass all new data since the last checkpoint of stream ``name`` to ``handler``, blocking until the query ends."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch_df, f"{name}-{batch_id}")

    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.stream_progress(name))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_updates(
    aggregate_df: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> None:
    """Run ``process_available`` on a streaming aggregate, passing ``handler`` the new totals of the changed groups.

    Computing a micro-batch updates the aggregation state, so it must be materialized once and in full, regardless of what
    ``handler`` does. The result is read in the warehouse's session because stateful streams disable adaptive execution.
    """
    process_available(
        aggregate_df,
        warehouse,
        name,
        lambda batch_df, batch: handler(materialize(batch_df, warehouse.spark), batch),
        "update",
    )
