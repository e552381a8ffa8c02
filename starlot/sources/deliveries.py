"""Split a source into batches in arrival order: the history, followed by numbered deliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators.frames import with_lineage

HISTORY_BATCH = "history"


@dataclass(frozen=True)
class Delivery:
    """One batch of sales. ``number`` is None for the history; ``arrived`` holds this batch and all earlier ones."""

    number: int | None
    rows: DataFrame
    arrived: DataFrame

    @property
    def batch(self) -> str:
        return delivery_batch_name(self.number)


def delivery_batch_name(delivery_no: int | None) -> str:
    """Return the batch name that tables record when they load a delivery."""
    return HISTORY_BATCH if delivery_no is None else f"delivery-{delivery_no}"


def list_deliveries(history: DataFrame, increments: DataFrame) -> list[Delivery]:
    """Return the history and each delivery in ``increments``, oldest first. Only delivery numbers are collected."""
    history, increments = with_lineage(history), with_lineage(increments)
    delivery_numbers = sorted(
        row["delivery_no"]
        for row in increments.select("delivery_no").distinct().collect()
    )
    delivery_no = F.col("delivery_no")
    return [Delivery(None, history, history)] + [
        Delivery(
            n,
            increments.filter(delivery_no == n),
            history.unionByName(increments.filter(delivery_no <= n)),
        )
        for n in delivery_numbers
    ]
