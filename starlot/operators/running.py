"""Global running totals that avoid the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlot.storage.scratch import materialize


def running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive cumulative sum column for each named amount, and return the result with the grand totals.

    Amounts must be non-null integers. ``order_by`` must be unique per row, so aggregate ties first. The rows are
    range-partitioned; each partition is summed independently and offset by the totals of the preceding partitions.
    Range bounds come from sampling, so the partitioned rows are materialized before they are read twice.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    partition_totals = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*sum_exprs).collect()
    }
    partition_ids = range(max(partition_totals, default=0) + 1)

    window_spec = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, grand_totals = {}, {}
    for name, amount in amounts.items():
        totals = [
            partition_totals[i][name] if i in partition_totals else 0
            for i in partition_ids
        ]
        *offsets, grand_totals[name] = accumulate(totals, initial=0)
        offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
        columns[name] = offset + F.sum(amount).over(window_spec)
    return partitioned.withColumns(columns).drop("_range"), grand_totals
