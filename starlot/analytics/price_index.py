"""Monthly like-for-like price index with a fixed effect for each item (a dealer and model pair).

The model is ``log price = item effect + month effect``, fitted by least squares. There are too many item effects to
estimate directly, so they are absorbed: each item contributes a small matrix over its own months to the normal
equations for the month effects. Spark sums these matrices, leaving a system with one unknown per calendar month.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.dates import has_calendar_month, month_number, year_and_month
from starlot.functions.sales import is_priced, rev_per_unit, row_count
from starlot.operators.frames import literal_frame
from starlot.schemas import BIGINT, DOUBLE, schema
from starlot.sources.dataset import Dataset

# One row per normal-equation coefficient. sale_rows and excess are per-month values, stored on the diagonal.
TERMS_SCHEMA = schema(
    month=BIGINT, other_month=BIGINT, overlap=DOUBLE, sale_rows=DOUBLE, excess=DOUBLE
)


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index (earliest month = 100), controlling for changes in dealer and model mix.

    The index is null for months that are not connected to the base month through a chain of shared items.
    """
    terms = _build_normal_equations(Dataset(spark, data_dir).sales()).toArrow()
    index = literal_frame(
        spark,
        _solve_price_index(terms),
        schema(month=BIGINT, sale_rows=BIGINT, price_index=DOUBLE),
    )
    return index.select(*year_and_month(F.col("month")), "sale_rows", "price_index")


def _build_normal_equations(sales: DataFrame) -> DataFrame:
    """Aggregate sales into ``TERMS_SCHEMA`` rows, at most one per pair of calendar months regardless of input size."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def compute_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cells")
            month, sale_rows, log_sum = (
                field.to_numpy() for field in cells.flatten().flatten()
            )
            item_idx = cells.value_parent_indices().to_numpy()
            months, month_idx = np.unique(month, return_inverse=True)
            counts = np.zeros((batch.num_rows, len(months)))
            counts[item_idx, month_idx] = sale_rows
            item_counts = counts.sum(axis=1)
            item_means = np.bincount(item_idx, log_sum) / item_counts
            overlap = (counts / item_counts[:, None]).T @ counts
            demeaned_sums = np.bincount(
                month_idx, log_sum - sale_rows * item_means[item_idx]
            )
            i, j = np.nonzero(overlap)
            diagonal = [
                values[i] * (i == j) for values in (counts.sum(axis=0), demeaned_sums)
            ]
            yield pa.record_batch(
                [months[i], months[j], overlap[i, j], *diagonal], TERMS_SCHEMA.names
            )

    is_valid = (
        F.isnotnull("dealer_id")
        & F.isnotnull("model_id")
        & is_priced()
        & has_calendar_month()
    )
    return (
        sales.filter(is_valid)
        .groupBy("dealer_id", "model_id", month_number().alias("month"))
        .agg(row_count(), F.sum(F.log(rev_per_unit())).alias("log_sum"))
        .groupBy("dealer_id", "model_id")
        .agg(F.collect_list(F.struct("month", "sale_rows", "log_sum")).alias("cells"))
        .select("cells")
        .mapInArrow(compute_terms, TERMS_SCHEMA)
        .groupBy("month", "other_month")
        .agg(*(F.sum(name).alias(name) for name in ("overlap", "sale_rows", "excess")))
    )


def _solve_price_index(terms: pa.Table) -> list[tuple[int, int, float | None]]:
    """Return (month, row count, index) tuples, solving with the earliest month's effect fixed at 0."""
    if not terms.num_rows:
        return []
    month, other_month, overlap, sale_rows, demeaned_sums = (
        terms[name].to_numpy() for name in TERMS_SCHEMA.names
    )
    months, month_idx = np.unique(month, return_inverse=True)
    month_counts = np.bincount(month_idx, sale_rows)
    matrix = np.diag(month_counts)
    matrix[month_idx, np.searchsorted(months, other_month)] -= overlap

    connected = _connected_to_first(matrix != 0)[1:]
    effects = np.linalg.solve(
        matrix[np.ix_(connected, connected)],
        np.bincount(month_idx, demeaned_sums)[connected],
    )
    price_index = {0: 100.0} | dict(
        zip(connected.tolist(), (100 * np.exp(effects)).tolist())
    )
    return [
        (int(months[i]), int(month_counts[i]), price_index.get(i))
        for i in range(len(months))
    ]


def _connected_to_first(adjacency: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all months reachable from the first, using breadth-first search."""
    visited = np.zeros(len(adjacency), dtype=bool)
    frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        visited |= frontier
        frontier = adjacency[frontier].any(axis=0) & ~visited
    return np.flatnonzero(visited)
