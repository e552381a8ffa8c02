"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. The skew factor lets AQE detect skewed partitions in shuffles of more than
# 2,000 partitions, and the local map threshold lets it use a shuffled hash join to avoid sorting small partitions.
# A small load writes a small file to each of many periods, which is faster in parallel and needs no listing job.
# Loads repeat the same query plans, so they benefit from a larger codegen cache.
SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_STEPS = 8
MAX_SPLIT_FILES = 128


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName("starlot").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_small_splits(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Return a new session with the configuration of ``spark`` and file scans capped at ``split_bytes`` per task."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-level configs cannot be set on a session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    split_bytes = min(
        split_bytes, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    new_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    new_session.conf.set(
        "spark.sql.files.openCostInBytes", split_bytes // MAX_SPLIT_FILES
    )
    return new_session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs use the cores that large ones leave idle.

    Waits for all steps to finish before returning the results or raising the first error.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``func`` concurrently to a small collection, such as the dimensions, and return results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(func, item) for item in items)))
    )
