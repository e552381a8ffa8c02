"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starlot.storage.files import Folder

# A thread-local Spark property, inherited by steps started with ``run_concurrently``.
_SCOPE_PROPERTY = "starlot.scratch.scope"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starlot-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` ends, or else at application exit."""
    if scope_path := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return Folder(spark, scope_path).new_subfolder(prefix)
    return get_shared_folder(spark).new_subfolder(
        f"starlot-{prefix}", remove_at_exit=True
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. DataFrames that read them must not be used afterwards."""
    sc = spark.sparkContext
    outer_scope_path = sc.getLocalProperty(_SCOPE_PROPERTY)
    with get_shared_folder(spark).temporary_subfolder("starlot-scope") as scope_path:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_path)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, *, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back with ``spark``, which defaults to the DataFrame's session.

    The copy survives executor loss. Unlike ``checkpoint()``, it is columnar and has a known size, so downstream steps
    benefit from column pruning and Spark broadcasts it only if it is actually small.
    """
    path = create_scratch_folder(df.sparkSession, "stage") + "/rows"
    df.write.parquet(path, compression=compression)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)
