"""Helpers for running NumPy code in Spark tasks: shipping this package to executors and limiting batch sizes."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starlot.llm.arrays import run_starts
from starlot.operators.sizes import shuffle_partitions
from starlot.storage.files import Folder
from starlot.storage.scratch import get_shared_folder

# Keep slices small: intermediate arrays can be tens of times larger than the input text.
SLICE_BYTES = 2 << 20


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors, so it does not have to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(
        spark,
        get_shared_folder(spark).new_subfolder("starlot-code", remove_at_exit=True),
    )
    archive_name = f"{folder.uri.rpartition('/')[2]}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / archive_name)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``SLICE_BYTES`` of ``text`` each."""
    return map_batches(df, lambda batches: map(func, text_slices(batches)), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    return (
        spread(df, *keys).groupBy(*keys).applyInArrow(lambda group: func(group), schema)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so Spark does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df), *keys)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice each batch wherever the cumulative size of ``column`` crosses a multiple of ``SLICE_BYTES``.

    Row order is preserved and rows are never split.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
        for start, length in zip(starts, np.diff(starts, append=len(sizes))):
            yield batch.slice(start, length)
