"""Versioned Parquet tables registered in the catalog.

Overwriting Parquet in place deletes the old rows before the new ones exist, so every write goes to a new folder.
Once the write is complete, a small version file commits it and the catalog table is pointed at it. As a result, a
failed write changes nothing, a job can overwrite the table it is reading, and input files remain available for
recomputation after an executor loss. Nothing is deleted; ``unused_folders`` lists what a retention policy may expire.

A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starlot.operators.frames import empty_frame
from starlot.operators.sizes import estimated_bytes
from starlot.session import map_concurrently, with_small_splits
from starlot.storage import batch_names
from starlot.storage.catalog import (
    WHOLE_TABLE,
    WRITE_COLUMN,
    CatalogEntry,
    PartitionFolders,
    flatten_folders,
    write_of,
)
from starlot.storage.files import Folder

# Partition column of append-based tables. Holds the name of the batch that loaded the row.
BATCH_COLUMN = "batch"

# Number of salt buckets per partition, so that several tasks write it regardless of how well its rows compress.
# The number is odd because non-empty input splits often occur at an even stride.
WRITE_PARALLELISM = 5

# Limit files by row count: duplicate rows compress to almost nothing, so a single file could hold billions.
LEAST_FILE_ROWS = 64_000
MOST_FILE_ROWS = 5_000_000
TYPICAL_ROW_BYTES = 20

# Partitioned tables hold one row per sale and are written frequently, so a higher compression ratio pays off.
PARTITION_CODEC = "zstd"

# Rows take about seven times their stored size in memory. A task can sort or group this much without spilling.
SMALL_TASK_BYTES = 32 << 20


class TableMetadata(TypedDict, total=False):
    """Load state for a table. It is committed together with the data, so the two stay consistent."""

    reload: int | None  # the full Bronze reload that the rows derive from
    unique_ids: bool  # whether the dimension's ids are known to be unique
    period_days: int  # the number of days per fact table partition
    highest_keys: dict[
        str, int | None
    ]  # the maximum inherited or retired value of each key column
    unfinished: (
        str | None
    )  # the batch of recovered sales that has not reached every layer yet
    rebuild: int  # the version at which a standalone rebuild last reassigned the dimension's keys
    dimension_rebuilds: dict[
        str, int
    ]  # per dimension table, the rebuild whose keys the facts reference


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's data folders, committed batches and metadata."""

    number: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    notes: TableMetadata = field(default_factory=TableMetadata)


class Table:
    """The catalog table ``name``, stored under ``path`` and optionally partitioned by one column of ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partition_by = partition_by
        self.folder = Folder(spark, path)
        self._catalog_entry = CatalogEntry(
            spark, name, self.folder.uri, schema, partition_by
        )
        self._offstage = self.folder
        self._version = TableVersion()
        self._last_read: tuple[int | None, DataFrame | None] = None, None

    @property
    def version(self) -> TableVersion:
        """The current version in storage, found by exponential search to avoid listing all version files."""
        version = self._version
        number, step = version.number, 1
        while step:
            found = self.folder.exists(_version_file_path(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        if number > version.number:
            version = self._version = self._stored_version(number)
        return version

    def exists(self) -> bool:
        return self.version.number > 0

    def has_batch(self, batch: str | None) -> bool:
        """Return whether this batch has been committed. Writers use it to make replays idempotent."""
        return batch in self.version.batches

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot by path, optionally limited to ``partitions``. Later writes do not affect it."""
        version = self.version
        if partitions is not None:
            return self.read_folders(
                {
                    part: version.folders[part]
                    for part in partitions
                    if part in version.folders
                }
            )
        cached_number, df = self._last_read
        if cached_number != version.number:
            _, df = self._last_read = version.number, self.read_folders(version.folders)
        return df

    def read_in_small_tasks(
        self, partitions: Iterable[str], excluded_writes: Collection[str] = ()
    ) -> DataFrame:
        """Read with input splits capped at ``SMALL_TASK_BYTES``, for steps that sort or group all rows of a task.

        Files from ``excluded_writes`` are not opened, but still count towards the estimated size.
        """
        small_split_table = type(self)(
            self._small_task_session,
            self.name,
            self.folder.uri,
            self.schema,
            self.partition_by,
        )
        df = (
            small_split_table._read_without(partitions, excluded_writes)
            if excluded_writes
            else small_split_table.read(partitions)
        )
        # The union binds the result to this table's session, while the scan keeps the other session's split size.
        return empty_frame(self.spark, self.schema).unionByName(df)

    def folders_from(
        self, writes: Collection[str], partitions: Iterable[str]
    ) -> PartitionFolders:
        """Return the live folders created by ``writes`` in the given partitions."""
        live_folders = self.version.folders
        matched = {
            part: [
                name for name in live_folders.get(part, []) if write_of(name) in writes
            ]
            for part in partitions
        }
        return {partition: names for partition, names in matched.items() if names}

    def read_by_name(self) -> DataFrame:
        """Read the table through the catalog. Returns an empty DataFrame if the table was never written."""
        self.register()
        return self.spark.table(self.name) if self.exists() else self.read()

    def read_folders(
        self, folders: PartitionFolders, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given live or staged folders."""
        schema = schema or self.schema
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.uri)
        return reader.parquet(
            *(self.folder / name for name in flatten_folders(folders))
        ).selectExpr(*schema.names)

    def overwrite(
        self,
        rows: DataFrame,
        batch: str | None = None,
        *,
        afresh: bool = False,
        **metadata: Any,
    ) -> None:
        """Replace all rows, creating the table if it is missing."""
        self.publish(self.stage(rows, batch), batch, afresh=afresh, **metadata)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append rows as a new ``BATCH_COLUMN`` partition, unless the batch is already committed."""
        if not self.has_batch(batch):
            self.replace_batch(rows, batch)

    def append_all(self, batches: Mapping[str, DataFrame]) -> None:
        """Append all uncommitted batches, staging them concurrently and committing them one at a time, in order."""
        pending = {
            batch: df for batch, df in batches.items() if not self.has_batch(batch)
        }
        for batch, folders in self.stage_all(pending).items():
            self.amend({batch: folders}, batch)

    def replace_batch(self, rows: DataFrame, batch: str) -> None:
        """Overwrite the partition of one batch, creating it if it is missing."""
        if self.partition_by != BATCH_COLUMN:
            raise ValueError(f"{self.name} is not partitioned by {BATCH_COLUMN}")
        self.amend(self.stage(rows, batch), batch, replacing=[batch])

    def amend(
        self,
        staged: PartitionFolders,
        batch: str | None = None,
        *,
        replacing: Iterable[str] = (),
        **metadata: Any,
    ) -> None:
        """Commit staged folders, keeping all existing folders except those of the partitions in ``replacing``."""
        replaced = set(replacing)
        retained = {
            partition: names
            for partition, names in self.version.folders.items()
            if partition not in replaced
        }
        updated = {
            partition: retained.get(partition, []) + names
            for partition, names in staged.items()
        }
        self.publish(retained | updated, batch, **metadata)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition that has more than ``max_folders`` folders into a single folder."""
        if fragmented := [
            partition
            for partition, names in self.version.folders.items()
            if len(names) > max_folders
        ]:
            self.amend(self.stage(self.read(fragmented)), replacing=fragmented)

    def stage(
        self,
        rows: DataFrame,
        batch: str | None = None,
        schema: StructType | None = None,
        salt_buckets: int = WRITE_PARALLELISM,
        carried: DataFrame | None = None,
    ) -> PartitionFolders:
        """Write rows to a new folder without committing them. A wider ``schema`` keeps extra columns in the files.

        ``carried`` holds additional rows read directly from the table's partitions, which therefore need no shuffle.
        """
        if carried is not None and (self.partition_by is None or batch is not None):
            raise ValueError(
                f"Rows of {self.name} can only be carried over into their own partitions"
            )
        name = f"{WRITE_COLUMN}=v{self.version.number + 1}-{uuid4().hex[:12]}"
        schema = schema or self.schema
        if self.partition_by is None:
            _create_writer(self._conform(rows, schema)).parquet(self._offstage / name)
            return {WHOLE_TABLE: [name]}
        if self.partition_by == BATCH_COLUMN and batch is not None:
            name += f"/{BATCH_COLUMN}={batch}"
            rows = self._conform(
                rows.withColumn(BATCH_COLUMN, F.lit(batch)), schema
            ).drop(BATCH_COLUMN)
            _create_writer(rows, _rows_per_core(rows)).parquet(
                self._offstage / name, compression=PARTITION_CODEC
            )
            return {batch: [name]}
        # Rebalancing gives each partition a few evenly sized files and splits a skewed salt bucket across tasks.
        salted_df = self._conform(rows, schema).withColumn(
            "_lane", F.spark_partition_id() % salt_buckets
        )
        balanced_df = salted_df.hint("rebalance", self.partition_by, "_lane").drop(
            "_lane"
        )
        if carried is not None:
            balanced_df = balanced_df.unionByName(self._conform(carried, schema))
        _create_writer(balanced_df).partitionBy(self.partition_by).parquet(
            self._offstage / name, compression=PARTITION_CODEC
        )
        prefix = f"{self.partition_by}="
        partition_folders = [
            child for child in self._offstage.children(name) if child.startswith(prefix)
        ]
        return {
            child.removeprefix(prefix): [f"{name}/{child}"]
            for child in partition_folders
        }

    def stage_all(self, batches: Mapping[str, DataFrame]) -> PartitionFolders:
        """Stage several batches concurrently."""
        return map_concurrently(
            self.spark, batches, lambda batch: self.stage(batches[batch], batch)[batch]
        )

    def publish(
        self,
        folders: PartitionFolders,
        batch: str | None = None,
        *,
        afresh: bool = False,
        **metadata: Any,
    ) -> None:
        """Commit a version with exactly these folders. Earlier batch names and metadata are kept unless ``afresh``."""
        current = self.version
        number = current.number + 1
        base = TableVersion() if afresh else current
        batches = (
            base.batches
            if batch is None or batch in base.batches
            else [*base.batches, batch]
        )
        version = TableVersion(number, folders, batches, base.notes | metadata)
        self.register()
        payload = vars(version) | {"batches": batch_names.compress_ranges(batches)}
        self.folder.create_text(
            _version_file_path(number), json.dumps(payload, indent=1)
        )
        self._version = version
        self.register()

    def register(self) -> None:
        """Point the catalog at the current version. This also completes a switch left unfinished by an interrupted job."""
        version = self.version
        if version.number:
            self._catalog_entry.point_at(version.folders)

    def unused_folders(self) -> list[str]:
        """List the paths left by failed or superseded writes. They are safe to expire while no job is running."""
        live_folders = set(flatten_folders(self.version.folders))
        unused = []
        for write in _list_write_folders(self._offstage) - live_folders:
            partitions = {
                f"{write}/{child}"
                for child in self._offstage.children(write)
                if "=" in child
            }
            unused += (
                partitions - live_folders if partitions & live_folders else [write]
            )
        return [self._offstage / name for name in sorted(unused)]

    @cached_property
    def _small_task_session(self) -> SparkSession:
        return with_small_splits(self.spark, SMALL_TASK_BYTES)

    def _read_without(
        self, partitions: Iterable[str], excluded_writes: Collection[str]
    ) -> DataFrame:
        live_folders = self.version.folders
        read_schema = StructType(
            [*self.schema, StructField(WRITE_COLUMN, StringType())]
        )
        df = self.read_folders(
            {part: live_folders[part] for part in partitions if part in live_folders},
            read_schema,
        )
        return df.filter(~F.col(WRITE_COLUMN).isin(*excluded_writes)).drop(WRITE_COLUMN)

    def _stored_version(self, number: int) -> TableVersion:
        """Load a version file. Older files store a partition's single folder as a string rather than a list."""
        payload = json.loads(self.folder.read_text(_version_file_path(number)))
        folders = {
            key: [names] if isinstance(names, str) else names
            for key, names in payload.pop("folders").items()
        }
        return TableVersion(
            folders=folders,
            batches=batch_names.expand_ranges(payload.pop("batches")),
            **payload,
        )

    def _conform(self, rows: DataFrame, schema: StructType) -> DataFrame:
        rows = rows.selectExpr(*schema.names)
        if rows.schema.simpleString() != schema.simpleString():
            raise TypeError(
                f"{self.name} holds {schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        return rows


class PathTable(Table):
    """A table whose folder contains only live data, so that any Parquet reader can query it by path.

    Writes are staged in a sibling folder, and superseded writes are moved back there before new ones are moved in.
    A path-based reader may therefore miss rows during a commit, but never reads a row twice. A DataFrame becomes
    invalid once its rows are replaced. Each write must be one complete batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        super().__init__(spark, name, path, schema, partition_by)
        parent, _, folder_name = self.folder.uri.rpartition("/")
        self._offstage = Folder(spark, f"{parent}/_{folder_name}")
        self._in_place = 0
        self._lock = Lock()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        self._move_into_place()
        return super().read(partitions)

    def read_by_path(self) -> DataFrame:
        """Read the table's folder as plain Parquet, as an external reader would."""
        self._move_into_place()
        return (
            self.spark.read.parquet(self.folder.uri)
            if self.version.folders
            else self.read()
        )

    def register(self) -> None:
        self._move_into_place()
        super().register()

    def _move_into_place(self) -> None:
        with self._lock:
            version = self.version
            if version.number != self._in_place:
                live_writes = {
                    name.partition("/")[0] for name in flatten_folders(version.folders)
                }
                existing_writes = _list_write_folders(self.folder)
                for write in existing_writes - live_writes:
                    self.folder.move(write, self._offstage)
                for write in live_writes - existing_writes:
                    self._offstage.move(write, self.folder)
                self._in_place = version.number


def _list_write_folders(folder: Folder) -> set[str]:
    return {name for name in folder.children() if name.startswith(f"{WRITE_COLUMN}=")}


def _create_writer(
    rows: DataFrame, rows_per_file: int = MOST_FILE_ROWS
) -> DataFrameWriter:
    return rows.write.option(
        "maxRecordsPerFile", min(max(rows_per_file, LEAST_FILE_ROWS), MOST_FILE_ROWS)
    )


def _rows_per_core(batch_df: DataFrame) -> int:
    """Estimate the rows per file that let the next step use all cores, even if the source is not splittable."""
    return (
        estimated_bytes(batch_df)
        // TYPICAL_ROW_BYTES
        // batch_df.sparkSession.sparkContext.defaultParallelism
    )


def _version_file_path(number: int) -> str:
    return f"_versions/{number:010d}.json"
