"""DDL that keeps a table's catalog entry in sync with its data folders.

A single statement switches the entry atomically, so catalog readers see either the old rows or the new ones, never
a mix. An unpartitioned table uses ``SET LOCATION``. A partitioned table consists of an external table in a separate
schema, which briefly has both old and new partitions, and a view under the public name that selects the active ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starlot.schemas import TEXT, schema

# Partition value -> its folders, relative to the table root. An unpartitioned table has the single key WHOLE_TABLE.
PartitionFolders = dict[str, list[str]]
WHOLE_TABLE = ""

# Folders are named ``write=<id>`` or ``write=<id>/<partition column>=<value>``.
WRITE_COLUMN = "write"

# Table property holding a hash of the table location, used to verify ownership of the catalog entry.
_OWNER_PROPERTY = "starlot.folder"


def flatten_folders(folders: PartitionFolders) -> list[str]:
    return [name for names in folders.values() for name in names]


def merge_folders(
    first: PartitionFolders, second: PartitionFolders
) -> PartitionFolders:
    return {
        partition: first.get(partition, []) + second.get(partition, [])
        for partition in first | second
    }


def write_of(folder: str) -> str:
    """Extract the write id from a folder name."""
    return folder.partition("/")[0].removeprefix(f"{WRITE_COLUMN}=")


class CatalogEntry:
    """The catalog entry for ``schema.table``. A missing schema is created in the table's parent folder."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: StructType,
        partition_by: str | None,
    ):
        self._spark = spark
        self._name = name
        self._location = location
        self._columns = columns
        self._partition_by = partition_by
        self._files_name = name.replace(".", "_files.")
        self._owner = sha256(location.encode()).hexdigest()
        self._pointed_at: list[str] | None = None
        self._lock = Lock()

    def point_at(self, folders: PartitionFolders) -> None:
        """Point the catalog entry at ``folders``. Every statement is safe to retry."""
        active_folders = sorted(flatten_folders(folders))
        with self._lock:
            if self._pointed_at == active_folders:
                return
            registered_folders, self._pointed_at = self._pointed_at, None
            exists = registered_folders is not None or self._exists(self._name)
            if self._partition_by:
                self._switch_view(active_folders, registered_folders, exists)
            elif exists:
                self._run(
                    f"ALTER TABLE {self._name} SET {self._location_of(active_folders[0])}"
                )
            else:
                self._create_table(
                    self._name, self._columns, self._location_of(active_folders[0])
                )
            self._pointed_at = active_folders

    def _switch_view(
        self,
        active_folders: list[str],
        registered_folders: list[str] | None,
        view_exists: bool,
    ) -> None:
        backing_table = self._files_name
        if registered_folders is None and self._exists(backing_table):
            registered_folders = [
                name
                for (name,) in self._spark.sql(
                    f"SHOW PARTITIONS {backing_table}"
                ).collect()
            ]
        elif registered_folders is None:
            clauses = f"PARTITIONED BY ({WRITE_COLUMN}, {self._partition_by}) LOCATION {_quote_sql_literal(self._location)}"
            self._create_table(
                backing_table, schema(self._columns, **{WRITE_COLUMN: TEXT}), clauses
            )

        if new_folders := sorted(
            set(active_folders).difference(registered_folders or [])
        ):
            partition_clauses = [
                f"{_format_partition_spec(folder)} {self._location_of(folder)}"
                for folder in new_folders
            ]
            self._run(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
        query = f"SELECT {', '.join(self._columns.names)} FROM {backing_table} WHERE {self._lies_in(active_folders)}"
        if view_exists:
            self._run(f"ALTER VIEW {self._name} AS {query}")
        else:
            self._create_schema_of(self._name)
            self._run(
                f"CREATE VIEW {self._name} TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{self._owner}') AS {query}"
            )
        if stale_folders := sorted(
            set(registered_folders or []).difference(active_folders)
        ):
            self._run(
                f"ALTER TABLE {backing_table} DROP IF EXISTS {', '.join(map(_format_partition_spec, stale_folders))}"
            )

    def _lies_in(self, folders: Iterable[str]) -> str:
        is_string = self._columns[self._partition_by].dataType == TEXT
        values_by_write = defaultdict(list)
        for folder in folders:
            write_id, value = (
                segment.partition("=")[2] for segment in folder.split("/")
            )
            values_by_write[_quote_sql_literal(write_id)].append(
                _quote_sql_literal(value) if is_string else value
            )
        conditions = (
            f"{WRITE_COLUMN} = {write_id} AND {self._partition_by} IN ({', '.join(values)})"
            for write_id, values in values_by_write.items()
        )
        return _build_or_predicate(list(conditions))

    def _exists(self, name: str) -> bool:
        """Return whether the table exists. Raise if it belongs to another location, so it is never modified."""
        if not self._spark.catalog.tableExists(name):
            return False
        if (
            dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                _OWNER_PROPERTY
            )
            != self._owner
        ):
            raise ValueError(
                f"The catalog's {name} does not belong to {self._location}; choose another name"
            )
        return True

    def _location_of(self, folder: str) -> str:
        return "LOCATION " + _quote_sql_literal(f"{self._location}/{folder}")

    def _create_schema_of(self, name: str) -> None:
        location = _quote_sql_literal(self._location.rpartition("/")[0])
        self._run(
            f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]} LOCATION {location}"
        )

    def _create_table(self, name: str, columns: StructType, clauses: str) -> None:
        self._create_schema_of(name)
        properties_clause = f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{self._owner}')"
        self._run(
            f"CREATE TABLE {name} ({columns.toDDL()}) USING parquet {clauses} {properties_clause}"
        )

    def _run(self, statement: str) -> None:
        self._spark.sql(statement)


def _build_or_predicate(conditions: list[str]) -> str:
    """Combine conditions into a balanced ``OR`` tree, because a chain of thousands is too deep for the analyzer."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_build_or_predicate(conditions[:middle])}) OR ({_build_or_predicate(conditions[middle:])})"


def _format_partition_spec(folder: str) -> str:
    segments = (segment.partition("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_sql_literal(value)}' for column, _, value in segments)})"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
