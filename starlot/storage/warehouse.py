"""Warehouse tables, with their folder layout and catalog names."""

from __future__ import annotations

import re
from enum import Enum
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlot.schemas import (
    DELIVERY_SCHEMA,
    DIMENSIONS,
    FACTS,
    INT,
    LINEAGE_SCHEMA,
    LOAD_CONTROL_SCHEMA,
    REFINED_SALES_SCHEMA,
    SALES_SCHEMA,
    TEXT,
    Dimension,
    schema,
)
from starlot.storage.files import Folder, escape_glob
from starlot.storage.periods import DEFAULT_PERIOD_DAYS, PERIOD_COLUMN
from starlot.storage.scratch import get_shared_folder
from starlot.storage.table import BATCH_COLUMN, PathTable, Table

_PARTITION_TYPES = {BATCH_COLUMN: TEXT, PERIOD_COLUMN: INT}
_STREAMS, _FEEDS = "streams", "_feeds"


class FeedType(Enum):
    """Warehouse ingestion modes. Each tracks its own progress, so mixing them would load duplicate sales."""

    WATERMARK = "watermark loads"
    SCHEDULE = "scheduled Bronze loads"
    LOOKBACK_SCHEDULE = "scheduled Bronze loads with a lookback"
    DELIVERIES = "whole deliveries"
    STREAM = "streams"


class Warehouse:
    """Tables stored at ``<path>/<layer>/<table>`` and registered in the catalog as ``<name>_<layer>.<table>``.

    All state is persisted in the folder, so a new instance or application resumes where another stopped. ``path``
    defaults to a new folder in the cluster's shared storage. ``source_name`` identifies the source's row in the control
    table. ``period_days`` sets the length of the booking periods that a new fact table is partitioned by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        name: str | None = None,
        source_name: str = "car_sales",
        period_days: int = DEFAULT_PERIOD_DAYS,
    ):
        self.spark, self.source_name = spark, source_name
        self.folder = Folder(
            spark, path or get_shared_folder(spark).new_subfolder("starlot-warehouse")
        )
        if escape_glob(self.folder.uri) != self.folder.uri:
            raise ValueError(
                f"The catalog would read {self.folder.uri!r} as a pattern; choose a plainer folder name"
            )
        self.name = name or "sales_" + sha256(self.folder.uri.encode()).hexdigest()[:12]
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(
                f"A warehouse name consists of letters, digits and underscores, unlike {self.name!r}"
            )
        self._period_days = period_days

    def table(
        self,
        layer: str,
        name: str,
        table_schema: StructType,
        partition_by: str | None = None,
    ) -> Table:
        """Return a table, optionally partitioned by ``BATCH_COLUMN`` or ``PERIOD_COLUMN``. Silver uses ``PathTable``."""
        if partition_by:
            table_schema = schema(
                table_schema, **{partition_by: _PARTITION_TYPES[partition_by]}
            )
        table_class = PathTable if layer == "silver" else Table
        return table_class(
            self.spark,
            f"{self.name}_{layer}.{name}",
            self.folder / f"{layer}/{name}",
            table_schema,
            partition_by,
        )

    @cached_property
    def load_control(self) -> Table:
        """The control table that stores the watermark of each source."""
        return self.table("control", "load_control", LOAD_CONTROL_SCHEMA)

    @cached_property
    def bronze(self) -> Table:
        """Raw sales as received from the source."""
        return self.table(
            "bronze", "sales", schema(SALES_SCHEMA, LINEAGE_SCHEMA), BATCH_COLUMN
        )

    @cached_property
    def undated_sales(self) -> Table:
        """Sales quarantined because they lack a valid ``date_id``."""
        return self.table(
            "quarantine",
            "undated_sales",
            schema(SALES_SCHEMA, LINEAGE_SCHEMA),
            BATCH_COLUMN,
        )

    @cached_property
    def silver(self) -> PathTable:
        """Sales with their derived columns, in a folder that any Parquet reader can query."""
        return self.table(
            "silver",
            "sales",
            schema(REFINED_SALES_SCHEMA, LINEAGE_SCHEMA),
            BATCH_COLUMN,
        )

    @cached_property
    def dimensions(self) -> dict[Dimension, Table]:
        return {
            dimension: self.table("gold", dimension.table, dimension.schema)
            for dimension in DIMENSIONS
        }

    @cached_property
    def facts(self) -> Table:
        """Sales facts with surrogate keys, partitioned by the period of the date that the date key references."""
        return self.table(
            "gold", "fact_sales", schema(FACTS, DELIVERY_SCHEMA), PERIOD_COLUMN
        )

    def read_dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def period_days(self, afresh: bool = False) -> int:
        """Return the fact table's period length. The value stored in its metadata takes precedence unless ``afresh``."""
        stored_days = None if afresh else self.facts.version.notes.get("period_days")
        return stored_days or self._period_days

    def claim_for(self, feed: FeedType, *, taking_over: bool = False) -> None:
        """Record the warehouse's feed type. Reject a different type unless it replaces all layers (``taking_over``)."""
        feed_files = [name for name in self.folder.children(_FEEDS) if name.isdigit()]
        current = (
            FeedType[self.folder.read_text(f"{_FEEDS}/{feed_files[-1]}")]
            if feed_files
            else None
        )
        if current not in (None, feed) and not taking_over:
            raise ValueError(
                f"This warehouse is fed by {current.value}; {feed.value} would double its sales"
            )
        if current is not feed:
            self.folder.create_text(f"{_FEEDS}/{len(feed_files):06d}", feed.name)

    def unused_folders(self) -> list[str]:
        """List the ``Table.unused_folders`` of every table in the warehouse."""
        layers = [
            layer for layer in self.folder.children() if layer not in (_STREAMS, _FEEDS)
        ]
        names = [
            (layer, name)
            for layer in layers
            for name in self.folder.children(layer)
            if not name.startswith("_")
        ]
        return [
            path
            for layer, name in names
            for path in self.table(layer, name, schema()).unused_folders()
        ]

    def stream_progress(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because it tracks what they contain."""
        return self.folder / f"{_STREAMS}/{stream_name}"
