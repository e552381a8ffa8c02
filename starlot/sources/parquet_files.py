"""Read sales incrementally from a growing set of Parquet files, skipping fully processed files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlot.functions.dates import has_valid_date_id, valid_date_id
from starlot.operators.frames import empty_frame, literal_frame
from starlot.operators.joins import join_one_to_one
from starlot.operators.windows import LoadWindow, max_date_id
from starlot.schemas import BOOLEAN, SALES_SCHEMA, TEXT, schema
from starlot.sources.listing import FILE_IDENTITY_SCHEMA, list_files, to_reader_path
from starlot.sources.sales import conform_to_sales_schema
from starlot.storage.files import Folder

# State tracked per file: its maximum valid ``date_id``, and whether it has sales without a valid one.
FILE_SUMMARY_SCHEMA = schema(
    FILE_IDENTITY_SCHEMA, last_date_id=TEXT, has_undated=BOOLEAN
)


@dataclass(frozen=True)
class FileScan:
    """The result of a scan: the pending ``window``, its ``sales`` and the updated file ``summaries``.

    ``summaries`` is None if no file was added, modified or deleted. ``starts_over`` is true if a tracked file was
    modified or deleted; ``undated`` then holds the undated sales of all files instead of only the new ones.
    """

    window: LoadWindow
    sales: DataFrame
    summaries: DataFrame | None
    undated: DataFrame
    starts_over: bool


@dataclass(frozen=True)
class ParquetFiles:
    """The Parquet file or folder at ``path``. A ``declared_schema`` avoids reading footers for schema inference."""

    spark: SparkSession
    path: str
    declared_schema: StructType | None = None

    def scan(self, summaries: DataFrame, watermark: str | None) -> FileScan:
        """Compare the current files with the previous ``summaries``. Only new files' date ids are read eagerly."""
        listed_files = list_files(self.spark, self.path).withColumn(
            "is_listed", F.lit(True)
        )
        files = join_one_to_one(listed_files, summaries, FILE_IDENTITY_SCHEMA.names)
        is_unchanged = F.isnotnull("has_undated") & F.isnotnull("is_listed")
        candidate_files = files.filter(
            ~is_unchanged | (F.col("last_date_id") > (watermark or ""))
        ).collect()

        new_files = self._summarize(
            [file for file in candidate_files if file["has_undated"] is None]
        )
        current_files = new_files + [
            file.asDict()
            for file in candidate_files
            if file["is_listed"] and file["has_undated"] is not None
        ]
        pending_files = [
            file
            for file in current_files
            if (file["last_date_id"] or "") > (watermark or "")
        ]
        window = LoadWindow(
            watermark, max_date_id(*(file["last_date_id"] for file in pending_files))
        )

        has_stale_summaries = not all(file["is_listed"] for file in candidate_files)
        undated_files = [file for file in new_files if file["has_undated"]]
        if has_stale_summaries:
            undated_files += files.filter(is_unchanged & F.col("has_undated")).collect()
        new_summaries = literal_frame(
            self.spark,
            [[file[name] for name in FILE_SUMMARY_SCHEMA.names] for file in new_files],
            FILE_SUMMARY_SCHEMA,
        )
        updated_summaries = (
            files.filter(is_unchanged)
            .select(FILE_SUMMARY_SCHEMA.names)
            .unionByName(new_summaries)
            if new_files or has_stale_summaries
            else None
        )
        undated_sales = self._read(undated_files).filter(~has_valid_date_id())
        return FileScan(
            window,
            window.rows_of(self._read(pending_files)),
            updated_summaries,
            undated_sales,
            has_stale_summaries,
        )

    def _summarize(self, files: list[Row]) -> list[dict]:
        """Compute each file's ``FILE_SUMMARY_SCHEMA`` fields. Each date id is validated once per file, not per row."""
        if not files:
            return []
        date_ids = (
            self._as_stored(files)
            .selectExpr("_metadata.file_path", "string(date_id) AS date_id")
            .distinct()
        )
        stats_df = date_ids.groupBy("file_path").agg(
            F.max(valid_date_id()), F.bool_or(~has_valid_date_id())
        )
        stats_by_path = {
            to_reader_path(name): stats for name, *stats in stats_df.collect()
        }
        stats = (
            stats_by_path.get(to_reader_path(file["file_name"]), (None, False))
            for file in files
        )
        return [
            file.asDict() | {"last_date_id": last_date_id, "has_undated": has_undated}
            for file, (last_date_id, has_undated) in zip(files, stats)
        ]

    def _read(self, files: list[Row | dict]) -> DataFrame:
        return (
            conform_to_sales_schema(self._as_stored(files))
            if files
            else empty_frame(self.spark, SALES_SCHEMA)
        )

    def _as_stored(self, files: list[Row | dict]) -> DataFrame:
        reader = (
            self.spark.read.schema(self.declared_schema)
            if self.declared_schema
            else self.spark.read
        )
        if Folder(self.spark, self.path).is_directory():
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(to_reader_path(file["file_name"]) for file in files))
