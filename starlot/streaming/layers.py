"""Streaming jobs that load the Bronze, Silver and Gold layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.dates import delivery_then_day, has_valid_date_id
from starlot.operators.dimensions import (
    distinct_pairs,
    labels_with_last_seen,
    get_latest_labels,
)
from starlot.operators.frames import with_lineage
from starlot.operators.joins import approx_semi_join
from starlot.plans.adoption import adopt_table
from starlot.plans.dimensions import (
    upsert_dimension,
    upsert_dimensions,
    with_prior_keys,
)
from starlot.plans.facts import upsert_delivered_facts
from starlot.plans.ingest import bad_lines_table
from starlot.plans.quarantine import quarantine_batch
from starlot.plans.silver import append_to_silver
from starlot.plans.star import read_star
from starlot.schemas import (
    BIGINT,
    DEALER,
    FACT_KEYS,
    FILE_POSITION_SCHEMA,
    GRAIN,
    MEASURES,
    REFINED_SALES_SCHEMA,
    SALES_SCHEMA,
    Dimension,
    schema,
)
from starlot.session import run_concurrently
from starlot.sources.csv_files import get_bad_lines, parse_valid_sales
from starlot.sources.dataset import CSV_TABLE, INCREMENTS_TABLE, Dataset
from starlot.sources.deliveries import HISTORY_BATCH
from starlot.storage.periods import DEFAULT_PERIOD_DAYS, period
from starlot.storage.table import BATCH_COLUMN
from starlot.storage.warehouse import FeedType, Warehouse
from starlot.streaming.runner import process_available, process_available_updates

# Name prefix of the Bronze partitions that each hold one booking period.
_DAYS_PREFIX = f"days{DEFAULT_PERIOD_DAYS}_"


def load_csv_stream(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append valid streamed CSV lines to Bronze and then to Silver, and quarantine the invalid ones."""
    quarantine = bad_lines_table(warehouse)

    def load_valid_lines(batch_df: DataFrame, batch: str) -> None:
        sales = with_lineage(parse_valid_sales(batch_df))
        warehouse.bronze.append(sales, batch)
        is_compacted = batch not in warehouse.bronze.version.folders
        append_to_silver(
            warehouse, sales if is_compacted else warehouse.bronze.read([batch]), batch
        )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        quarantine_bad_lines = partial(
            quarantine.append, get_bad_lines(batch_df), batch
        )
        run_concurrently(
            warehouse.spark,
            partial(load_valid_lines, batch_df, batch),
            quarantine_bad_lines,
        )

    warehouse.claim_for(FeedType.STREAM)
    process_available(lines, warehouse, "csv", process_batch)


def append_deduplicated_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Deduplicate streamed sales and append those that are not already in Bronze.

    Bronze serves as the deduplication state. Duplicates can arrive at any time, so a state store would need a second
    copy of every row ever seen. Duplicates share a booking day, so a micro-batch is checked against its own periods only.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        batch_partitions = {
            name
            for (name,) in batch_df.select(_period_partition()).distinct().collect()
        }
        partitions_to_scan = [
            name
            for name in warehouse.bronze.version.folders
            if name in batch_partitions or not name.startswith(_DAYS_PREFIX)
        ]
        new_sales = (
            approx_semi_join(
                warehouse.bronze.read(partitions_to_scan), batch_df, SALES_SCHEMA.names
            )
            .select(*SALES_SCHEMA.names, F.lit(True).alias("is_stored"))
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy(SALES_SCHEMA.names)
            .agg(
                F.count("is_stored").alias("stored_copies"),
                F.min("delivery_no").alias("delivery_no"),
            )
            .filter(F.col("stored_copies") == 0)
        )
        append_by_period(warehouse, new_sales, batch)

    warehouse.claim_for(FeedType.STREAM)
    process_available(with_lineage(sales), warehouse, "first_arrivals", process_batch)


def append_by_period(warehouse: Warehouse, sales: DataFrame, batch: str) -> None:
    """Append a batch to Bronze, partitioned by booking period, unless it is already committed."""
    bronze = warehouse.bronze
    if not bronze.has_batch(batch):
        bronze.amend(
            bronze.stage(
                with_lineage(sales).withColumn(BATCH_COLUMN, _period_partition())
            ),
            batch,
        )


def _period_partition() -> Column:
    return F.concat(F.lit(_DAYS_PREFIX), period(DEFAULT_PERIOD_DAYS).cast("string"))


def upsert_dimension_stream(
    warehouse: Warehouse, dimension: Dimension, sales: DataFrame
) -> None:
    """Upsert members from streamed deliveries into a renamable dimension.

    The streaming state holds each id's latest label, ordered by delivery, booking day and label text, so an
    out-of-order row cannot restore an outdated name.
    """
    sort_key = F.struct(delivery_then_day().alias("recency"), dimension.label)
    members = sales.groupBy(dimension.id).agg(
        F.max(sort_key)[dimension.label].alias(dimension.label)
    )
    process_available_updates(
        members,
        warehouse,
        dimension.table,
        partial(upsert_dimension, warehouse, dimension),
    )


def load_star_stream(warehouse: Warehouse, sales: DataFrame) -> None:
    """Append streamed deliveries to Silver, and upsert them from there into the dimensions and then the facts.

    Spark cannot prune the columns of a micro-batch, so each step reads only the columns it needs from Silver. Names and
    facts come from the latest delivery that contains them, regardless of file arrival order.
    """
    get_members = partial(_with_latest_names, warehouse)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        run_concurrently(
            warehouse.spark,
            partial(
                append_to_silver, warehouse, batch_df.filter(has_valid_date_id()), batch
            ),
            partial(quarantine_batch, warehouse, batch_df, batch),
        )
        silver = warehouse.silver.read([batch])
        upsert_dimensions(warehouse, silver, batch, members=get_members)
        upsert_delivered_facts(warehouse, silver, batch)

    warehouse.claim_for(FeedType.STREAM)
    process_available(sales, warehouse, "star", process_batch)


def _with_latest_names(
    warehouse: Warehouse, silver: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members with their latest names across all micro-batches, tracking recency in a control table."""
    if not dimension.renamable:
        return distinct_pairs(silver, dimension)
    table = warehouse.table(
        "control",
        f"{dimension.name}_names",
        schema(dimension.attribute_schema, last_seen=BIGINT),
    )
    batch_labels = labels_with_last_seen(silver, dimension, delivery_then_day)
    table.overwrite(
        get_latest_labels(table.read().unionByName(batch_labels), dimension)
    )
    return table.read().drop("last_seen")


def stream_csv_to_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each new CSV line into Bronze and Silver exactly once. Returns Silver with each row's source file position."""
    warehouse = Warehouse(spark, output_dir)
    load_csv_stream(warehouse, Dataset(spark, data_dir).stream(CSV_TABLE))
    return warehouse.silver.read_by_name().select(
        *FILE_POSITION_SCHEMA.names, *REFINED_SALES_SCHEMA.names
    )


def stream_first_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed Bronze with the sales history, then stream the deliveries into it, dropping duplicates.

    Returns the sales that the stream has added.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.claim_for(FeedType.STREAM)
    append_by_period(warehouse, dataset.sales(), HISTORY_BATCH)
    append_deduplicated_sales(warehouse, dataset.stream(INCREMENTS_TABLE))
    return (
        warehouse.bronze.read_by_name()
        .filter(F.isnotnull("delivery_no"))
        .select(SALES_SCHEMA.names)
    )


def stream_dim_dealer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert dealers from streamed deliveries into the stored dimension.

    Returns the dimension; ``prior_key`` holds the key of pre-existing rows and is null for inserted ones.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.dimensions[DEALER]
    stored_dealers = dataset.stored_dimension(DEALER)
    adopt_table(table, stored_dealers)
    upsert_dimension_stream(warehouse, DEALER, dataset.stream(INCREMENTS_TABLE))
    return with_prior_keys(table.read_by_name(), stored_dealers, DEALER)


def stream_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and maintain the star schema from streamed deliveries. Returns the facts with their keys and ids."""
    warehouse = Warehouse(spark, output_dir)
    load_star_stream(warehouse, Dataset(spark, data_dir).stream(INCREMENTS_TABLE))
    return read_star(warehouse).select(*FACT_KEYS, *GRAIN, *MEASURES)
