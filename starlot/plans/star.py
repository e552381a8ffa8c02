"""End-to-end pipelines from the source through Bronze and Silver to the Gold star schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import replace
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.dates import has_valid_date_id
from starlot.functions.sales import row_count, sum_or_zero
from starlot.operators.dimensions import MemberRule, latest_members
from starlot.operators.facts import with_members
from starlot.operators.frames import union_all
from starlot.operators.joins import join_one_to_one
from starlot.operators.keys import KeyScheme, interleaved_keys
from starlot.operators.silver import transform_sales
from starlot.operators.windows import is_after
from starlot.plans.adoption import adopt_stored_star, adopt_table
from starlot.plans.bronze import append_window, load_pending, reload_all
from starlot.plans.control import (
    has_window_batches,
    get_last_window_end,
    rows_after,
    store_watermark,
    get_watermark,
    window_batch_name,
)
from starlot.plans.dimensions import (
    facts_have_stale_keys,
    highest_key,
    upsert_dimensions,
)
from starlot.plans.facts import fact_rows, replace_days, initialize_facts, upsert_facts
from starlot.plans.ingest import ingest_fetch, ingest_lines
from starlot.plans.quarantine import quarantine_batch
from starlot.plans.silver import update_silver
from starlot.schemas import (
    BOOKING_DATE,
    DEALER,
    DIMENSIONS,
    FACT_KEYS,
    GRAIN,
    MEASURES,
    MEMBER_COLUMNS,
    MODEL,
    Dimension,
)
from starlot.session import run_concurrently, map_concurrently
from starlot.sources.dataset import Dataset
from starlot.sources.deliveries import Delivery, list_deliveries
from starlot.sources.parquet_files import ParquetFiles
from starlot.sources.sales import FrameSource, SalesSource, conform_to_sales_schema
from starlot.storage.catalog import PartitionFolders
from starlot.storage.scratch import materialize, scratch_scope
from starlot.storage.warehouse import FeedType, Warehouse


class Step(Enum):
    """The steps of ``run_star``, in execution order."""

    BRONZE = "bronze"
    SILVER = "silver"
    DIMENSIONS = "dimensions"
    FACTS = "facts"


class RunStoppedError(Exception):
    """Raised by an ``after_step`` callback to stop a run early."""


def run_star(
    source: DataFrame | SalesSource | ParquetFiles,
    output: str | Warehouse | None,
    incremental: bool = True,
    *,
    lookback_days: int | None = None,
    reprocess: bool = False,
    keys: KeyScheme = interleaved_keys,
    members: MemberRule = latest_members,
    after_step: Callable[[Step], None] = lambda step: None,
) -> Warehouse:
    """Load sales from ``source`` through all layers of the warehouse at ``output``.

    An incremental run appends the days after the watermark to Bronze. Silver, the dimensions and then the facts each
    load only their missing days, so cost scales with the new data and an interrupted run resumes where it stopped.
    If ``incremental`` is false, all layers are overwritten. Missing tables are created in both modes.

    :param lookback_days: number of trailing days that the next incremental run reloads in every layer
    :param reprocess: overwrite Silver from all of Bronze and re-merge all sales into Gold, preserving surrogate keys
    :param keys: strategy for assigning surrogate keys to new members
    :param members: rule for choosing a label when an id has conflicting labels
    :param after_step: monitoring callback invoked after each step; may raise to stop the run
    """
    source = (
        FrameSource(conform_to_sales_schema(source))
        if isinstance(source, DataFrame)
        else source
    )
    warehouse = (
        output if isinstance(output, Warehouse) else Warehouse(source.spark, output)
    )
    bronze = warehouse.bronze
    silver = warehouse.silver
    facts = warehouse.facts
    load_window = (
        load_pending(warehouse, source, lookback_days)
        if incremental
        else reload_all(warehouse, source)
    )
    after_step(Step.BRONZE)

    update_silver(warehouse, overwrite=reprocess)
    after_step(Step.SILVER)

    batch = window_batch_name(get_last_window_end(bronze))
    reload_id = bronze.version.notes.get("reload")
    if facts.version.notes.get("reload") != reload_id or facts_have_stale_keys(
        warehouse
    ):
        rebuild_gold(
            warehouse, silver.read(), batch, reload_id, keys=keys, members=members
        )
        after_step(Step.DIMENSIONS)
    else:
        # Only whole days are merged, so each grain has all of its sales and the merge is idempotent.
        pending_df = (
            silver.read()
            if reprocess
            else rows_after(silver, get_last_window_end(facts))
        )
        force_merge = reprocess or lookback_days is not None
        upsert_dimensions(
            warehouse, pending_df, batch, again=force_merge, keys=keys, members=members
        )
        after_step(Step.DIMENSIONS)
        if lookback_days is not None and has_window_batches(facts):
            replace_days(
                warehouse, pending_df, is_after(get_last_window_end(facts)), batch
            )
        else:
            upsert_facts(warehouse, pending_df, batch, again=force_merge)
    after_step(Step.FACTS)

    store_watermark(warehouse, load_window.watermark)
    return warehouse


def rebuild_gold(
    warehouse: Warehouse,
    silver_df: DataFrame,
    batch: str | None = None,
    reload_id: int | None = None,
    *,
    keys: KeyScheme = interleaved_keys,
    members: MemberRule = latest_members,
) -> None:
    """Rebuild all five Gold tables from ``silver_df`` alone.

    All five tables are staged before any is published. New surrogate keys start above the old ones, so an old fact
    row cannot resolve to the wrong member even during publishing. The facts are published last and record the Bronze
    ``reload_id`` they were built from, so the next run detects and completes an interrupted rebuild.
    """

    def stage_dimension(dimension: Dimension) -> PartitionFolders:
        keyed_df = keys(
            members(silver_df, dimension), dimension, highest_key(warehouse, dimension)
        )
        return warehouse.dimensions[dimension].stage(keyed_df)

    staged_dims = map_concurrently(warehouse.spark, DIMENSIONS, stage_dimension)
    key_maps = {
        dim: warehouse.dimensions[dim]
        .read_folders(staged_dims[dim])
        .select(dim.id, dim.key)
        for dim in staged_dims
    }
    period_days = warehouse.period_days(afresh=True)
    staged_facts = warehouse.facts.stage(fact_rows(silver_df, key_maps, period_days))
    for dimension, folders in staged_dims.items():
        warehouse.dimensions[dimension].publish(
            folders, batch, afresh=True, unique_ids=True
        )
    warehouse.facts.publish(
        staged_facts, batch, afresh=True, period_days=period_days, reload=reload_id
    )


def load_deliveries(warehouse: Warehouse, deliveries: Iterable[Delivery]) -> None:
    """Upsert deliveries into Gold in order, including late-arriving sales: dimensions first, then facts.

    A delivery replaces existing rows with the same grain and is complete once the fact table records its batch.
    If this call creates the fact table, first-batch sales that no later delivery resends are written only once.
    """
    warehouse.claim_for(FeedType.DELIVERIES)
    pending = [
        delivery
        for delivery in deliveries
        if not warehouse.facts.has_batch(delivery.batch)
    ]
    with scratch_scope(warehouse.spark):
        _upsert_in_order(
            warehouse,
            run_concurrently(
                warehouse.spark,
                *(partial(_materialize_delivery, delivery) for delivery in pending),
            ),
        )


def _materialize_delivery(delivery: Delivery) -> Delivery:
    """Materialize a delivery's rows to avoid rescanning the shared deliveries table in each step."""
    return (
        delivery
        if delivery.number is None
        else replace(delivery, rows=materialize(delivery.rows))
    )


def _upsert_in_order(warehouse: Warehouse, deliveries: list[Delivery]) -> None:
    """Upsert deliveries in order, running each fact merge concurrently with the next delivery's dimension upsert.

    This is safe because surrogate keys never change.
    """
    silver_dfs = [
        transform_sales(delivery.rows.filter(has_valid_date_id()))
        for delivery in deliveries
    ]
    finalized = set()

    def merge_facts(silver_df: DataFrame, batch: str) -> None:
        if warehouse.facts.exists() or len(deliveries) == 1:
            upsert_facts(warehouse, silver_df, batch, settled=finalized)
        else:
            finalized.update(
                initialize_facts(warehouse, silver_df, batch, upcoming=silver_dfs[1:])
            )

    pending_fact_merges = []
    for delivery, silver_df in zip(deliveries, silver_dfs):
        run_concurrently(
            warehouse.spark,
            *pending_fact_merges,
            partial(upsert_dimensions, warehouse, silver_df, delivery.batch),
            partial(quarantine_batch, warehouse, delivery.rows, delivery.batch),
        )
        pending_fact_merges = [partial(merge_facts, silver_df, delivery.batch)]
    run_concurrently(warehouse.spark, *pending_fact_merges)


def load_csv_fetch(warehouse: Warehouse, lines_df: DataFrame, fetch_id: str) -> None:
    """Ingest one fetch of CSV files into the source table, then run a watermark load into Gold.

    Fetches are identified only by ``fetch_id``, so file names may repeat across fetches.
    Rerunning a fetch completes an interrupted run and is otherwise a no-op.
    """
    source_table = ingest_fetch(warehouse, lines_df, fetch_id)
    if not warehouse.load_control.has_batch(fetch_id):
        run_star(source_table.read(), warehouse)
        warehouse.load_control.amend({}, fetch_id)


def read_star(warehouse: Warehouse, *dimensions: Dimension) -> DataFrame:
    """Read the Gold facts by table name, joined to the ids and labels of ``dimensions`` (all four by default)."""
    dimension_dfs = {
        dimension: warehouse.dimensions[dimension].read_by_name()
        for dimension in dimensions or DIMENSIONS
    }
    return with_members(warehouse.facts.read_by_name(), dimension_dfs)


def star_initial_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a new warehouse from the source table, layer by layer.

    Returns every fact row with its surrogate keys, dimension ids and labels, and measures.
    """
    warehouse = run_star(
        Dataset(spark, data_dir).sales(), output_dir, incremental=False
    )
    return read_star(warehouse).select(*FACT_KEYS, *MEMBER_COLUMNS, *MEASURES)


def star_incremental_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Adopt the existing warehouse and run one incremental load, preserving its surrogate keys and older facts.

    Returns every resulting fact row with its surrogate keys, dimension ids and measures.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.claim_for(FeedType.WATERMARK)
    run_concurrently(
        spark,
        partial(adopt_table, warehouse.load_control, dataset.load_control()),
        partial(_bootstrap_bronze, warehouse, dataset),
        partial(adopt_stored_star, warehouse, dataset),
    )
    run_star(dataset.sales_files(), warehouse, incremental=True, reprocess=True)
    return read_star(warehouse).select(*FACT_KEYS, *GRAIN, *MEASURES)


def _bootstrap_bronze(warehouse: Warehouse, data: Dataset) -> None:
    """Backfill Bronze up to the inherited watermark if the table does not exist yet."""
    watermark = get_watermark(data.load_control(), warehouse.source_name)
    if watermark is not None and not warehouse.bronze.exists():
        append_window(
            warehouse,
            *FrameSource(data.sales().filter(F.col("date_id") <= watermark)).extract(
                None
            ),
        )


def star_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from the CSV files and aggregate its sales by booking day, dealer and model category."""
    warehouse = Warehouse(spark, output_dir)
    source_table = ingest_lines(warehouse, Dataset(spark, data_dir).csv_lines())
    run_star(source_table.read(), warehouse)
    return (
        read_star(warehouse, BOOKING_DATE, DEALER, MODEL)
        .groupBy("date_id", "dealer_id", "model_category")
        .agg(
            row_count(),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("units_sold").cast("int")).alias("units"),
        )
    )


def star_delivery_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the history and then each delivery into Gold, applying late-arriving sales, corrections and renames.

    Returns every resulting fact row with its ids, labels and measures. A restart skips completed deliveries.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    load_deliveries(warehouse, list_deliveries(dataset.sales(), dataset.increments()))
    return read_star(warehouse).select(*MEMBER_COLUMNS, *MEASURES)


def star_run_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: load the history, then interrupt the delivery load twice before completing it.

    Each restart relies only on the state in the warehouse directory. Returns each dealer's surrogate key before and
    after, with its fact row count and revenue, to verify that keys are stable and no sale was lost or duplicated.
    """
    dataset = Dataset(spark, data_dir)
    initial_warehouse = run_star(dataset.sales(), output_dir, incremental=False)
    warehouse_uri = initial_warehouse.folder.uri
    keys_before_df = (
        initial_warehouse.dimensions[DEALER]
        .read()
        .select(DEALER.id, F.col(DEALER.key).alias("key_before"))
    )

    for last_step in (Step.BRONZE, Step.DIMENSIONS):
        with suppress(RunStoppedError):
            run_star(
                dataset.all_sales(),
                warehouse_uri,
                after_step=partial(stop_after, last_step),
            )
    warehouse = run_star(dataset.all_sales(), warehouse_uri)

    facts_df = warehouse.facts.read_by_name()
    totals_df = facts_df.groupBy(DEALER.key).agg(
        row_count("fact_rows"), F.sum("revenue").alias("revenue")
    )
    dealers_df = (
        warehouse.dimensions[DEALER]
        .read_by_name()
        .filter(F.isnotnull(DEALER.id))
        .join(totals_df, DEALER.key, "left")
    )
    return dealers_df.join(keys_before_df, DEALER.id, "left").select(
        DEALER.id,
        F.isnull("key_before").alias("is_new"),
        "key_before",
        F.col(DEALER.key).alias("key_after"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        "revenue",
    )


def stop_after(last_step: Step, finished: Step) -> None:
    """Stop the run once ``last_step`` finishes. Bind ``last_step`` to use this as an ``after_step`` callback."""
    if finished is last_step:
        raise RunStoppedError(f"Stopped after {finished.value}")


def star_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discard the existing Gold tables and rebuild them from the source with new surrogate keys.

    Returns each table's row counts before and after, its dropped and added id counts, and its resulting revenue.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    adopt_stored_star(warehouse, dataset)
    old_dimension_dfs = warehouse.read_dimensions()
    old_fact_count = warehouse.facts.read().count()
    run_star(dataset.sales(), warehouse, incremental=False)

    facts_df = warehouse.facts.read_by_name()
    fact_summary_df = facts_df.agg(
        F.lit("fact_sales").alias("gold_table"),
        F.lit(old_fact_count).cast("bigint").alias("rows_before"),
        row_count("rows_after"),
        *(
            F.lit(None).cast("bigint").alias(name)
            for name in ("ids_dropped", "ids_added")
        ),
        sum_or_zero("revenue").alias("revenue_after"),
    )
    dimension_summary_dfs = [
        _summarize_dimension_changes(
            dim,
            old_dimension_dfs[dim],
            warehouse.dimensions[dim].read_by_name(),
            facts_df,
        )
        for dim in DIMENSIONS
    ]
    return union_all([*dimension_summary_dfs, fact_summary_df])


def _summarize_dimension_changes(
    dimension: Dimension, old_df: DataFrame, new_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    revenue_df = facts_df.groupBy(dimension.key).agg(F.sum("revenue").alias("revenue"))
    after_df = new_df.join(revenue_df, dimension.key, "left").select(
        dimension.id, dimension.key, "revenue"
    )
    return join_one_to_one(
        old_df.groupBy(dimension.id).agg(row_count("old_rows")),
        after_df,
        [dimension.id],
    ).agg(
        F.lit(dimension.table).alias("gold_table"),
        sum_or_zero("old_rows").alias("rows_before"),
        F.count(dimension.key).alias("rows_after"),
        F.count_if(F.isnull(dimension.key)).alias("ids_dropped"),
        F.count_if(F.isnull("old_rows")).alias("ids_added"),
        sum_or_zero("revenue").alias("revenue_after"),
    )
