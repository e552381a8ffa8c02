"""Load the Gold fact table."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.operators.dimensions import build_key_map
from starlot.operators.facts import (
    Dimensions,
    keep_latest_delivery,
    summarize_merge_effects,
    split_unmatched_sales,
    with_keys,
    with_members,
)
from starlot.operators.frames import empty_frame, union_all, with_lineage
from starlot.operators.joins import semi_join, anti_join
from starlot.operators.merges import (
    MergeRule,
    ChangeSet,
    replace_earlier_deliveries,
    replace_grains,
    upsert,
)
from starlot.operators.sieve import split_by_bloom_filter
from starlot.operators.silver import transform_sales
from starlot.operators.sizes import estimated_bytes, fits_broadcast
from starlot.plans.adoption import import_gold, adopt_stored_star
from starlot.plans.dimensions import get_key_maps, upsert_dimensions
from starlot.schemas import (
    BOOKING_DATE,
    DELIVERY_SCHEMA,
    FACT_KEYS,
    FACTS,
    GRAIN,
    LINEAGE_SCHEMA,
    MEASURES,
    REFINED_SALES_SCHEMA,
    schema,
)
from starlot.session import run_concurrently
from starlot.sources.dataset import Dataset
from starlot.storage.catalog import flatten_folders, merge_folders, write_of
from starlot.storage.periods import (
    MAX_PERIOD_FILES,
    MOST_PERIOD_FOLDERS,
    PERIOD_COLUMN,
    UNDATED_PERIOD,
    period,
    collect_periods,
)
from starlot.storage.scratch import materialize, scratch_scope
from starlot.storage.table import SMALL_TASK_BYTES, Table
from starlot.storage.warehouse import Warehouse


class AmbiguousMatchError(ValueError):
    """Raised when multiple source rows match the same target row in a strict merge."""


def fact_rows(silver: DataFrame, key_maps: Dimensions, period_days: int) -> DataFrame:
    """Add surrogate keys and the partition column to Silver sales.

    The partition depends only on the date key, so all rows of a grain share one partition and a merge can prune
    the others.
    """
    dates = key_maps[BOOKING_DATE].withColumn(PERIOD_COLUMN, period(period_days))
    return with_keys(with_lineage(silver), {**key_maps, BOOKING_DATE: dates}).fillna(
        {PERIOD_COLUMN: UNDATED_PERIOD}
    )


def build_keyed_facts(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Call ``fact_rows`` with the warehouse's key maps and period length."""
    return fact_rows(silver, get_key_maps(warehouse), warehouse.period_days())


def merge_keyed_facts(
    warehouse: Warehouse,
    facts: DataFrame,
    rule: MergeRule,
    batch: str | None = None,
    also_review: Iterable[str] = (),
    settled: Collection[str] = (),
) -> None:
    """Merge the output of ``build_keyed_facts`` into the fact table using ``rule``, creating the table if needed.

    The rule is applied to the existing partitions of the incoming rows, plus those in ``also_review``. A partition is
    rewritten only if an existing row changes; otherwise new rows are appended. Partitions are compacted once they
    exceed ``MOST_PERIOD_FOLDERS``, so file listing cost is bounded by the date range rather than the number of loads.

    ``settled`` lists earlier writes known to share no grain with the incoming rows. They are neither read nor copied.
    """
    table = warehouse.facts
    rewritten_periods = []
    rows_to_copy = None
    with scratch_scope(warehouse.spark):
        rows, target_periods = facts.select(table.schema.names), set()
        if table.version.folders:
            rows = materialize(rows, warehouse.spark)
            target_periods = table.version.folders.keys() & {
                *collect_periods(rows),
                *also_review,
            }
        if target_periods:
            in_target_periods = F.expr(
                f"{PERIOD_COLUMN} IN ({', '.join(target_periods)})"
            )
            changes = rule(
                table.read_in_small_tasks(target_periods, settled),
                rows.filter(in_target_periods),
            )
            rewritten_periods, (rows_to_repartition, rows_to_copy) = (
                changes.periods,
                _get_retained_rows(table, changes, settled),
            )
            rows = union_all(
                [rows.filter(~in_target_periods), changes.added, rows_to_repartition]
            )
        folders = merge_folders(
            table.folders_from(settled, rewritten_periods),
            table.stage(rows, carried=rows_to_copy),
        )
        table.amend(
            folders,
            batch,
            replacing=rewritten_periods,
            period_days=warehouse.period_days(),
        )
    table.compact(MOST_PERIOD_FOLDERS)


def _get_retained_rows(
    table: Table, changes: ChangeSet, settled: Collection[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split the retained rows of rewritten partitions into rows to repartition and rows to copy without a shuffle.

    A few corrections can touch every partition, so all rows are repartitioned only if the affected data is small or
    spread across many small files.
    """
    existing = table.read_in_small_tasks(changes.periods, settled)
    if not changes.periods:
        return existing, None
    max_files = (
        MAX_PERIOD_FILES * len(changes.periods)
        + estimated_bytes(existing) // SMALL_TASK_BYTES
    )
    if fits_broadcast(existing) or len(existing.inputFiles()) > max_files:
        return changes.revise(existing), None
    if fits_broadcast(changes.grains):
        return empty_frame(table.spark, table.schema), changes.revise(existing)
    candidates, unaffected = split_by_bloom_filter(existing, changes.grains, FACT_KEYS)
    return changes.revise(materialize(candidates)), unaffected


def upsert_facts(
    warehouse: Warehouse,
    silver: DataFrame,
    batch: str | None = None,
    *,
    again: bool = False,
    rule: MergeRule = replace_grains,
    settled: Collection[str] = (),
) -> None:
    """Upsert Silver sales into the fact table. Skip an already loaded ``batch`` unless ``again`` is set."""
    if again or not warehouse.facts.has_batch(batch):
        merge_keyed_facts(
            warehouse,
            build_keyed_facts(warehouse, silver),
            rule,
            batch,
            settled=settled,
        )


def initialize_facts(
    warehouse: Warehouse, silver: DataFrame, batch: str, upcoming: Iterable[DataFrame]
) -> set[str]:
    """Create the fact table from Silver sales, with a layout optimized for merging the ``upcoming`` batches.

    A few corrections can touch every partition, so sales whose grain may be redelivered go to separate folders.
    Returns the write containing all other sales. It can be passed as ``settled`` only when merging these batches.
    """
    table = warehouse.facts
    dates = warehouse.dimensions[BOOKING_DATE].read()
    with scratch_scope(warehouse.spark):
        backdated = materialize(
            semi_join(
                union_all(sales.select(GRAIN) for sales in upcoming), dates, ["date_id"]
            )
        )
        candidates, unaffected = split_by_bloom_filter(
            with_lineage(silver).select(*GRAIN, *MEASURES, *DELIVERY_SCHEMA.names),
            backdated,
            GRAIN,
        )
        unaffected_folders, candidate_folders = run_concurrently(
            warehouse.spark,
            lambda: table.stage(build_keyed_facts(warehouse, unaffected)),
            lambda: table.stage(build_keyed_facts(warehouse, materialize(candidates))),
        )
    table.amend(
        merge_folders(unaffected_folders, candidate_folders),
        batch,
        period_days=warehouse.period_days(),
    )
    return set(map(write_of, flatten_folders(unaffected_folders)))


def upsert_delivered_facts(warehouse: Warehouse, silver: DataFrame, batch: str) -> None:
    """Upsert a batch that may contain multiple or partial deliveries, keeping the latest delivery for each grain."""
    if not warehouse.facts.has_batch(batch):
        upsert_facts(
            warehouse,
            keep_latest_delivery(silver, GRAIN),
            batch,
            rule=replace_earlier_deliveries,
        )


def replace_facts(
    warehouse: Warehouse,
    silver: DataFrame,
    cleared: DataFrame,
    batch: str | None = None,
) -> None:
    """Upsert sales and delete existing facts matching ``cleared`` (a subset of key columns plus ``PERIOD_COLUMN``)."""
    rule = partial(replace_grains, cleared=cleared.drop(PERIOD_COLUMN))
    merge_keyed_facts(
        warehouse,
        build_keyed_facts(warehouse, silver),
        rule,
        batch,
        also_review=collect_periods(cleared),
    )


def replace_days(
    warehouse: Warehouse,
    silver: DataFrame,
    date_filter: Column,
    batch: str | None = None,
) -> None:
    """Overwrite the facts for days whose ``date_id`` matches ``date_filter``, which also removes cancelled sales."""
    dates = warehouse.dimensions[BOOKING_DATE].read().filter(date_filter)
    keys_to_delete = dates.select(
        BOOKING_DATE.key, period(warehouse.period_days()).alias(PERIOD_COLUMN)
    )
    replace_facts(warehouse, silver, keys_to_delete, batch)


def rejected_facts_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table of rows rejected by the latest ``merge_facts`` call."""
    return warehouse.table(
        "quarantine", "ambiguous_facts", schema(FACTS, DELIVERY_SCHEMA)
    )


def merge_facts(warehouse: Warehouse, silver: DataFrame, strict: bool = False) -> None:
    """Upsert facts with SQL ``MERGE`` semantics.

    If multiple sales match the same target row, they are quarantined. With ``strict``, ``AmbiguousMatchError`` is also
    raised and the fact table is left unchanged.
    """
    rejected = rejected_facts_table(warehouse)
    previous_version = rejected.version

    def merge(existing: DataFrame, incoming: DataFrame) -> ChangeSet:
        changes = upsert(existing, incoming)
        rejected.overwrite(changes.rejected)
        if strict and not rejected.read().isEmpty():
            raise AmbiguousMatchError(
                f"Several sales match one stored fact row; see {rejected.name}"
            )
        return changes

    upsert_facts(warehouse, silver, rule=merge)
    if rejected.version == previous_version:
        rejected.overwrite(empty_frame(warehouse.spark, rejected.schema))


def waiting_sales_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table holding the ids, measures and lineage of sales with unresolved dimension keys."""
    sale_schema = schema(
        **{name: REFINED_SALES_SCHEMA[name].dataType for name in [*GRAIN, *MEASURES]}
    )
    return warehouse.table(
        "quarantine", "waiting_sales", schema(sale_schema, LINEAGE_SCHEMA)
    )


def upsert_resolved_facts(warehouse: Warehouse, silver: DataFrame) -> None:
    """Replace facts by grain for sales whose dimension keys all resolve, and quarantine the rest.

    Sales from earlier loads stay quarantined unless their grain is redelivered. The quarantine table is committed
    last, so no sale is removed from it before reaching the fact table.
    """
    quarantine = waiting_sales_table(warehouse)
    key_maps = get_key_maps(warehouse)
    keyed_facts = fact_rows(
        with_lineage(silver).select(quarantine.schema.names),
        key_maps,
        warehouse.period_days(),
    )
    # This join feeds both tables. Recomputing it is cheaper than materializing it only if it needs no shuffle.
    matched, unmatched = split_unmatched_sales(
        keyed_facts
        if all(map(fits_broadcast, key_maps.values()))
        else materialize(keyed_facts)
    )
    pending_sales = anti_join(quarantine.read(), silver, GRAIN).unionByName(
        unmatched.select(quarantine.schema.names)
    )
    _, staged_folders = run_concurrently(
        warehouse.spark,
        partial(merge_keyed_facts, warehouse, matched, replace_grains),
        partial(quarantine.stage, pending_sales),
    )
    quarantine.publish(staged_folders)


def release_waiting_sales(warehouse: Warehouse) -> None:
    """Move quarantined sales whose dimension keys now resolve into the fact table."""
    upsert_resolved_facts(warehouse, waiting_sales_table(warehouse).read())


def backfill_facts(
    warehouse: Warehouse, silver: DataFrame, first_date_id: str, last_date_id: str
) -> None:
    """Overwrite the facts in an inclusive date range, limited to days present in the date dimension."""
    in_range = F.col("date_id").between(first_date_id, last_date_id)
    known_dates = warehouse.dimensions[BOOKING_DATE].read().filter(in_range)
    replace_days(
        warehouse,
        semi_join(silver.filter(in_range), known_dates, ["date_id"]),
        in_range,
    )


def fact_initial_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the fact table with one row per sale, replacing natural keys with the stored surrogate keys."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    import_gold(warehouse, data.stored_dimensions())
    if not warehouse.facts.exists():
        upsert_facts(warehouse, transform_sales(data.sales()))
    return warehouse.facts.read_by_name().select(FACTS.names)


def fact_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge sales into the facts by key: update unique matches, insert new rows and quarantine ambiguous matches.

    Returns the full fact table. Null keys never match, so a rerun inserts those sales again; use
    ``fact_replace_grain`` for an idempotent load.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    adopt_stored_star(warehouse, data)
    merge_facts(warehouse, transform_sales(data.sales()))
    return warehouse.facts.read_by_name().select(FACTS.names)


def fact_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``fact_merge`` and return the row counts and revenue change for each booking day.

    Sales are counted as inserted or rejected, and existing rows as updated or kept. Rows with a null or orphaned
    date key are counted under a null ``date_id``.
    """
    data = Dataset(spark, data_dir)
    key_maps = {
        dimension: build_key_map(members, dimension)
        for dimension, members in data.stored_dimensions().items()
    }
    effects = summarize_merge_effects(
        data.stored_facts(), with_keys(data.sales(), key_maps)
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in effects.columns if name not in FACT_KEYS
    ]
    totals_by_date_key = effects.groupBy(BOOKING_DATE.key).agg(*sum_exprs)
    return (
        totals_by_date_key.join(
            data.stored_dimension(BOOKING_DATE), BOOKING_DATE.key, "left"
        )
        .groupBy("date_id")
        .agg(*sum_exprs)
    )


def fact_replace_grain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace existing facts with incoming sales of the same grain. This load is idempotent.

    Sales with an id missing from its dimension are quarantined. Returns the full fact table.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    adopt_stored_star(warehouse, data)
    upsert_resolved_facts(warehouse, transform_sales(data.sales()))
    return warehouse.facts.read_by_name().select(FACTS.names)


def fact_waiting_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales that match the existing dimensions, upsert the dimensions, then retry the quarantined sales.

    Returns all resulting facts with their ids and measures.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    adopt_stored_star(warehouse, data)
    silver = transform_sales(data.sales())
    upsert_resolved_facts(warehouse, silver)
    upsert_dimensions(warehouse, silver)
    release_waiting_sales(warehouse)
    return with_members(
        warehouse.facts.read_by_name(), warehouse.read_dimensions()
    ).select(*GRAIN, *MEASURES)


def fact_range_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date_id: str = "DT02558",
    last_date_id: str = "DT02647",
) -> DataFrame:
    """Backfill a range of booking days from the source, which also removes the facts of cancelled sales.

    Returns the full fact table.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    adopt_stored_star(warehouse, data)
    backfill_facts(
        warehouse, transform_sales(data.sales()), first_date_id, last_date_id
    )
    return warehouse.facts.read_by_name().select(FACTS.names)
