"""Roll back a faulty delivery from the star schema. Silver keeps all deliveries, so overwritten rows can be restored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.dates import delivery_rank, delivery_then_day, has_valid_date_id
from starlot.operators.dimensions import latest_members, update_labels
from starlot.operators.facts import keep_latest_delivery, with_keys, with_members
from starlot.operators.joins import lookup, semi_join, anti_join
from starlot.operators.silver import transform_sales
from starlot.plans.dimensions import highest_key, get_key_maps, upsert_dimensions
from starlot.plans.facts import build_keyed_facts, replace_facts, upsert_facts
from starlot.plans.quarantine import quarantine_batch
from starlot.schemas import (
    BRANCH,
    DEALER,
    DIMENSIONS,
    FACT_KEYS,
    GRAIN,
    LINEAGE_SCHEMA,
    MEASURES,
    REFINED_SALES_SCHEMA,
    Dimension,
    schema,
)
from starlot.session import run_concurrently, map_concurrently
from starlot.sources.dataset import Dataset
from starlot.sources.deliveries import Delivery, list_deliveries, delivery_batch_name
from starlot.storage.periods import PERIOD_COLUMN
from starlot.storage.scratch import materialize
from starlot.storage.table import BATCH_COLUMN, Table
from starlot.storage.warehouse import FeedType, Warehouse

_SALE_COLUMNS = [*GRAIN, *MEASURES, "delivery_no"]

_get_latest_delivered_members = partial(latest_members, recency=delivery_then_day)


def withdrawn_sales_table(warehouse: Warehouse) -> Table:
    """Return the table that archives the Silver rows of rolled-back deliveries."""
    return warehouse.table(
        "quarantine",
        "withdrawn_sales",
        schema(REFINED_SALES_SCHEMA, LINEAGE_SCHEMA),
        BATCH_COLUMN,
    )


def load_backlog(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> None:
    """Append deliveries to Silver and merge pending ones into Gold in one pass, equivalent to loading them in order."""
    warehouse.claim_for(FeedType.DELIVERIES)
    warehouse.silver.append_all(
        {
            delivery.batch: transform_sales(delivery.rows.filter(has_valid_date_id()))
            for delivery in deliveries
        }
    )
    pending = {
        delivery.batch: delivery.rows
        for delivery in deliveries
        if not warehouse.facts.has_batch(delivery.batch)
    }
    if not pending:
        return
    (first_batch, *later_batches), silver = pending, warehouse.silver.read(pending)

    def quarantine_undated_sales() -> None:
        for batch, rows in pending.items():
            quarantine_batch(warehouse, rows, batch)

    *_, latest_sales = run_concurrently(
        warehouse.spark,
        quarantine_undated_sales,
        partial(
            upsert_dimensions, warehouse, silver, members=_get_latest_delivered_members
        ),
        partial(keep_latest_delivery, silver, GRAIN),
    )
    upsert_facts(warehouse, latest_sales, first_batch)
    # Mark batches as loaded oldest first, so a retry re-merges only the latest deliveries, which is idempotent.
    for batch in later_batches:
        warehouse.facts.amend({}, batch)


def roll_back_delivery(warehouse: Warehouse, delivery_no: int) -> DataFrame:
    """Remove a delivery from Silver and Gold and restore the rows it overwrote. No-op if it was never loaded.

    Only the affected grains and members are recomputed. Members unique to the delivery are deleted last, and their
    surrogate keys are not reused. Its rows are archived first, so an interrupted call can be retried.

    Returns the ids, measures and ``delivery_no`` of the remaining sales for the affected grains.
    """
    batch = delivery_batch_name(delivery_no)
    withdrawn_table = withdrawn_sales_table(warehouse)
    if batch in warehouse.silver.version.folders:
        withdrawn_table.append(warehouse.silver.read([batch]), batch)
        warehouse.silver.amend({}, replacing=[batch])
    if not withdrawn_table.has_batch(batch):
        if warehouse.facts.has_batch(batch):
            raise ValueError(
                f"Gold has {batch} but Silver has not; use load_backlog first"
            )
        return warehouse.silver.read([]).select(_SALE_COLUMNS)
    withdrawn_sales = withdrawn_table.read([batch])
    remaining_sales = warehouse.silver.read()
    rollback_batch = f"without-{batch}"
    overlapping_sales = materialize(
        semi_join(
            remaining_sales.select(_SALE_COLUMNS), withdrawn_sales, GRAIN, sparse=True
        )
    )

    if not warehouse.facts.has_batch(rollback_batch):
        max_keys = map_concurrently(
            warehouse.spark, DIMENSIONS, partial(highest_key, warehouse)
        )
        warehouse.facts.amend(
            {}, highest_keys={dimension.key: key for dimension, key in max_keys.items()}
        )
        restored_sales = keep_latest_delivery(overlapping_sales, GRAIN)
        replace_facts(
            warehouse,
            restored_sales,
            materialize(
                build_keyed_facts(warehouse, withdrawn_sales).select(
                    *FACT_KEYS, PERIOD_COLUMN
                )
            ),
            rollback_batch,
        )

    def restore_members(dimension: Dimension) -> None:
        table = warehouse.dimensions[dimension]
        if not table.has_batch(rollback_batch):
            members = materialize(
                _get_latest_delivered_members(remaining_sales, dimension)
            )
            ids_to_delete = anti_join(
                withdrawn_sales.select(dimension.id).distinct(), members, [dimension.id]
            )
            retained_members = anti_join(table.read(), ids_to_delete, [dimension.id])
            table.overwrite(
                update_labels(retained_members, members, dimension), rollback_batch
            )

    map_concurrently(warehouse.spark, DIMENSIONS, restore_members)
    return overlapping_sales


def _get_restored_grains(
    warehouse: Warehouse, overlapping_sales: DataFrame, delivery_no: int
) -> DataFrame:
    """Return the fact keys of the rolled-back delivery's grains that now appear only in earlier batches."""
    grains = (
        overlapping_sales.groupBy(GRAIN)
        .agg((F.max(delivery_rank()) < delivery_no).alias("restored"))
        .filter("restored")
    )
    return materialize(
        with_keys(materialize(grains), get_key_maps(warehouse)).select(
            *FACT_KEYS, "restored"
        )
    )


def star_delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_no: int = 3,
) -> DataFrame:
    """Load the historical sales and all deliveries, then roll back one delivery and restore the rows it overwrote.

    Returns all resulting facts; ``restored`` flags the grains that reverted to an earlier batch.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    load_backlog(warehouse, list_deliveries(data.sales(), data.increments()))
    restored_grains = _get_restored_grains(
        warehouse, roll_back_delivery(warehouse, delivery_no), delivery_no
    )

    flagged_facts = lookup(
        warehouse.facts.read_by_name(), restored_grains, FACT_KEYS, sparse=True
    )
    dimensions = {
        dimension: table.read_by_name()
        for dimension, table in warehouse.dimensions.items()
    }
    facts = with_members(flagged_facts, dimensions).fillna({"restored": False})
    member_columns = [*BRANCH.attributes, *DEALER.attributes, "date_id", "model_id"]
    return facts.select(*member_columns, "revenue", "units_sold", "restored")
