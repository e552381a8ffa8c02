"""Separate tasks for Silver, each dimension and the facts, which a scheduler can run and retry individually."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.sales import row_count, sum_or_zero
from starlot.operators.dimensions import latest_members
from starlot.operators.frames import literal_frame, union_all
from starlot.operators.keys import interleaved_keys
from starlot.plans.dimensions import (
    dimension_rebuilds,
    facts_have_stale_keys,
    highest_key,
    upsert_dimension,
)
from starlot.plans.facts import build_keyed_facts, upsert_facts
from starlot.plans.silver import update_silver
from starlot.schemas import (
    BIGINT,
    BOOKING_DATE,
    BRANCH,
    DEALER,
    INT,
    MODEL,
    TEXT,
    Dimension,
    schema,
)
from starlot.sources.dataset import Dataset
from starlot.sources.deliveries import list_deliveries
from starlot.storage.warehouse import FeedType, Warehouse

_DIMENSION_TASKS = {
    dimension.table: dimension for dimension in (BRANCH, DEALER, MODEL, BOOKING_DATE)
}

# Listed in dependency order. The four dimension tasks may also run concurrently.
TASKS = ("silver", *_DIMENSION_TASKS, "fact_sales")

_SIZE_COLUMNS = [
    "silver_rows",
    *(f"{dim.name}_rows" for dim in _DIMENSION_TASKS.values()),
    "fact_rows",
    "fact_revenue",
]
TASK_LOG_SCHEMA = schema(
    round_no=INT, task=TEXT, **dict.fromkeys(_SIZE_COLUMNS, BIGINT)
)


def run_task(warehouse: Warehouse, task: str, incremental: bool = True) -> None:
    """Run one of ``TASKS``. Each task depends only on stored tables, writes only its own table and is safe to retry.

    Silver is overwritten from all of Bronze, and the Gold tasks read it by path. They upsert if ``incremental`` and
    overwrite otherwise. An overwritten dimension gets new surrogate keys, so the next fact task rebuilds the facts.
    """
    if task not in TASKS:
        raise ValueError(f"There is no task {task!r}; choose from {', '.join(TASKS)}")
    if task == "silver":
        update_silver(warehouse, overwrite=True)
    elif not warehouse.silver.exists():
        raise ValueError(f"Run the task 'silver' before {task!r}")
    elif task in _DIMENSION_TASKS:
        _load_dimension(warehouse, _DIMENSION_TASKS[task], incremental)
    else:
        _load_facts(warehouse, incremental)


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current version of Silver and each Gold table by name, with 0 for tables never written."""
    tables = warehouse.silver, *warehouse.dimensions.values(), warehouse.facts
    return {table.name: table.version.number for table in tables}


def get_table_sizes(
    warehouse: Warehouse, since: Mapping[str, int] | None = None
) -> dict[str, int]:
    """Return row counts and total fact revenue for existing tables, reading Silver by path and Gold by table name.

    Versions are immutable, so tables unchanged ``since`` an earlier ``get_table_versions`` result are skipped.
    """
    changed_tables = {
        name
        for name, version in get_table_versions(warehouse).items()
        if version > (since or {}).get(name, 0)
    }
    metric_dfs = []
    if warehouse.silver.name in changed_tables:
        metric_dfs.append(
            warehouse.spark.read.parquet(warehouse.silver.folder.uri).agg(
                row_count("silver_rows")
            )
        )
    for dimension, table in warehouse.dimensions.items():
        if table.name in changed_tables:
            metric_dfs.append(
                table.read_by_name().agg(row_count(f"{dimension.name}_rows"))
            )
    if warehouse.facts.name in changed_tables:
        facts_df = warehouse.facts.read_by_name()
        metric_dfs.append(
            facts_df.agg(
                row_count("fact_rows"), sum_or_zero("revenue").alias("fact_revenue")
            )
        )
    unpivoted_dfs = [df.unpivot([], None, "name", "value") for df in metric_dfs]
    return dict(union_all(unpivoted_dfs).collect()) if unpivoted_dfs else {}


def _silver_batch_name(warehouse: Warehouse) -> str:
    """Return the batch name that dimensions record when loading the current Silver version."""
    return f"silver-{warehouse.silver.version.number}"


def _load_dimension(
    warehouse: Warehouse, dimension: Dimension, incremental: bool
) -> None:
    table = warehouse.dimensions[dimension]
    batch = _silver_batch_name(warehouse)
    members_df = latest_members(warehouse.silver.read_by_path(), dimension)
    if incremental:
        upsert_dimension(warehouse, dimension, members_df, batch)
    else:
        keyed_df = interleaved_keys(
            members_df, dimension, highest_key(warehouse, dimension)
        )
        table.overwrite(
            keyed_df,
            batch,
            afresh=True,
            unique_ids=True,
            rebuild=table.version.number + 1,
        )


def _load_facts(warehouse: Warehouse, incremental: bool) -> None:
    """Load the fact table, raising if any dimension has not loaded the current Silver version.

    With a stale dimension, sales would get null keys now and duplicate rows once the dimension catches up.
    """
    batch = _silver_batch_name(warehouse)
    if stale_tables := [
        dimension.table
        for dimension, table in warehouse.dimensions.items()
        if not table.has_batch(batch)
    ]:
        raise ValueError(
            f"Run {', '.join(stale_tables)} on the current Silver before 'fact_sales'"
        )
    silver_df = warehouse.silver.read_by_path()
    if incremental and not facts_have_stale_keys(warehouse):
        upsert_facts(warehouse, silver_df)
    else:
        metadata = {
            "period_days": warehouse.period_days(),
            "dimension_rebuilds": dimension_rebuilds(warehouse),
        }
        warehouse.facts.overwrite(build_keyed_facts(warehouse, silver_df), **metadata)


def star_task_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema task by task from the history, then rerun the tasks after appending all deliveries.

    Returns every table's row count and the total fact revenue after each task.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.claim_for(FeedType.DELIVERIES)
    history, *increments = list_deliveries(dataset.sales(), dataset.increments())
    task_log, sizes, last_versions = [], {}, {}
    for round_no, deliveries in enumerate([[history], increments], start=1):
        warehouse.bronze.append_all(
            {delivery.batch: delivery.rows for delivery in deliveries}
        )
        incremental = warehouse.facts.exists()
        for task in TASKS:
            run_task(Warehouse(spark, warehouse.folder.uri), task, incremental)
            sizes |= get_table_sizes(warehouse, since=last_versions)
            last_versions = get_table_versions(warehouse)
            task_log.append((round_no, task, *map(sizes.get, _SIZE_COLUMNS)))
    return literal_frame(spark, task_log, TASK_LOG_SCHEMA)
