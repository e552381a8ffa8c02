"""Units sold per year and branch name, either fully recomputed or stored and updated incrementally per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlot.functions.sales import row_count, sum_or_zero
from starlot.operators.frames import with_lineage
from starlot.operators.joins import lookup, approx_semi_join
from starlot.schemas import BIGINT, DOUBLE, GRAIN, INT, TEXT, schema
from starlot.sources.dataset import Dataset
from starlot.sources.deliveries import list_deliveries
from starlot.storage.scratch import materialize
from starlot.storage.table import Table
from starlot.storage.warehouse import Warehouse

GROUP_COLUMNS = ["sale_year", "branch_name"]

# Identifies the rows of one grain within one batch.
DELIVERY_GRAIN = [*GRAIN, "delivery_no"]

# Integer counters, so additions and retractions are exact. rows_with_units distinguishes a zero total from a null one.
COUNTER_COLUMNS = ["sale_rows", "rows_with_units", "units"]
STORED_REPORT_SCHEMA = schema(
    sale_year=INT,
    branch_name=TEXT,
    total_units_sold=DOUBLE,
    **dict.fromkeys(COUNTER_COLUMNS, BIGINT),
)


def sum_units_by_year_and_branch(sales: DataFrame) -> DataFrame:
    """Sum units per year and branch name, ordered by year, then units descending. Accepts Bronze or Silver rows."""
    total_units = (
        F.sum(F.col("units_sold").try_cast("bigint"))
        .cast("double")
        .alias("total_units_sold")
    )
    return (
        sales.groupBy(GROUP_COLUMNS)
        .agg(total_units)
        .orderBy("sale_year", F.desc("total_units_sold"), "branch_name")
    )


def refresh_units_report(
    warehouse: Warehouse, history: DataFrame, increments: DataFrame
) -> Table:
    """Initialize the report from the history if needed, then apply the deltas of each pending delivery."""
    table = warehouse.table("reports", "units_by_year_branch", STORED_REPORT_SCHEMA)

    def write_report(counters: DataFrame, batch: str) -> None:
        total_units = F.when(
            F.col("rows_with_units") > 0, F.col("units").cast("double")
        )
        table.overwrite(
            counters.filter(F.col("sale_rows") > 0).withColumn(
                "total_units_sold", total_units
            ),
            batch,
        )

    initial_load, *deliveries = list_deliveries(history, increments)
    if not table.has_batch(initial_load.batch):
        write_report(_aggregate_counters(history, GROUP_COLUMNS), initial_load.batch)
    pending = [
        delivery for delivery in deliveries if not table.has_batch(delivery.batch)
    ]
    if pending:
        deltas = materialize(_compute_deltas(history, increments, pending[0].number))
        for delivery in pending:
            batch_deltas = deltas.filter(F.col("delivery_no") == delivery.number).drop(
                "delivery_no"
            )
            write_report(
                _sum_counters(
                    table.read().select(batch_deltas.columns).unionByName(batch_deltas)
                ),
                delivery.batch,
            )
    return table


def _compute_deltas(
    history: DataFrame, increments: DataFrame, first_pending_no: int
) -> DataFrame:
    """Compute the signed changes that each pending delivery makes to the report's counters.

    A grain's rows are added by their own delivery and retracted by the next delivery of that grain. Previously loaded
    sales are scanned once for all pending deliveries.
    """
    is_pending = F.col("delivery_no") >= first_pending_no
    columns = [*DELIVERY_GRAIN, *GROUP_COLUMNS, "units_sold"]
    pending_sales = increments.filter(is_pending).select(columns)
    loaded_sales = (
        with_lineage(history)
        .select(columns)
        .unionByName(increments.filter(~is_pending).select(columns))
    )
    affected_sales = materialize(
        approx_semi_join(loaded_sales, pending_sales, GRAIN)
    ).unionByName(pending_sales)

    counters = _aggregate_counters(
        lookup(affected_sales, _find_superseded_grains(affected_sales), DELIVERY_GRAIN),
        ["delivery_no", "replaced_by", *GROUP_COLUMNS],
    )
    add_and_retract = F.expr(
        "stack(2, delivery_no, 1, replaced_by, -1) AS (delivery_no, sign)"
    )
    deltas = counters.select(*GROUP_COLUMNS, *COUNTER_COLUMNS, add_and_retract).filter(
        is_pending
    )
    return deltas.withColumns(
        {name: F.col(name) * F.col("sign") for name in COUNTER_COLUMNS}
    ).drop("sign")


def _find_superseded_grains(sales: DataFrame) -> DataFrame:
    """Return each superseded (grain, delivery) pair, with the grain's next delivery as ``replaced_by``.

    Deduplicating first limits each window partition to one row per delivery.
    """
    next_delivery = F.lead("delivery_no").over(
        Window.partitionBy(GRAIN).orderBy("delivery_no")
    )
    grain_versions = (
        sales.select(DELIVERY_GRAIN).distinct().withColumn("replaced_by", next_delivery)
    )
    return materialize(grain_versions.filter(F.isnotnull("replaced_by")))


def _aggregate_counters(sales: DataFrame, group_columns: list[str]) -> DataFrame:
    unit_aggs = F.count("units_sold").alias("rows_with_units"), sum_or_zero(
        "units_sold"
    ).alias("units")
    return sales.groupBy(group_columns).agg(row_count(), *unit_aggs)


def _sum_counters(counters: DataFrame) -> DataFrame:
    return counters.groupBy(GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS)
    )


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total units sold per year and branch name, ordered by year, then units descending."""
    return sum_units_by_year_and_branch(Dataset(spark, data_dir).sales())


def units_report_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored units report as deliveries add new sales and restate earlier ones."""
    dataset = Dataset(spark, data_dir)
    report = refresh_units_report(
        Warehouse(spark, output_dir), dataset.sales(), dataset.increments()
    )
    return report.read_by_name().select(*GROUP_COLUMNS, "sale_rows", "total_units_sold")
