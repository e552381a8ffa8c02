"""Reports on the Gold star schema.

An inherited star schema may have multiple surrogate keys per id, and facts with null or orphaned keys. The reports
therefore group by id rather than by surrogate key, and treat unresolved keys as a null id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlot.functions.sales import row_count, sum_or_zero, parse_units_sold
from starlot.operators.dimensions import deduplicate_members
from starlot.operators.facts import with_members
from starlot.operators.joins import lookup
from starlot.operators.running import running_totals
from starlot.schemas import (
    BOOKING_DATE,
    BRANCH,
    DEALER,
    MEMBER_COLUMNS,
    MODEL,
    Dimension,
    schema,
)
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize
from starlot.storage.warehouse import Warehouse

# Aggregation levels of the dealer and category cube, indexed by Spark's grouping id.
TOTAL_LEVELS = ["dealer_category", "dealer", "category", "all"]


def star_revenue_by_branch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Gold sales, revenue and units by branch and booking day, using the name of each branch's lowest key.

    Names are deduplicated on the dimension side because the report has nearly as many rows as the fact table.
    """
    dataset = Dataset(spark, data_dir)
    branches_df = dataset.stored_dimension(BRANCH).filter(F.isnotnull(BRANCH.id))
    names_df = deduplicate_members(branches_df, BRANCH).drop(BRANCH.key)
    named_branches_df = materialize(
        lookup(branches_df.drop(BRANCH.label), names_df, [BRANCH.id])
    )
    facts_df = with_members(
        dataset.stored_facts(),
        {BRANCH: named_branches_df} | dataset.stored_dimensions(BOOKING_DATE),
    )
    return _aggregate_totals(facts_df, "branch_id", "date_id", "branch_name")


def star_reporting_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table for tools that cannot join, with ids and labels instead of keys, and numeric units."""
    denormalized_df = _read_resolved_facts(Dataset(spark, data_dir)).select(
        *MEMBER_COLUMNS, "revenue", parse_units_sold().alias("units"), "rev_per_unit"
    )
    table = Warehouse(spark, output_dir).table(
        "reports", "flat_sales", schema(denormalized_df.schema)
    )
    table.overwrite(denormalized_df)
    return table.read_by_name()


def star_dealer_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Gold by dealer and model category, by dealer, by category and overall, labeled by ``total_level``.

    Facts are pre-aggregated by dealer key and category, so the dealer join and the cube process only those totals.
    """
    dataset = Dataset(spark, data_dir)
    group_columns = ("dealer_id", "model_category")
    return (
        _aggregate_totals(
            _read_resolved_facts(dataset, MODEL), DEALER.key, "model_category"
        )
        .join(dataset.stored_dimension(DEALER), DEALER.key, "left")
        .cube(*group_columns)
        .agg(
            F.grouping_id().alias("level"),
            *(F.sum(name).alias(name) for name in ("sale_rows", "revenue", "units")),
        )
        .select(
            F.lit(TOTAL_LEVELS)[F.col("level")].alias("total_level"),
            *group_columns,
            "sale_rows",
            "revenue",
            "units",
            F.try_divide("revenue", "units").alias("avg_price"),
        )
    )


def star_top_models_per_dealer(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """List the ``top`` models by Gold revenue for each dealer, breaking ties by model id."""
    rank_window = Window.partitionBy("dealer_id").orderBy(F.desc("revenue"), "model_id")
    return (
        _read_resolved_facts(Dataset(spark, data_dir), MODEL, DEALER)
        .dropna(subset=["dealer_id", "model_id", "revenue"])
        .groupBy("dealer_id", "model_id")
        .agg(row_count(), F.sum("revenue").alias("revenue"))
        .select(
            "dealer_id",
            F.row_number().over(rank_window).alias("model_rank"),
            "model_id",
            "sale_rows",
            "revenue",
        )
        .filter(F.col("model_rank") <= top)
    )


def star_branch_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by Gold revenue, with the cumulative revenue and share of all branches earning at least as much.

    Running totals are computed over distinct revenue values, so tied branches share a total and ties add no cost.
    """
    dataset = Dataset(spark, data_dir)
    revenue_by_key_df = (
        dataset.stored_facts()
        .groupBy(BRANCH.key)
        .agg(F.sum("revenue").alias("revenue"))
    )
    branches_df = dataset.stored_dimension(BRANCH).filter(F.isnotnull(BRANCH.id))
    branch_revenue_df = materialize(
        branches_df.join(revenue_by_key_df, BRANCH.key, "left")
        .groupBy(BRANCH.id)
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    tie_count = F.col("tied_branches")
    running_totals_df, grand_totals = running_totals(
        branch_revenue_df.groupBy("revenue").agg(row_count("tied_branches")),
        [F.desc("revenue")],
        running_branches=tie_count,
        running_revenue=tie_count * F.col("revenue"),
    )
    return lookup(branch_revenue_df, running_totals_df, ["revenue"]).select(
        BRANCH.id,
        "revenue",
        (F.col("running_branches") - tie_count + 1).alias("revenue_rank"),
        "running_revenue",
        F.try_divide("running_revenue", F.lit(grand_totals["running_revenue"])).alias(
            "running_share"
        ),
    )


def _read_resolved_facts(dataset: Dataset, *dimensions: Dimension) -> DataFrame:
    return with_members(dataset.stored_facts(), dataset.stored_dimensions(*dimensions))


def _aggregate_totals(facts_df: DataFrame, *group_columns: str) -> DataFrame:
    aggregations = F.sum("revenue").alias("revenue"), F.sum(parse_units_sold()).alias(
        "units"
    )
    return facts_df.groupBy(*group_columns).agg(row_count(), *aggregations)
