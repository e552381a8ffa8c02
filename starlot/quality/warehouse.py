"""Reconciliation and integrity checks across the warehouse layers and the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.sales import row_count, sum_or_zero
from starlot.operators.facts import with_members
from starlot.operators.frames import union_per_dimension, union_all
from starlot.operators.joins import semi_join
from starlot.plans.star import read_star, run_star
from starlot.schemas import BOOKING_DATE, GRAIN, Dimension
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize
from starlot.storage.warehouse import Warehouse

MEMBER_COUNT_COLUMNS = {
    "branches": "branch_id",
    "dealers": "dealer_id",
    "models": "model_id",
    "dates": "date_id",
}


def reconcile_layers(warehouse: Warehouse, source_df: DataFrame) -> DataFrame:
    """Compute row count, revenue, units and distinct member counts from the source and each layer's stored rows."""
    layer_dfs = {
        "source": source_df,
        "quarantine": warehouse.undated_sales.read(),
        "bronze": warehouse.bronze.read(),
        "silver": warehouse.silver.read(),
        "gold": read_star(warehouse),
    }
    metrics = [
        row_count("row_count"),
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero(F.col("units_sold").try_cast("bigint")).alias("units"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in MEMBER_COUNT_COLUMNS.items()
        ),
    ]
    return union_all(
        df.agg(F.lit(layer).alias("layer"), *metrics) for layer, df in layer_dfs.items()
    )


def audit_dimension(
    members: DataFrame, facts_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row of integrity metrics for a dimension and its foreign key. Facts are pre-aggregated by key."""
    key_usage_df = facts_df.groupBy(F.col(dimension.key).alias("fact_key")).agg(
        row_count("fact_rows"), F.sum("revenue").alias("revenue")
    )
    is_member = F.isnotnull(dimension.key)
    has_fact_key = F.isnotnull("fact_key")

    def count_fact_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("fact_rows")))

    per_id_metrics = {
        "null_id_members": F.count_if(is_member & F.isnull(dimension.id)),
        "repeated_ids": (F.count(dimension.id) > 1).cast("int"),
        "unused_members": F.count_if(is_member & ~has_fact_key),
        "null_key_rows": count_fact_rows(~has_fact_key),
        "dangling_rows": count_fact_rows(has_fact_key & ~is_member),
        "resolved_rows": count_fact_rows(is_member),
        "unresolved_revenue": F.sum(F.when(~is_member, F.col("revenue"))),
    }
    return (
        members.join(key_usage_df, F.col(dimension.key) == F.col("fact_key"), "full")
        .groupBy(dimension.id)
        .agg(*(metric.alias(name) for name, metric in per_id_metrics.items()))
        .agg(*(sum_or_zero(name).alias(name) for name in per_id_metrics))
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and reconcile a warehouse: the source should equal Bronze plus quarantine, and later layers should agree."""
    source_df = Dataset(spark, data_dir).sales()
    return reconcile_layers(run_star(source_df, output_dir), source_df)


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ids, duplicate ids, unused members and facts with unresolved keys for each stored dimension."""
    dataset = Dataset(spark, data_dir)
    facts_df = dataset.stored_facts()
    return union_per_dimension(
        lambda dimension: audit_dimension(
            dataset.stored_dimension(dimension), facts_df, dimension
        )
    )


def fact_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grains whose row count or revenue differs between the source and stored facts, on days present in both.

    Both sides are unioned and aggregated in a single shuffle; joining two aggregates would need more.
    """
    dataset = Dataset(spark, data_dir)
    sales_df = dataset.sales()
    dimension_dfs = dataset.stored_dimensions()
    dated_facts_df = with_members(
        dataset.stored_facts(), {BOOKING_DATE: dimension_dfs.pop(BOOKING_DATE)}
    )
    fact_days_df, source_days_df = (
        df.select("date_id").distinct() for df in (dated_facts_df, sales_df)
    )
    common_days_df = materialize(fact_days_df.join(source_days_df, "date_id"))

    def tag_origin(df: DataFrame, is_source: bool) -> DataFrame:
        return df.select(*GRAIN, "revenue", F.lit(is_source).alias("is_source"))

    source_df = tag_origin(semi_join(sales_df, common_days_df, ["date_id"]), True)
    facts_df = tag_origin(
        with_members(
            semi_join(dated_facts_df, common_days_df, ["date_id"]), dimension_dfs
        ),
        False,
    )
    is_source = F.col("is_source")
    revenue = F.col("revenue")
    drift_kind = (
        F.when(F.col("fact_rows") == 0, "only_source")
        .when(F.col("source_rows") == 0, "only_fact")
        .otherwise("differs")
    )
    return (
        source_df.unionByName(facts_df)
        .groupBy(GRAIN)
        .agg(
            F.count_if(is_source).alias("source_rows"),
            F.count_if(~is_source).alias("fact_rows"),
            sum_or_zero(F.when(is_source, revenue)).alias("source_revenue"),
            sum_or_zero(F.when(~is_source, revenue)).alias("fact_revenue"),
        )
        .filter("source_rows != fact_rows OR source_revenue != fact_revenue")
        .withColumn("drift_kind", drift_kind)
    )
