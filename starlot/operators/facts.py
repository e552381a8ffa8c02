"""Star joins between ids and surrogate keys, and comparisons of incoming sales with existing facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.functions.sales import row_count, sum_or_zero
from starlot.operators.dimensions import find_duplicate_keys
from starlot.operators.joins import lookup, lookup_each, join_one_to_one
from starlot.schemas import DIMENSIONS, FACT_KEYS, Dimension
from starlot.session import map_concurrently
from starlot.storage.scratch import materialize

Dimensions = Mapping[Dimension, DataFrame]


def with_keys(sales: DataFrame, key_maps: Dimensions) -> DataFrame:
    """Add each dimension's surrogate key from its key map. Null or unmatched ids get a null key."""
    return lookup_each(
        sales, {dimension.id: key_map for dimension, key_map in key_maps.items()}
    )


def with_members(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the id and label for each surrogate key. Both are null for null or orphan keys."""
    return lookup_each(
        facts, {dimension.key: members for dimension, members in dimensions.items()}
    )


def find_orphan_keys(
    facts: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return non-null foreign keys missing from the dimension, with their ``fact_rows`` and ``revenue``."""
    keyed_facts = facts.filter(F.isnotnull(dimension.key))
    key_totals = keyed_facts.groupBy(dimension.key).agg(
        row_count("fact_rows"), F.sum("revenue").alias("revenue")
    )
    member_keys = members.select(dimension.key, F.lit(True).alias("is_held"))
    return (
        join_one_to_one(key_totals, member_keys, [dimension.key], "left")
        .filter(F.isnull("is_held"))
        .drop("is_held")
    )


def split_unmatched_sales(keyed_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``with_keys`` output into matched and unmatched sales. A sale is unmatched if a non-null id has no key."""
    is_unmatched = F.expr(
        " OR ".join(
            f"({dim.id} IS NOT NULL AND {dim.key} IS NULL)" for dim in DIMENSIONS
        )
    )
    return keyed_sales.filter(~is_unmatched), keyed_sales.filter(is_unmatched)


def keep_latest_delivery(rows: DataFrame, grain: list[str]) -> DataFrame:
    """Keep only the rows with the latest ``delivery_no`` for each grain key.

    A null ``delivery_no`` marks historical data and sorts first. Only the few keys that appear in multiple deliveries
    are joined back to the rows.
    """
    latest_deliveries = materialize(
        rows.groupBy(grain)
        .agg(
            F.max("delivery_no").alias("newest"),
            F.expr(
                "min(delivery_no) < max(delivery_no) OR bool_or(delivery_no IS NULL)"
            ).alias("has_earlier"),
        )
        .filter(F.isnotnull("newest") & F.col("has_earlier"))
        .drop("has_earlier")
    )
    is_current = F.isnull("newest") | (F.col("delivery_no") >= F.col("newest"))
    return (
        lookup(rows, latest_deliveries, grain, sparse=True)
        .filter(is_current)
        .drop("newest")
    )


def summarize_merge_effects(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the rows ``upsert`` would insert, update, reject and keep per grain key, along with the revenue change."""

    def tag_source(rows: DataFrame, is_stored: bool) -> DataFrame:
        return rows.select(*FACT_KEYS, "revenue", F.lit(is_stored).alias("is_stored"))

    is_stored = F.col("is_stored")
    revenue = F.col("revenue")
    existing_count = F.count_if(is_stored)
    existing_revenue = sum_or_zero(F.when(is_stored, revenue))
    incoming_count = F.count_if(~is_stored)
    incoming_revenue = sum_or_zero(F.when(~is_stored, revenue))
    is_matched = (existing_count > 0) & F.expr(
        " AND ".join(f"{key} IS NOT NULL" for key in FACT_KEYS)
    )
    is_updated = is_matched & (incoming_count == 1)
    metrics = {
        "inserted_rows": F.when(~is_matched, incoming_count),
        "updated_rows": F.when(is_updated, existing_count),
        "rejected_rows": F.when(is_matched & ~is_updated, incoming_count),
        "kept_rows": F.when(~is_updated, existing_count),
        "revenue_change": F.when(~is_matched, incoming_revenue).when(
            is_updated, incoming_revenue * existing_count - existing_revenue
        ),
    }
    combined = tag_source(existing, True).unionByName(tag_source(incoming, False))
    return combined.groupBy(FACT_KEYS).agg(
        *(metric.otherwise(0).alias(name) for name, metric in metrics.items())
    )


def remap_duplicate_keys(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace each surrogate key with the lowest key for its id, and flag changed rows as ``rekeyed``.

    The duplicate keys are materialized first. They are far fewer than the members, so once their size is known they
    can usually be broadcast, which avoids shuffling the facts.
    """
    survivor_cols = {
        dimension.key: f"surviving_{dimension.key}" for dimension in dimensions
    }

    def build_remapping(dimension: Dimension) -> DataFrame:
        duplicate_keys = materialize(
            find_duplicate_keys(dimensions[dimension], dimension)
        )
        return duplicate_keys.withColumnRenamed(
            "surviving_key", survivor_cols[dimension.key]
        )

    tables = {
        dim.key: table
        for dim, table in map_concurrently(
            facts.sparkSession, dimensions, build_remapping
        ).items()
    }
    updates = {
        key: F.coalesce(survivor_col, key)
        for key, survivor_col in survivor_cols.items()
    }
    updates["rekeyed"] = F.coalesce(*survivor_cols.values()).isNotNull()
    return lookup_each(facts, tables).withColumns(updates).drop(*survivor_cols.values())
