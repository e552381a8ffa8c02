"""Repair duplicate dimension members and orphaned fact keys in an imported star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.operators.dimensions import deduplicate_members
from starlot.operators.facts import find_orphan_keys, remap_duplicate_keys
from starlot.operators.frames import union_per_dimension
from starlot.plans.adoption import adopt_stored_star
from starlot.schemas import BOOLEAN, DIMENSIONS, FACTS, Dimension, schema
from starlot.session import map_concurrently
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize
from starlot.storage.warehouse import Warehouse

# Unicode reserves U+FDD0 for internal use, so no source id starts with it.
PLACEHOLDER_PREFIX = "\ufdd0unknown-"


def collapse_duplicate_members(warehouse: Warehouse) -> DataFrame:
    """Keep only the lowest surrogate key for each id. Returns the rewritten facts with a ``rekeyed`` flag.

    The facts are committed before any dimension row is deleted, so their keys still resolve if the job is interrupted.
    """
    table = warehouse.facts
    dimensions = warehouse.read_dimensions()
    flagged_schema = schema(table.schema, rekeyed=BOOLEAN)
    staged_folders = table.stage(
        remap_duplicate_keys(table.read(), dimensions), schema=flagged_schema
    )
    table.publish(staged_folders)

    def deduplicate_dimension(dimension: Dimension) -> None:
        warehouse.dimensions[dimension].overwrite(
            deduplicate_members(dimensions[dimension], dimension), unique_ids=True
        )

    map_concurrently(warehouse.spark, DIMENSIONS, deduplicate_dimension)
    return table.read_folders(staged_folders, flagged_schema)


def add_placeholder_members(warehouse: Warehouse) -> DataFrame:
    """Add a dimension row with a reserved id and null label for each orphaned fact key. Returns the added keys."""
    facts = warehouse.facts.read()

    def add_placeholders(dimension: Dimension) -> DataFrame:
        table = warehouse.dimensions[dimension]
        orphan_keys = materialize(find_orphan_keys(facts, table.read(), dimension))
        if not orphan_keys.isEmpty():
            reserved_id = F.concat(
                F.lit(PLACEHOLDER_PREFIX), F.col(dimension.key).cast("string")
            )
            placeholders = orphan_keys.select(
                dimension.key, reserved_id.alias(dimension.id)
            )
            table.overwrite(
                table.read().unionByName(placeholders, allowMissingColumns=True)
            )
        return orphan_keys.withColumnRenamed(dimension.key, "member_key")

    return union_per_dimension(
        map_concurrently(warehouse.spark, DIMENSIONS, add_placeholders).get
    )


def dim_duplicate_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate each dimension by id and remap the facts to the retained surrogate keys.

    Returns the repaired facts; ``rekeyed`` flags the rows in which a key changed.
    """
    warehouse = Warehouse(spark, output_dir)
    adopt_stored_star(warehouse, Dataset(spark, data_dir))
    return collapse_duplicate_members(warehouse).select(*FACTS.names, "rekeyed")


def dim_placeholder_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a placeholder member for each orphaned fact key, so that downstream inner joins do not drop facts.

    The fact table is not rewritten. Returns the added keys with the fact row count and revenue that each one recovers.
    """
    warehouse = Warehouse(spark, output_dir)
    adopt_stored_star(warehouse, Dataset(spark, data_dir))
    return add_placeholder_members(warehouse)
