"""Load the Gold dimensions and preview the changes a load would make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starlot.functions.sales import row_count
from starlot.operators.dimensions import (
    MemberRule,
    find_changed_members,
    classify_members,
    distinct_pairs,
    label_or_null,
    latest_members,
    build_key_map,
    find_new_members,
    update_labels,
)
from starlot.operators.frames import union_per_dimension
from starlot.operators.keys import (
    KeyScheme,
    gap_free_keys,
    get_max_key,
    interleaved_keys,
)
from starlot.operators.silver import transform_sales
from starlot.plans.adoption import adopt_table
from starlot.schemas import BOOKING_DATE, BRANCH, DEALER, DIMENSIONS, MODEL, Dimension
from starlot.session import run_concurrently, map_concurrently
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize
from starlot.storage.warehouse import Warehouse


def highest_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the maximum surrogate key in the dimension or imported facts, at least 0. New keys start above it."""
    table = warehouse.dimensions[dimension]
    max_fact_key = warehouse.facts.version.notes.get("highest_keys", {}).get(
        dimension.key
    )
    return max(
        0,
        get_max_key(table.read(), dimension) if table.exists() else 0,
        max_fact_key or 0,
    )


def get_key_map(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return one surrogate key per id. Only imported tables need deduplication; those built here set ``unique_ids``."""
    table = warehouse.dimensions[dimension]
    if table.version.notes.get("unique_ids"):
        return table.read().select(dimension.id, dimension.key)
    return build_key_map(table.read(), dimension)


def get_key_maps(warehouse: Warehouse) -> dict[Dimension, DataFrame]:
    return {dimension: get_key_map(warehouse, dimension) for dimension in DIMENSIONS}


def upsert_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    members: DataFrame,
    batch: str | None = None,
    keys: KeyScheme = interleaved_keys,
) -> None:
    """Upsert members into a dimension (SCD Type 1): update existing labels, insert new members, never delete.

    ``members`` must have one row per id. If no member is new or changed, no data files are rewritten.
    """
    table = warehouse.dimensions[dimension]
    if not table.exists():
        table.overwrite(
            keys(members, dimension, highest_key(warehouse, dimension)),
            batch,
            unique_ids=True,
        )
        return
    changed = find_changed_members(
        table.read(), members, dimension, table.version.notes.get("unique_ids", False)
    )
    observation = Observation()
    changes, max_key = run_concurrently(
        warehouse.spark,
        lambda: materialize(changed.observe(observation, row_count("changes"))),
        lambda: highest_key(warehouse, dimension),
    )
    if observation.get["changes"]:
        new_members = keys(changes.filter("is_new").drop("is_new"), dimension, max_key)
        table.overwrite(
            update_labels(table.read(), changes, dimension).unionByName(new_members),
            batch,
        )
    elif batch is not None and not table.has_batch(batch):
        table.amend({}, batch)


def dimension_rebuilds(warehouse: Warehouse) -> dict[str, int]:
    """Return the rebuild number of each independently rekeyed dimension. Facts recording others have stale keys."""
    metadata_by_table = {
        dimension.table: table.version.notes
        for dimension, table in warehouse.dimensions.items()
    }
    return {
        name: metadata["rebuild"]
        for name, metadata in metadata_by_table.items()
        if "rebuild" in metadata
    }


def facts_have_stale_keys(warehouse: Warehouse) -> bool:
    return warehouse.facts.version.notes.get(
        "dimension_rebuilds", {}
    ) != dimension_rebuilds(warehouse)


def upsert_dimensions(
    warehouse: Warehouse,
    silver: DataFrame,
    batch: str | None = None,
    *,
    again: bool = False,
    keys: KeyScheme = interleaved_keys,
    members: MemberRule = latest_members,
) -> None:
    """Upsert members from Silver sales into all four dimensions concurrently. Each reads only its own columns.

    Dimensions that have already ingested ``batch`` are skipped unless ``again`` is set.
    """
    map_concurrently(
        warehouse.spark,
        [
            dimension
            for dimension, table in warehouse.dimensions.items()
            if again or not table.has_batch(batch)
        ],
        lambda dimension: upsert_dimension(
            warehouse, dimension, members(silver, dimension), batch, keys
        ),
    )


def with_prior_keys(
    members: DataFrame, prior_members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add ``prior_key``: the surrogate key for rows present in ``prior_members``, or null for new rows."""
    prior_keys = prior_members.select(
        dimension.key, F.col(dimension.key).alias("prior_key")
    )
    return members.join(prior_keys, dimension.key, "left").select(
        dimension.key, "prior_key", *dimension.attributes
    )


def dims_initial_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the four dimension tables from the sales, and return every member with its label and surrogate key."""
    warehouse = Warehouse(spark, output_dir)
    upsert_dimensions(warehouse, transform_sales(Dataset(spark, data_dir).sales()))

    def read_members(dimension: Dimension) -> DataFrame:
        stored = warehouse.dimensions[dimension].read_by_name()
        return stored.select(
            F.col(dimension.id).alias("member_id"),
            label_or_null(dimension).alias("member_label"),
            F.col(dimension.key).alias("member_key"),
        )

    return union_per_dimension(read_members)


def dim_branch_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the branch dimension: update existing branches to their latest name and assign keys to new ones."""
    return _merge_into_stored_dimension(spark, data_dir, output_dir, BRANCH)


def dim_dealer_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the dealer dimension: update existing dealers to their latest name and assign keys to new ones."""
    return _merge_into_stored_dimension(spark, data_dir, output_dir, DEALER)


def dim_model_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the model dimension: recompute the category of models with sales and assign keys to new ones."""
    return _merge_into_stored_dimension(spark, data_dir, output_dir, MODEL)


def dim_date_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the date dimension: assign a key to every new date id, including malformed ones."""
    return _merge_into_stored_dimension(spark, data_dir, output_dir, BOOKING_DATE)


def _merge_into_stored_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, dimension: Dimension
) -> DataFrame:
    """Upsert the stored dimension and return all its rows, with ``prior_key`` distinguishing imported from new rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.dimensions[dimension]
    stored = data.stored_dimension(dimension)
    adopt_table(table, stored)
    upsert_dimension(
        warehouse, dimension, latest_members(transform_sales(data.sales()), dimension)
    )
    return with_prior_keys(table.read_by_name(), stored, dimension)


def dim_source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (id, label) pairs in the sales for each dimension."""
    silver = transform_sales(Dataset(spark, data_dir).sales())
    return union_per_dimension(
        lambda dimension: distinct_pairs(silver, dimension).select(
            F.col(dimension.id).alias("member_id"),
            label_or_null(dimension).alias("member_label"),
        )
    )


def dim_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert, classifying each member as new, updated, unchanged or absent from the source."""
    data = Dataset(spark, data_dir)
    silver = transform_sales(data.sales())
    return union_per_dimension(
        lambda dim: classify_members(
            data.stored_dimension(dim), latest_members(silver, dim), dim
        )
    )


def surrogate_keys_gap_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new ids consecutive keys above each dimension's maximum key, deterministically across environments."""
    data = Dataset(spark, data_dir)

    def assign_keys(dimension: Dimension) -> DataFrame:
        stored = data.stored_dimension(dimension)
        new_members = find_new_members(
            data.sales().select(dimension.id).distinct(),
            build_key_map(stored, dimension),
            dimension,
        )
        keyed = gap_free_keys(new_members, dimension, get_max_key(stored, dimension))
        return keyed.select(
            F.col(dimension.id).alias("member_id"),
            F.col(dimension.key).alias("member_key"),
        )

    return union_per_dimension(map_concurrently(spark, DIMENSIONS, assign_keys).get)


def surrogate_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dimension's row count, maximum key in the dimension and facts, and next key available in both."""
    data = Dataset(spark, data_dir)
    dimension_stats = union_per_dimension(
        lambda dim: data.stored_dimension(dim).agg(
            row_count("member_rows"), F.max(dim.key).alias("max_key")
        )
    )
    max_fact_keys = (
        data.stored_facts()
        .agg(*(F.max(dim.key).alias(dim.name) for dim in DIMENSIONS))
        .unpivot([], None, "dimension", "max_fact_key")
    )
    next_key = F.greatest("max_key", "max_fact_key", F.lit(0)) + 1
    return dimension_stats.join(max_fact_keys, "dimension").withColumn(
        "next_key", next_key
    )
