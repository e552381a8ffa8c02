"""Type 1 slowly changing dimensions (SCD): labels are overwritten, keys are preserved and no history is stored.

Ids are matched exactly, using null-safe equality. Otherwise the null member would be treated as new on every run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.functions.dates import day_number
from starlot.functions.sales import row_count
from starlot.operators.joins import lookup, join_one_to_one
from starlot.schemas import Dimension

# Takes silver sales and a dimension; returns one row per dimension id with its resolved label.
MemberRule = Callable[[DataFrame, Dimension], DataFrame]


class ConflictingLabelsError(ValueError):
    """Raised when a load expects one label per id but finds an id with several."""


def label_or_null(dimension: Dimension) -> Column:
    return F.col(dimension.label) if dimension.label else F.lit(None).cast("string")


def distinct_pairs(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct (id, label) pairs."""
    return silver.select(dimension.attributes).distinct()


def latest_members(
    silver: DataFrame, dimension: Dimension, recency: Callable[[], Column] = day_number
) -> DataFrame:
    """Return one row per id with the label of its latest sale by ``recency``, breaking ties by greatest label.

    The first aggregation reduces sales to distinct pairs using an integer max, which Spark runs as a hash aggregate
    before the shuffle. Only the reduced rows go through the sort-based max over strings.
    """
    if not dimension.renamable:
        return distinct_pairs(silver, dimension)
    return get_latest_labels(
        labels_with_last_seen(silver, dimension, recency), dimension
    ).drop("last_seen")


def labels_with_last_seen(
    silver: DataFrame, dimension: Dimension, recency: Callable[[], Column]
) -> DataFrame:
    """Return each distinct (id, label) pair with its maximum ``recency`` as ``last_seen``."""
    return silver.groupBy(dimension.attributes).agg(F.max(recency()).alias("last_seen"))


def get_latest_labels(label_history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest ``labels_with_last_seen`` row per id, breaking ties by greatest label."""
    latest = F.max(F.struct("last_seen", dimension.label)).alias("newest")
    return (
        label_history.groupBy(dimension.id).agg(latest).select(dimension.id, "newest.*")
    )


def find_label_conflicts(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Return non-null ids that have multiple labels, along with the most frequent label. Null counts as a label."""
    pair_counts = (
        silver.filter(F.isnotnull(dimension.id))
        .groupBy(dimension.attributes)
        .agg(row_count("pair_rows"))
    )
    most_frequent = F.max(F.struct("pair_rows", dimension.label))
    return (
        pair_counts.groupBy(F.col(dimension.id).alias("member_id"))
        .agg(
            row_count("name_count"),
            F.sum("pair_rows").alias("sale_rows"),
            most_frequent[dimension.label].alias("top_name"),
            most_frequent["pair_rows"].alias("top_name_rows"),
        )
        .filter(F.col("name_count") > 1)
    )


def unambiguous_members(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Return ``latest_members``, raising ``ConflictingLabelsError`` if a non-null id has multiple labels."""
    conflict = (
        find_label_conflicts(silver, dimension).first() if dimension.renamable else None
    )
    if conflict:
        raise ConflictingLabelsError(
            f"{dimension.id} {conflict['member_id']!r} has {conflict['name_count']} labels"
        )
    return latest_members(silver, dimension)


def build_key_map(existing: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each id to its lowest surrogate key. Legacy tables may have multiple keys per id."""
    return existing.groupBy(dimension.id).agg(F.min(dimension.key).alias(dimension.key))


def find_new_members(
    members: DataFrame, key_map: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose id has no surrogate key yet.

    Uses an outer join because the optimizer would push an anti join below the aggregate that produced ``members``,
    where it would probe once per sale instead of once per id.
    """
    return (
        join_one_to_one(members, key_map, [dimension.id], "left")
        .filter(F.isnull(dimension.key))
        .drop(dimension.key)
    )


def update_labels(
    existing: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return all existing rows, overwriting the label for ids found in ``members``, even if the new label is null."""
    if not dimension.label:
        return existing
    incoming = members.selectExpr(
        dimension.id, f"{dimension.label} AS new_label", "true AS is_sent"
    )
    label = F.expr(f"if(is_sent, new_label, {dimension.label})")
    return (
        lookup(existing, incoming, [dimension.id])
        .withColumn(dimension.label, label)
        .drop("new_label", "is_sent")
    )


def classify_members(
    existing: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    unique_ids: bool = False,
) -> DataFrame:
    """Classify the ids from both sides of an upsert as new, changed, unchanged or absent.

    Set ``unique_ids`` when ``existing`` has one row per id to avoid the aggregation shuffle.
    """
    # Wrap the label in a struct so that comparisons are null-safe and a null label differs from a missing row.
    label = F.struct(label_or_null(dimension).alias("text"))
    if unique_ids:
        stored_key = F.col(dimension.key).alias("stored_key")
        existing_by_id = existing.select(
            dimension.id, stored_key, label.alias("least"), label.alias("greatest")
        )
    else:
        existing_by_id = existing.groupBy(dimension.id).agg(
            F.min(dimension.key).alias("stored_key"),
            F.min(label).alias("least"),
            F.max(label).alias("greatest"),
        )
    incoming = F.col("incoming")
    change_kind = (
        F.when(F.isnull("stored_key"), "new")
        .when(incoming.isNull(), "absent")
        .when(
            (incoming == F.col("least")) & (incoming == F.col("greatest")), "unchanged"
        )
        .otherwise("changed")
    )
    return join_one_to_one(
        members.select(dimension.id, label.alias("incoming")),
        existing_by_id,
        [dimension.id],
    ).select(
        F.col(dimension.id).alias("member_id"),
        incoming["text"].alias("source_label"),
        "stored_key",
        change_kind.alias("change_kind"),
    )


def find_changed_members(
    existing: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    unique_ids: bool = False,
) -> DataFrame:
    """Return the members to upsert: new members, flagged with ``is_new``, and members whose label changed."""
    classified = classify_members(existing, members, dimension, unique_ids)
    changes = classified.filter(F.col("change_kind").isin("new", "changed"))
    columns = (
        F.col(name).alias(alias)
        for name, alias in zip(["member_id", "source_label"], dimension.attributes)
    )
    return changes.select(*columns, (F.col("change_kind") == "new").alias("is_new"))


def deduplicate_members(existing: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the row with the lowest surrogate key for each id."""
    row = F.struct(dimension.key, *dimension.attributes)
    return existing.groupBy(dimension.id).agg(F.min(row).alias("row")).select("row.*")


def find_duplicate_keys(existing: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the keys that deduplication would remove, each with the ``surviving_key`` for its id."""
    surviving_keys = build_key_map(existing, dimension).withColumnRenamed(
        dimension.key, "surviving_key"
    )
    joined = lookup(existing, surviving_keys, [dimension.id])
    return joined.filter(F.col(dimension.key) != F.col("surviving_key")).select(
        dimension.key, "surviving_key"
    )
