"""Strategies for merging keyed sales into stored facts. Both sides have the same columns, including ``PERIOD_COLUMN``.

Each strategy first materializes one merge decision per grain present on both sides. That small table identifies the
periods in which stored rows change, and each side is joined to it once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.functions.dates import delivery_rank
from starlot.functions.sales import row_count
from starlot.operators.joins import lookup, semi_join, anti_join
from starlot.operators.sieve import split_by_bloom_filter
from starlot.operators.sizes import estimated_bytes, fits_broadcast
from starlot.schemas import FACT_KEYS, MEASURES
from starlot.storage.periods import PERIOD_COLUMN, collect_periods
from starlot.storage.scratch import materialize


class ChangeSet(NamedTuple):
    """The ``grains`` and ``periods`` whose stored rows change, a function to ``revise`` them, and the ``added`` rows."""

    grains: DataFrame
    periods: list[str]
    revise: Callable[[DataFrame], DataFrame]
    added: DataFrame
    rejected: DataFrame | None = None


# Takes the stored rows of the affected periods and the incoming rows.
MergeRule = Callable[[DataFrame, DataFrame], ChangeSet]


def replace_grains(
    stored: DataFrame, incoming: DataFrame, cleared: DataFrame | None = None
) -> ChangeSet:
    """Replace all stored rows of each incoming grain, using null-safe key matching.

    A grain that is resent with the same measures is left unchanged, so applying the same rows twice writes nothing.
    This requires ``incoming`` to contain every row of each grain it touches. ``cleared`` has a subset of the key
    columns: stored rows that match it are deleted even if their grain is not resent.
    """
    if cleared is None:
        if _is_comparable_in_size(incoming, stored):
            incoming = _drop_unchanged_grains(stored, incoming)
        candidates = _prefilter_stored(stored, incoming)
        match_condition = "stored_rows > 0 AND sent_rows > 0"
    else:
        # Usually all incoming grains are also cleared. The anti join is then empty, and Spark skips this scan.
        uncleared_matches = semi_join(
            stored,
            anti_join(incoming, cleared, cleared.columns),
            FACT_KEYS,
            sparse=True,
        )
        candidates = semi_join(
            stored, cleared, cleared.columns, sparse=True
        ).unionByName(uncleared_matches)
        match_condition = "stored_rows > 0"
    grouped = _union_stored_and_incoming(candidates, incoming).groupBy(
        *FACT_KEYS, PERIOD_COLUMN, *MEASURES
    )
    row_counts = grouped.agg(
        F.count_if("is_stored").alias("before"),
        F.count_if(~F.col("is_stored")).alias("after"),
    )
    grains = row_counts.groupBy(*FACT_KEYS, PERIOD_COLUMN).agg(
        F.sum("before").alias("stored_rows"),
        F.sum("after").alias("sent_rows"),
        F.expr("bool_or(before != after) AS changes"),
    )
    decisions = materialize(
        grains.filter(match_condition).drop("stored_rows", "sent_rows")
    )
    return _build_change_set(
        decisions, incoming, stored_go=F.col("changes"), incoming_go=~F.col("changes")
    )


def replace_earlier_deliveries(stored: DataFrame, incoming: DataFrame) -> ChangeSet:
    """Keep the rows of the latest delivery for each grain. Each side must have one delivery per grain.

    Deliveries may arrive out of order and in parts. Parts of the same delivery are appended, so each part must be
    applied only once.
    """
    is_stored = F.col("is_stored")
    rank_diff = F.max(F.when(~is_stored, delivery_rank())) - F.max(
        F.when(is_stored, delivery_rank())
    )
    grains = (
        _union_stored_and_incoming(_prefilter_stored(stored, incoming), incoming)
        .groupBy(*FACT_KEYS, PERIOD_COLUMN)
        .agg(rank_diff.alias("lead"))
    )
    decisions = materialize(grains.filter("lead != 0"))
    return _build_change_set(
        decisions, incoming, stored_go=F.col("lead") > 0, incoming_go=F.col("lead") < 0
    )


def upsert(stored: DataFrame, incoming: DataFrame) -> ChangeSet:
    """Apply SQL ``MERGE`` semantics on the four fact keys: update matched rows, insert unmatched rows, never delete.

    Null keys never match. If multiple incoming rows match a stored row, SQL would fail the statement; here they are
    returned as ``rejected`` and the stored row is left unchanged.
    """
    combined = _union_stored_and_incoming(
        _prefilter_stored(stored, incoming), incoming
    ).dropna(subset=FACT_KEYS)
    is_stored = F.col("is_stored")
    values = F.struct(*MEASURES)
    new_values = F.max(F.when(~is_stored, values))
    old_values = F.when(is_stored, values)
    is_update = (F.count_if(~is_stored) == 1) & (
        (F.min(old_values) != new_values) | (F.max(old_values) != new_values)
    )
    grains = combined.groupBy(*FACT_KEYS, PERIOD_COLUMN).agg(
        row_count("all_rows"),
        F.count_if(~is_stored).alias("offers"),
        F.when(is_update, new_values).alias("update"),
    )
    decisions = materialize(grains.filter("offers > 0 AND all_rows > offers"))
    updates = decisions.filter(F.isnotnull("update"))

    def apply_updates(df: DataFrame) -> DataFrame:
        measures = {
            name: F.expr(f"if(update IS NULL, {name}, update.{name})")
            for name in MEASURES
        }
        return (
            lookup(df, updates.select(*FACT_KEYS, "update"), FACT_KEYS)
            .withColumns(measures)
            .drop("update")
        )

    classified = lookup(incoming, decisions.select(*FACT_KEYS, "offers"), FACT_KEYS)
    classified = classified if fits_broadcast(decisions) else materialize(classified)
    inserted = classified.filter("offers IS NULL").drop("offers")
    rejected = classified.filter("offers > 1")
    return ChangeSet(
        updates, collect_periods(updates), apply_updates, inserted, rejected
    )


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )


def _prefilter_stored(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter out stored rows with no incoming match, without shuffling them. Unmatched rows may remain."""
    if fits_broadcast(incoming):
        return semi_join(stored, incoming, FACT_KEYS)
    return (
        stored
        if _is_comparable_in_size(incoming, stored)
        else split_by_bloom_filter(stored, incoming, FACT_KEYS)[0]
    )


def _is_comparable_in_size(incoming: DataFrame, stored: DataFrame) -> bool:
    """Return whether a large load may cover most stored grains, such as when all of Silver is merged again."""
    return not fits_broadcast(incoming) and 2 * estimated_bytes(
        incoming
    ) > estimated_bytes(stored)


def _drop_unchanged_grains(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows of new or changed grains. Identical rows cancel out in a single shuffle."""
    count_diff = F.sum(F.when(F.col("is_stored"), -1).otherwise(1)).alias("surplus")
    net_counts = (
        _union_stored_and_incoming(stored, incoming)
        .groupBy(*FACT_KEYS, *MEASURES)
        .agg(count_diff)
    )
    changed_keys = materialize(net_counts.filter("surplus != 0").select(FACT_KEYS))
    return materialize(semi_join(incoming, changed_keys, FACT_KEYS, sparse=True))


def _build_change_set(
    decisions: DataFrame, incoming: DataFrame, stored_go: Column, incoming_go: Column
) -> ChangeSet:
    """Build a change set that drops stored grains matching ``stored_go`` and incoming ones matching ``incoming_go``."""
    periods, any_dropped = decisions.agg(
        F.collect_set(F.when(stored_go, F.col(PERIOD_COLUMN))), F.bool_or(incoming_go)
    ).first()
    return ChangeSet(
        decisions.filter(stored_go),
        [str(period) for period in periods],
        lambda df: anti_join(df, decisions.filter(stored_go), FACT_KEYS),
        (
            anti_join(incoming, decisions.filter(incoming_go), FACT_KEYS)
            if any_dropped
            else incoming
        ),
    )
