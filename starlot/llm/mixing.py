"""Mix data sources to target weights using balanced sampling of whole documents.

At a sampling rate of 1.4, each document is included once, and a second time with probability 0.4. With independent
sampling, a few long documents could push the total off target. The cube method balances the sample so that each
source's word and document counts both match their expected values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.llm import cube
from starlot.llm.documents import KeyedDocuments
from starlot.llm.expressions import text_or_empty, split_words
from starlot.llm.tasks import map_groups
from starlot.operators.frames import union_all
from starlot.operators.joins import lookup
from starlot.operators.running import running_totals
from starlot.storage.scratch import materialize

# Adds a non-negative ``weight`` column to a DataFrame of ``source`` and ``source_size``, with one row per source.
Weights = Callable[[DataFrame], DataFrame]

# Approximate documents per source partition in the flight phase. Undecided documents are pooled for the next pass.
PART_DOCUMENTS = 2048
LANDING_DOCUMENTS = 12

_SAMPLING_UNIT_SCHEMA = "key long, doc_id long, source string, size long, draw long, copies long, chance double, parts long"


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a function that assigns weights by source name."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(pattern: Sequence[float]) -> Weights:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = running_totals(sources, [F.asc_nulls_last("source")], rank=F.lit(1))
        pattern_idx = ((F.col("rank") - 1) % len(pattern)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in pattern])[pattern_idx]
        ).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a sampling plan: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are word counts. A budget of ``fraction`` times the corpus size is allocated to sources by weight. Each source
    is capped at ``max_epochs`` times its own size, and the excess is redistributed. The result is deterministic for a
    given seed, regardless of partitioning. Documents are sampled at their source's rate, except for the last
    ``LANDING_DOCUMENTS``, which are chosen to meet the target.

    Null or blank text has size 0, and a source containing only such texts is not sampled. Null is treated as a separate
    source. Rows with null or duplicate ids, or equal sizes, are sampled normally. Empty input produces empty output.
    Other columns are ignored.
    """
    keyed = KeyedDocuments(docs.select("doc_id", "source", "text"))
    return _build_mix_plan(keyed, weights, fraction, max_epochs, seed).drop("key")


def mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, replicating rows according to ``plan_mix`` and preserving all columns and ids."""
    keyed = KeyedDocuments(docs)
    plan = _build_mix_plan(keyed, weights, fraction, max_epochs, seed)
    return keyed.take(plan.groupBy("key").agg(F.sum("copies").alias("copies")))


def with_source_targets(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column based on ``source_size`` and ``weight``, without collecting sources to the driver."""
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = (max_epochs * F.col("source_size")).cast("double")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        totals = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, capped_size, uncapped_weight = sources.agg(*totals).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = (budget - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _build_mix_plan(
    keyed: KeyedDocuments, weights: Weights, fraction: float, max_epochs: int, seed: int
) -> DataFrame:
    word_count = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = materialize(
        keyed.select("source", "text").select("key", "doc_id", "source", word_count)
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = materialize(
        with_source_targets(materialize(weights(sources)), fraction, max_epochs)
    )

    # Round off floating-point error so that a rate of 2.9999999999999996 yields exactly three copies.
    rate = F.round(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), 12)
    rates = targets.select(
        "source",
        F.floor(rate).alias("copies"),
        (rate % 1).alias("chance"),
        F.ceil(F.col("documents") / PART_DOCUMENTS).alias("parts"),
    )
    units = lookup(
        doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "key")), rates, ["source"]
    )
    plan = lookup(
        _sample_units(units),
        targets.select("source", "source_size", "target"),
        ["source"],
    )
    return plan.select(
        "key", "doc_id", "source", "size", "source_size", "target", "copies"
    )


def _sample_units(units: DataFrame) -> DataFrame:
    """Resolve each ``chance`` to zero or one extra copy. Each pass leaves a few rows per thousand undecided."""
    decided = []
    while True:
        partitioned = units.withColumn("part", F.pmod("draw", "parts"))
        sampled = materialize(
            map_groups(
                partitioned,
                ["source", "part"],
                _sample_partition,
                _SAMPLING_UNIT_SCHEMA,
            )
        )
        decided.append(sampled.filter("chance = 0"))
        next_n_partitions = F.ceil(F.col("parts") * LANDING_DOCUMENTS / PART_DOCUMENTS)
        units = sampled.filter("chance > 0").withColumn("parts", next_n_partitions)
        if units.isEmpty():
            return union_all(decided)


def _sample_partition(part: pa.Table) -> pa.Table:
    """Run the cube method on one partition, sorting and seeding by content so that task retries are deterministic."""
    part = part.drop_columns("part").sort_by(
        [("draw", "ascending"), ("chance", "ascending")]
    )
    sizes = part["size"].to_numpy()
    rng = np.random.default_rng(part["draw"].to_numpy().view(np.uint64).sum())
    probabilities = cube.run_flight_phase(
        part["chance"].to_numpy(), sizes, LANDING_DOCUMENTS, rng
    )
    if part["parts"][0].as_py() == 1:
        probabilities = cube.run_landing_phase(probabilities, sizes)
    updated_columns = {
        "copies": part["copies"].to_numpy() + (probabilities == 1),
        "chance": probabilities % 1,
    }
    return pa.table(
        {name: updated_columns.get(name, part[name]) for name in part.column_names}
    )
