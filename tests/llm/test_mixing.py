"""Tests that data mixing meets per-source targets with balanced, deterministic sampling."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlot.llm import cube, mixing
from starlot.llm.mixing import (
    fixed_weights,
    mix,
    plan_mix,
    round_robin_weights,
    with_source_targets,
)
from starlot.llm.queries import SOURCE_WEIGHTS, source_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import NO_BROADCAST, sort_records, rows, settings, values


def test_sampled_size_is_close_to_target_for_each_source(spark, typical_dir):
    plan_df = source_mix(spark, typical_dir)
    totals = rows(
        plan_df.groupBy("source", "source_size", "target").agg(
            F.sum("size"), F.sum("taken")
        )
    )
    for _, source_size, target, total_size, sampled_size in totals:
        assert total_size == source_size and sampled_size == pytest.approx(
            target, rel=0.02
        )
    assert sum(row[2] for row in totals) == pytest.approx(sum(row[1] for row in totals))
    assert [row[2] / totals[2][2] for row in totals[:4]] == pytest.approx([5, 2, 1, 5])
    assert plan_df.filter("taken > 3 * size OR taken < 0").isEmpty()


def test_shortfall_from_capped_sources_is_redistributed_iteratively(spark):
    sizes_sql = "('Z', 10), ('a', 100), ('é', 690), ('\U0001f697', 0), (NULL, 200)"
    sources_df = round_robin_weights([5, 2, 1])(
        spark.sql(f"VALUES {sizes_sql} AS sources(source, source_size)")
    )
    targets = dict(rows(with_source_targets(sources_df, 1.0, 3), "source", "target"))
    assert targets == pytest.approx(
        {"Z": 30, "a": 300, "é": 670 / 3, "\U0001f697": 0, None: 2 * 670 / 3}
    )
    assert values(with_source_targets(sources_df, 10.0, 3), "target") == [
        0,
        30,
        300,
        600,
        2070,
    ]


def test_split_sampling_of_skewed_source_is_balanced_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "PART_DOCUMENTS", 100)
    rng = random.Random(0)
    records = [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, "hot" if n % 4 else "cold")
        for n in range(2000)
    ]
    docs_df = documents(spark, records)
    weights = fixed_weights({"hot": 1, "cold": 1.5})
    plan_df = plan_mix(docs_df, weights)
    totals_df = plan_df.groupBy("source_size", "target").agg(
        F.count("*"), F.sum("copies"), F.expr("sum(copies * size)")
    )
    for source_size, target, n_docs, n_copies, sampled_size in totals_df.collect():
        assert sampled_size == pytest.approx(target, abs=20)
        assert n_copies == pytest.approx(n_docs * target / source_size, abs=4)
    with settings(spark, NO_BROADCAST):
        assert rows(plan_mix(docs_df.repartition(3), weights)) == rows(plan_df)


def test_plans_and_mixes_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    plan_df = plan_mix(docs_df, SOURCE_WEIGHTS)
    assert rows(plan_df, "doc_id", "source", "size") == sort_records(
        (doc_id, source, len(split_words(text)))
        for doc_id, text, _, source in make_edge_case_rows()
    )
    assert set(values(plan_df.filter("NOT source <=> 'books'"), "copies")) == {3}

    mixed_df = mix(docs_df, fixed_weights({"books": 0}, default=1))
    assert mixed_df.columns == docs_df.columns
    assert rows(mixed_df) == sort_records(
        3 * rows(docs_df.filter("NOT source <=> 'books'"))
    )


@pytest.mark.parametrize(
    "records", [[], [(1, None, None, "web")]], ids=["no rows", "no words"]
)
def test_samples_nothing_from_empty_input_or_null_text(spark, records):
    assert rows(
        plan_mix(documents(spark, records), SOURCE_WEIGHTS), "target", "copies"
    ) == [(0, 0)] * len(records)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.append(rng.integers(1000, size=24), [7] * 6)
    probabilities = rng.random(30)
    trials = np.array(
        [cube.run_flight_phase(probabilities, sizes, 2, rng) for _ in range(2000)]
    )
    assert max(len(cube.undecided_indices(trial)) for trial in trials) <= 2
    assert trials.sum(axis=1) == pytest.approx(probabilities.sum())
    assert trials @ sizes == pytest.approx(probabilities @ sizes)
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.04)


def test_landing_phase_selects_sample_closest_to_count_and_size_totals():
    assert cube.run_landing_phase(
        np.array([0.5, 1, 0.5, 0.5, 0.25]), np.array([10, 99, 31, 20, 40])
    ).tolist() == [1, 1, 1, 0, 0]
