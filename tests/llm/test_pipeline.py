"""End-to-end tests of all corpus pipeline stages on typical, edge-case and empty input."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import rows, values


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    clean_rows = [
        (n, generate_prose(n, 100), "aa", "a" if n < 10 else "b") for n in range(28)
    ]
    low_quality_rows = [
        (100, "too short", "aa", "a"),
        (101, generate_prose(101, 100).upper(), "aa", "b"),
    ]
    duplicate_rows = [
        (102, generate_prose(0, 100).replace(" ", "\n"), "aa", "b"),
        (103, f"{generate_prose(20, 100)} and more", "aa", "a"),
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    stage_dirs_before = set(checkpoint_dir.glob("starlot-s*"))

    packed_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, clean_rows + low_quality_rows + duplicate_rows)
    )
    copy_counts = Counter(values(packed_df, "doc_id"))
    assert [copy_counts[n] for n in range(10)] == [2] * 10
    assert sorted(copy_counts[n] for n in range(10, 28)) == [0] * 10 + [1] * 8
    assert max(copy_counts) < 28
    assert (
        max(values(packed_df.groupBy("sequence_id").sum("length"), "sum(length)"))
        <= 2048
    )
    assert set(checkpoint_dir.glob("starlot-s*")) == stage_dirs_before


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    input_columns, row_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        row_counts[name] = docs_df.count()
    assert [
        row_counts[name] for name in ("quality_rules", "exact_dedup", "jaccard_dedup")
    ] == [8, 6, 6]
    # The two small sources are capped at three copies. Books have a 0.988 sampling rate, so keeping both is closest to target.
    assert Counter(values(docs_df.filter("piece = 0"), "doc_id")) == {
        5: 1,
        6: 1,
        8: 3,
        9: 6,
        2**63 - 1: 3,
    }


def test_empty_input_returns_empty_layout(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_documents(tmp_path, []))) == []
