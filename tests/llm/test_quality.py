"""Tests for quality metrics against a Python reference, filter accuracy, and rule ordering and short-circuiting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starlot.llm.quality import (
    RULES,
    TOO_SHORT,
    Rule,
    calibrate_rules,
    evaluate_quality,
    drop_low_quality,
    order_by_rejections_per_cost,
)
from starlot.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
    with_conflicting_columns,
    split_words,
    write_documents,
)
from tests.support import sort_records, get_query_plan, rows, values


def expected_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        failed,
    )


def test_quality_results_match_reference_and_labels_without_python_udfs_or_shuffles(
    spark, typical_dir
):
    result_df = quality_verdicts(spark, typical_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(result_df))
    actual = rows(result_df)
    records = stored_rows(typical_dir, "documents", "doc_id", "text")
    assert [row[:-1] for row in actual] == sorted(
        expected_quality_metrics(*row) for row in records
    )

    labels = dict(stored_rows(typical_dir, "labels", "doc_id", "quality"))
    assert not any(failed and kept for *_, failed, kept in actual)
    assert (
        np.mean(
            [
                kept
                for doc_id, *_, failed, kept in actual
                if labels.get(doc_id) == 1 and not failed
            ]
        )
        >= 0.99
    )
    assert (
        np.mean([kept for doc_id, *_, kept in actual if labels.get(doc_id) == 0])
        <= 0.05
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b\n", "\U0001f697#\t", "\n", " \r\n"]
    texts = [
        "".join(rng.choices(fragments, [9, 3, 1, 1, 1], k=rng.randrange(70)))
        for _ in range(300)
    ]
    records = [
        *make_edge_case_rows(),
        *enumerate([*texts, "a " * 8, "a " * 9], start=100),
    ]
    actual = rows(
        quality_verdicts(spark, write_documents(tmp_path, records)).drop("kept")
    )
    assert actual == sort_records(expected_quality_metrics(*row[:2]) for row in records)


def test_each_rule_rejects_violations_and_boundary_values_pass(spark):
    clean_words = generate_prose(1, 40).split()
    phrase = generate_prose(2, 15)
    texts_by_rule = {
        "too_short": generate_prose(1, 19),
        "repetitive": f"{phrase} {generate_prose(3, 69)} {phrase}",
        "symbols": " | ".join(clean_words),
        "repeated_lines": "\n".join(
            [generate_prose(4, 200), *"ab cd ef ab ef cd ab cd ab ef ab".split()]
        ),
        "shouting": " ".join(clean_words).upper(),
        "few_letters": " ".join(map(str, range(40))),
        "stuttering": " ".join(f"{word} {word}" for word in clean_words),
    }
    boundary_texts = [
        generate_prose(1, 20),
        f"{phrase} {generate_prose(3, 70)} {phrase}",
    ]
    actual = rows(
        evaluate_quality(
            with_conflicting_columns(
                documents(spark, enumerate([*texts_by_rule.values(), *boundary_texts]))
            )
        )
    )
    assert [row[1:] for row in actual] == [
        *((False, rule.name) for rule in RULES),
        (True, None),
        (True, None),
    ]


def test_filter_preserves_passing_rows_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [None, 5, 6, 8, 8, 9, 9, 2**63 - 1]
    assert set(rows(filtered_df)) < set(rows(docs_df))
    assert rows(evaluate_quality(documents(spark, []))) == []


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    slow, cheap, redundant, rare = (
        Rule(name, lambda text: text) for name in ("slow", "cheap", "covered", "rare")
    )
    outcomes = [
        ([1, 1, 1, 0], 30),
        ([1, 0, 0, 0], 30),
        ([0, 0, 0, 1], 7),
        ([0, 0, 0, 0], 33),
    ]
    ranking = order_by_rejections_per_cost(
        [slow, cheap, redundant, rare],
        {"slow": 10, "cheap": 1, "covered": 2, "rare": 1},
        outcomes,
    )
    assert [entry.rule for entry in ranking] == [cheap, rare, slow, redundant]
    assert [entry.rejected_share for entry in ranking] == [30 / 100, 7 / 70, 30 / 63, 0]


def test_shared_metric_cost_is_counted_once():
    length_rule = Rule("long", lambda n_words: n_words)
    symbols_rule = Rule("symbols", lambda n_symbols: n_symbols)
    outcomes = [([1, 0, 0], 10), ([0, 1, 0], 1), ([0, 0, 1], 80)]
    ranking = order_by_rejections_per_cost(
        [symbols_rule, length_rule, TOO_SHORT], {"n_words": 2, "n_symbols": 1}, outcomes
    )
    assert [entry.rule for entry in ranking] == [TOO_SHORT, length_rule, symbols_rule]


def test_rule_evaluation_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda text: F.when(text == "trap", F.raise_error("computed")).cast("boolean"),
    )
    docs_df = documents(spark, enumerate(["short"] * 500 + ["trap"]))
    assert [
        entry.rule
        for entry in calibrate_rules(docs_df, [raising_rule, TOO_SHORT], sample_size=5)
    ] == [TOO_SHORT, raising_rule]
    assert (
        rows(drop_low_quality(docs_df, [raising_rule, TOO_SHORT], sample_size=5)) == []
    )
