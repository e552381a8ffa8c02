"""Tests for secret scanning: regex spans against Python's re module, and the Markov model on unseen tokens.

All credentials in this file are fake.
"""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlot.llm.markov import RandomnessModel, labelled_samples
from starlot.llm.queries import read_documents, secret_spans
from starlot.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    stored_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import sort_records, get_query_plan, rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def expected_scan_result(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = (
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    )
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def without_model_spans(scan_rows: list[tuple]) -> list[tuple]:
    return sort_records(
        (*row[:-1], ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row[-1])))
        for row in scan_rows
    )


@pytest.fixture(scope="module")
def model(spark, typical_dir):
    return RandomnessModel.train(
        labelled_samples(read_documents(spark, typical_dir), sample_size=100)
    )


def test_scan_matches_reference_with_few_false_positives_and_no_python_udfs_or_shuffles(
    spark, typical_dir
):
    result_df = secret_spans(spark, typical_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(result_df))
    actual = rows(result_df)
    records = stored_rows(typical_dir, "documents", "doc_id", "text")
    assert without_model_spans(actual) == sorted(
        expected_scan_result(*row) for row in records
    )
    assert any(row[-1] for row in actual)
    assert np.mean(["random" in row[-1] for row in actual]) < 0.01


def test_spans_match_python_regex_for_edge_cases_and_dense_matches(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCD12",
        "0123abcd",
        "f" * 24,
        *" é\U0001f697\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "token=secret: abcdefghij",
        "api\u212aey=abcdefghij",
        f"{'a' * 32} " * 3000,
    ]
    records = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    actual = rows(secret_spans(spark, write_documents(tmp_path, records)))
    assert without_model_spans(actual) == sort_records(
        expected_scan_result(*row[:2]) for row in records
    )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f"\U0001f697 Token = '{'ab' * 16}' passwd: short"
    expected_spans = "assign:2:43,hex:11:43"
    actual = rows(secret_spans(spark, write_documents(tmp_path, [(1, text)])))
    assert actual == [
        (1, 1, 0, 1, sha256(expected_spans.encode()).hexdigest(), expected_spans)
    ]


def test_flags_unseen_random_tokens_but_not_identifiers(spark, typical_dir, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.digits + "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets * 200
    ]
    words = re.findall(
        r"\b[a-z]{4,}\b",
        " ".join(text for (text,) in stored_rows(typical_dir, "documents", "text")),
    )
    identifiers = [
        separator.join(rng.choices(words, k=4)) for separator in ["_", "-", "/"] * 200
    ]
    result_df = find_secrets(
        documents(
            spark, enumerate(f"see {token} here" for token in keys + identifiers)
        ),
        model,
    )
    spans_per_doc = [row[1] for row in sorted(result_df.collect())]
    assert (
        np.mean(
            [
                spans == [("random", 4, 4 + len(key))]
                for spans, key in zip(spans_per_doc, keys)
            ]
        )
        >= 0.98
    )
    assert np.mean([bool(spans) for spans in spans_per_doc[len(keys) :]]) <= 0.01


def test_model_learns_from_provided_labels(spark):
    samples_sql = (
        "('xqxqxq', true), ('ababab', false), (NULL, true), ('', true), ('abab', NULL)"
    )
    trained_model = RandomnessModel.train(
        spark.sql(f"VALUES {samples_sql} AS samples(token, is_random)")
    )
    scores = (
        spark.range(1)
        .select(*(trained_model.score(F.lit(token)) for token in ("xqxq", "abab")))
        .first()
    )
    assert scores[0] > 1 and scores[1] < -1


def test_overlapping_spans_are_redacted_once(spark, model):
    docs_df = documents(
        spark,
        [
            (1, f"\U0001f697 token={'ab' * 16}, then passwd: hunter22!"),
            (2, None),
            (3, "clean"),
        ],
    )
    scanned_df = find_secrets(with_conflicting_columns(docs_df), model).join(
        docs_df, "doc_id"
    )
    redacted_rows = rows(
        scanned_df.select("doc_id", redact_secrets(F.col("text"), F.col("spans")))
    )
    assert redacted_rows == [
        (1, "\U0001f697 token=[SECRET], then passwd: [SECRET]!"),
        (2, None),
        (3, "clean"),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows(secret_spans(spark, write_documents(tmp_path, []))) == []
