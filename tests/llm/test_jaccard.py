"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starlot.llm import incidence, jaccard
from starlot.llm.jaccard import drop_near_duplicates, jaccard_join
from starlot.llm.queries import near_copy_components
from starlot.llm.tiles import count_overlaps
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import NO_BROADCAST, sort_records, rows, settings, values


def brute_force_jaccard(
    records: list[tuple], width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in records:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                " ".join(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{i} for i in range(len(shingle_sets))]
    degrees = [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    component_ids = [
        min({records[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_records(
        (row[0], len(shingles), component_id, degree)
        for row, shingles, component_id, degree in zip(
            records, shingle_sets, component_ids, degrees
        )
    )


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [
            f"w{rng.randrange(9)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with a near-duplicate cluster, a long similarity chain, templated texts and small-vocabulary texts."""
    rng = random.Random(0)
    texts = [edited(generate_prose(1, 90), rng.randrange(5), rng) for _ in range(150)]
    texts += [
        " ".join(generate_prose(2, 600).split()[start : start + 60])
        for start in range(0, 500, 7)
    ]
    texts += [
        f"{generate_prose(3, 70)} {generate_prose(100 + i, rng.randrange(30))}"
        for i in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 70))) for _ in range(120)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_and_degrees_match_brute_force(spark, typical_dir):
    records = stored_rows(typical_dir, "documents", "doc_id", "text")
    assert rows(near_copy_components(spark, typical_dir)) == brute_force_jaccard(
        records
    )


@pytest.mark.parametrize(
    ("width", "threshold", "session"),
    [(5, Fraction(3, 4), NO_BROADCAST), (3, Fraction(9, 10), {})],
    ids=str,
)
def test_matches_brute_force_with_small_blocks_and_hot_shingles(
    spark, monkeypatch, width, threshold, session
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 8)
    monkeypatch.setattr(incidence, "HOT_SHINGLES", 40)
    monkeypatch.setattr(incidence, "ENTRIES_PER_BUCKET", 2000)
    with settings(spark, session):
        actual = rows(
            jaccard_join(
                documents(spark, make_near_duplicate_corpus()), width, float(threshold)
            )
        )
    assert actual == brute_force_jaccard(make_near_duplicate_corpus(), width, threshold)


def test_dedup_keeps_one_document_per_component(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 8)
    deduped_df = drop_near_duplicates(documents(spark, make_near_duplicate_corpus()))
    assert values(deduped_df, "doc_id") == sorted(
        {row[2] for row in brute_force_jaccard(make_near_duplicate_corpus())}
    )


def test_overlaps_of_templated_pages_are_computed_once_per_variant(spark, monkeypatch):
    # (template seed, unique suffix length in words). Pages of a variant match directly, only transitively, or not at all.
    variants = [(1, 0), (1, 4), (1, 10), (1, 16), (1, 20), (2, 10), (3, 11), (3, 15)]
    texts = [
        f"{generate_prose(seed, 64)} {generate_prose(100 + i, suffix_length)}"
        for i, (seed, suffix_length) in enumerate(variants * 25)
    ]
    records = list(enumerate(texts + texts[:2]))
    tiled_row_counts = []
    original_tiles = jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda df, share: tiled_row_counts.append(df.count())
        or original_tiles(df, share),
    )
    assert rows(jaccard_join(documents(spark, records))) == brute_force_jaccard(records)
    assert tiled_row_counts == [len(variants) + 1]


def test_handles_edge_case_rows_threshold_ties_and_short_texts(spark):
    texts = [
        "a b c d e f g",
        "A\tb c d e f g  h",
        "a b c d e f",
        "É",
        "é",
        "one two",
        "ONE two",
        "one two one",
    ]
    records = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    actual = rows(jaccard_join(with_conflicting_columns(documents(spark, records))))
    assert actual == brute_force_jaccard(records)
    assert [row[2] for row in actual if row[0] in range(100, 108)] == [
        100,
        100,
        102,
        103,
        104,
        105,
        105,
        107,
    ]


def test_dedup_preserves_columns_and_blank_texts(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [
        None,
        -(2**63),
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        9,
        9,
        2**63 - 1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_join(documents(spark, []))) == []


def test_sparse_and_dense_overlap_counts_sum_to_matrix_product():
    rng = np.random.default_rng(0)
    matrix = rng.random((30, 9000)) < rng.random(9000)
    left_mask = np.arange(30) % 2 == 0
    expected = matrix[left_mask].astype(int) @ matrix[~left_mask].T
    assert (
        count_overlaps(*np.nonzero(matrix), left_mask, ~left_mask) == expected
    ).all()
