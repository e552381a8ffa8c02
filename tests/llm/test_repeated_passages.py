"""Tests that passage deduplication keeps only the first occurrence and leaves other text unchanged."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa

from starlot.llm.queries import texts_without_repeats
from starlot.llm.repeated_passages import remove_repeated_passages
from starlot.llm.sentences import MAX_SENTENCE_WORDS, sentence_bounds, sentence_spans
from starlot.llm.words import Words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, sort_records, rows, settings


def test_removes_exactly_the_sentences_in_duplicate_spans(spark):
    rng = random.Random(0)
    endings = [". ", "!\n", '?"  ', "\n\n"] * 2
    sentence_pool = [
        generate_prose(seed, 2 + seed).replace(".", "") + ending
        for seed, ending in enumerate(endings)
    ]
    corpus = [
        rng.choices(sentence_pool, [20, 9, 5, 3, 2, 1, 1, 1], k=rng.randrange(25))
        for _ in range(1500)
    ]

    seen, expected = set(), []
    for doc_id, sentences in enumerate(corpus):
        ranges = combinations(range(len(sentences) + 1), 2)
        eligible_ranges = {
            (a, b)
            for a, b in ranges
            if b - a >= 3 and len("".join(sentences[a:b]).split()) >= 14
        }
        duplicate_indices = set()
        for start, end in sorted(eligible_ranges):
            if not {(start + 1, end), (start, end - 1)} <= eligible_ranges:
                span = tuple(sentences[start:end])
                duplicate_indices.update(range(start, end) if span in seen else [])
                seen.add(span)
        expected.append(
            (
                doc_id,
                "".join(
                    sentence
                    for i, sentence in enumerate(sentences)
                    if i not in duplicate_indices
                ),
            )
        )

    docs_df = documents(spark, reversed(list(enumerate(map("".join, corpus)))))
    with settings(spark, NO_BROADCAST):
        assert (
            rows(remove_repeated_passages(docs_df, least_words=14), "doc_id", "text")
            == expected
        )


def test_detects_mid_sentence_duplicates_with_or_without_punctuation(spark):
    records = []
    for i in range(200):
        passage = generate_prose(i, 55).replace(".", "." * (i % 2))
        for doc_id in (1000 + i, 2000 + i):
            records.append(
                (
                    doc_id,
                    f"Stock. Short. Phrase.\n{generate_prose(doc_id, 80)} {passage} {generate_prose(-doc_id**2, 80)}",
                )
            )
    removed_chars = dict(
        rows(
            remove_repeated_passages(documents(spark, records)),
            "doc_id",
            "removed_chars",
        )
    )
    assert not any(removed_chars[1000 + i] for i in range(200))
    assert all(
        removed_chars[2000 + i] <= len(generate_prose(i, 55)) + 1 for i in range(200)
    )
    assert all(removed_chars[2000 + i] > 0 for i in range(200))


def test_always_removes_interior_of_fifty_word_duplicate(spark):
    rng = random.Random(1)
    records = []
    interior_ranges = {}
    for i in range(1000):
        vocabulary = [f"w{i}x{j}" for j in range(rng.choice([1, 2, 3, 8, 1000]))]
        period_probability = rng.choice([0, 0.03, 0.07, 0.3])
        passage = [
            word + "." * (rng.random() < period_probability)
            for word in rng.choices(vocabulary, k=50)
        ]
        for doc_id in (i, 1000 + i):
            prefix, suffix = (
                generate_prose(seed, rng.randrange(30)).split()
                for seed in (doc_id, 5000 + doc_id)
            )
            records.append((doc_id, " ".join(prefix + passage + suffix)))
        start, end = (
            len(" ".join(prefix + passage[:word_index]))
            for word_index in (MAX_SENTENCE_WORDS, -MAX_SENTENCE_WORDS)
        )
        interior_ranges[1000 + i] = start + 1, end

    removed_ranges = dict(
        remove_repeated_passages(documents(spark, records))
        .select("doc_id", "removed")
        .collect()
    )
    for doc_id, (start, end) in interior_ranges.items():
        assert any(
            span.start <= start and end <= span.end for span in removed_ranges[doc_id]
        )


def test_text_of_one_repeated_word_emits_two_spans():
    spans = sentence_spans(pa.array(["la " * 10_000] * 2), sentences=3, least_words=20)
    actual = list(
        zip(*(spans[name].tolist() for name in ("text", "start", "end", "again")))
    )
    assert actual == [
        (0, 0, 60, False),
        (0, 3, 30_000, True),
        (1, 0, 60, False),
        (1, 3, 30_000, True),
    ]


def test_reported_ranges_match_removed_text(spark, typical_dir):
    original_texts = dict(stored_rows(typical_dir, "documents", "doc_id", "text"))
    actual = texts_without_repeats(spark, typical_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(original_texts)
    assert 0 < sum(row.removed_chars > 0 for row in actual) < len(actual) / 2
    for doc_id, text, removed_ranges, removed_chars in actual:
        expected_text = original_texts[doc_id]
        for start, end in reversed(removed_ranges):
            expected_text = expected_text[:start] + expected_text[end:]
        assert (text, removed_chars) == (
            expected_text,
            len(original_texts[doc_id]) - len(expected_text),
        )


def test_edge_case_rows_are_unchanged_except_null_id_duplicate(spark):
    actual = rows(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        ),
        "doc_id",
        "text",
    )
    assert actual == sort_records(
        (doc_id, "" if doc_id is None and text else text)
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []


def test_sentences_end_at_terminal_punctuation_newlines_and_end_of_text():
    words = Words.of(pa.array(['a b. c "d!" e 3.5 f\ng', None, "h (i) j"]))
    assert sentence_bounds(words, words.hashes()).tolist() == [0, 2, 4, 7, 8, 11]
