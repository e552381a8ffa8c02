"""Tests that the byte-level CNN learns to identify the language of unseen documents."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from starlot.llm.byte_cnn import WINDOW_BYTES, ByteCNN
from starlot.llm.language import identify_languages, train_language_model
from starlot.llm.queries import predicted_languages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import sort_records, rows


def generate_cyrillic_prose(seed: int, n_words: int) -> str:
    return generate_prose(seed, n_words).translate(
        str.maketrans("aeiourst", "яюиожщцф")
    )


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [(n, generate_prose(n, 40), "aa") for n in range(20)] + [
        (n, generate_cyrillic_prose(n, 40), "bb") for n in range(20, 40)
    ]
    return train_language_model(
        with_conflicting_columns(
            documents(spark, labelled_rows + make_edge_case_rows())
        ),
        steps=100,
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, typical_dir, tmp_path
):
    records = sorted(stored_rows(typical_dir, "documents", "doc_id", "text", "lang"))
    predictions = rows(predicted_languages(spark, typical_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, is_held_out(doc_id)) for doc_id, *_ in records
    ]
    assert (
        np.mean(
            [row[2] == record[2] for row, record in zip(predictions, records) if row[1]]
        )
        >= 0.97
    )
    assert all(0 <= row[3] <= 1 for row in predictions)

    mislabelled_records = [
        (doc_id, text, "wrong" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in records
    ]
    assert [
        row[2]
        for row in rows(
            predicted_languages(spark, write_documents(tmp_path, mislabelled_records))
        )
    ] == [row[2] for row in predictions]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    mixed_text = f"{generate_prose(90, 3000)} {generate_cyrillic_prose(91, 5000)}"
    [(_, language, score)] = rows(
        identify_languages(documents(spark, [(1, mixed_text)]), model)
    )
    assert language == "bb" and 0.6 < score < 0.8


def test_rare_language_is_represented_in_small_training_sample(spark):
    labelled_rows = [
        (
            (n, generate_cyrillic_prose(n, 40), "bb")
            if n < 3
            else (n, generate_prose(n, 10), "aa")
        )
        for n in range(3000)
    ]
    trained_model = train_language_model(
        documents(spark, labelled_rows), sample_size=40, steps=100
    )
    assert rows(
        identify_languages(
            documents(spark, [(1, generate_cyrillic_prose(9, 20))]), trained_model
        ),
        "lang_pred",
    ) == [("bb",)]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    undetermined_rows = [(doc_id, "und") for doc_id in (None, -(2**63), 1, 2, 3)]
    identified_rows = [(doc_id, "aa") for doc_id in (None, 5, 6, 8, 8, 9, 9, 2**63 - 1)]
    assert rows(
        predictions_df.filter("NOT doc_id <=> 7"), "doc_id", "lang_pred"
    ) == sort_records(undetermined_rows + identified_rows)
    assert set(rows(predictions_df.filter("lang_pred = 'und'"), "score")) == {(0.0,)}


def test_handles_unlabelled_and_empty_input(spark, model):
    unlabelled_df = documents(spark, [(1, "some words")])
    assert rows(
        identify_languages(unlabelled_df, train_language_model(unlabelled_df))
    ) == [(1, "und", 0.0)]
    assert rows(identify_languages(documents(spark, []), model)) == []
    assert train_language_model(documents(spark, [])).languages == ()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(
        *(weights.astype(float) for weights in vars(ByteCNN.untrained(3, rng)).values())
    )
    windows = rng.integers(256, size=(5, WINDOW_BYTES)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=parameter.shape) * (gradient != 0)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
