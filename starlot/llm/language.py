"""Language identification with a byte-level CNN, trained on labelled documents and applied to each full text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm.arrays import enumerate_runs, from_binary
from starlot.llm.byte_cnn import WINDOW_BYTES, ByteCNN, extract_windows
from starlot.llm.documents import bounded_sample, select_id_and_text
from starlot.llm.expressions import excerpt, text_or_empty
from starlot.llm.tasks import map_texts
from starlot.operators.joins import lookup
from starlot.storage.scratch import materialize

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a classifier with one class per label. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteCNN | None


def train_language_model(
    labelled: DataFrame,
    *,
    sample_size: int = 10_000,
    excerpt_chars: int = 1000,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``sample_size`` rows, using ``excerpt_chars`` characters of each.

    These two limits bound the data collected to the driver. The sample is stratified equally by language so that rare
    languages are represented. Rows with no label or no letters are skipped; if none remain, the model is empty.
    Training is deterministic for the same rows and seed.
    """
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string")).filter(
        F.isnotnull("lang")
    )
    lang_counts = materialize(labelled.groupBy("lang").count())
    is_sampled = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.col("count")
    ) < sample_size / max(lang_counts.count(), 1)
    eligible = lookup(labelled, lang_counts, ["lang"]).filter(
        is_sampled & _has_letter()
    )
    excerpts = eligible.select(
        "doc_id", excerpt(F.col("text"), excerpt_chars).alias("text"), "lang"
    )
    sample = bounded_sample(excerpts, sample_size).toArrow()
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return LanguageModel(
        tuple(languages),
        ByteCNN.train(*from_binary(sample["text"]), labels, steps, seed),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and its mean probability as ``score``.

    Text of any length is split into windows, whose probabilities are averaged, weighted by byte length. Ties go to the
    language that sorts first. Null text, text without letters, and any text given an empty model yield ``und`` with
    score 0. Predictions depend only on the text, so ids may be null or duplicated and other columns are ignored. Empty
    input produces empty output. No shuffle is required.
    """
    texts = select_id_and_text(docs).withColumn(
        "text", F.when(_has_letter(), F.col("text"))
    )
    if model.network is None:
        return texts.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    return map_texts(
        texts,
        partial(_identify_batch, model=model),
        "doc_id long, lang_pred string, score double",
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _identify_batch(docs: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    content, offsets = from_binary(docs["text"])
    sizes = np.diff(offsets)
    doc_idx, window_idx = enumerate_runs(-(-sizes // WINDOW_BYTES))
    starts = offsets[doc_idx] + window_idx * WINDOW_BYTES
    lengths = np.minimum(offsets[doc_idx + 1] - starts, WINDOW_BYTES)
    probabilities = model.network.probabilities(
        extract_windows(content, starts, lengths)
    )

    scores = np.zeros((len(docs), len(model.languages)))
    np.add.at(scores, doc_idx, probabilities * (lengths / sizes[doc_idx])[:, None])
    label_idx = np.where(sizes > 0, scores.argmax(axis=1), len(model.languages))
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_idx)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "lang_pred": labels,
            "score": scores.max(axis=1).clip(0, 1),
        }
    )
