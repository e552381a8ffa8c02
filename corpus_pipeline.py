"""Corpus pipeline from raw documents to a training sequence layout: filter, exact and near dedup, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlot.llm.exact_dedup import drop_exact_duplicates
from starlot.llm.jaccard import drop_near_duplicates
from starlot.llm.mixing import mix
from starlot.llm.quality import drop_low_quality
from starlot.llm.queries import SOURCE_WEIGHTS, read_documents, build_sequence_layout
from starlot.storage.scratch import create_scratch_folder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences and keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. A document id can appear up to three times."""
    return mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated documents, into 2,048-token sequences."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty layout.

    Each stage's output is checkpointed as Parquet in shared storage, so losing an executor only recomputes part of one
    stage, and the stage's intermediate files are cleaned up.
    """
    docs = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
