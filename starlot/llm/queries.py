"""Queries that run each operator with production settings on the full ``documents`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.llm.exact_dedup import find_exact_duplicates
from starlot.llm.jaccard import jaccard_join
from starlot.llm.language import identify_languages, train_language_model
from starlot.llm.markov import RandomnessModel, labelled_samples
from starlot.llm.mixing import plan_mix, round_robin_weights
from starlot.llm.packing import chunk_documents, pack_chunks
from starlot.llm.quality import REPETITIVE, TOO_SHORT, evaluate_quality
from starlot.llm.repeated_passages import remove_repeated_passages
from starlot.llm.secret_scan import PATTERN_KINDS, find_secrets
from starlot.llm.token_files import read_token_files, write_token_files
from starlot.llm.tokens import tokenizer_path
from starlot.storage.scratch import create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = round_robin_weights([5, 2, 1])

# Independent DuckDB reference implementation of ``exact_copies``.
EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW equal AS (PARTITION BY text)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences, with a checksum replacing its token ids."""
    chunks = chunk_documents(docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_chunks(_with_checksum(chunks))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_sequence_layout(read_documents(spark, data_dir), tokenizer_dir)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.75 on five-word shingles)."""
    return jaccard_join(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix with round-robin source weights of 5, 2, 1 and at most three epochs per source."""
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read them back and return one row per document."""
    output_dir = output_dir or create_scratch_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir),
        output_dir,
    )
    return _with_checksum(read_token_files(spark, output_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document. ``base_failed`` flags those that are too short or repetitive."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = TOO_SHORT.verdict() | REPETITIVE.verdict()
    evaluated_docs = evaluate_quality(
        read_documents(spark, data_dir), report=metric_names
    )
    return evaluated_docs.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches.

    A pattern-based span covers the full match, so an assignment's span includes the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", items)

    docs = read_documents(spark, data_dir)
    return find_secrets(
        docs, RandomnessModel.train(labelled_samples(docs)), whole_assignments=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after normalizing whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
