"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.schemas import BIGINT, TEXT, schema
from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = schema(
    doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
)

# Column names that the operators use for their outputs and intermediate values.
CONFLICTING_COLUMNS = (
    "key size weight document serial piece start length offset ids kept rejected_by n_words suspect copies "
    "component_id spans score cuts target sequence_id dotted.name"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeiourstnmlké", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, ties, and duplicate rows and ids."""
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r", "aa", None),
        (None, generate_prose(4, 40), "aa", "web"),
        (5, generate_prose(4, 40), "aa", "books"),
        (6, generate_prose(6, 30_000), "aa", "books"),
        (7, "x" * 20_000, "aa", "web"),
        (8, generate_prose(8, 60), "aa", None),
        (8, generate_prose(8, 60), "aa", None),
        (9, generate_prose(9, 50), "aa", "web"),
        (9, generate_prose(10, 50), "aa", "web"),
        (-(2**63), "12 34 \U0001f697\u00a0\u2028 \x00", "aa", "web"),
        (2**63 - 1, generate_prose(11, 25), "aa", "web"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``DOCUMENTS_SCHEMA`` from records that start with an id and text."""
    return make_df(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def write_documents(folder: Path, records: Iterable[tuple]) -> str:
    pq.write_table(
        make_arrow_table(records, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]
