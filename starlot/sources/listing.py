"""List source files without reading their contents."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starlot.schemas import BIGINT, TEXT, schema
from starlot.storage.files import escape_glob

# A file that is overwritten or appended to in place is treated as a new file.
FILE_IDENTITY_SCHEMA = schema(file_name=TEXT, file_bytes=BIGINT, modified_at=BIGINT)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a ``FILE_IDENTITY_SCHEMA`` row for every non-empty file that Spark's readers find at ``path``."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(
        "_metadata.file_path", "length", "unix_micros(modificationTime)"
    ).toDF(*FILE_IDENTITY_SCHEMA.names)


def to_reader_path(file_name: str) -> str:
    """URL-decode and glob-escape a listed file name so that a Spark reader can open it."""
    return escape_glob(unquote(file_name))
