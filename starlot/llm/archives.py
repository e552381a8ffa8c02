"""Convert legacy ARC web archives to WARC with payload deduplication, and read WARC files.

Payloads are never shuffled. A first pass over the files indexes the captures and their digests, Spark finds the
duplicates in that narrow index, and a second pass streams each ARC file into its WARC file.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starlot.llm import warc
from starlot.llm.arc import ArcReader
from starlot.llm.shared_files import open_file, publishing
from starlot.llm.tasks import SLICE_BYTES, map_batches, map_groups, spread
from starlot.operators.joins import lookup
from starlot.operators.sizes import hot_keys_from_counts
from starlot.storage.files import Folder, escape_glob
from starlot.storage.scratch import materialize

_GZIP_MAGIC = b"\x1f\x8b"

# Maps column names to WARC header fields.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "truncated": "WARC-Truncated",
}
_INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["path", *_FIELDS, "http_headers"], pa.string()),
        "payload_bytes": pa.int64(),
    }
)
_RECORD_SCHEMA = _INDEX_SCHEMA.append(pa.field("payload", pa.binary()))


def list_archive_files(
    spark: SparkSession, folder: str, pattern: str = "*arc*"
) -> DataFrame:
    """Recursively list the ``path`` of each file in ``folder`` whose name matches ``pattern``. No content is read."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder)).select("path")


def convert_archives(
    arc_files: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    precedence: Column | str = "date",
    compression_level: int = 1,
) -> DataFrame:
    """Write a ``.warc.gz`` file for the plain or gzipped ARC file at each ``path``.

    ``output_dir`` must be new or empty. Returns one row per file with ``path``, ``arc_path``, ``arc_version``,
    ``captures``, ``revisits`` and ``skipped_bytes`` (bytes that could not be parsed as records). Fails if an input
    is not an ARC file.

    Responses that share a payload of at least ``min_revisit_bytes`` are deduplicated: the first keeps the payload and
    the others become revisit records. They are ordered by ``precedence`` ascending with nulls last, then by record id.
    ``precedence`` may reference any column of ``read_archives`` except the payload.

    Empty payloads are treated like any short payload, and long ones are not truncated. Null paths are skipped,
    duplicate paths are converted once, and empty input writes no files. Other columns are ignored.
    """
    folder = Folder(arc_files.sparkSession, output_dir)
    if folder.children():
        raise FileExistsError(f"{output_dir} is not empty.")
    paths = materialize(arc_files.select("path").dropna().distinct())
    index = materialize(_read_files(paths, _read_arc_captures, _INDEX_SCHEMA))

    candidates = index.where(
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_revisit_bytes)
    )
    sort_key = F.struct(F.isnull(precedence), precedence, "record_id")
    original = F.min_by(F.struct("record_id", "url", "date"), sort_key).alias(
        "original"
    )
    duplicates = materialize(
        candidates.groupBy("payload_digest")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
    )
    matched = lookup(
        candidates,
        duplicates,
        ["payload_digest"],
        hot_keys_from_counts(duplicates, ["payload_digest"], "n"),
    )
    revisits = matched.where("record_id != original.record_id").select(
        "path", "record_id", "original"
    )

    work = paths.unionByName(revisits, allowMissingColumns=True)
    report_schema = "path string, arc_path string, arc_version long, captures long, revisits long, skipped_bytes long"
    convert = partial(
        _convert_file, folder=folder.uri, compression_level=compression_level
    )
    return materialize(map_groups(work, ["path"], convert, report_schema))


def read_archives(warc_files: DataFrame) -> DataFrame:
    """Read all records from the plain or gzipped WARC file at each ``path``.

    The columns are ``path``, ``record_id``, ``record_type``, ``date``, ``url``, ``payload_digest``, ``refers_to``,
    ``truncated``, ``http_headers``, ``payload_bytes`` and ``payload``. Revisit records have an empty payload.
    Null paths are skipped, duplicate paths are read again, and empty input returns no rows. Other columns are ignored.
    """
    return _read_files(
        warc_files.select("path").dropna(), _read_warc_records, _RECORD_SCHEMA
    )


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    with open_file(path) as file:
        is_gzip = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        try:
            yield io.BufferedReader(
                pa.CompressedInputStream(file, "gzip") if is_gzip else file, 1 << 20
            )
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error


def _read_arc_captures(path: str) -> Iterator[warc.WarcRecord]:
    with _open_archive(path) as stream:
        yield from (
            warc.build_capture_record(path, capture) for capture in ArcReader(stream)
        )


def _read_warc_records(path: str) -> Iterator[warc.WarcRecord]:
    with _open_archive(path) as stream:
        yield from warc.read_records(stream)


def _read_files(
    paths: DataFrame,
    read_file: Callable[[str], Iterable[warc.WarcRecord]],
    schema: pa.Schema,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record in read_file(path):
                headers, payload = record.http_headers_and_payload()
                row = {
                    column: record.fields.get(name) for column, name in _FIELDS.items()
                }
                row.update(path=path, http_headers=headers.decode("latin-1"))
                rows.append(row | {"payload_bytes": len(payload), "payload": payload})
                buffered_bytes += len(record.block) + 1024
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(spread(paths, "path"), read_partition, from_arrow_schema(schema))


def _convert_file(work: pa.Table, folder: str, compression_level: int) -> pa.Table:
    """Convert one ARC file, given its revisits. Each record is a separate gzip member so that readers can seek."""
    arc_path = work["path"][0].as_py()
    originals = {
        row["record_id"]: row["original"]
        for row in work.to_pylist()
        if row["record_id"]
    }
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", arc_path.rpartition("/")[2])
    filename = f"{stem}-{xxhash.xxh3_64_hexdigest(arc_path.encode())}.warc.gz"

    with _open_archive(arc_path) as stream, publishing(f"{folder}/{filename}") as file:
        reader, n_captures = ArcReader(stream), 0
        warcinfo = warc.build_info_record(
            arc_path, reader.description, reader.version, filename
        )
        file.write(gzip.compress(warcinfo.to_bytes(), compression_level, mtime=0))
        for capture in reader:
            record = warc.build_capture_record(arc_path, capture)
            record.fields["WARC-Warcinfo-ID"] = warcinfo.fields["WARC-Record-ID"]
            if original := originals.get(record.fields["WARC-Record-ID"]):
                record = record.as_revisit(**original)
            file.write(gzip.compress(record.to_bytes(), compression_level, mtime=0))
            n_captures += 1
    report = {
        "path": f"{folder}/{filename}",
        "arc_path": arc_path,
        "arc_version": reader.version,
        "captures": n_captures,
    }
    return pa.Table.from_pylist(
        [report | {"revisits": len(originals), "skipped_bytes": reader.skipped_bytes}]
    )
