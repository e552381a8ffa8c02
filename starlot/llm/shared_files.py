"""Streaming file I/O on shared storage from within tasks, for formats that Spark has no reader or writer for.

Paths are URIs on any filesystem that PyArrow supports: a mounted filesystem, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or duplicate task attempts cannot corrupt the output.

    A failed attempt leaves at most a hidden temporary file, which Spark's readers skip.
    """
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path, handling Hadoop's unescaped local paths and s3a/s3n schemes."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri, re.DOTALL):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
