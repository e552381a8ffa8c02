"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on local disk, HDFS or an object store. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._file_system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._file_system.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._new_path(self / name))

    def is_directory(self) -> bool:
        """Return whether the path is a directory. False for a missing path, a file or a glob pattern."""
        return self._file_system.isDirectory(self._new_path(self.uri))

    def move(self, name: str, destination: Folder) -> None:
        """Move a file or subfolder to another folder on the same file system, without overwriting."""
        source = self._new_path(self / name)
        target = self._new_path(destination / name)
        self._file_system.mkdirs(target.getParent())
        if destination.exists(name) or not self._file_system.rename(source, target):
            raise OSError(f"Could not move {self / name} to {destination.uri}")

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names directly under ``name``, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._new_path(self / name))
        )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        target = self._new_path(self / name)
        temp_path = self._new_path(self / f"{name}.{uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise FileExistsError(self / name)

    def new_subfolder(self, prefix: str, *, remove_at_exit: bool = False) -> str:
        """Create a uniquely named subfolder and return its path."""
        path = self / f"{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(self._new_path(path))
        if remove_at_exit:
            self._file_system.deleteOnExit(self._new_path(path))
        return path

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new subfolder and delete it recursively on exit."""
        path = self.new_subfolder(prefix)
        try:
            yield path
        finally:
            self._file_system.delete(self._new_path(path), True)
