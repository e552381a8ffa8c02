"""Reader for ARC versions 1 and 2 (Burner and Kahle, 1996), the web archive format that preceded WARC."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import BinaryIO

# Record header patterns by ARC version. URLs and content types written by older crawlers may contain spaces.
_COMMON_FIELDS = (
    rb"(?P<url>\S+:.*?) (?P<ip>\S+) (?P<date>\d{12}|\d{14}) (?P<content_type>.*?)"
)
_VERSION_2_FIELDS = rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file_name>\S+)"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}
_ENDS_IN_LENGTH = re.compile(_LENGTH_FIELD)
_LONGEST_LINE, _READ_BYTES = 1 << 14, 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """A single capture. ``offset`` is the byte offset of its header line in the uncompressed file."""

    offset: int
    url: str
    ip: str
    captured_at: datetime
    content_type: str
    content: bytes
    truncated: bool


@dataclass
class ArcReader:
    """Iterate over the records in an ARC stream.

    Content is read by its declared length, so it may contain arbitrary bytes, including header-like lines. Lines that
    are not valid headers are skipped and counted in ``skipped_bytes``, so reading continues after a corrupt record.
    """

    stream: BinaryIO
    skipped_bytes: int = 0
    version: int = field(init=False)
    description: ArcRecord = field(init=False)
    _position: int = 0

    def __post_init__(self) -> None:
        line = self._line()
        match = _ENDS_IN_LENGTH.search(line)
        content = (
            self._content(int(match["length"]))
            if match and line.startswith(b"filedesc:")
            else b""
        )
        self.version = {b"1 ": 1, b"2 ": 2}.get(content[:2], 0)
        header = self.version and self._header(line)
        if not header:
            raise ValueError(
                "The stream does not begin like an ARC file of version 1 or 2."
            )
        self.description = ArcRecord(0, *header[:-1], content, truncated=False)

    def __iter__(self) -> Iterator[ArcRecord]:
        while line := self._line():
            if header := self._header(line):
                *fields, length = header
                offset = self._position - len(line)
                content = self._content(length)
                yield ArcRecord(
                    offset, *fields, content, truncated=len(content) < length
                )
            elif not line.isspace():
                self.skipped_bytes += len(line)

    def _header(self, line: bytes) -> tuple[str, str, datetime, str, int] | None:
        match = _ENDS_IN_LENGTH.search(line) and _HEADER_LINES[self.version].fullmatch(
            line
        )
        if not match:
            return None
        url, ip, content_type = (
            match[name].decode(errors="replace")
            for name in ("url", "ip", "content_type")
        )
        date = match["date"]
        try:
            captured_at = datetime(
                int(date[:4]), *(int(date[i : i + 2]) for i in range(4, len(date), 2))
            )
        except ValueError:
            return None
        return url, ip, captured_at, content_type, int(match["length"])

    def _line(self) -> bytes:
        line = self.stream.readline(_LONGEST_LINE)
        self._position += len(line)
        return line

    def _content(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the file size."""
        chunks = []
        while length and (chunk := self.stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
            self._position += len(chunk)
        return b"".join(chunks)
