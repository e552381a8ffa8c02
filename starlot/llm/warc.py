"""Read and write WARC 1.1 records (ISO 28500), and convert ARC records to WARC."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from starlot.llm.arc import ArcRecord

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_UNKNOWN_TYPE = "application/octet-stream"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WarcRecord:
    """A record's header fields and content block. Fields derived from the block are added on serialization."""

    fields: dict[str, str]
    block: bytes

    def http_headers_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers and payload. A non-HTTP block is returned entirely as payload."""
        if not self.fields.get("Content-Type", "").startswith("application/http"):
            return b"", self.block
        separator = _END_OF_HTTP_HEADERS.search(self.block)
        header_end = separator.end() if separator else len(self.block)
        return self.block[:header_end], self.block[header_end:]

    def as_revisit(self, record_id: str, url: str, date: str) -> WarcRecord:
        """Return a revisit record that replaces the payload with a reference to the given response."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord(
            self.fields | revisit_fields, self.http_headers_and_payload()[0]
        )

    def to_bytes(self) -> bytes:
        fields = self.fields | {
            "WARC-Block-Digest": digest(self.block),
            "Content-Length": str(len(self.block)),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join(
            [b"WARC/1.1\r\n", header.encode(), b"\r\n", self.block, b"\r\n\r\n"]
        )


def digest(content: bytes) -> str:
    return f"sha256:{sha256(content).hexdigest()}"


def record_id(archive: str, offset: int) -> str:
    """Derive a deterministic record id from the ARC file and offset, so repeated conversions produce the same id."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{archive}#{offset}')}>"


def build_info_record(
    archive: str, arc_header: ArcRecord, version: int, file_name: str
) -> WarcRecord:
    """Build the leading ``warcinfo`` record of a converted file, which replaces the ARC file header."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(archive, arc_header.offset),
        "WARC-Date": f"{arc_header.captured_at.isoformat()}Z",
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    origin = (
        arc_header.content.splitlines()[0].decode(errors="replace").split(" ", 2)[2:]
    )
    lines = [
        "format: WARC File Format 1.1",
        f"converted-from: {arc_header.url}",
        f"arc-version: {version}",
    ]
    return WarcRecord(
        fields,
        "".join(
            f"{line}\r\n" for line in [*lines, *map("operator: {}".format, origin)]
        ).encode(),
    )


def build_capture_record(archive: str, capture: ArcRecord) -> WarcRecord:
    """Convert an HTTP capture to a ``response`` record, and any other to a ``resource`` of its declared type."""
    is_http = capture.content.startswith(b"HTTP/")
    declared_type = (
        " ".join(capture.content_type.split())
        if "/" in capture.content_type
        else _UNKNOWN_TYPE
    )
    fields = {
        "WARC-Type": "response" if is_http else "resource",
        "WARC-Record-ID": record_id(archive, capture.offset),
        "WARC-Date": f"{capture.captured_at.isoformat()}Z",
        "WARC-Target-URI": quote(capture.url, _URI_PUNCTUATION),
        "Content-Type": _HTTP_RESPONSE if is_http else declared_type,
    }
    if capture.ip not in ("-", "0.0.0.0"):
        fields["WARC-IP-Address"] = capture.ip
    if capture.truncated:
        fields["WARC-Truncated"] = "unspecified"
    _, payload = WarcRecord(fields, capture.content).http_headers_and_payload()
    return WarcRecord(
        fields | {"WARC-Payload-Digest": digest(payload)}, capture.content
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a stream. Raise ``ValueError`` on a truncated record or a SHA-256 block digest mismatch."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name] = value.strip()
        length = int(fields.pop("Content-Length", -1))
        block_digest = fields.pop("WARC-Block-Digest", "")
        block = stream.read(max(length, 0))
        if (
            len(block) != length
            or re.fullmatch("sha256:[0-9a-f]{64}", block_digest)
            and block_digest != digest(block)
        ):
            raise ValueError(
                f"The WARC record {fields.get('WARC-Record-ID')} is damaged."
            )
        yield WarcRecord(fields, block)
