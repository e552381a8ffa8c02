"""Tests for converting ARC v1 and v2 files to equivalent WARC files. All captures are synthetic."""

from __future__ import annotations

import gzip
import zlib
from datetime import datetime
from hashlib import sha256
from io import BytesIO
from pathlib import Path

import pytest

from starlot.llm.arc import ArcReader
from starlot.llm.archives import list_archive_files, convert_archives, read_archives
from starlot.llm.warc import REVISIT_PROFILE, build_capture_record, read_records
from starlot.schemas import TEXT, schema
from tests.support import make_df, rows, values

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE_BODY = b"<p>\xff\r\n\r\nWARC/1.1\r\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 5\n</p>".ljust(
    100
)


def make_archive_record(
    version: int,
    url: str,
    content: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_archive_header(version: int) -> bytes:
    return make_archive_record(
        version,
        "filedesc://crawl.arc",
        b"%d 0 Test Crawl\nURL IP-address\n" % version,
        kind="text/plain",
    )


@pytest.mark.parametrize("version", [1, 2])
def test_arc_reader_parses_headers_by_version_and_skips_corrupt_records(version):
    valid_record = make_archive_record(
        version,
        "http://a.example/with space",
        PAGE_BODY,
        "199611041421",
        "text/html; charset=x",
    )
    corrupt_bytes = b"not a header\n" + make_archive_record(
        version, "http://b.example/", b"x", date="19961399000000"
    )
    truncated_record = make_archive_record(version, "dns:c.example", b"0123456789")[:-5]
    reader = ArcReader(
        BytesIO(
            make_archive_header(version)
            + valid_record
            + corrupt_bytes
            + truncated_record
        )
    )
    complete, partial = reader
    assert (reader.version, reader.skipped_bytes) == (version, len(corrupt_bytes))
    assert (complete.offset, complete.url, complete.ip) == (
        len(make_archive_header(version)),
        "http://a.example/with space",
        "192.0.2.7",
    )
    assert (complete.captured_at, complete.content_type) == (
        datetime(1996, 11, 4, 14, 21),
        "text/html; charset=x",
    )
    assert (
        complete.content,
        complete.truncated,
        partial.content,
        partial.truncated,
    ) == (PAGE_BODY, False, b"012345", True)


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"WARC/1.1\r\n",
        make_archive_header(3),
        make_archive_header(1).replace(b"1 0 T", b"2 0 T"),
    ],
)
def test_arc_reader_rejects_invalid_files(content):
    with pytest.raises(ValueError, match="ARC file"):
        ArcReader(BytesIO(content))


def test_capture_converts_to_warc_record_and_corruption_is_detected():
    [capture] = ArcReader(
        BytesIO(
            make_archive_header(1)
            + make_archive_record(1, "http://a.example/é x", HTTP_HEADERS + PAGE_BODY)
        )
    )
    record = build_capture_record("crawl.arc", capture)
    assert (
        record
        == build_capture_record("crawl.arc", capture)
        != build_capture_record("other.arc", capture)
    )
    assert record.fields | {"WARC-Record-ID": record.fields["WARC-Record-ID"][:10]} == {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:uuid:",
        "WARC-Date": "1996-11-04T14:21:03Z",
        "WARC-Target-URI": "http://a.example/%C3%A9%20x",
        "WARC-IP-Address": "192.0.2.7",
        "WARC-Payload-Digest": f"sha256:{sha256(PAGE_BODY).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    serialized = record.to_bytes()
    assert serialized.endswith(
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(HTTP_HEADERS + PAGE_BODY), HTTP_HEADERS + PAGE_BODY)
    )
    assert list(read_records(BytesIO(serialized * 2))) == [record, record]
    for corrupt_bytes in (serialized[:-9], serialized.replace(b"<p>", b"<b>")):
        with pytest.raises(ValueError, match="damaged"):
            list(read_records(BytesIO(corrupt_bytes)))


def test_duplicate_payloads_become_revisit_records_across_files(
    spark, tmp_path, output_dir
):
    large_payload = bytes(range(256)) * 20_000
    v1_records = [
        make_archive_record(
            1, "http://late/", HTTP_HEADERS + PAGE_BODY, "20010101000000"
        ),
        make_archive_record(1, "http://long/", HTTP_HEADERS + large_payload),
    ]
    v1_records += [
        make_archive_record(1, "http://small/", HTTP_HEADERS + PAGE_BODY[:99])
    ] * 2
    v2_records = [
        make_archive_record(2, "http://first/", HTTP_HEADERS + PAGE_BODY),
        make_archive_record(2, "http://empty/", HTTP_HEADERS),
        make_archive_record(2, "ftp://f/", PAGE_BODY),
    ]
    (tmp_path / "one 100%.arc").write_bytes(
        b"".join([make_archive_header(1), *v1_records])
    )
    (tmp_path / "two.arc.gz").write_bytes(
        b"".join(
            map(gzip.compress, [make_archive_header(2), *v2_records, v2_records[0]])
        )
    )
    paths = values(list_archive_files(spark, str(tmp_path)), "path")
    paths_df = make_df(
        spark,
        [(path, "extra") for path in [*paths, *paths, None]],
        schema(path=TEXT, record_id=TEXT),
    )

    summary_df = convert_archives(paths_df, output_dir)
    assert rows(summary_df, "arc_version", "captures", "revisits", "skipped_bytes") == [
        (1, 4, 1, 0),
        (2, 4, 1, 0),
    ]
    records_df = read_archives(list_archive_files(spark, output_dir))
    assert rows(
        records_df.filter("record_type != 'warcinfo'"), "url", "record_type", "payload"
    ) == [
        ("ftp://f/", "resource", PAGE_BODY),
        ("http://empty/", "response", b""),
        ("http://first/", "response", PAGE_BODY),
        ("http://first/", "revisit", b""),
        ("http://late/", "revisit", b""),
        ("http://long/", "response", large_payload),
        *[("http://small/", "response", PAGE_BODY[:99])] * 2,
    ]
    assert len(set(values(records_df, "record_id"))) == 10

    [original] = records_df.filter(
        "url = 'http://first/' AND record_type = 'response'"
    ).collect()
    compressed = next(Path(output_dir).glob("one*.warc.gz")).read_bytes()
    warcinfo, revisit, *_ = read_records(BytesIO(gzip.decompress(compressed)))
    assert zlib.decompressobj(31).decompress(compressed) == warcinfo.to_bytes()
    assert b"operator: Test Crawl" in warcinfo.block and revisit.block == HTTP_HEADERS
    field_names = "Profile", "Refers-To", "Refers-To-Date", "Payload-Digest"
    field_values = [revisit.fields[f"WARC-{name}"] for name in field_names]
    assert field_values == [
        REVISIT_PROFILE,
        original.record_id,
        original.date,
        original.payload_digest,
    ]
    with pytest.raises(FileExistsError):
        convert_archives(paths_df, output_dir)


def test_empty_input_returns_no_records(spark, output_dir):
    assert (
        rows(
            read_archives(
                convert_archives(make_df(spark, [], schema(path=TEXT)), output_dir)
            )
        )
        == []
    )


def test_null_path_returns_no_records(spark):
    assert rows(read_archives(make_df(spark, [(None,)], schema(path=TEXT)))) == []
