"""Tests for full scans of WARC archives without an index. All records, including corrupt ones, are synthetic."""

import gzip
import random
from datetime import datetime

from hearthmark.llm.warc import write_archive
from hearthmark.llm.warc_scan import scan_archives
from tests.compare import rows
from tests.llm.made_up import table
from tests.llm.test_warc import EDGE_CASE_PAGES, SCHEMA

OK_STATUS_LINE = b"HTTP/1.1 200 OK\r\n"


def member(record_type: str, url: str, block: bytes = b"", digest: str = "") -> bytes:
    header = f"""WARC/1.0
warc-type: {record_type}
WARC-Target-URI: <{url}>
WARC-Date: 2020-01-02T03:04:05Z
WARC-Payload-Digest: sha1:{digest or url}
Content-Type: application/http;msgtype={record_type}
Content-Length: {len(block)}

"""
    return gzip.compress(header.replace("\n", "\r\n").encode() + block + b"\r\n\r\n")


def test_scan_recovers_edge_case_pages_without_index(spark):
    archive = write_archive(table(spark, EDGE_CASE_PAGES, SCHEMA))
    records = scan_archives(spark, archive.folder).toPandas()
    assert sorted(records.html) == sorted(html or "" for *_, html in EDGE_CASE_PAGES)
    assert records.page_id.is_unique and (records.record_type == "revisit").sum() == 2


def test_decodes_payloads_and_resolves_revisits_across_files(spark, tmp_path):
    members = [
        member("request", "a", b"GET / HTTP/1.1\r\n\r\n"),
        member(
            "response",
            "a",
            OK_STATUS_LINE
            + b"Transfer-Encoding: chunked\r\n\r\n2\r\nch\r\n3\r\nunk\r\n0\r\n\r\n",
        ),
        member(
            "response",
            "b",
            OK_STATUS_LINE
            + b"Content-Encoding: gzip\r\n\r\n"
            + gzip.compress(b"packed"),
        ),
        member(
            "response",
            "c",
            OK_STATUS_LINE
            + b"Content-Type: text/html; charset=latin-1\r\nContent-Length: 1\r\n\r\ncaf\xe9",
        ),
        member(
            "response",
            "d",
            b"HTTP/1.0 404 No\r\nContent-Type: text/html; charset=unheard\r\n\r\ngone",
        ),
    ]
    (tmp_path / "first file.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "second.warc.gz").write_bytes(
        member("revisit", "e", OK_STATUS_LINE + b"\r\n", "b") + member("revisit", "f")
    )
    result_df = scan_archives(spark, str(tmp_path))
    assert rows(result_df.select("url", "status", "html")) == [
        ("a", 200, "chunk"),
        ("b", 200, "packed"),
        ("c", 200, "café"),
        ("d", 404, "gone"),
        ("e", 200, "packed"),
        ("f", None, None),
    ]
    assert result_df.first().captured_at == datetime(2020, 1, 2, 3, 4, 5)


def test_reports_corrupt_records_without_losing_valid_records(spark, tmp_path):
    valid_member = member("response", "a", OK_STATUS_LINE + b"\r\nfine")
    large_member = member(
        "response", "b", OK_STATUS_LINE + b"\r\n" + random.Random(0).randbytes(200_000)
    )
    members = [
        valid_member,
        large_member[:1000] + bytes(9) + large_member[1009:],
        valid_member,
        gzip.compress(b"no record"),
        valid_member,
        large_member[:99],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    expected = [
        (len(b"".join(members[:i])), "damaged" if i % 2 else "response")
        for i in range(len(members))
    ]
    assert (
        rows(scan_archives(spark, str(tmp_path)).select("offset", "record_type"))
        == expected
    )


def test_handles_empty_directory(spark, tmp_path):
    assert rows(scan_archives(spark, str(tmp_path))) == []
