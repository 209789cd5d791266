"""Read WARC files that have no capture index, such as crawler output, into pages that ``write_archive`` can index.

Each task streams a file one record at a time. Revisits get their html through a join on the payload digest. The lookup
side is deduplicated to one row per referenced digest, so a payload shared by many pages causes no join fan-out.
"""

import io
import zlib
from collections.abc import Iterator
from http.client import HTTPException, HTTPResponse
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.llm.tasks import SLICE_BYTES, Columns, map_batches, materialize_table
from hearthmark.llm.warc_records import Folder, Record
from hearthmark.operators.skew import join_lookup

_GZIP_OR_ZLIB_WBITS = 47
_SCAN_SCHEMA = """file string, offset bigint, record_type string, url string, captured_at string, digest string,
    status int, html string"""


class _Capture(NamedTuple):
    record_type: str
    url: str | None = None
    captured_at: str | None = None
    digest: str | None = None
    status: int | None = None
    html: str | None = None


def _parse_http_response(record: Record) -> HTTPResponse:
    response = HTTPResponse(
        SimpleNamespace(makefile=lambda _: io.BytesIO(record.block))
    )
    response.begin()
    return response


def _decode_html(response: HTTPResponse) -> str:
    """Dechunk and decompress the body, then decode it with the declared charset, falling back to UTF-8."""
    # Ignore Content-Length, since the crawler may have truncated or decompressed the body.
    response.length = None
    body = response.read()
    if body and response.getheader("Content-Encoding", "").lower() in (
        "gzip",
        "deflate",
    ):
        body = zlib.decompress(body, _GZIP_OR_ZLIB_WBITS)
    try:
        return body.decode(response.headers.get_content_charset("utf-8"), "replace")
    except LookupError:
        return body.decode(errors="replace")


def _parse_capture(content: bytes | None) -> _Capture | None:
    """Parse a gzip member as an HTTP response or revisit. Return None for other records, such as requests or metadata."""
    try:
        record = Record.parse(content or b"")
        fields = {name.lower(): value for name, value in record.fields.items()}
        record_type = fields.get("warc-type")
        url = fields.get("warc-target-uri", "").strip("<>")
        capture = _Capture(
            record_type, url, fields.get("warc-date"), fields.get("warc-payload-digest")
        )
        if record_type == "revisit":
            return capture._replace(
                status=_parse_http_response(record).status if record.block else None
            )
        if record_type == "response" and fields.get("content-type", "").startswith(
            "application/http"
        ):
            response = _parse_http_response(record)
            return capture._replace(status=response.status, html=_decode_html(response))
    except (ValueError, HTTPException, zlib.error):
        return _Capture("damaged")
    return None


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_size = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        folder, _, filename = path.rpartition("/")
        for offset, content in Folder(folder).scan_members(filename):
            if capture := _parse_capture(content):
                rows.append((path, offset, *capture))
                buffered_size += len(path) + len(capture.html or "")
            if buffered_size >= SLICE_BYTES:
                yield [list(column) for column in zip(*rows, strict=True)]
                rows, buffered_size = [], 0
    if rows:
        yield [list(column) for column in zip(*rows, strict=True)]


def scan_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc.gz"
) -> DataFrame:
    """Return one row per response or revisit in the files under ``folder``. Each record must be a separate gzip member.

    The columns are ``page_id`` (a hash of the file and offset), ``url``, ``html``, the HTTP ``status``,
    ``captured_at``, ``record_type``, ``file`` and ``offset``. A revisit gets the html of a response with the same
    digest in any file, or null if there is none. Unreadable data produces a "damaged" row with its location, and the
    scan resumes after it. Captures are not deduplicated. If no files match, the result is empty.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    captures = materialize_table(
        map_batches(files.select("path"), _scan_batches, _SCAN_SCHEMA), "zstd"
    )
    revisits = captures.where("record_type = 'revisit'")
    non_revisits = captures.where("record_type != 'revisit'")
    referenced_responses = join_lookup(
        non_revisits, revisits.select("digest").distinct(), ["digest"]
    )
    payloads = referenced_responses.groupBy("digest").agg(F.max("html").alias("html"))
    return non_revisits.unionByName(
        join_lookup(revisits.drop("html"), payloads, ["digest"], "left")
    ).selectExpr(
        "xxhash64(file, offset) AS page_id",
        "url",
        "html",
        "status",
        "try_cast(captured_at AS timestamp_ntz) AS captured_at",
        "record_type",
        "file",
        "offset",
    )
