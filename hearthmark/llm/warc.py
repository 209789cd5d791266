"""Write pages to WARC files with a capture index, and read them back through that index.

Each task writes its partition to its own files, so payloads are not sorted or collected. Files are located only through
the index, which is built from successful tasks, so orphaned files from failed tasks are never read.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from hearthmark.llm.capture_index import (
    BLOCK_LINES,
    CaptureIndex,
    IndexEntry,
    read_shards,
    write_index,
)
from hearthmark.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    rows_of,
    slice_by_bytes,
    materialize_table,
    sanitize_text,
)
from hearthmark.llm.urls import url_key
from hearthmark.llm.warc_records import Folder, MemberFile, Record
from hearthmark.operators.skew import join_lookup
from hearthmark.session import output_folder

_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)
_MAX_UNICODE_CHAR = chr(0x10FFFF)


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive storage settings. ``revisit_bytes`` is the minimum payload size for deduplication."""

    revisit_bytes: int = 1000
    file_bytes: int = 1 << 30
    gzip_level: int = 3
    block_lines: int = BLOCK_LINES


def _capture_key() -> Column:
    page_id = coalesce(col("page_id").cast("string"), lit("-"))
    return concat_ws(" ", url_key(sanitize_text("url")), page_id).alias("key")


def _parse_page_id(key: str) -> int | None:
    raw_id = key.rpartition(" ")[2]
    return None if raw_id in ("", "-") else int(raw_id)


def _deduplicate_payloads(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return ``page``, ``original`` and ``payload``, where ``original`` is the page a revisit refers to, or null."""
    payload = sanitize_text("html").cast("binary")
    page = struct("page_id", _capture_key(), sanitize_text("url").alias("url"))
    digest = when(length("payload") >= revisit_bytes, unhex(sha2("payload", 256)))
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload")
    ).withColumn("digest", digest)
    digest_groups = hashed_pages.groupBy("digest").agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    joined = join_lookup(
        hashed_pages,
        digest_groups.where("copies > 1").drop("copies"),
        ["digest"],
        "left",
    )
    is_original = col("original.page_id").eqNullSafe(col("page.page_id"))
    return joined.select(
        "page", when(~is_original, col("original")).alias("original"), "payload"
    )


def write_archive(
    pages: DataFrame,
    folder: str | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> "Archive":
    """Write one record per (``page_id``, ``url``, ``html``) row. The folder must not already contain an archive.

    Payloads of at least ``layout.revisit_bytes`` are deduplicated: the page with the largest id is written as the
    response and the others as revisits. Null ids sort lowest, and rows tied for the largest id are all responses.
    Null html becomes an empty payload, a null URL becomes ``about:blank``, and payloads are never split across records.
    Other columns are ignored. Empty input produces an empty archive.
    """
    folder = output_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for first_row in rows:
            captures = []
            with MemberFile(
                Folder(folder), "records/{}.warc.gz", layout.gzip_level
            ) as file:
                file.append(bytes(Record.info(file.name, warc_date)))
                for row in chain([first_row], rows):
                    record = Record.capture(
                        row["page"], row["payload"], row["original"], warc_date
                    )
                    captures.append((row["page"]["key"], *file.append(bytes(record))))
                    if file.size >= layout.file_bytes:
                        break
            yield [list(column) for column in zip(*captures, strict=True)]

    schema = "key string, file string, offset bigint, length bigint"
    index_entries = materialize_table(
        map_batches(
            _deduplicate_payloads(pages, layout.revisit_bytes), write_partition, schema
        )
    )
    write_index(index_entries, folder, layout.block_lines)
    return Archive(pages.sparkSession, folder)


class Archive:
    """Reader for an archive created by ``write_archive``.

    Results have the columns ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``. For a revisit,
    ``payload`` and ``refers_to`` are the payload and page id of the original response.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._shards = spark.sparkContext.broadcast(read_shards(spark, folder))

    def fetch(self, requested_pages: DataFrame) -> DataFrame:
        """Fetch the records for the given (``url``, ``page_id``) pairs, ignoring duplicate requests."""

        def find_entries(index: CaptureIndex, key: str) -> Iterator[IndexEntry]:
            return index.find(key, key)

        keys = (
            requested_pages.select(_capture_key())
            .distinct()
            .repartitionByRange("key")
            .sortWithinPartitions("key")
        )
        return self._read(self._search(keys, find_entries))

    def fetch_under(self, prefixes: DataFrame) -> DataFrame:
        """Fetch the records matching any of the given ``url`` prefixes. Large sites are read by multiple tasks."""
        folder, shards = self.folder, self._shards

        def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            index = CaptureIndex(Folder(folder), shards.value)
            for prefix in (
                prefix for batch in batches for prefix in batch.column(0).to_pylist()
            ):
                if blocks := list(index.blocks(prefix, prefix + _MAX_UNICODE_CHAR)):
                    yield [
                        [prefix] * len(blocks),
                        *map(list, zip(*blocks, strict=True)),
                    ]

        def find_entries(
            index: CaptureIndex, prefix: str, *block: object
        ) -> Iterator[IndexEntry]:
            return index.records(IndexEntry(*block), prefix, prefix + _MAX_UNICODE_CHAR)

        schema = "low string, first string, last string, file string, offset bigint, length bigint"
        blocks = map_batches(
            prefixes.select(url_key(sanitize_text("url")).alias("low")).distinct(),
            list_blocks,
            schema,
        )
        return self._read(
            self._search(blocks.repartition("file", "offset"), find_entries).distinct()
        )

    def _search(
        self, queries: DataFrame, find_entries: Callable[..., Iterable[IndexEntry]]
    ) -> DataFrame:
        folder, shards = self.folder, self._shards

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            index = CaptureIndex(Folder(folder), shards.value)
            for batch in batches:
                entries = [
                    entry
                    for row in rows_of(batch)
                    for entry in find_entries(index, *row)
                ]
                yield [
                    [getattr(entry, name) for entry in entries]
                    for name in ("file", "offset", "length")
                ]

        return map_batches(
            queries, search_partition, "file string, offset bigint, length bigint"
        )

    def _read(self, byte_ranges: DataFrame) -> DataFrame:
        """Partition the byte ranges by contiguous file segment, and read each segment in offset order."""
        folder, shards = self.folder, self._shards

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            storage = Folder(folder)
            index, rows, buffered_bytes = CaptureIndex(storage, shards.value), [], 0
            for byte_range in chain.from_iterable(map(rows_of, batches)):
                record = payload_record = Record.parse(storage.read_member(*byte_range))
                if original_key := record.fields.get("Refers-To-Capture-Key", ""):
                    payload_record = Record.parse(
                        storage.read_member(
                            *next(index.find(original_key, original_key))[2:]
                        )
                    )
                key, url, record_type = (
                    record.fields[name]
                    for name in ("Capture-Key", "WARC-Target-URI", "WARC-Type")
                )
                rows.append(
                    (
                        _parse_page_id(key),
                        url,
                        record_type,
                        _parse_page_id(original_key),
                        payload_record.payload,
                    )
                )
                if (
                    buffered_bytes := buffered_bytes + len(payload_record.block)
                ) >= SLICE_BYTES:
                    yield [list(column) for column in zip(*rows, strict=True)]
                    rows, buffered_bytes = [], 0
            if rows:
                yield [list(column) for column in zip(*rows, strict=True)]

        # The rows are tiny but each expands to a full payload, so AQE must not coalesce these partitions.
        num_partitions = int(
            byte_ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = byte_ranges.repartition(
            num_partitions, "file", floor(col("offset") / (256 << 10))
        )
        return map_batches(
            partitioned.sortWithinPartitions("file", "offset"),
            read_partition,
            _RECORD_SCHEMA,
        )
