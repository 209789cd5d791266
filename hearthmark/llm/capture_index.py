"""A two-level index from URL keys to the byte ranges of archived records.

Spark range-partitions the index lines by key into sorted shards. A shard file holds its lines in compressed blocks,
followed by a sparse directory with one line per block. A lookup searches the shard key ranges, then one directory, then
one block, so it reads two small byte ranges regardless of archive size. Each key ends with the page id, which lets the
captures of a hot URL spread over several shards.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthmark.llm.tasks import Columns, map_batches, rebatch, rows_of
from hearthmark.llm.warc_records import Folder, MemberFile

BLOCK_LINES = 512
_SHARD_SCHEMA = "first string, last string, file string, offset bigint, length bigint"


class IndexEntry(NamedTuple):
    """A byte range that covers the keys from ``first`` to ``last``: a directory, a block or a single record."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def _encode_tsv(rows: Iterable[Sequence]) -> bytes:
    return "".join("\t".join(map(str, row)) + "\n" for row in rows).encode()


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index materialized ``key``, ``file``, ``offset``, ``length`` rows. The shard table write commits the archive."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = map(rows_of, rebatch(batches, block_lines))
        for first in islice(blocks, 1):
            with MemberFile(Folder(folder), "index/{}.cdx.gz", level=6) as shard:
                directory = [
                    (rows[0][0], rows[-1][0], *shard.append(_encode_tsv(rows)))
                    for rows in chain([first], blocks)
                ]
                shard_entry = IndexEntry(
                    directory[0][0],
                    directory[-1][1],
                    *shard.append(_encode_tsv(directory)),
                )
            yield [[value] for value in shard_entry]

    partitioned = captures.select("key", "file", "offset", "length").repartitionByRange(
        "key", "file", "offset"
    )
    map_batches(
        partitioned.sortWithinPartitions("key"), write_shard, _SHARD_SCHEMA
    ).write.parquet(f"{folder}/shards")


def read_shards(spark: SparkSession, folder: str) -> list[IndexEntry]:
    """Collect the top-level index, which has at most one entry per partition written by ``write_index``."""
    return sorted(
        IndexEntry(*row)
        for row in spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .collect()
    )


class CaptureIndex:
    """Looks up keys within a task. Blocks are LRU-cached, so lookups in key order decompress each block once."""

    def __init__(self, folder: Folder, shards: list[IndexEntry]) -> None:
        self._folder, self._shards = folder, shards
        self._directory = lru_cache(8)(self._read_entries)
        self._block = lru_cache(128)(self._read_entries)

    def find(self, low: str, high: str) -> Iterator[IndexEntry]:
        """Yield the records with keys between ``low`` and ``high`` inclusive, in key order."""
        for block in self.blocks(low, high):
            yield from self.records(block, low, high)

    def blocks(self, low: str, high: str) -> Iterator[IndexEntry]:
        for shard in _find_overlapping_entries(self._shards, low, high):
            yield from _find_overlapping_entries(self._directory(shard), low, high)

    def records(self, block: IndexEntry, low: str, high: str) -> Iterator[IndexEntry]:
        return _find_overlapping_entries(self._block(block), low, high)

    def _read_entries(self, entry: IndexEntry) -> list[IndexEntry]:
        lines = (
            self._folder.read_member(entry.file, entry.offset, entry.length)
            .decode()
            .split("\n")[:-1]
        )
        rows = (line.split("\t") for line in lines)
        return [
            IndexEntry(keys[0], keys[-1], file, int(offset), int(length))
            for *keys, file, offset, length in rows
        ]


def _find_overlapping_entries(
    entries: list[IndexEntry], low: str, high: str
) -> Iterator[IndexEntry]:
    candidates = map(
        entries.__getitem__,
        range(bisect_left(entries, low, key=attrgetter("last")), len(entries)),
    )
    return takewhile(lambda entry: entry.first <= high, candidates)
