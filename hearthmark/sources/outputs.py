"""Crash-safe job outputs that never expose partial writes to readers.

Each write goes to a new directory, usually ``<output>/part=<number>/attempt=<id>``, and becomes visible only once its
commit marker exists. Nothing is overwritten or deleted; old parts are left to the owner's retention policy. Each
output supports only one writer at a time.
"""

import json
import logging
import math
import posixpath
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthmark.functions.sql import comma_join, with_columns, exprs, create_literal_df
from hearthmark.sources.files import FileStore

_log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMMITTED"
_SCHEMA_FILE = "_schema.json"
_MANIFEST_FILE = "_manifest.json"


class _OutputFolder:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._form = file_format
        self._partition_by = list(partition_by)
        self._files = FileStore(spark, folder)
        # Escape quotes by doubling them and preserve whitespace, to match the files that users deliver.
        csv_options = {
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        self._options = csv_options if file_format == "csv" else {}

    def _save(self, df: DataFrame, target_dir: str) -> None:
        df.write.save(
            target_dir,
            self._form,
            partitionBy=self._partition_by or None,
            **self._options,
        )
        self._files.create(f"{target_dir}/{_SCHEMA_FILE}", df.schema.json())

    def _schema(self, data_dir: str | None) -> StructType:
        if data_dir is None or not self._files.exists(f"{data_dir}/{_COMMIT_MARKER}"):
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return StructType.fromJson(
            json.loads(self._files.read(f"{data_dir}/{_SCHEMA_FILE}"))
        )


class FileExport(_OutputFolder):
    """Plain-file export for external consumers, containing only the output of the last successful run.

    Each run is staged in a sibling ``_runs`` directory and then swapped with the previous export, which is
    archived there. Replacing a directory that this class did not write raises ``FileExistsError``.
    """

    def replace(self, df: DataFrame) -> None:
        if self._files.exists(self.folder) and not self._files.exists(
            f"{self.folder}/{_COMMIT_MARKER}"
        ):
            raise FileExistsError(
                f"{self.folder} holds something other than an earlier result"
            )
        parent, name = posixpath.split(self.folder)
        run_dir = posixpath.join(
            parent,
            "_runs",
            name,
            f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}",
        )
        self._save(df, f"{run_dir}/new")
        self._files.create(f"{run_dir}/new/{_COMMIT_MARKER}")
        if self._files.exists(self.folder):
            self._files.rename(self.folder, f"{run_dir}/replaced")
        self._files.rename(f"{run_dir}/new", self.folder)

    def read(self) -> DataFrame:
        schema = self._schema(self.folder)
        return self.spark.read.load(
            self.folder, self._form, schema, **self._options
        ).select(schema.fieldNames())


class _MultipartOutput(_OutputFolder):
    """Output stored as parts numbered consecutively from 0."""

    def parts(self) -> dict[int, str]:
        """Return the directory of each committed part, keyed by part number in ascending order."""
        markers = self._files.matching(
            f"{self.folder}/part=*/attempt=*/{_COMMIT_MARKER}"
        )
        part_dirs = [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        return dict(
            sorted(
                (int(re.findall(r"/part=(\d+)/", part_dir)[-1]), part_dir)
                for part_dir in part_dirs
            )
        )

    def exists(self) -> bool:
        return self.holds(0)

    def holds(self, part_no: int) -> bool:
        return self._part(part_no) is not None

    def _part(self, part_no: int) -> str | None:
        markers = self._files.matching(
            f"{self.folder}/part={part_no}/attempt=*/{_COMMIT_MARKER}"
        )
        return markers[-1].removesuffix(f"/{_COMMIT_MARKER}") if markers else None

    def _next_number(self) -> int:
        """Find the next part number by exponential search, so that writes never list all existing parts."""
        upper_bound = 1
        while self.holds(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda part_no: not self.holds(part_no),
        )

    def _stage(self, df: DataFrame, part_no: int) -> str:
        attempt_dir = f"{self.folder}/part={part_no}/attempt={uuid.uuid4().hex}"
        self._save(df, attempt_dir)
        return attempt_dir

    def _write(self, df: DataFrame, part_no: int) -> str:
        attempt_dir = self._stage(df, part_no)
        self._files.create(f"{attempt_dir}/{_COMMIT_MARKER}")
        return attempt_dir

    def _read(self, paths: Sequence[str], schema_dir: str | None = None) -> DataFrame:
        """Read the given directories, including each row's part number as the ``part`` column."""
        schema = self._schema(schema_dir or (paths[-1] if paths else None))
        columns = schema.fieldNames()
        schema = schema.add("part", "long").add("attempt", "string")
        df = self.spark.read.load(
            list(paths), self._form, schema, basePath=self.folder, **self._options
        )
        return df.selectExpr(*columns, "part")


def _get_latest_records(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    recency_rank = f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY part DESC) AS _age"
    return (
        versions_df.selectExpr("*", recency_rank).where("_age = 1").drop("_age", "part")
    )


class AppendLog(_MultipartOutput):
    """Append-only table with one part per write."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Idempotent when ``batch_id`` is given: an already committed micro-batch is skipped."""
        if batch_id is None or not self.holds(batch_id):
            self._write(df, self._next_number() if batch_id is None else batch_id)

    def read(self) -> DataFrame:
        return self._read(list(self.parts().values())).drop("part")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([self._part(batch_id)]).drop("part")


class Snapshot(_MultipartOutput):
    """Output that is fully replaced on each run. Readers see only the latest committed part."""

    def replace(self, df: DataFrame) -> str:
        """Publish ``df`` as the new snapshot and return its directory."""
        return self._write(df, self._next_number())

    def read(self) -> DataFrame:
        return self._read([self._part(self._next_number() - 1)]).drop("part")


class _CompactingTable(_MultipartOutput):
    """Table that applies tiered compaction on write, to keep frequent full scans cheap.

    Every ``fan_in``-th part compacts the parts written since the previous compaction, every ``fan_in``-th of those
    does the same at the next level, and so on. The number of parts per read and the write amplification therefore
    both grow logarithmically with the number of writes.
    """

    fan_in = 8

    def read(self) -> DataFrame:
        active_dirs = self._live_parts(0, self._next_number())
        return (
            self._resolved(self._read(active_dirs))
            if len(active_dirs) > 1
            else self._read(active_dirs).drop("part")
        )

    def _add(self, df: DataFrame) -> None:
        part_no = self._next_number()
        if dirs_to_compact := self._live_parts(self._first_held(part_no), part_no):
            df = self._resolved(
                df.selectExpr("*", f"{part_no}L AS part").unionByName(
                    self._read(dirs_to_compact)
                )
            )
        self._write(df, part_no)

    def _first_held(self, part_no: int) -> int:
        """Return the number of the earliest part whose rows are included in part ``part_no``."""
        span = 1
        while (part_no + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return part_no + 1 - span

    def _live_parts(self, start: int, end: int) -> list[str]:
        """Return the minimal list of directories covering the parts in ``[start, end)``, oldest first."""
        if end <= start:
            return []
        return [
            *self._live_parts(start, self._first_held(end - 1)),
            self._part(end - 1),
        ]

    def _resolved(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.drop("part")


class CompactedAppendLog(_CompactingTable):
    """Append-only table with compaction. Unlike ``AppendLog``, it does not expose individual batches."""

    def append(self, df: DataFrame) -> None:
        self._add(df)


class UpsertTable(_CompactingTable):
    """Table that keeps the latest record for each key. For data that accumulates over time, see ``DailyTable``."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        super().__init__(spark, folder)
        self._keys = list(keys)

    def upsert(self, updates_df: DataFrame) -> None:
        """Idempotently insert or update rows. Keys must be unique within ``updates_df``."""
        self._add(updates_df)

    def _resolved(self, versions_df: DataFrame) -> DataFrame:
        return _get_latest_records(versions_df, self._keys)


class DailyTable(_MultipartOutput):
    """Streaming output partitioned by day, so that the cost of a micro-batch does not grow with the stream's history.

    ``day`` is a SQL expression for a row's day number. Each part has a manifest listing the active directories per
    day. When a day has ``fan_in`` directories at the same compaction level, they are compacted into the new part, which
    limits directory count and write amplification. If ``keys`` is set, only the latest record for each key is kept.
    """

    fan_in = 4
    # Days are partitioned modulo this value, which bounds the manifest size even if a log has many outlier dates.
    _CYCLE = 4096

    def __init__(
        self, spark: SparkSession, folder: str, day: str, keys: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, folder, partition_by=["day_slot"])
        self._slot = f"int(pmod({day}, {self._CYCLE}))"
        self._keys = keys

    def days_of(self, df: DataFrame) -> dict[int, int]:
        """Return the row count for each day partition in ``df``."""
        return dict(
            df.selectExpr(f"{self._slot} AS day_slot")
            .groupBy("day_slot")
            .count()
            .collect()
        )

    def task_of(
        self, day_counts: Mapping[int, int], tasks: int, keys: Sequence[str]
    ) -> str:
        """Return SQL that assigns rows to ``tasks`` evenly sized shuffle partitions, each spanning few days.

        Each day gets a contiguous range sized by its ``days_of`` count, and the hash of ``keys`` gives a row's offset in
        that range. Range partitioning would need an extra pass to sample a distribution that the counts already give.
        """
        sorted_counts = dict(
            sorted(
                (-1 if day is None else day, count) for day, count in day_counts.items()
            )
        ) or {-1: 1}

        def lookup_by_day(values: Iterable[int]) -> str:
            return f"map({comma_join(f'{day}, {value}L' for day, value in zip(sorted_counts, values))})[coalesce({self._slot}, -1)]"

        start = lookup_by_day(accumulate(sorted_counts.values(), initial=0))
        size = lookup_by_day(sorted_counts.values())
        return f"int(({start} + pmod(xxhash64({comma_join(keys)}), {size})) * {tasks} DIV {sum(sorted_counts.values())})"

    def add(
        self,
        df: DataFrame,
        day_counts: Mapping[int, int],
        batch_id: int,
        rows_per_task: int | None = None,
    ) -> None:
        """Write a micro-batch unless already committed. ``day_counts`` (see ``days_of``) must cover all its rows.

        Spark sizes tasks by compressed bytes. Set ``rows_per_task`` for cached rows that compress too well for that.
        """
        if self.holds(batch_id):
            return
        manifest = self._manifest(self._part(batch_id - 1))
        dirs_to_compact = []
        levels = dict.fromkeys(day_counts, 0)
        for day in day_counts:
            entries = manifest.setdefault(day, [])
            while [level for level, _ in entries[1 - self.fan_in :]] == [
                levels[day]
            ] * (self.fan_in - 1):
                dirs_to_compact += [
                    f"{self.folder}/{entries.pop()[1]}" for _ in range(self.fan_in - 1)
                ]
                levels[day] += 1
        output_df = with_columns(df, day_slot=self._slot)
        if dirs_to_compact:
            existing_df = self._read(dirs_to_compact, self._part(batch_id - 1))
            output_df = self._resolved(
                output_df.selectExpr("*", f"{batch_id}L AS part").unionByName(
                    existing_df
                )
            )
        if rows_per_task:
            output_counts = self.days_of(output_df) if dirs_to_compact else day_counts
            tasks = math.ceil(sum(output_counts.values()) / rows_per_task) or 1
            output_df = output_df.repartitionById(
                tasks, *exprs(self.task_of(output_counts, tasks, df.columns))
            )
        else:
            output_df = output_df.hint("rebalance", "day_slot")
        attempt_dir = self._stage(output_df, batch_id)
        for day in day_counts:
            if self._files.exists(partition_dir := f"{attempt_dir}/day_slot={day}"):
                manifest[day].append(
                    [levels[day], partition_dir.removeprefix(f"{self.folder}/")]
                )
        self._files.create(f"{attempt_dir}/{_MANIFEST_FILE}", json.dumps(manifest))
        self._files.create(f"{attempt_dir}/{_COMMIT_MARKER}")

    def read(
        self, days: Iterable[int] | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read the given day partitions as of ``batch_id``. Defaults to all days and the latest micro-batch."""
        part_dir = self._part(self._next_number() - 1 if batch_id is None else batch_id)
        manifest = self._manifest(part_dir)
        entries_per_day = [
            manifest.get(day, []) for day in (manifest if days is None else days)
        ]
        df = self._read(
            [
                f"{self.folder}/{path}"
                for entries in entries_per_day
                for _, path in entries
            ],
            part_dir,
        ).drop("day_slot")
        return (
            self._resolved(df)
            if any(len(entries) > 1 for entries in entries_per_day)
            else df.drop("part")
        )

    def _resolved(self, versions_df: DataFrame) -> DataFrame:
        return (
            _get_latest_records(versions_df, self._keys)
            if self._keys
            else versions_df.drop("part")
        )

    def _manifest(self, part_dir: str | None) -> dict[int, list]:
        raw_manifest = (
            json.loads(self._files.read(f"{part_dir}/{_MANIFEST_FILE}"))
            if part_dir
            else {}
        )
        return {int(day): entries for day, entries in raw_manifest.items()}


def publish_summary_metrics(
    spark: SparkSession, folder: str, **metrics: float | None
) -> None:
    """Log a job's summary metrics and publish them as a single JSON record."""
    _log.info("%s: %s", folder, metrics)
    column_types = {
        name: "bigint" if isinstance(value, int) else "double"
        for name, value in metrics.items()
    }
    FileExport(spark, folder, "json").replace(
        create_literal_df(spark, [list(metrics.values())], **column_types)
    )
