"""Helpers for passing size-limited Arrow batches to Python tasks and materializing intermediate results."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.operators.skew import salt_count
from hearthmark.session import output_folder, shared_folder
from hearthmark.sources.files import FileStore

# An operator's working arrays use roughly 20 times as much memory as its input text.
SLICE_BYTES = 2 << 20
_BATCH_BYTES = 8_000_000
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Run several tasks per core to limit the time spent waiting on stragglers.
_TASK_WAVES = 4

Columns = Sequence[pa.Array | np.ndarray | list]

_package_recipients = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit, unless already configured, and ship this package to the executors."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    _ship_package(spark)


def _release_memory() -> None:
    """Release unused Arrow and system allocator memory so a reused worker does not retain the peak usage of both."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it when it runs from an uninstalled source checkout."""
    sc = spark.sparkContext
    root = Path(__file__).parents[1]
    if sc in _package_recipients or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    path = f"{shared_folder(spark)}/{root.name}-{uuid.uuid4().hex}.zip"
    FileStore(spark, path).create(path, buffer.getvalue())
    sc.addPyFile(path)
    _package_recipients.add(sc)


def sanitize_text(column: str) -> Column:
    """Cast ``column`` to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def materialize_table(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so later passes benefit from column pruning."""
    folder = output_folder(df.sparkSession, None)
    df.write.option("parquet.block.size", 16 << 20).parquet(
        folder, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield sequences of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def to_arrow(column: pa.Array | np.ndarray | list, dtype: pa.DataType) -> pa.Array:
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [
                    to_arrow(*pair)
                    for pair in zip(columns, arrow_schema.types, strict=True)
                ],
                schema=arrow_schema,
            )
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def slice_by_bytes(contents: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield balanced slices of a string or binary array, each up to about ``max_bytes``. Values are never split."""
    ends = np.cumsum(pc.binary_length(contents).to_numpy().astype(np.int64) + 1)
    if len(ends):
        split_points = np.linspace(0, ends[-1], -(-ends[-1] // max_bytes) + 1)
        yield from (
            slice(*span)
            for span in pairwise(
                np.unique(np.searchsorted(ends, split_points, "right")).tolist()
            )
        )


def map_contents(
    df: DataFrame, func: Callable[[pa.Array], Columns], result_schema: str
) -> DataFrame:
    """Replace the last column, which must be a non-null string or binary, with the columns ``func`` derives from it."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch.columns[-1]):
                *passthrough_cols, contents = batch[row_slice].columns
                yield [*passthrough_cols, *func(contents)]

    return map_batches(
        df,
        process_partition,
        StructType([*df.schema.fields[:-1], *StructType.fromDDL(result_schema).fields]),
    )


def map_shards(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    shard_count: int | None = None,
) -> DataFrame:
    """Group by the first column, an integer shard id, and stream each shard through ``func`` in ``sort_cols`` order.

    The result is independent of the input partitioning, and shards are never fully buffered in memory.
    For small but compute-heavy shards, use consecutive ids and pass ``shard_count`` to assign them round-robin.
    Otherwise hash partitioning would give some tasks twice the work of others, and AQE would coalesce them by size.
    """

    def split_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shard_ids = batch.column(0).to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(shard_ids)) + 1), len(shard_ids)]
            ):
                yield int(shard_ids[start]), batch[start:end].remove_column(0)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, group in groupby(split_by_shard(batches), itemgetter(0)):
            yield from func(shard_id, map(itemgetter(1), group))

    shard_key = df.columns[0]
    if shard_count is None:
        partitioned_df = df.repartition(shard_key)
    else:
        n_partitions = min(shard_count, _TASK_WAVES * salt_count(df.sparkSession))
        partitioned_df = df.repartitionById(
            n_partitions, pmod(shard_key, lit(n_partitions)).cast("int")
        )
    return map_batches(
        partitioned_df.sortWithinPartitions(shard_key, *sort_cols),
        process_partition,
        schema,
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup into batches of exactly ``batch_size`` rows; the last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            combined = pa.concat_batches(buffer)
            buffer = [combined[batch_size:]]
            yield combined[:batch_size]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def rows_of(batch: pa.RecordBatch) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
