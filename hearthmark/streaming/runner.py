"""Run streaming queries with idempotent sinks, so that stopping and restarting neither loses nor duplicates data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthmark.functions.scalars import time_bucket
from hearthmark.functions.sql import with_columns
from hearthmark.operators.periods import PeriodReport
from hearthmark.operators.skew import broadcast_if_small
from hearthmark.session import CLEAN_CHECKPOINTS, output_folder, run_concurrently
from hearthmark.sources.log import estimate_log_task_count
from hearthmark.sources.outputs import DailyTable, UpsertTable

BatchHandler = Callable[[DataFrame, int], None]

IDS_PER_TASK = 250_000

# Consecutive log lines compress well together, so shuffle them in small contiguous blocks.
_NEIGHBOURS = (time_bucket("received_at", 3600), "log_id DIV 64")


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    ``every``: run indefinitely with this processing-time interval, such as '1 minute'. By default the job processes
    all available input and returns; rerunning it with the same output directory resumes from the checkpoint.
    ``files_per_batch``: the maximum number of input files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


UNTIL_DONE = TriggerConfig()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Partitions are recomputed if an executor is lost."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    pace: TriggerConfig,
    mode: str = "append",
) -> None:
    """Pass each micro-batch to ``handler``, which must be idempotent because a batch can be replayed."""
    if (
        pace.every
        and stream.sparkSession.conf.get(CLEAN_CHECKPOINTS, "false").lower() != "true"
    ):
        raise RuntimeError(
            f"a stream that keeps running would fill the shared folder; start with {CLEAN_CHECKPOINTS}"
        )
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
    )
    triggered_writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    triggered_writer.start().awaitTermination()


def upsert_aggregation(
    aggregation: DataFrame,
    name: str,
    keys: list[str],
    out: str | None,
    pace: TriggerConfig,
) -> DataFrame:
    """Upsert the rows of a streaming aggregation into ``<out>/<name>`` as they change, and return the table."""
    spark = aggregation.sparkSession
    out = output_folder(spark, out)
    table = UpsertTable(spark, f"{out}/{name}", keys)
    run_stream(
        aggregation,
        lambda changes, _: table.upsert(changes),
        f"{out}/checkpoints/{name}",
        pace,
        "update",
    )
    return table.read()


def with_log_deduplication(handler: BatchHandler, folder: str) -> BatchHandler:
    """Wrap ``handler`` to deduplicate log lines within and across micro-batches, however late a duplicate arrives.

    Duplicates share ``log_id`` and ``received_at``, so seen IDs are stored in ``folder``, partitioned by day received,
    and each micro-batch is checked only against the days it contains. IDs never expire, and no state store is used.
    Each task handles a bounded slice of a few days, so a backlog needs no extra memory and each day gets few files.
    """

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        seen_ids = DailyTable(
            batch.sparkSession, folder, time_bucket("received_at", 86_400)
        )
        rows_per_day = seen_ids.days_of(batch)
        num_tasks = estimate_log_task_count(batch, sum(rows_per_day.values()))
        partitioned = with_columns(
            batch, _task=seen_ids.task_of(rows_per_day, num_tasks, _NEIGHBOURS)
        ).repartitionById(num_tasks, "_task")
        # Including ``_task`` in the distinct tells Spark that duplicates are co-located, avoiding a second shuffle.
        with cached(partitioned.distinct().drop("_task")) as lines:
            days = seen_ids.days_of(lines)
            new_lines = (
                lines.join(seen_ids.read(days, batch_id - 1), "log_id", "left_anti")
                if batch_id
                else lines
            )
            with cached(new_lines) if batch_id else nullcontext():
                run_concurrently(
                    batch.sparkSession,
                    lambda: seen_ids.add(
                        new_lines.select("log_id", "received_at"),
                        days,
                        batch_id,
                        IDS_PER_TASK,
                    ),
                    lambda: handler(new_lines, batch_id),
                )

    return deduplicate_batch


class IncrementalReport:
    """Incrementally maintains the report table ``<out>/<name>`` from a stream.

    Late data can change any period, so state timers are not sufficient. Intermediate results are partitioned by day,
    and the periods affected by a micro-batch are recomputed from the matching daily partitions.
    """

    def __init__(
        self, spark: SparkSession, report: PeriodReport, name: str, out: str | None
    ) -> None:
        self._report = report
        self._name = name
        self._out = output_folder(spark, out)
        self._evidence = DailyTable(spark, f"{self._out}/{name}_evidence", report.day)
        self.table = DailyTable(
            spark, f"{self._out}/{name}", report.day, [*report.period, *report.labels]
        )

    def follow(self, stream: DataFrame, pace: TriggerConfig) -> DataFrame:
        """Process a stream and return the report table. The report itself must ignore duplicate rows."""
        return self._run(stream, self._update, pace)

    def follow_log(self, records: DataFrame, pace: TriggerConfig) -> DataFrame:
        """Deduplicate and process a stream of log records, and return the report table."""
        update = with_log_deduplication(self._update, f"{self._out}/{self._name}_seen")

        def cache_and_update(batch: DataFrame, batch_id: int) -> None:
            with cached(batch) as parsed:
                update(parsed, batch_id)

        return self._run(records, cache_and_update, pace)

    def _run(
        self, stream: DataFrame, handler: BatchHandler, pace: TriggerConfig
    ) -> DataFrame:
        run_stream(stream, handler, f"{self._out}/checkpoints/{self._name}", pace)
        return self.table.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        period_keys = self._report.period
        with cached(self._report.file(batch)) as partials:
            days = self._evidence.days_of(partials)
            self._evidence.add(partials, days, batch_id)
            if batch_id:
                affected_periods = broadcast_if_small(
                    partials.select(period_keys).distinct()
                )
                partials = partials.unionByName(
                    self._evidence.read(days, batch_id - 1).join(
                        affected_periods, period_keys, "semi"
                    )
                )
            self.table.add(self._report.judge(partials), days, batch_id)
