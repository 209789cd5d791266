"""Tests that streaming jobs reach the same final state regardless of arrival order, crashes and restarts."""

import json
import os
import time
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from hearthmark.operators.traffic import select_request_latencies
from hearthmark.sources.files import FileStore
from hearthmark.sources.outputs import DailyTable, AppendLog, UpsertTable
from hearthmark.sources.tables import stream_table
from hearthmark.streaming import fleet, fleet_sql, logs, logs_sql
from hearthmark.streaming.runner import TriggerConfig
from tests.compare import assert_tables_equal, rows, run_sql
from tests.made_up import timestamp_at, field_rules, row, read_rows, write_tables


@contextmanager
def crash_before_commit(output: str) -> Iterator[None]:
    """Fail the stream after it writes the data files for ``output`` but before it writes the commit marker."""
    original_create = FileStore.create

    def failing_create(file_store: FileStore, path: str, content: str = "") -> None:
        if f"/{output}/" in path and path.endswith("_COMMITTED"):
            raise OSError("power cut")
        original_create(file_store, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FileStore, "create", failing_create)
        yield


def run_with_a_crash(
    job: Callable, source_dir: str, table: str, data_dir: Path, last_output: str
):
    """Feed a table to the job in two out-of-order halves, crash during the second, and return the rerun's result."""
    write_tables(
        data_dir,
        **{
            name: read_rows(source_dir, name)
            for name in ("houses", "training_runs", "field_rules")
        },
    )
    input_rows = read_rows(source_dir, table)
    job(write_tables(data_dir, "first", **{table: input_rows[1::2]}))
    with crash_before_commit(last_output):
        job(write_tables(data_dir, "second", **{table: input_rows[::2]}))
    return job(str(data_dir))


@pytest.mark.parametrize(
    ("job", "statement", "table", "last_output"),
    [
        (logs.log_ingest_stream, logs_sql.LOG_INGEST_STREAM, "service_log", "log"),
        (
            logs.request_rate_stream,
            logs_sql.REQUEST_RATE_STREAM,
            "service_log",
            "request_rates",
        ),
        (
            logs.latency_quantile_stream,
            logs_sql.LATENCY_QUANTILE_STREAM,
            "service_log",
            "latency",
        ),
        (
            logs.traffic_alert_stream,
            logs_sql.TRAFFIC_ALERT_STREAM,
            "service_log",
            "traffic_alerts",
        ),
        (
            logs.hourly_drift_stream,
            logs_sql.HOURLY_DRIFT_STREAM,
            "service_log",
            "hourly_drift",
        ),
        (
            fleet.instance_status_stream,
            fleet_sql.INSTANCE_STATUS_STREAM,
            "metric_samples",
            "instance_status",
        ),
        (
            fleet.gauge_alert_stream,
            fleet_sql.GAUGE_ALERT_STREAM,
            "metric_samples",
            "gauge_alerts",
        ),
        (
            fleet.champion_state_stream,
            fleet_sql.CHAMPION_STATE_STREAM,
            "registry_commands",
            "champions",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_tolerates_late_data_duplicates_and_crash(
    spark, odd, out, tmp_path, job, statement, table, last_output
):
    result_df = run_with_a_crash(
        lambda data_dir: job(spark, data_dir, out), odd, table, tmp_path, last_output
    )
    expected = run_sql(statement, odd)
    assert expected.num_rows
    assert_tables_equal(result_df.toArrow(), expected)


def test_late_samples_trigger_and_retract_alert(spark, out, tmp_path):
    def ingest_batch(name: str, readings: dict[int, float]) -> list[tuple]:
        samples = [
            row("metric_samples", "node", "m", "up", "", timestamp_at(second), up)
            for second, up in readings.items()
        ]
        return rows(
            fleet.gauge_alert_stream(
                spark, write_tables(tmp_path, name, metric_samples=samples), out
            )
        )

    assert ingest_batch("pending", {1810: 0.0, 1840: 0.0}) == []
    assert ingest_batch("earlier", {1780: 0.0}) == [
        (
            "node",
            "unreachable",
            timestamp_at(1780),
            timestamp_at(1840),
            timestamp_at(1840),
        )
    ]
    assert ingest_batch("between", {1795: 1.0}) == []


def test_running_stream_picks_up_new_files(spark, out, tmp_path):
    status_table = UpsertTable(spark, f"{out}/instance_status", ["instance_name"])

    def write_sample(second: int, up: float) -> str:
        sample = row("metric_samples", "node", "m", "up", "", timestamp_at(second), up)
        table_dir = Path(
            write_tables(tmp_path, f"_{second}", metric_samples=[sample]),
            "metric_samples.parquet",
        )
        (table_dir / f"_{second}.parquet").rename(table_dir / f"{second}.parquet")
        return str(tmp_path)

    def wait_for_up_metric(num_batches: int) -> float:
        deadline = time.monotonic() + 120
        while (
            len(status_table.parts()) < num_batches
            and time.monotonic() < deadline
            and not stream_future.done()
        ):
            time.sleep(0.2)
        return status_table.read().first().up

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            fleet.instance_status_stream,
            spark,
            write_sample(0, 1.0),
            out,
            pace=TriggerConfig(every="1 second"),
        )
        try:
            assert wait_for_up_metric(1) == 1
            write_sample(15, 0.0)
            assert wait_for_up_metric(2) == 0
        finally:
            for query in spark.streams.active:
                query.stop()


def test_ingest_preserves_unknown_keys_and_quarantines_malformed_lines(
    spark, out, tmp_path
):
    # Synthetic log lines; the second is intentionally truncated.
    lines = [
        '{"ts": "2025-01-02T03:04:05", "status": 200, "trace": {"depth": [1]}, "user": "x"}',
        '{"ts": "2025-',
    ]
    log_rows = [
        row("service_log", log_id, "svc", timestamp_at(0), line)
        for log_id, line in enumerate(lines)
    ]
    logs.log_ingest_stream(spark, write_tables(tmp_path, service_log=log_rows), out)
    assert rows(
        AppendLog(spark, f"{out}/log")
        .read()
        .select("log_id", "status", "extras", "raw_line")
    ) == [
        (0, 200, {"trace": '{"depth":[1]}', "user": '"x"'}, None),
        (1, None, None, lines[1]),
    ]
    partition_dirs = {
        "/".join(path.parts[-2:]) for path in Path(out).glob("log/*/*/kind=*/*")
    }
    assert partition_dirs == {
        "kind=record/log_date=2025-01-02",
        "kind=broken/log_date=2025-03-09",
    }


def test_line_arriving_a_week_late_is_counted_exactly_once(spark, out, tmp_path):
    def ingest_batch(name: str, day_by_log_id: dict[int, int]) -> int:
        log_rows = [
            row("service_log", log_id, "svc", timestamp_at(86_400 * day), "{}")
            for log_id, day in day_by_log_id.items()
        ]
        counts_df = logs.log_ingest_stream(
            spark, write_tables(tmp_path, name, service_log=log_rows), out
        )
        return sum(record.lines for record in counts_df.collect())

    assert ingest_batch("first", {1: 0, 2: 8}) == 2
    assert ingest_batch("second", {1: 0, 2: 8, 3: 7, 4: 0}) == 4
    assert not Path(out, "checkpoints/log/state").exists()


def test_line_filter_is_pushed_down_to_streaming_scan(spark, small, out, capsys):
    writer = select_request_latencies(
        stream_table(spark, small, "service_log")
    ).writeStream.format("noop")
    query = writer.option("checkpointLocation", out).trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StringContains(line,http_request)" in plan and "Arrow" not in plan


def test_files_read_per_batch_do_not_grow_over_time(spark, out, tmp_path, monkeypatch):
    file_counts = Counter()
    original_read = DailyTable.read

    def counting_read(table: DailyTable, days=None, batch_id=None):
        df = original_read(table, days, batch_id)
        file_counts[batch_id] += len(df.inputFiles())
        return df

    def make_request(day: int) -> dict:
        payload = {
            "ts": timestamp_at(86_400 * day).isoformat(),
            "event": "http_request",
            "durasi_ms": 7,
        }
        return row(
            "service_log", day, "svc", timestamp_at(86_400 * day), json.dumps(payload)
        )

    monkeypatch.setattr(DailyTable, "read", counting_read)
    for day in range(6):
        write_tables(
            tmp_path, str(day), service_log=[make_request(day), make_request(day + 1)]
        )
        os.utime(
            tmp_path / "service_log.parquet" / f"{day}.parquet",
            (time.time() - 60 + day,) * 2,
        )
    result_df = logs.latency_quantile_stream(
        spark, str(tmp_path), out, pace=TriggerConfig(files_per_batch=1)
    )
    assert rows(result_df.groupBy("requests").count()) == [(1, 35)]
    assert 0 < file_counts[4] <= file_counts[0]
