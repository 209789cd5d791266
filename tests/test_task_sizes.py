"""Tests that task count scales with input size while rows per task stay bounded. All data is synthetic."""

import json
import math
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from hearthmark.columns import CONTRACT_FIELDS
from hearthmark.models import deployments
from hearthmark.plans import monitoring
from hearthmark.sources import log
from hearthmark.sources.tables import read_table
from hearthmark.streaming import logs, runner
from tests.compare import rows
from tests.made_up import timestamp_at, row, write_tables


@pytest.fixture
def narrow(spark) -> SparkSession:
    """Return a session with few shuffle partitions and auto-broadcast disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def many(spark) -> int:
    """Return a task count that exceeds the number of cores."""
    return spark.sparkContext.defaultParallelism + 3


def write_exported_runs(data_dir, num_runs: int) -> str:
    """Write runs and their artifacts. Run n has a single tree that predicts 1000 * n for every house."""
    run_ids = range(1, num_runs + 1)
    return write_tables(
        data_dir,
        training_runs=[
            {"run_id": run_id, "contract_fields": CONTRACT_FIELDS} for run_id in run_ids
        ],
        model_artifacts=[
            row("model_artifacts", run_id, None, timestamp_at(0), None, 1, 0.0)
            for run_id in run_ids
        ],
        artifact_trees=[
            row("artifact_trees", run_id, 1, [], [], [math.log1p(1000 * run_id)])
            for run_id in run_ids
        ],
    )


def test_single_model_partition_count_scales_with_event_count(
    narrow, many, monkeypatch
):
    monkeypatch.setattr(deployments, "EVENTS_PER_TASK", 3)
    start_sql = f"TIMESTAMP_NTZ '{timestamp_at(0)}'"
    services_df = narrow.range(many).selectExpr(
        "string(id) AS service",
        "'m' AS model_name",
        f"{start_sql} AS started_at",
        "60 AS check_seconds",
    )
    outages_df = services_df.where("false").selectExpr(
        "service", "started_at AS began_at", "started_at AS ended_at"
    )
    champions_df = narrow.range(1, 3).selectExpr(
        "'m' AS model_name",
        f"{start_sql} + id * INTERVAL '1' SECOND AS moment",
        "id AS champion",
    )
    state_changes_df = deployments._get_state_changes(
        services_df, outages_df, champions_df
    )
    assert state_changes_df.rdd.getNumPartitions() == many
    assert rows(state_changes_df.groupBy("look", "crowned").count()) == [
        (0, None, many),
        (1, 2, many),
    ]


def test_as_of_join_shuffle_partitions_scale_with_call_count(
    narrow, many, capsys, monkeypatch
):
    monkeypatch.setattr(deployments, "CALLS_PER_TASK", 4)
    service_sql = "string(id DIV 4) AS service"
    timestamp_sql = f"TIMESTAMP_NTZ '{timestamp_at(0)}' + id % 4 * INTERVAL '1' HOUR"
    calls_df = narrow.range(4 * many).selectExpr(
        "id AS call_id", service_sql, f"{timestamp_sql} AS called_at"
    )
    polls_df = narrow.range(1, 4 * many, 4).selectExpr(
        "id AS run_id",
        service_sql,
        f"{timestamp_sql} AS checked_at",
        "'m' AS model_name",
        "1 AS model_version",
        "1 AS champion_version",
        "'sukses' AS reload_outcome",
    )
    joined_df = deployments.Rollout(polls_df, None).at_time_of(
        calls_df, block="hour(called_at)"
    )
    joined_df.explain()
    assert set(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)
    ) == {str(many)}
    assert rows(joined_df.select("call_id", "model_version")) == [
        (i, 1 if i % 4 else -1) for i in range(4 * many)
    ]


def make_failing_requests(num_requests: int) -> list[dict]:
    """Return service log rows with one HTTP 500 response every ten seconds."""
    payload = {"event": log.HTTP_REQUEST, "path": "/health", "status": 500}
    return [
        row(
            "service_log",
            i,
            "svc",
            timestamp_at(10 * i),
            json.dumps({"ts": timestamp_at(10 * i).isoformat(), **payload}),
        )
        for i in range(num_requests)
    ]


def test_traffic_alert_partition_count_scales_with_log_size(
    narrow, many, tmp_path, monkeypatch
):
    monkeypatch.setattr(log, "LINES_PER_TASK", 6)
    alerts_df = monitoring.traffic_alerts(
        narrow, write_tables(tmp_path, service_log=make_failing_requests(6 * many))
    )
    assert alerts_df.rdd.getNumPartitions() == many
    assert rows(alerts_df) == [
        (
            "svc",
            "error_share",
            timestamp_at(15),
            timestamp_at(315),
            timestamp_at(60 * many + 300),
        )
    ]


def test_deduplication_ids_for_high_volume_day_are_written_by_multiple_tasks(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(runner, "IDS_PER_TASK", 50)
    result_df = logs.log_ingest_stream(
        spark, write_tables(tmp_path, service_log=2 * make_failing_requests(200)), out
    )
    assert rows(result_df.select("service", "lines")) == [("svc", 200)]
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in Path(out, "log_seen").rglob("*.parquet")
    ]
    assert (
        len(rows_per_file) == 4
        and sum(rows_per_file) == 200
        and max(rows_per_file) < 75
    )
