"""Test that traffic alerts shuffle one shared row rather than one per alert. All log lines are synthetic."""

import json
import re

from hearthmark.operators.alerts import select_alert_records, build_ratio_alert_pipeline
from hearthmark.plans.monitoring import traffic_alerts
from hearthmark.sources.log import HTTP_REQUEST
from hearthmark.sources.tables import read_table
from tests.compare import rows
from tests.made_up import timestamp_at, row, write_tables

# Offset in seconds from the test data's start time to an hour boundary.
HOUR_BOUNDARY_SECONDS = 7200 - 60 * timestamp_at(0).minute - timestamp_at(0).second


def request(log_id: int, service: str | None, second: int, **fields: object) -> dict:
    record = {
        "ts": timestamp_at(HOUR_BOUNDARY_SECONDS + second).isoformat(),
        "event": HTTP_REQUEST,
        "path": "/predict",
        **fields,
    }
    return row(
        "service_log",
        log_id,
        service,
        timestamp_at(HOUR_BOUNDARY_SECONDS + second),
        json.dumps(record),
    )


def test_records_are_unpivoted_into_alerts_and_steps_after_their_last_shuffle(
    spark, tmp_path, capsys
):
    traffic_alerts(
        spark, write_tables(tmp_path, service_log=[request(1, "svc", 0, status=500)])
    ).explain()
    plan_after_unpivot = capsys.readouterr().out.rpartition("Generate stack")[0]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        re.sub(r"#\d+L?", "", plan_after_unpivot),
    )
    assert shuffle_keys == ["service, alert"]


def make_edge_case_log_lines(first_id: int, second: int) -> list[dict]:
    return [
        request(first_id, None, second, status=422, durasi_ms=900),
        request(first_id + 1, "pathless", second - 255, status=500, path=None),
        # One error in twenty requests does not exceed the threshold, even with duplicate deliveries.
        *[request(first_id + 2, "copies", second, status=500)] * 2,
        *(request(first_id + i, "copies", second) for i in range(10, 29)),
        # Two distinct lines with the same log ID are both counted.
        *(
            request(first_id + 3, "reused", second, status=status)
            for status in (500, 503)
        ),
        *(request(first_id + i, "reused", second) for i in range(30, 49)),
        request(
            first_id + 4, "scraped", second, status=500, durasi_ms=900, path="/metrics"
        ),
        request(first_id + 5, "timeless", second, status=500, ts=None),
        row("service_log", first_id + 6, "silent", timestamp_at(0), None),
        row("service_log", first_id + 7, "silent", timestamp_at(0), ""),
    ]


def test_edge_case_lines_trigger_alerts_across_hour_boundary(spark, tmp_path):
    alerts_df = traffic_alerts(
        spark,
        write_tables(
            tmp_path,
            service_log=make_edge_case_log_lines(0, -60)
            + make_edge_case_log_lines(100, -45),
        ),
    )
    assert alerts_df.count() == 4
    assert {
        (
            *alert[:2],
            *(
                (ts - timestamp_at(HOUR_BOUNDARY_SECONDS)).total_seconds()
                for ts in alert[2:]
            ),
        )
        for alert in rows(alerts_df)
    } == {
        (None, "reject_share", -45, 555, 570),
        (None, "slow_p95", -45, 255, 270),
        ("pathless", "error_share", -300, 0, 15),
        ("reused", "error_share", -45, 255, 270),
    }


def test_streaming_pipeline_emits_one_step_per_alert_and_tick(spark, tmp_path):
    log_rows = [
        request(1, "svc", -60, status=503),
        request(2, "svc", -50),
        request(3, "svc", -45),
    ]
    events_df = select_alert_records(
        read_table(spark, write_tables(tmp_path, service_log=log_rows), "service_log")
    )
    steps_df = build_ratio_alert_pipeline().hours.file(events_df)
    assert steps_df.columns == ["service", "alert", "hour", "tick", "step"]
    assert [
        (alert, tick - 240 * hour, step)
        for _, alert, hour, tick, step in rows(steps_df)
    ] == [
        ("error_share", 237, 90),
        ("error_share", 238, -5),
        ("error_share", 0, 85),
        ("error_share", 17, -90),
        ("error_share", 18, 5),
    ]
