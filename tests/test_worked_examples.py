"""Small test cases with hand-calculated expected results. All log lines and samples are synthetic."""

import json
import math

import pytest

from hearthmark.plans import drift, ingest, monitoring, releases
from hearthmark.sources.outputs import Snapshot
from hearthmark.streaming import logs
from tests.compare import rows
from tests.made_up import timestamp_at, field_rules, row, make_valid_house, write_tables


def make_service_log(*records: tuple[int, str, dict]) -> list[dict]:
    return [
        row(
            "service_log",
            line_no,
            "svc",
            timestamp_at(second),
            json.dumps(
                {"ts": timestamp_at(second).isoformat(), "event": event, **fields}
            ),
        )
        for line_no, (second, event, fields) in enumerate(records)
    ]


def test_alert_fires_after_pending_period_and_resolves_when_window_is_empty(
    spark, tmp_path
):
    # The errors at 0s and 200s keep the alert condition true from the evaluation at 15s until 510s.
    # The isolated error at 3000s does not outlast the pending period, so it never fires an alert.
    errors = make_service_log(
        *((second, "http_request", {"status": 500}) for second in (0, 200, 3000))
    )
    result_df = monitoring.traffic_alerts(
        spark, write_tables(tmp_path, service_log=errors)
    )
    assert rows(result_df) == [
        ("svc", "error_share", timestamp_at(15), timestamp_at(315), timestamp_at(510))
    ]


def test_latency_quantiles_interpolate_within_buckets(spark, tmp_path):
    # One request falls in the 5-10 ms bucket and three in the 50-100 ms bucket.
    requests = make_service_log(
        *(
            (1, "http_request", {"durasi_ms": duration_ms})
            for duration_ms in (7, 60, 70, 100)
        )
    )
    result_df = logs.latency_quantile_stream(
        spark, write_tables(tmp_path, service_log=requests * 2)
    )
    expected_quantiles = [
        pytest.approx(50 + 50 * (4 * quantile - 1) / 3)
        for quantile in (0.5, 0.95, 0.99)
    ]
    assert rows(result_df) == [
        (timestamp_at(60 * minute), 4, *expected_quantiles) for minute in range(1, 6)
    ]


def test_psi_of_two_categories(spark, tmp_path):
    houses, listings = (
        [{"street": street} for street in streets] for streets in ("AABB", "ABBB")
    )
    result_df = drift.listing_psi(
        spark, write_tables(tmp_path, houses=houses, listings=listings)
    )
    expected_psi = (0.25 - 0.5) * math.log(0.25 / 0.5) + (0.75 - 0.5) * math.log(
        0.75 / 0.5
    )
    assert rows(result_df.where("feature = 'street'")) == [
        ("street", 2, pytest.approx(expected_psi, abs=1e-5), "besar")
    ]


def test_instance_is_stale_from_promotion_until_it_serves_new_version(spark, tmp_path):
    runs = [
        row("training_runs", run_id, "m", timestamp_at(0), score)
        for run_id, score in ((1, 0.2), (2, 0.1))
    ]
    commands = [
        row(
            "registry_commands",
            run_id,
            "m",
            timestamp_at(100 * run_id),
            "register",
            run_id,
        )
        for run_id in (1, 2)
    ]
    served_versions = {150: 1.0, 200: 1.0, 215: 1.0, 230: 2.0}
    samples = [
        row(
            "metric_samples",
            "node",
            "m",
            "model_version",
            "",
            timestamp_at(second),
            version,
        )
        for second, version in served_versions.items()
    ]
    input_dir = write_tables(
        tmp_path, training_runs=runs, registry_commands=commands, metric_samples=samples
    )
    assert rows(releases.serving_version_lag(spark, input_dir)) == [
        ("node", "m", 4, 2, timestamp_at(200), timestamp_at(215), 2.0, 2, False)
    ]


def test_request_trace_aggregates_retried_batch_request(spark, tmp_path):
    request_fields = {"request_id": "r", "method": "POST", "path": "/predict/batch"}
    service_log = make_service_log(
        (
            0,
            "request_ditolak",
            {"request_id": "r", "field": ["lot_area", "fireplaces"]},
        ),
        (0, "http_request", {**request_fields, "status": 422, "durasi_ms": 3}),
        (5, "prediksi", {"request_id": "r-1", "prediksi": 100}),
        (5, "prediksi", {"request_id": "r-2", "prediksi": 300}),
        (5, "prediksi", {"request_id": "rr-1", "prediksi": 900}),
        (5, "http_request", {**request_fields, "status": 200, "durasi_ms": 8}),
    )
    result_df = monitoring.request_trace(
        spark, write_tables(tmp_path, service_log=service_log)
    )
    assert rows(result_df) == [
        ("svc", "r", 2, 422, 8.0, 2, 100.0, 300.0, ["fireplaces", "lot_area"])
    ]


def test_load_report_counts_cells_with_type_mismatches(spark, tmp_path, out):
    house = make_valid_house(
        house_id=1, sale_price=5, full_bath=1.5, pool_area="large", misc_val="NA"
    )
    csv_content = ",".join(house), ",".join(map(str, house.values()))
    csv_lines = [
        row("csv_lines", "train/a.csv", *numbered_line)
        for numbered_line in enumerate(csv_content, 1)
    ]
    ingest.load_training_files(
        spark,
        write_tables(tmp_path, csv_lines=csv_lines, field_rules=field_rules()),
        out,
    )
    assert rows(
        Snapshot(spark, f"{out}/load_report").read().select("verdict", "unfit_cells")
    ) == [("accepted", 2)]
