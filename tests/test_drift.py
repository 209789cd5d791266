"""Test that drift checks flag shifted data and report no drift for unchanged data."""

import json
from pathlib import Path

import numpy as np
import pytest

from hearthmark.cli import main
from hearthmark.columns import CONTRACT_TEXT
from hearthmark.functions.sql import create_literal_df
from hearthmark.operators.drift import Baseline
from hearthmark.plans import drift
from hearthmark.plans.common_sql import HOUSES, LOG
from hearthmark.plans.drift_sql import MONITORED_NUMERIC_FIELDS, drift_test_ctes
from hearthmark.sources.outputs import Snapshot
from hearthmark.sources.tables import read_houses
from tests.compare import rows, run_sql


def test_baseline_has_no_drift_against_itself(spark, odd):
    baseline = drift.build_serving_baseline(read_houses(spark, odd))
    for result in baseline.test(baseline.rows, []).collect():
        assert (result.psi, result.p_value, result.shifted) == (0, 1, False)
        assert result.statistic == pytest.approx(0, abs=1e-12)


def test_self_check_flags_only_the_shifted_sample(spark, usual):
    results = drift.drift_self_check(spark, usual).collect()
    shifted = {(result.sample, result.feature) for result in results if result.shifted}
    assert len(results) == 42 and {sample for sample, _ in shifted} == {"loud"}
    assert {feature for _, feature in shifted} >= {
        "overall_qual",
        "gr_liv_area",
        "prediksi",
    }


def test_log_import_preserves_line_order(spark, tmp_path):
    # Synthetic log with one out-of-order timestamp, one null timestamp and one truncated line.
    timestamps = ["2025-01-01T00:00:09", "2025-01-01T00:00:01", None]
    lines = [
        json.dumps({"ts": ts, "event": "prediksi", "prediksi": price})
        for price, ts in enumerate(timestamps)
    ]
    for service in ("north", "south"):
        Path(tmp_path, "logs", service).mkdir(parents=True)
        Path(tmp_path, "logs", service, "predictions.log").write_text(
            "\n".join([*lines, lines[0][:-3]])
        )
    assert main(["import-log", str(tmp_path / "logs"), str(tmp_path)]) == 0
    recent_df = drift.recent_production_predictions(spark, str(tmp_path), window=2)
    recent_df = recent_df.select("service", "recency", "prediksi")
    assert rows(recent_df) == [
        ("north", 1, 2),
        ("north", 2, 1),
        ("south", 1, 2),
        ("south", 2, 1),
    ]


def test_baseline_compares_arbitrary_tables_by_group(spark):
    reference_df = spark.range(1000).selectExpr(
        "id AS amount", "if(id % 2 = 0, 'web', 'shop') AS channel"
    )
    shifted_df = reference_df.selectExpr(
        "amount + 250 AS amount", "'web' AS channel", "'south' AS region"
    )
    current_df = shifted_df.union(reference_df.selectExpr("*", "'north'"))
    baseline = Baseline(reference_df, numeric=["amount"], text=["channel"])
    ks_df = baseline.kolmogorov_smirnov(current_df, by=["region"]).select(
        "region", "statistic"
    )
    assert dict(ks_df.collect()) == pytest.approx({"north": 0, "south": 0.25})
    chi_square_df = baseline.compare_bins(
        baseline.bin_counts(current_df, ["region"]), ["region"]
    ).where("feature = 'channel'")
    assert dict(
        chi_square_df.select("region", "chi_square").collect()
    ) == pytest.approx({"north": 0, "south": 1000})


def test_expected_counts_of_very_rare_categories_are_floored(spark):
    reference_df = spark.range(4_000_000).selectExpr(
        "if(id < 3, string(id), if(id % 2 = 0, 'a', 'b')) AS word"
    )
    baseline = Baseline(reference_df, text=["word"])
    result_df = baseline.compare_bins(
        baseline.bin_counts(
            create_literal_df(spark, [("a",), ("0",), ("new",)], word="string")
        )
    )
    observed = np.array([1, 0, 0, 1, 0, 1])
    expected = np.maximum(np.array([1, 1, 1, 1_999_998, 1_999_999, 0]) / 4e6 * 3, 1e-6)
    expected *= 3 / expected.sum()
    assert result_df.first().chi_square == pytest.approx(
        ((observed - expected) ** 2 / expected).sum(), rel=1e-12
    )


@pytest.mark.parametrize("tables", ["usual", "odd"])
def test_approximate_ks_distance_is_close_to_exact(request, spark, tables):
    folder = request.getfixturevalue(tables)
    exact_sql = f"""
        WITH {HOUSES}, {LOG}, live AS (SELECT *, service || ts::DATE AS grp FROM production WHERE ts IS NOT NULL),
        {drift_test_ctes(MONITORED_NUMERIC_FIELDS, CONTRACT_TEXT)}
        SELECT grp || feature || count(*) AS test, max(statistic) AS distance
        FROM ks JOIN live_numbers USING (grp, feature) GROUP BY grp, feature HAVING count(*) >= 30"""
    expected = {
        row["test"]: row["distance"] for row in run_sql(exact_sql, folder).to_pylist()
    }
    actual = {
        "".join(map(str, row[:4])): row.distance
        for row in drift.approx_daily_ks(spark, folder).collect()
    }
    assert expected and actual == pytest.approx(expected, abs=0.012)


def test_window_defaults_to_200(spark, odd):
    def get_max_recency(window: int | None) -> int:
        return (
            drift.recent_production_predictions(spark, odd, window=window)
            .selectExpr("max(recency)")
            .first()[0]
        )

    assert [get_max_recency(None), get_max_recency(0), get_max_recency(7)] == [
        200,
        200,
        7,
    ]


def test_window_excludes_duplicates_and_test_traffic_and_breaks_ties_by_id(spark):
    log_df = spark.range(12).selectExpr(
        "id AS log_id",
        "if(id % 2 = 0, 'even', NULL) AS service",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, if(id = 0, 9, id DIV 8)) AS received_at",
        "to_json(named_struct('event', 'prediksi', 'klien', if(id = 9, 'uji', NULL), 'prediksi', id)) AS line",
    )
    latest_df = drift.get_latest_predictions(
        log_df.union(log_df), ("prediksi",), window=2
    )
    assert rows(latest_df.select("prediksi", "service", "recency")) == [
        (0.0, "even", 1),
        (7.0, None, 2),
        (10.0, "even", 2),
        (11.0, None, 1),
    ]


def test_report_is_nested_json_and_overwritten_on_rerun(spark, odd, out):
    drift.drift_report(spark, odd, out)
    assert (
        main(
            [
                "drift-report",
                odd,
                "--out",
                out,
                "--window",
                "50",
                "--no-correction",
                "--all-clients",
            ]
        )
        == 0
    )

    lines = "".join(
        path.read_text() for path in Path(out).glob("drift_report/**/part-*.json")
    ).splitlines()
    documents = [json.loads(line) for line in lines]
    reports = {document["service"]: document for document in documents}
    assert (
        len(documents) == 4
        and reports["silent"]["status"] == reports["rare"]["status"] == "data_kurang"
    )
    busy_report = reports["busy"]
    assert (busy_report["status"], busy_report["live_rows"], busy_report["alpha"]) == (
        "drift_terdeteksi",
        50,
        0.05,
    )
    psi = [round(feature["psi"], 4) for feature in busy_report["features"]]
    assert psi == sorted(psi, reverse=True)
    for feature in busy_report["features"]:
        expected_keys = (
            {"new_categories"}
            if feature["feature"] in CONTRACT_TEXT
            else {"ref_mean", "live_mean"}
        )
        assert (
            feature.keys() & {"new_categories", "ref_mean", "live_mean"}
            == expected_keys
        )

    gauges_df = Snapshot(spark, f"{out}/drift_gauges").read()
    assert rows(gauges_df.where("service = 'silent'").select("metric", "reading")) == [
        ("drift_sampel_live", 0)
    ]
    readings = dict(
        gauges_df.where("service = 'busy'")
        .selectExpr("metric || feature", "reading")
        .collect()
    )
    assert readings["drift_fitur_bergeser"] == len(
        busy_report["shifted_features"]
    ) and len(readings) == 3 + len(psi)
