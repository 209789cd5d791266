"""Test champion model hot swapping and prediction logging under registry outages and invalid releases."""

import json
import math

import pandas as pd
import pytest

from hearthmark.columns import CONTRACT_FIELDS
from hearthmark.operators.traffic import predictions_per_version, trace_requests
from hearthmark.plans import releases
from hearthmark.sources.outputs import AppendLog, Snapshot
from hearthmark.streaming import hot_swap
from tests.compare import rows
from tests.made_up import timestamp_at, field_rules, row, make_valid_house, write_tables
from tests.test_streaming import crash_before_commit


@pytest.fixture
def fleet(tmp_path) -> str:
    """Write tables in which version n is promoted to champion at minute n and predicts 1000 * n for every house.

    Version 2 has mismatched contract fields, and version 3 is missing its tree. Run 9 is the file-based fallback model.
    """
    run_ids = [1, 2, 3, 4, 5, 9]
    return write_tables(
        tmp_path,
        field_rules=field_rules(),
        training_runs=[
            {
                "run_id": run_id,
                "cv_rmse_log": 0.1,
                "contract_fields": CONTRACT_FIELDS[run_id == 2 :],
            }
            for run_id in run_ids
        ],
        registry_commands=[
            row(
                "registry_commands",
                n,
                "m",
                timestamp_at(60 * n),
                "register",
                n,
                None,
                True,
            )
            for n in run_ids[:5]
        ],
        model_artifacts=[
            row("model_artifacts", run_id, None, timestamp_at(0), None, 1, 0.0)
            for run_id in run_ids
        ],
        artifact_trees=[
            row("artifact_trees", run_id, 1, [], [], [math.log1p(1000 * run_id)])
            for run_id in run_ids
            if run_id != 3
        ],
        deployments=[
            row("deployments", "strict", "m", " Registry", 9, timestamp_at(0), 10),
            row("deployments", "early", "m", None, 9, timestamp_at(0), 10),
            row("deployments", "cut_off", "m", "auto", 9, timestamp_at(70), 10),
            row("deployments", "once", "m", "registry", None, timestamp_at(70), 0),
            row("deployments", "broken", "m", "file", 3, timestamp_at(0), 10),
        ],
        registry_outages=[
            row("registry_outages", 1, "cut_off", timestamp_at(200), timestamp_at(260)),
            row("registry_outages", 2, "cut_off", timestamp_at(250), timestamp_at(271)),
            row("registry_outages", 3, "cut_off", timestamp_at(290), None),
        ],
    )


def write_requests(folder: str, part: str, *calls: tuple[int, str, float]) -> str:
    """Write a part file of prediction requests. A negative call ID produces a request with an invalid body."""
    body = json.dumps(make_valid_house())
    requests = [
        row(
            "predict_requests",
            abs(call_id),
            service,
            timestamp_at(second),
            "/predict",
            None,
            None,
            body if call_id > 0 else "?",
        )
        for call_id, service, second in calls
    ]
    return write_tables(folder, part, predict_requests=requests)


def test_serving_loads_valid_champions_and_keeps_current_model_on_failure(
    spark, fleet, out
):
    far_future_call = (1, "strict", 1e9)
    write_requests(fleet, "a", far_future_call, (2, "strict", 10), (3, "strict", 60))
    hot_swap.champion_hot_swap_scoring(spark, fleet, out)
    later_calls = [
        (4, "strict", 130),
        (5, "strict", 190),
        (6, "strict", 250),
        (-7, "strict", 251),
        (8, "early", 400),
    ]
    write_requests(
        fleet,
        "b",
        *later_calls,
        (9, "cut_off", 279.9),
        (10, "cut_off", 280),
        (11, "cut_off", 400),
        (12, "unknown", 99),
    )
    with crash_before_commit("responses"):
        hot_swap.champion_hot_swap_scoring(spark, fleet, out)
    responses_df = hot_swap.champion_hot_swap_scoring(spark, fleet, out)
    assert rows(
        responses_df.selectExpr(
            "call_id", "outcome", "round(predicted_price)", *responses_df.columns[-3:]
        )
    ) == [
        (1, "sukses", 5000, 5, 5, "sukses"),
        (2, "model_tidak_ada", None, -1, None, "gagal"),
        (3, "sukses", 1000, 1, 1, "sukses"),
        (4, "sukses", 1000, 1, 2, "gagal"),
        (5, "sukses", 1000, 1, 3, "gagal"),
        (6, "sukses", 4000, 4, 4, "sukses"),
        (7, "ditolak", None, 4, 4, "sukses"),
        (8, "sukses", 9000, 0, 5, "tidak_perlu"),
        (9, "sukses", 1000, 1, 4, "gagal"),
        (10, "sukses", 4000, 4, 4, "sukses"),
        (11, "sukses", 4000, 4, 5, "gagal"),
        (12, "model_tidak_ada", None, -1, None, None),
    ]

    log_df = AppendLog(spark, f"{out}/prediction_log").read()
    assert log_df.count() == log_df.select("log_id").distinct().count()
    by_version_df = predictions_per_version(log_df).where(
        "service = 'strict' AND mean_latency_ms > 0"
    )
    assert rows(by_version_df.select("model_version", "predictions")) == [
        (1, 3),
        (4, 1),
        (5, 1),
    ]
    failed_df = (
        trace_requests(log_df)
        .where("worst_status > 200")
        .select("request_id", "worst_status", "rejected_fields")
    )
    assert rows(failed_df) == [("12", 503, []), ("2", 503, []), ("7", 422, ["body"])]


def test_registry_read_failure_is_logged_and_serving_continues(
    spark, fleet, out, monkeypatch
):
    def raise_registry_error(*_):
        raise OSError("no route to the registry")

    hot_swap.champion_hot_swap_scoring(
        spark, write_requests(fleet, "a", (1, "strict", 400)), out
    )
    monkeypatch.setattr(hot_swap, "read_releases", raise_registry_error)
    responses_df = hot_swap.champion_hot_swap_scoring(
        spark, write_requests(fleet, "b", (2, "strict", 500)), out
    )
    assert rows(responses_df.select("call_id", "model_version")) == [(1, 5), (2, 5)]
    log_df = AppendLog(spark, f"{out}/prediction_log").read()
    assert (
        log_df.where(
            "service = 'strict' AND line LIKE '%model_reload_gagal%OSError%'"
        ).count()
        == 1
    )


def test_model_cards_describe_currently_served_models(spark, fleet, out):
    cards_df = releases.model_card(spark, fleet, out)
    assert [card[:8] for card in rows(cards_df)] == [
        ("broken", False, 5, False, None, None, None, None),
        ("cut_off", True, 5, True, "registry", 4, 4, "tidak-diketahui"),
        ("early", True, 5, False, "file", 0, 9, "tidak-diketahui"),
        ("once", True, 5, True, "registry", 1, 1, "tidak-diketahui"),
        ("strict", True, 5, False, "registry", 5, 5, "tidak-diketahui"),
    ]
    assert (
        spark.read.json(f"{out}/model_cards").where("target = 'sale_price'").count()
        == 4
    )
    gauges_df = Snapshot(spark, f"{out}/model_gauges").read()
    assert rows(gauges_df.where("service = 'broken'")) == [
        ("broken", "model_siap", "", 0)
    ]
