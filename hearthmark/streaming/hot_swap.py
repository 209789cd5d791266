"""Model serving that hot-swaps the registry's champions without a restart.

Each request is scored by the model deployed to its service at request time, as resolved by ``models.deployments``.
A new champion is only deployed after it passes validation, so a bad release is logged without affecting
callers.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import SERVED_PRICE
from hearthmark.functions.documents import with_json_fields
from hearthmark.functions.prices import prediction_interval
from hearthmark.functions.scalars import time_bucket
from hearthmark.functions.sql import with_columns, exprs, text
from hearthmark.models.deployments import (
    FAILED,
    SWITCHED,
    UNCHANGED,
    Rollout,
    format_model_identity,
)
from hearthmark.models.exports import with_export, with_price
from hearthmark.models.registry import utc_now
from hearthmark.operators.traffic import REJECTED
from hearthmark.plans.releases import read_releases, read_rollout
from hearthmark.session import materialize, output_folder
from hearthmark.sources.log import (
    FAILED_SWITCH,
    HTTP_REQUEST,
    IS_PRODUCTION,
    LOG_KEYS,
    MODEL_SWITCH,
    NO_MODEL,
    PREDICTION,
    format_log_line,
)
from hearthmark.sources.outputs import AppendLog, Snapshot
from hearthmark.streaming.runner import UNTIL_DONE, TriggerConfig
from hearthmark.streaming.serving import ANSWER, STATUS, serve

_log = logging.getLogger(__name__)


class ChampionFollower:
    """Polls the registry once per micro-batch, falling back to the last successful read on failure.

    The serving state for each micro-batch is persisted by batch ID in ``reload_log``, with the models in
    ``served_models``, so replaying the batch after a restart gives the same responses without reading the registry.
    """

    def __init__(
        self, spark: SparkSession, read: Callable[[], Rollout], out: str
    ) -> None:
        self._read, self._failure = read, None
        self._looks = AppendLog(spark, f"{out}/reload_log")
        self._exports = Snapshot(spark, f"{out}/served_models")

    def assign(self, requests: DataFrame, batch_id: int) -> DataFrame:
        self._failure = None
        if not self._looks.holds(batch_id):
            self._refresh(batch_id)
        rollout = Rollout(self._looks.read_batch(batch_id), self._exports.read())
        return rollout.at_time_of(requests, block=time_bucket("called_at", 600))

    def quote(self, houses: DataFrame) -> DataFrame:
        scored = with_price(
            with_export(houses, self._exports.read(), "call_id"), "predicted_price"
        )
        return with_columns(
            scored.drop("model"), **prediction_interval("predicted_price", "rmse_log")
        )

    def notices(self, batch_id: int) -> list[DataFrame]:
        polls = self._looks.read_batch(batch_id)
        if self._failure:
            now = f"TIMESTAMP_NTZ '{utc_now()}'"
            reason = text(self._failure)
            latest_state = Rollout(polls, self._exports.read()).at_the_end()
            versions = {
                "former_version": "model_version",
                "champion_version": "int(NULL)",
            }
            polls = with_columns(
                latest_state,
                checked_at=now,
                reload_outcome=text(FAILED),
                reason=reason,
                **versions,
            )
        elif batch_id:
            polls = polls.subtract(self._looks.read_batch(batch_id - 1))
        old_model = f"{format_model_identity('former_version')} AS dari"
        switch_line = format_log_line(
            "checked_at",
            MODEL_SWITCH,
            [old_model, f"{format_model_identity('model_version')} AS ke"],
        )
        failure_line = format_log_line(
            "checked_at",
            FAILED_SWITCH,
            [old_model, "champion_version", "reason"],
            "ERROR",
        )
        lines = with_columns(
            polls,
            line=f"if(reload_outcome = '{SWITCHED}', {switch_line}, {failure_line})",
        )
        # A negative ID sorts a model switch before requests logged in the same second.
        log_id = (
            "-1 - shiftrightunsigned(xxhash64(service, checked_at, line), 1) AS log_id"
        )
        reload_events = lines.where(f"reload_outcome != '{UNCHANGED}'")
        return [
            reload_events.selectExpr(
                log_id, "service", "checked_at AS received_at", "line"
            )
        ]

    def _refresh(self, batch_id: int) -> None:
        try:
            rollout = self._read()
            polls = materialize(rollout.looks)
        except Exception as error:
            if not batch_id:
                raise
            # Keep serving the deployed models regardless of why the registry read failed.
            _log.warning("the registry cannot be read: %r", error)
            self._failure, polls = type(error).__name__, self._looks.read_batch(
                batch_id - 1
            )
        else:
            # Use a hash join built on the run IDs; a sort-merge join would sort the model rows.
            used_exports = rollout.exports.join(
                polls.select("run_id").distinct().hint("shuffle_hash"), "run_id", "semi"
            )
            self._exports.replace(
                used_exports.selectExpr(
                    "run_id",
                    "model",
                    "model_type",
                    "training_rows",
                    "holdout_rmse_log AS rmse_log",
                )
            )
        self._looks.append(polls, batch_id)


def champion_hot_swap_scoring(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    registry: str | None = None,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Serve the request stream using the model that the ``deployments`` table assigns to each service.

    Each response includes the ``model_version`` used (0 for the service's model file, -1 for none), and the
    ``champion_version`` and outcome of the service's latest registry poll. ``registry`` is the training job's output
    directory; if omitted, commands, runs and exports are read from the input tables.
    """
    out = output_folder(spark, out)

    def load_rollout() -> Rollout:
        return read_rollout(spark, data_dir, read_releases(spark, data_dir, registry))

    return serve(
        spark, data_dir, out, ChampionFollower(spark, load_rollout, out), pace
    ).select(
        *ANSWER,
        "service",
        "called_at",
        "model_name",
        "model_version",
        "champion_version",
        "reload_outcome",
    )


def traffic_per_version(log: DataFrame) -> DataFrame:
    """Aggregate a serving log into request counts, rejections, prices and latency per service and model version."""
    field_types = {
        key: LOG_KEYS[key]
        for key in ("ts", "event", "status", "klien", SERVED_PRICE, "latency_ms")
    }
    records = with_json_fields(
        log, "line", {**field_types, "model_version": "int"}
    ).where("model_version IS NOT NULL")
    is_request = f"event = '{HTTP_REQUEST}'"
    is_prediction = f"event = '{PREDICTION}'"
    return records.groupBy("service", "model_version").agg(
        *exprs(
            f"count_if({is_request}) AS calls",
            f"count_if(status = {STATUS[REJECTED]}) AS rejected_calls",
            f"count_if(status = {STATUS[NO_MODEL]}) AS unserved_calls",
            f"count_if({is_prediction}) AS predictions",
            f"count_if({is_prediction} AND {IS_PRODUCTION}) AS production_predictions",
            f"avg(if({IS_PRODUCTION}, {SERVED_PRICE}, NULL)) AS mean_price",
            "min(CAST(ts AS TIMESTAMP_NTZ)) AS first_ts",
            "max(CAST(ts AS TIMESTAMP_NTZ)) AS last_ts",
            "avg(latency_ms) AS mean_latency_ms",
        )
    )


def serve_and_monitor(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    registry: str | None = None,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Serve requests with each service's champion, then build a per-version report from the prediction log alone.

    The report, including mean latency, is written to ``<out>/version_report``.
    """
    out = output_folder(spark, out)
    champion_hot_swap_scoring(spark, data_dir, out, registry=registry, pace=pace)
    report = Snapshot(spark, f"{out}/version_report")
    report.replace(
        traffic_per_version(AppendLog(spark, f"{out}/prediction_log").read())
    )
    return report.read().drop("mean_latency_ms")
