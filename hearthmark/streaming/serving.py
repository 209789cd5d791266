"""Streaming model serving: validate each request, score its houses, and write the responses and log."""

import time
from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import CONTRACT_FIELDS, SERVED_PRICE
from hearthmark.functions.sql import with_columns, case_when, number, text
from hearthmark.models.artifact import PriceModel
from hearthmark.models.deployments import FILE_VERSION, NO_VERSION
from hearthmark.operators.traffic import REJECTED, SERVED
from hearthmark.plans.training import quoting_model
from hearthmark.session import output_folder, run_concurrently
from hearthmark.sources.log import (
    HTTP_REQUEST,
    NO_MODEL,
    PREDICTION,
    REJECTION,
    format_log_line,
)
from hearthmark.sources.outputs import AppendLog
from hearthmark.sources.requests import (
    EFFECTIVE_REQUEST_ID,
    MAX_BATCH_SIZE,
    accepted_houses,
    validate_calls,
)
from hearthmark.sources.tables import read_contract, stream_table
from hearthmark.streaming.runner import UNTIL_DONE, TriggerConfig, cached, run_stream

CURRENCY = "USD"
STATUS = {SERVED: 200, REJECTED: 422, NO_MODEL: 503}

ANSWER = (
    "call_id",
    "house_no",
    "prediction_id",
    "client",
    "outcome",
    "predicted_price",
    "lower_price",
    "upper_price",
    "rmse_log",
)


class ModelSource(Protocol):
    """Provides models to a serving stream. The methods are called in order for each micro-batch."""

    def assign(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Add each request's ``model_version`` (-1 if there is no model) and any other response columns."""

    def quote(self, houses: DataFrame) -> DataFrame:
        """Add the predicted price, its prediction interval and the model metadata returned to callers."""

    def notices(self, batch_id: int) -> list[DataFrame]:
        """Return log rows for model lifecycle events."""


class SavedModel:
    """Serves all requests with a single model loaded from a file."""

    def __init__(self, model: PriceModel) -> None:
        self._model = model

    def assign(self, requests: DataFrame, batch_id: int) -> DataFrame:
        return with_columns(requests, model_version=str(FILE_VERSION))

    def quote(self, houses: DataFrame) -> DataFrame:
        metadata = self._model.metadata
        model_columns = {
            "model_name": text(metadata["model_name"]),
            "model_type": text(metadata["model_type"]),
        }
        return with_columns(
            self._model.quote(houses),
            **model_columns,
            training_rows=f"{metadata['training_rows']}L",
        )

    def notices(self, batch_id: int) -> list[DataFrame]:
        return []


def _build_service_log_rows(
    requests: DataFrame, responses: DataFrame, request_ms: float, prediction_ms: float
) -> list[DataFrame]:
    """Build log rows for each request in the collected service log format, so the same jobs can read both."""

    def to_log_rows(
        df: DataFrame,
        id_offset: str | int,
        event: str,
        fields: Sequence[str],
        level: str = "INFO",
    ) -> DataFrame:
        return df.selectExpr(
            f"shiftleft(call_id, {(MAX_BATCH_SIZE + 1).bit_length()}) + {id_offset} AS log_id",
            "service",
            "called_at AS received_at",
            f"{format_log_line('called_at', event, [*fields, 'client AS klien', 'model_version'], level)} AS line",
        )

    request_id = f"{EFFECTIVE_REQUEST_ID} AS request_id"
    status = f"CASE outcome {' '.join(f'WHEN {text(name)} THEN {code}' for name, code in STATUS.items())} END AS status"
    http_fields = [
        request_id,
        "'POST' AS method",
        "route AS path",
        status,
        f"{number(request_ms)} AS durasi_ms",
    ]
    prediction_fields = [
        f"predicted_price AS {SERVED_PRICE}",
        f"{number(prediction_ms)} AS latency_ms",
    ]
    return [
        to_log_rows(
            responses,
            "house_no",
            PREDICTION,
            ["prediction_id AS request_id", *CONTRACT_FIELDS, *prediction_fields],
        ),
        to_log_rows(
            requests.where("NOT valid"),
            0,
            REJECTION,
            [request_id, "array_distinct(problems.field) AS field"],
            "WARNING",
        ),
        to_log_rows(
            requests.where(f"outcome = '{NO_MODEL}'"),
            0,
            NO_MODEL,
            [request_id],
            "ERROR",
        ),
        to_log_rows(requests, MAX_BATCH_SIZE + 1, HTTP_REQUEST, http_fields),
    ]


def serve(
    spark: SparkSession,
    data_dir: str,
    out: str,
    models: ModelSource,
    pace: TriggerConfig,
) -> DataFrame:
    """Serve requests and return all responses so far: one row per scored house and one per unserved request.

    Appends to ``responses``, ``rejected_calls`` and ``prediction_log`` in ``out``, each at most once per
    micro-batch, so a restart completes an interrupted batch without duplicating requests. Logged latencies are
    measured per micro-batch and averaged over its requests and houses.
    """
    contract = read_contract(spark, data_dir)
    responses, rejections, log = (
        AppendLog(spark, f"{out}/{name}")
        for name in ("responses", "rejected_calls", "prediction_log")
    )
    outcome = case_when(
        {REJECTED: "NOT valid", NO_MODEL: f"model_version = {NO_VERSION}"}, SERVED
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        assigned = models.assign(requests, batch_id)
        extra_columns = [
            "outcome",
            *(column for column in assigned.columns if column not in requests.columns),
        ]
        started_at = time.perf_counter()
        with cached(
            with_columns(validate_calls(assigned, contract), outcome=outcome)
        ) as validated:
            is_served = f"outcome = '{SERVED}'"
            request_count, house_count = validated.selectExpr(
                "count(*)", f"sum(if({is_served}, size(houses), 0))"
            ).first()
            validated_at = time.perf_counter()
            predictions = models.quote(
                accepted_houses(validated.where(is_served), extra_columns)
            )
            responses.append(
                with_columns(predictions, currency=text(CURRENCY)), batch_id
            )
            ended_at = time.perf_counter()

            latencies_ms = 1000 * (ended_at - started_at) / (
                request_count or 1
            ), 1000 * (ended_at - validated_at) / (house_count or 1)
            log_dfs = [
                *_build_service_log_rows(
                    validated, responses.read_batch(batch_id), *latencies_ms
                ),
                *models.notices(batch_id),
            ]
            rejected = with_columns(
                validated.where(f"NOT {is_served}"),
                prediction_id=EFFECTIVE_REQUEST_ID,
                house_no="0",
            )
            run_concurrently(
                spark,
                lambda: rejections.append(
                    rejected.drop("houses", "valid", "request_id", "traffic_source"),
                    batch_id,
                ),
                lambda: log.append(reduce(DataFrame.union, log_dfs), batch_id),
            )

    requests = stream_table(spark, data_dir, "predict_requests", pace.files_per_batch)
    run_stream(requests, process_batch, f"{out}/checkpoints/serving", pace)
    return responses.read().unionByName(rejections.read(), allowMissingColumns=True)


def serve_request_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    artifact: str | None = None,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Serve the request stream with one saved model. Return one row per scored house and one per rejected request."""
    out = output_folder(spark, out)
    return serve(
        spark,
        data_dir,
        out,
        SavedModel(quoting_model(spark, data_dir, out, artifact)),
        pace,
    ).select(*ANSWER)
