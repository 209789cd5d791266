"""Request metrics from the service log: counters, histograms, sliding-window quantiles and traces."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthmark.columns import SERVED_PRICE
from hearthmark.functions.buckets import (
    HTTP_MS_EDGES,
    INFERENCE_MS_EDGES,
    PRICE_USD_EDGES,
    bucket_index,
    bucket_quantile,
)
from hearthmark.functions.scalars import time_bucket_start, time_bucket
from hearthmark.functions.sql import (
    alias_exprs,
    comma_join,
    with_columns,
    exprs,
    case_when,
    number_array,
    is_in,
    text,
)
from hearthmark.operators.periods import PeriodReport
from hearthmark.operators.profile import approximate_distinct
from hearthmark.operators.reshape import count_by_row, values
from hearthmark.operators.scan import with_last_preceding_row
from hearthmark.session import materialize
from hearthmark.sources.log import (
    HTTP_REQUEST,
    IS_PRODUCTION,
    MODEL_SWITCH,
    PREDICTION,
    REJECTION,
    records,
)

# The service's routes. All other paths share one label so that a scanner cannot inflate metric cardinality.
KNOWN_PATHS = (
    "/",
    "/health",
    "/ready",
    "/metrics",
    "/model-info",
    "/model/status",
    "/predict",
    "/predict/batch",
    "/monitoring/drift",
    "/admin/reload",
    "/admin/rollback",
)
ROUTE = f"if({is_in('path', KNOWN_PATHS)}, path, 'other')"

# Excludes monitoring scrapes, which would otherwise dominate user traffic.
IS_USER_REQUEST = f"(event = '{HTTP_REQUEST}' AND path IS DISTINCT FROM '/metrics')"

# Prediction outcome labels used by the dashboards: served, rejected as invalid, or failed.
SERVED = "sukses"
REJECTED = "ditolak"
FAILED = "gagal"
_PREDICT_CALL = f"event = '{HTTP_REQUEST}' AND startswith(path, '/predict')"
OUTCOME = case_when(
    {
        SERVED: f"event = '{PREDICTION}'",
        REJECTED: f"{_PREDICT_CALL} AND status = 422",
        FAILED: f"{_PREDICT_CALL} AND status = 500",
    }
)

_HAS_METRIC_LABELS = "method IS NOT NULL AND status IS NOT NULL AND path != '/metrics'"
_HISTOGRAMS = {
    "http_ms": (f"if({IS_USER_REQUEST}, durasi_ms, NULL)", HTTP_MS_EDGES),
    "inference_ms": (
        f"if(event = '{PREDICTION}', latency_ms, NULL)",
        INFERENCE_MS_EDGES,
    ),
    "price_usd": (f"if(event = '{PREDICTION}', {SERVED_PRICE}, NULL)", PRICE_USD_EDGES),
}


def request_counters(log: DataFrame) -> DataFrame:
    """Return the request count and total duration in seconds per service, method, route and status."""
    requests = records(
        log,
        [HTTP_REQUEST],
        ["service", "method", "path", "status", "durasi_ms"],
        _HAS_METRIC_LABELS,
    )
    return requests.groupBy(
        *exprs("service", "method", f"{ROUTE} AS route", "status")
    ).agg(
        *exprs(
            "count(*) AS requests",
            "coalesce(sum(durasi_ms) / 1000, 0D) AS total_seconds",
        )
    )


def label_cardinality(log: DataFrame) -> DataFrame:
    """Estimate the daily number of metric series when labelling by raw path versus by known route."""
    columns = ["service", "ts", "method", "path", "status"]
    requests = records(
        log, [HTTP_REQUEST], columns, f"ts IS NOT NULL AND {_HAS_METRIC_LABELS}"
    )
    return requests.groupBy(*exprs("date(ts) AS log_date")).agg(
        *exprs(
            "count(*) AS requests",
            f"{approximate_distinct('path')} AS raw_paths",
            f"{approximate_distinct('service', 'method', 'path', 'status')} AS raw_series",
            f"{approximate_distinct('service', 'method', ROUTE, 'status')} AS guarded_series",
        )
    )


def cumulative_histograms(log: DataFrame) -> DataFrame:
    """Build per-service histograms of request latency, inference latency and price. A null edge means infinity."""
    columns = ["service", "event", "path", "durasi_ms", "latency_ms", SERVED_PRICE]
    buckets = {
        name: bucket_index(value, edges) for name, (value, edges) in _HISTOGRAMS.items()
    }
    counts = count_by_row(
        values(
            records(log, [HTTP_REQUEST, PREDICTION], columns),
            buckets,
            "int",
            ["service"],
        )
    )
    all_edges = comma_join(
        f"{text(name)}, {number_array(edges)}"
        for name, (_, edges) in _HISTOGRAMS.items()
    )
    edges = f"map({all_edges})[feature]"
    return (
        counts.selectExpr("*", f"explode(sequence(0, array_size({edges}))) AS bucket")
        .groupBy(
            *exprs(
                "service",
                "feature AS histogram",
                "bucket + 1 AS bucket_no",
                f"get({edges}, bucket) AS upper_edge",
            )
        )
        .agg(*exprs("sum(if(value <= bucket, n, 0)) AS cumulative_count"))
    )


_WINDOW_DAY = time_bucket("window_end", 86_400)


def count_in_sliding_windows(
    events: DataFrame, labels: Sequence[str], minutes: int
) -> DataFrame:
    """Return partial event counts (``labels``..., n, window_end) for windows over ``ts`` ending on each minute.

    Events are pre-aggregated per minute, so only the counts are exploded across windows.
    """
    counts = count_by_row(
        events.where("ts IS NOT NULL").selectExpr(
            f"{time_bucket('ts', 60)} AS minute", *labels
        )
    )
    exploded = counts.selectExpr("*", f"explode(sequence(1, {minutes})) AS ahead")
    return with_columns(
        exploded, window_end=time_bucket_start("minute + ahead", 60)
    ).drop("minute", "ahead")


def sliding_quantiles(
    value: str,
    edges: Sequence[float],
    minutes: int,
    levels: Mapping[str, float],
    count_col: str,
) -> PeriodReport:
    """Estimate sliding-window quantiles of ``value`` from fixed buckets, with the event count in ``count_col``."""

    def pre_aggregate(events: DataFrame) -> DataFrame:
        bucketed = with_columns(
            events.where(f"{value} IS NOT NULL"), bucket=bucket_index(value, edges)
        )
        return count_in_sliding_windows(bucketed, ["bucket"], minutes)

    def compute_quantiles(counts: DataFrame) -> DataFrame:
        cumulative = {
            f"through{bucket}": f"sum(if(bucket <= {bucket}, n, 0))"
            for bucket in range(len(edges))
        }
        histogram = counts.groupBy("window_end").agg(
            *exprs(f"sum(n) AS {count_col}", *alias_exprs(cumulative))
        )
        quantiles = {
            name: bucket_quantile(level, edges, list(cumulative), count_col)
            for name, level in levels.items()
        }
        return histogram.selectExpr("window_end", count_col, *alias_exprs(quantiles))

    return PeriodReport(pre_aggregate, compute_quantiles, ["window_end"], _WINDOW_DAY)


def select_rate_events(log: DataFrame) -> DataFrame:
    return records(
        log,
        [HTTP_REQUEST, PREDICTION],
        ["ts", "event", "path", "status"],
        "ts IS NOT NULL",
    )


def request_rates(minutes: int = 5) -> PeriodReport:
    """Report counts and per-second rates by HTTP status and prediction outcome from :func:`select_rate_events`."""

    def pre_aggregate(events: DataFrame) -> DataFrame:
        status = f"if({IS_USER_REQUEST}, string(status), NULL)"
        labelled = events.selectExpr(
            "ts",
            f"stack(2, 'http', {status}, 'prediction', {OUTCOME}) AS (metric, label)",
        )
        return count_in_sliding_windows(
            labelled.where("label IS NOT NULL"), ["metric", "label"], minutes
        )

    def compute_rates(counts: DataFrame) -> DataFrame:
        rates = exprs("sum(n) AS events", f"sum(n) / {60 * minutes} AS per_second")
        return counts.groupBy("window_end", "metric", "label").agg(*rates)

    return PeriodReport(
        pre_aggregate, compute_rates, ["window_end"], _WINDOW_DAY, ["metric", "label"]
    )


def select_request_latencies(log: DataFrame) -> DataFrame:
    return records(
        log, [HTTP_REQUEST], ["ts", "durasi_ms"], IS_USER_REQUEST, uses=["path"]
    )


def latency_quantiles(minutes: int = 5) -> PeriodReport:
    """Report p50, p95 and p99 request latency from :func:`select_request_latencies`."""
    levels = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return sliding_quantiles("durasi_ms", HTTP_MS_EDGES, minutes, levels, "requests")


def trace_requests(log: DataFrame) -> DataFrame:
    """Aggregate the log records of each prediction request by request id.

    Each house in a batch is logged under the call's id plus a numeric suffix. Emitting it under both ids replaces
    two joins with one aggregation, and avoids skew even when an id is reused a million times.
    """
    is_call = f"event = '{HTTP_REQUEST}'"
    events = records(
        log,
        [HTTP_REQUEST, PREDICTION, REJECTION],
        [
            "service",
            "event",
            "request_id",
            "status",
            "durasi_ms",
            SERVED_PRICE,
            "field",
        ],
        f"request_id IS NOT NULL AND (NOT {is_call} OR method = 'POST' AND path IN ('/predict', '/predict/batch'))",
        uses=["method", "path"],
    )
    suffix_pattern = text(r"-[0-9]+\z")
    request_ids = f"""if(event = '{PREDICTION}' AND request_id RLIKE {suffix_pattern},
                 array(request_id, regexp_replace(request_id, {suffix_pattern}, '')), array(request_id))"""
    exploded = with_columns(events, request_id=f"explode({request_ids})")
    exploded = with_columns(
        exploded, field=f"explode_outer(if(event = '{REJECTION}', field, NULL))"
    )
    price = f"if(event = '{PREDICTION}', {SERVED_PRICE}, NULL)"
    return (
        exploded.groupBy("service", "request_id")
        .agg(
            *exprs(
                f"count_if({is_call}) AS calls",
                f"max(if({is_call}, status, NULL)) AS worst_status",
                f"max(if({is_call}, durasi_ms, NULL)) AS slowest_ms",
                f"count_if(event = '{PREDICTION}') AS predictions",
                f"min({price}) AS min_price",
                f"max({price}) AS max_price",
                "sort_array(collect_set(field)) AS rejected_fields",
            )
        )
        .where("calls > 0")
    )


def parse_version_number(model_id: str) -> str:
    """Return SQL that extracts the version: 7 for 'registry:v7', or 0 for a model not from the registry."""
    pattern = text(r"\Aregistry:v([0-9]{1,9})\z")
    return f"coalesce(try_cast(regexp_extract({model_id}, {pattern}, 1) AS INT), 0)"


def predictions_per_version(log: DataFrame) -> DataFrame:
    """Aggregate price and latency by the model version active at prediction time (-1 before the first switch)."""
    is_switch = f"event = '{MODEL_SWITCH}'"
    timeline = records(
        log,
        [PREDICTION, MODEL_SWITCH],
        ["service", "event", "ts", "ke", SERVED_PRICE, "latency_ms"],
        f"ts IS NOT NULL AND ({is_switch} OR {IS_PRODUCTION})",
        uses=["klien"],
    )
    version = f"if({is_switch}, {parse_version_number('ke')}, NULL)"
    timeline = materialize(with_columns(timeline, version=version).drop("ke", "event"))
    attributed = with_last_preceding_row(
        timeline,
        ["service"],
        ["ts", "log_id"],
        ["version"],
        "switch",
        among="version IS NOT NULL",
        block=time_bucket("ts", 60),
    )
    return (
        attributed.where("version IS NULL")
        .groupBy(*exprs("service", "coalesce(switch.version, -1) AS model_version"))
        .agg(
            *exprs(
                "count(*) AS predictions",
                "min(ts) AS first_ts",
                "max(ts) AS last_ts",
                f"avg({SERVED_PRICE}) AS mean_price",
                "avg(latency_ms) AS mean_latency_ms",
            )
        )
    )
