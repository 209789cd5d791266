"""Streaming jobs over the service log. Each line is counted once, in its event-time window, however late it arrives."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.functions.scalars import time_bucket_start, time_bucket
from hearthmark.functions.sql import with_columns, exprs
from hearthmark.operators.alerts import select_alert_records, build_ratio_alert_pipeline
from hearthmark.operators.drift import PSI_SEVERITY, MIN_LIVE_ROWS, TOO_FEW_ROWS
from hearthmark.operators.periods import PeriodReport
from hearthmark.operators.traffic import (
    latency_quantiles,
    select_rate_events,
    request_rates,
    select_request_latencies,
)
from hearthmark.plans.drift import WATCHED, build_serving_baseline
from hearthmark.session import output_folder
from hearthmark.sources.log import (
    LOG_KEYS,
    parse_lines,
    predictions,
    extract_unknown_keys,
)
from hearthmark.sources.outputs import AppendLog
from hearthmark.sources.tables import read_houses, stream_table
from hearthmark.streaming.runner import (
    UNTIL_DONE,
    IncrementalReport,
    TriggerConfig,
    with_log_deduplication,
    run_stream,
)


def _read_log_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return stream_table(spark, data_dir, "service_log", pace.files_per_batch)


def parse_log_records(log: DataFrame) -> DataFrame:
    """Parse each line into a 'record' row with typed fields and ``extras``, or a 'broken' row with the raw text."""
    return parse_lines(log, list(LOG_KEYS)).selectExpr(
        "log_id",
        "service",
        "received_at",
        *LOG_KEYS,
        f"if(is_object, {extract_unknown_keys('line')}, NULL) AS extras",
        "if(is_object, NULL, line) AS raw_line",
        "if(is_object, 'record', 'broken') AS kind",
        "date(coalesce(ts, received_at)) AS log_date",
    )


def log_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Ingest the log into the typed table ``<out>/log``, and return line counts by service, date and event.

    The table is partitioned by kind and date, so malformed lines are quarantined under ``kind=broken``.
    """
    out = output_folder(spark, out)
    table = AppendLog(spark, f"{out}/log", partition_by=["kind", "log_date"])
    write_batch = with_log_deduplication(
        lambda lines, batch_id: table.append(parse_log_records(lines), batch_id),
        f"{out}/log_seen",
    )
    run_stream(
        _read_log_stream(spark, data_dir, pace),
        write_batch,
        f"{out}/checkpoints/log",
        pace,
    )
    event_expr = "if(kind = 'broken', '(broken)', coalesce(event, '(none)')) AS event"
    return (
        table.read()
        .groupBy(*exprs("service", "log_date", event_expr))
        .agg(
            *exprs(
                "count(*) AS lines",
                "count_if(received_at > ts + INTERVAL '300' SECOND) AS late_lines",
            )
        )
    )


def request_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Maintain ``<out>/request_rates``: requests by status and predictions by outcome, over five-minute windows."""
    events = select_rate_events(_read_log_stream(spark, data_dir, pace))
    return IncrementalReport(spark, request_rates(), "request_rates", out).follow_log(
        events, pace
    )


def latency_quantile_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Maintain ``<out>/latency``: p50, p95 and p99 request latency over five-minute windows."""
    requests = select_request_latencies(_read_log_stream(spark, data_dir, pace))
    return IncrementalReport(spark, latency_quantiles(), "latency", out).follow_log(
        requests, pace
    )


def traffic_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Maintain ``<out>/traffic_alerts``: sustained server errors, slow responses and rejected requests.

    The table stores alert intervals per hour. The result merges them into one row per alert. For an active alert,
    ``resolved_at`` is the time it would resolve if no more log lines arrived.
    """
    pipeline = build_ratio_alert_pipeline()
    events = select_alert_records(_read_log_stream(spark, data_dir, pace))
    return pipeline.pair(
        IncrementalReport(spark, pipeline.hours, "traffic_alerts", out).follow_log(
            events, pace
        )
    )


def hourly_drift_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Maintain ``<out>/hourly_drift``: the hourly PSI of each feature and of the served price.

    Each micro-batch persists its bin counts, and only the affected hours are recomputed. Bin edges
    are fixed by the first run so that counts remain additive across restarts.
    """
    out = output_folder(spark, out)
    baseline = build_serving_baseline(read_houses(spark, data_dir))
    bin_edges = AppendLog(spark, f"{out}/hourly_bin_edges")
    if not bin_edges.exists():
        bin_edges.append(baseline.edges)
    baseline.keep_edges(bin_edges.read())

    def compute_bin_counts(batch: DataFrame) -> DataFrame:
        return baseline.bin_counts(
            with_columns(
                batch, hour_start=time_bucket_start(time_bucket("ts", 3600), 3600)
            ),
            ["hour_start"],
        )

    def compute_psi(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("hour_start", "feature", "bin").agg(
            *exprs("sum(n) AS n", "sum(known) AS known")
        )
        has_enough_rows = f"live_rows >= {MIN_LIVE_ROWS}"
        scored = baseline.compare_bins(totals, ["hour_start"]).where("both_known")
        return scored.selectExpr(
            "hour_start",
            "feature",
            "live_rows",
            f"if({has_enough_rows}, psi, NULL) AS psi",
            f"if({has_enough_rows}, {PSI_SEVERITY}, '{TOO_FEW_ROWS}') AS magnitude",
        )

    report = PeriodReport(
        compute_bin_counts,
        compute_psi,
        ["hour_start"],
        time_bucket("hour_start", 86_400),
        ["feature"],
    )
    prediction_stream = predictions(
        _read_log_stream(spark, data_dir, pace), ["ts", *WATCHED]
    ).where("ts IS NOT NULL")
    return IncrementalReport(spark, report, "hourly_drift", out).follow_log(
        prediction_stream, pace
    )
