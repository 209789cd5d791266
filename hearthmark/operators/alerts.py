"""Alerts that fire only after their condition has held continuously for a set duration, ignoring transient spikes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from hearthmark.functions.scalars import time_bucket_start, time_bucket, unix_seconds
from hearthmark.functions.sql import alias_exprs, comma_join, exprs, partition_by, text
from hearthmark.operators.gauges import (
    LAST_DRIFT_RUN,
    MODEL_READY,
    SHIFTED_FEATURES,
    UP,
    is_gauge,
)
from hearthmark.operators.periods import PeriodReport, Step
from hearthmark.operators.traffic import IS_USER_REQUEST, OUTCOME, REJECTED
from hearthmark.sources.log import (
    HTTP_REQUEST,
    PREDICTION,
    estimate_log_task_count,
    records,
)

TICK_SECONDS = 15
_TICKS_PER_MINUTE = 60 // TICK_SECONDS
_TICKS_PER_HOUR = 60 * _TICKS_PER_MINUTE
_DAY = "floor(hour / 24)"


@dataclass(frozen=True)
class AlertPipeline:
    """The stages that evaluate one type of alert, shared by batch and streaming jobs.

    ``hours`` evaluates each hour of a series independently, producing one row with its state transitions in ``marks``.
    ``pair`` combines the transitions into alerts, so no task needs more than an hour of a series' input data.
    """

    hours: PeriodReport
    pair: Step

    def alerts(self, df: DataFrame) -> DataFrame:
        return self.pair(self.hours.of(df))


@dataclass(frozen=True)
class RatioAlert:
    """A rule that holds while over ``percent`` of a window's records match ``bad``. Null results are ignored."""

    name: str
    bad: str
    percent: int
    window_minutes: int
    hold_minutes: int


TRAFFIC_ALERTS = (
    RatioAlert(
        "error_share",
        f"if({IS_USER_REQUEST}, (status BETWEEN 500 AND 599) IS TRUE, NULL)",
        5,
        5,
        5,
    ),
    RatioAlert("slow_p95", f"if({IS_USER_REQUEST}, durasi_ms > 500, NULL)", 5, 5, 5),
    RatioAlert("reject_share", f"{OUTCOME} = '{REJECTED}'", 30, 10, 10),
)

_SERVICE_SERIES_KEYS = ["service", "alert"]
_SERVICE_HOUR_KEYS = [*_SERVICE_SERIES_KEYS, "hour"]


def select_alert_records(log_df: DataFrame) -> DataFrame:
    columns = ["service", "ts", "event", "path", "status", "durasi_ms"]
    return records(log_df, [HTTP_REQUEST, PREDICTION], columns, "ts IS NOT NULL")


def _sum_weights_by_tick(
    events: DataFrame, weights: Mapping[str, str], tasks: int
) -> DataFrame:
    """Sum ``weights`` per service and window entry tick. Partitioning by tick spreads traffic bursts across tasks."""
    return (
        events.selectExpr(
            "service",
            f"{time_bucket('ts', TICK_SECONDS)} + 1 AS enters",
            *alias_exprs(weights),
        )
        .dropna(how="all", subset=list(weights))
        .repartition(tasks, "service", "enters")
        .groupBy("service", "enters")
        .agg(*exprs(*(f"sum({weight}) AS {weight}" for weight in weights)))
    )


def _emit_window_deltas(
    events: DataFrame, alerts: Sequence[RatioAlert], tasks: int | None
) -> DataFrame:
    """Emit one delta when a record enters the sliding window and one when it leaves, instead of a row per tick.

    The deltas sum to 100 * bad - percent * all, which is positive exactly when the ratio exceeds the
    threshold. A record still in the window at an hour boundary gets another entry delta in the new hour.

    One row is shuffled for all alerts, and is expanded into per-alert deltas only in its (service, hour) partition.
    """
    num_partitions = tasks or estimate_log_task_count(events)
    weights = {
        f"weight_{i}": f"100 * int({alert.bad}) - {alert.percent}"
        for i, alert in enumerate(alerts)
    }
    widths = [alert.window_minutes * _TICKS_PER_MINUTE for alert in alerts]
    hours_expr = f"sequence(floor(enters / {_TICKS_PER_HOUR}), floor((enters + {max(widths)}) / {_TICKS_PER_HOUR}))"
    alert_args = comma_join(
        f"{text(alert.name)}, {width}, {name}"
        for alert, width, name in zip(alerts, widths, weights)
    )
    hour_start = f"floor((enters + width) / {_TICKS_PER_HOUR}) * {_TICKS_PER_HOUR}"
    delta_args = f"enters, weight, enters + width, -weight, if({hour_start} > enters, {hour_start}, NULL), weight"
    deltas_df = (
        _sum_weights_by_tick(events, weights, num_partitions)
        .selectExpr("*", f"explode({hours_expr}) AS hour")
        .repartition(num_partitions, "service", "hour")
        .selectExpr(
            "service",
            "hour",
            "enters",
            f"stack({len(alerts)}, {alert_args}) AS (alert, width, weight)",
        )
        .where("weight IS NOT NULL")
        .selectExpr(*_SERVICE_HOUR_KEYS, f"stack(3, {delta_args}) AS (tick, step)")
        .where(f"floor(tick / {_TICKS_PER_HOUR}) = hour")
    )
    # Streaming persists the deltas, so pre-aggregate them. Batch sums and evaluates them in their existing partitions.
    return deltas_df if tasks else _sum_deltas(deltas_df)


def _sum_deltas(steps: DataFrame) -> DataFrame:
    return steps.groupBy(*_SERVICE_HOUR_KEYS, "tick").agg(*exprs("sum(step) AS step"))


def _find_hourly_intervals(steps: DataFrame, tasks: int | None) -> DataFrame:
    """Return each hour's breach intervals, from the first true tick to the next false tick or the end of the hour."""
    over_clause = f"OVER ({partition_by(_SERVICE_HOUR_KEYS)} ORDER BY tick)"
    transitions_df = (
        _sum_deltas(
            steps
            if tasks
            else steps.repartition(estimate_log_task_count(steps), *_SERVICE_HOUR_KEYS)
        )
        .selectExpr("*", f"sum(step) {over_clause} AS level")
        .groupBy(*_SERVICE_HOUR_KEYS)
        .agg(
            *exprs(
                "sort_array(collect_list(if((level > 0) != (level > step), tick, NULL))) AS flips"
            )
        )
    )
    interval = f"struct(flip AS begins, coalesce(get(flips, place + 1), (hour + 1) * {_TICKS_PER_HOUR}) AS ends)"
    intervals = f"array_compact(transform(flips, (flip, place) -> if(place % 2 = 0, {interval}, NULL)))"
    return transitions_df.selectExpr(*_SERVICE_HOUR_KEYS, f"{intervals} AS marks")


def _merge_intervals(
    hours: DataFrame, alerts: Sequence[RatioAlert], tasks: int | None
) -> DataFrame:
    """Merge adjacent intervals across hour boundaries and keep those longer than the alert's hold duration."""
    over_clause = f"OVER ({partition_by(_SERVICE_SERIES_KEYS)} ORDER BY begins)"
    hold_ticks = comma_join(
        f"{text(alert.name)}, {alert.hold_minutes * _TICKS_PER_MINUTE}"
        for alert in alerts
    )
    intervals_df = hours.selectExpr(*_SERVICE_SERIES_KEYS, "inline(marks)")
    return (
        (
            intervals_df.repartition(tasks, *_SERVICE_SERIES_KEYS)
            if tasks
            else intervals_df
        )
        .selectExpr("*", f"nullif(begins, lag(ends) {over_clause}) AS opens")
        .selectExpr("*", f"max(opens) {over_clause} AS pending")
        .groupBy(*_SERVICE_SERIES_KEYS, "pending")
        .agg(
            *exprs(
                f"pending + map({hold_ticks})[alert] AS fired", "max(ends) AS resolved"
            )
        )
        .where("resolved > fired")
        .selectExpr(
            *_SERVICE_SERIES_KEYS,
            *(
                f"{time_bucket_start(tick, TICK_SECONDS)} AS {tick}_at"
                for tick in ("pending", "fired", "resolved")
            ),
        )
    )


def build_ratio_alert_pipeline(
    alerts: Sequence[RatioAlert] = TRAFFIC_ALERTS, tasks: int | None = None
) -> AlertPipeline:
    """Build a pipeline that finds the ticks at which each service's alerts became pending, fired and resolved.

    Its input comes from :func:`select_alert_records`. ``tasks`` sets the number of partitions. If omitted, each
    stage counts its rows first, which suits streaming, where the rows are cached.
    """
    emit_deltas = partial(_emit_window_deltas, alerts=alerts, tasks=tasks)
    find_intervals = partial(_find_hourly_intervals, tasks=tasks)
    return AlertPipeline(
        PeriodReport(emit_deltas, find_intervals, _SERVICE_HOUR_KEYS, _DAY),
        partial(_merge_intervals, alerts=alerts, tasks=tasks),
    )


@dataclass(frozen=True)
class GaugeAlert:
    name: str
    gauge: str
    condition: str
    hold_minutes: int


GAUGE_ALERTS = (
    GaugeAlert("unreachable", UP, "reading = 0", 1),
    GaugeAlert("model_not_loaded", MODEL_READY, "reading = 0", 2),
    GaugeAlert("drift_detected", SHIFTED_FEATURES, "reading > 0", 15),
    GaugeAlert(
        "drift_stale",
        LAST_DRIFT_RUN,
        f"{unix_seconds('scraped_at')} - reading > 86400",
        30,
    ),
)

# Samples further apart than this belong to different runs.
MAX_GAP_MINUTES = 5

_GAUGE_SERIES_KEYS = ["instance_name", "alert"]
_GAUGE_HOUR_KEYS = [*_GAUGE_SERIES_KEYS, "hour"]


def _minutes_interval(minutes: str | int) -> str:
    return f"({minutes}) * INTERVAL '1' MINUTE"


def _bucket_samples_by_hour(
    samples: DataFrame, alerts: Sequence[GaugeAlert]
) -> DataFrame:
    """Evaluate the alert conditions on each sample and assign it to every hourly bucket it can affect.

    Whether an alert fires or ends at a given time depends only on the samples from its hold duration plus two
    maximum gaps before that time, up to one maximum gap after it.
    """
    alert_args = comma_join(
        f"{text(alert.name)}, {text(alert.gauge)}, {alert.hold_minutes}, ({alert.condition}) IS TRUE"
        for alert in alerts
    )
    first_hour = time_bucket(f"scraped_at - {_minutes_interval(MAX_GAP_MINUTES)}", 3600)
    last_hour = time_bucket(
        f"scraped_at + {_minutes_interval(f'hold + {2 * MAX_GAP_MINUTES}')}", 3600
    )
    return (
        samples.where(is_gauge(*(alert.gauge for alert in alerts)))
        .selectExpr(
            "*", f"stack({len(alerts)}, {alert_args}) AS (alert, gauge, hold, met)"
        )
        .where("gauge = metric")
        .selectExpr(
            *_GAUGE_SERIES_KEYS,
            f"explode(sequence({first_hour}, {last_hour})) AS hour",
            "hold",
            "scraped_at",
            "met",
        )
        .distinct()
    )


def _find_hourly_transitions(filed: DataFrame) -> DataFrame:
    """Return one row per series and hour with the fire and end transitions in that hour."""
    over_clause = f"OVER ({partition_by(_GAUGE_HOUR_KEYS)} ORDER BY scraped_at)"
    continues_run = f"lag(met) {over_clause} AND scraped_at <= lag(scraped_at) {over_clause} + {_minutes_interval(MAX_GAP_MINUTES)}"
    runs_df = (
        filed.distinct()
        .selectExpr(
            "*",
            f"if(met AND ({continues_run}) IS NOT TRUE, scraped_at, NULL) AS pending_at",
        )
        .withColumn("pending_at", *exprs(f"max(pending_at) {over_clause}"))
        .groupBy(*_GAUGE_HOUR_KEYS, "pending_at")
        .agg(
            *exprs(
                f"min(if(met AND scraped_at >= pending_at + {_minutes_interval('hold')}, scraped_at, NULL)) AS fired_at",
                "max(if(met, scraped_at, NULL)) AS last_true_at",
            )
        )
    )
    fires_in_hour, ends_in_hour = (
        f"{time_bucket(ts_col, 3600)} = hour" for ts_col in ("fired_at", "last_true_at")
    )
    transition = f"""struct(pending_at, if({fires_in_hour}, fired_at, NULL) AS fired_at,
                      if({ends_in_hour}, last_true_at, NULL) AS last_true_at)"""
    transitions = f"collect_list(if(fired_at IS NOT NULL AND ({fires_in_hour} OR {ends_in_hour}), {transition}, NULL)) AS marks"
    return runs_df.groupBy(*_GAUGE_HOUR_KEYS).agg(*exprs(transitions))


def _pair_transitions(hours: DataFrame) -> DataFrame:
    """Pair each fire transition with the next end transition. A series has at most two transitions per hold period."""
    over_clause = f"OVER ({partition_by(_GAUGE_SERIES_KEYS)} ORDER BY hour, pending_at)"
    return (
        hours.selectExpr(*_GAUGE_HOUR_KEYS, "inline(marks)")
        .selectExpr(
            *_GAUGE_SERIES_KEYS,
            "pending_at",
            "fired_at",
            f"coalesce(last_true_at, lead(last_true_at) {over_clause}) AS last_true_at",
        )
        .where("fired_at IS NOT NULL")
    )


def build_gauge_alert_pipeline(
    alerts: Sequence[GaugeAlert] = GAUGE_ALERTS,
) -> AlertPipeline:
    """Build a pipeline that finds runs of scraped samples meeting an alert's condition for at least its hold duration."""
    return AlertPipeline(
        PeriodReport(
            partial(_bucket_samples_by_hour, alerts=alerts),
            _find_hourly_transitions,
            _GAUGE_HOUR_KEYS,
            _DAY,
        ),
        _pair_transitions,
    )
