"""Monitor service health using the service log and scraped metrics."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import SERVED_PRICE
from hearthmark.functions.buckets import PRICE_USD_EDGES
from hearthmark.operators import gauges, traffic
from hearthmark.operators.alerts import select_alert_records, build_ratio_alert_pipeline
from hearthmark.sources.log import estimate_log_task_count, predictions
from hearthmark.sources.tables import read_table


def http_request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and total duration per service, method, route and status."""
    return traffic.request_counters(read_table(spark, data_dir, "service_log"))


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each service's cumulative histograms of request latency, inference latency and served price."""
    return traffic.cumulative_histograms(read_table(spark, data_dir, "service_log"))


def price_quantile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p90 served price over a 30-minute sliding window, as a low-cost drift signal."""
    served = predictions(
        read_table(spark, data_dir, "service_log"),
        ["ts", SERVED_PRICE],
        all_clients=True,
    )
    quantiles = {"p50_usd": 0.5, "p90_usd": 0.9}
    return traffic.sliding_quantiles(
        SERVED_PRICE, PRICE_USD_EDGES, 30, quantiles, "predictions"
    ).of(served)


def label_cardinality_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily number of metric series when labelled by raw path versus normalised route."""
    return traffic.label_cardinality(read_table(spark, data_dir, "service_log"))


def request_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each prediction request's responses, prices and rejected fields by request ID."""
    return traffic.trace_requests(read_table(spark, data_dir, "service_log"))


def predictions_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and latency per service and model version."""
    return traffic.predictions_per_version(read_table(spark, data_dir, "service_log"))


def traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained periods of server errors, slow responses and rejected requests."""
    log = read_table(spark, data_dir, "service_log")
    return build_ratio_alert_pipeline(tasks=estimate_log_task_count(log)).alerts(
        select_alert_records(log)
    )


def model_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each instance's model version changed."""
    return gauges.detect_version_changes(read_table(spark, data_dir, "metric_samples"))


def reload_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and no-op model reloads per instance."""
    return gauges.counter_increase(
        read_table(spark, data_dir, "metric_samples"), gauges.RELOADS
    )
