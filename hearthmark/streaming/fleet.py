"""Streaming jobs over scraped metrics and model registry commands."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.models.registry import Registry
from hearthmark.operators.alerts import build_gauge_alert_pipeline
from hearthmark.operators.champions import STANDARD_POLICY, Policy
from hearthmark.operators.gauges import get_latest_status
from hearthmark.session import output_folder
from hearthmark.sources.tables import read_table, stream_table
from hearthmark.streaming.runner import (
    UNTIL_DONE,
    IncrementalReport,
    TriggerConfig,
    upsert_aggregation,
    run_stream,
)


def instance_status_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Keep ``<out>/instance_status`` current: each instance's newest gauge values."""
    samples = stream_table(spark, data_dir, "metric_samples", pace.files_per_batch)
    return upsert_aggregation(
        get_latest_status(samples), "instance_status", ["instance_name"], out, pace
    )


def gauge_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Maintain ``<out>/gauge_alerts``: unreachable instances, missing models, detected drift and stale drift checks.

    The table stores alert firing and end events per hour. The result pairs them into one row per alert.
    """
    samples = stream_table(spark, data_dir, "metric_samples", pace.files_per_batch)
    pipeline = build_gauge_alert_pipeline()
    return pipeline.pair(
        IncrementalReport(spark, pipeline.hours, "gauge_alerts", out).follow(
            samples, pace
        )
    )


def champion_state_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    policy: Policy = STANDARD_POLICY,
    pace: TriggerConfig = UNTIL_DONE,
) -> DataFrame:
    """Submit commands to the registry in ``out`` as they arrive, and return each model's champion."""
    registry = Registry(spark, output_folder(spark, out), policy)

    def submit_commands(commands: DataFrame, _: int) -> None:
        registry.submit(commands, read_table(spark, data_dir, "training_runs"))

    commands = stream_table(spark, data_dir, "registry_commands", pace.files_per_batch)
    run_stream(
        commands, submit_commands, f"{registry.folder}/checkpoints/champions", pace
    )
    return registry.champions.read().drop("last_command", "state")
