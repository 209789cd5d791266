"""Time series operators for scraped metrics: (instance_name, model_name, metric, outcome, scraped_at, reading)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmark.functions.scalars import time_bucket, unix_seconds
from hearthmark.functions.sql import with_columns, exprs, is_in
from hearthmark.operators.champions import champion_changes
from hearthmark.operators.scan import with_last_preceding_row
from hearthmark.session import materialize

# Metric names as exported by the instances.
UP = "up"
MODEL_READY = "model_siap"
MODEL_VERSION = "model_version"
SHIFTED_FEATURES = "drift_fitur_bergeser"
LAST_DRIFT_RUN = "drift_terakhir_unix"
DRIFT_SAMPLE_SIZE = "drift_sampel_live"
DRIFT_PSI = "drift_psi"
TRAINING_ROWS = "model_dilatih_pada_baris"
MODEL_SCORE = "model_metrik"
RELOADS = "model_reload_total"

_SCRAPE_BLOCK = time_bucket("scraped_at", 600)


def is_gauge(*metrics: str) -> str:
    return f"({is_in('metric', metrics)} AND outcome = '')"


def _with_previous_reading(samples: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Drop null readings, deduplicate, and add the preceding sample in each series as ``previous``."""
    readings = (
        samples.where("reading IS NOT NULL")
        .select(*series_keys, "scraped_at", "reading")
        .distinct()
    )
    return with_last_preceding_row(
        readings,
        series_keys,
        ["scraped_at"],
        ["reading"],
        "previous",
        block=_SCRAPE_BLOCK,
    )


def detect_version_changes(samples: DataFrame) -> DataFrame:
    """Return the samples where an instance's model version differs from its previous sample."""
    versions = _with_previous_reading(
        samples.where(is_gauge(MODEL_VERSION)), ["instance_name"]
    )
    return versions.where("reading != previous.reading").selectExpr(
        "instance_name",
        "scraped_at AS changed_at",
        "previous.scraped_at AS previous_at",
        "previous.reading AS from_version",
        "reading AS to_version",
        "if(reading > previous.reading, 'up', 'down') AS direction",
    )


def counter_increase(samples: DataFrame, metric: str) -> DataFrame:
    """Compute a counter's increase per instance and label, treating any decrease as a reset to zero."""
    series_keys = ["instance_name", "outcome"]
    is_reset = "reading < previous.reading"
    return (
        _with_previous_reading(samples.where(is_in("metric", [metric])), series_keys)
        .groupBy(*series_keys)
        .agg(
            *exprs(
                "count(*) AS samples",
                f"coalesce(sum(if({is_reset}, reading, reading - previous.reading)), 0D) AS increase",
                f"count_if({is_reset}) AS resets",
            )
        )
    )


def get_latest_status(samples: DataFrame) -> DataFrame:
    """Return each instance's latest gauge readings by scrape time. State is one fixed-size row per instance."""

    def latest_reading(metric: str) -> str:
        return f"max_by(reading, if({is_gauge(metric)} AND reading IS NOT NULL, scraped_at, NULL))"

    return samples.groupBy("instance_name").agg(
        *exprs(
            "max(scraped_at) AS last_scrape_at",
            f"{latest_reading(UP)} AS up",
            f"{latest_reading(MODEL_READY)} AS model_ready",
            f"{latest_reading(MODEL_VERSION)} AS model_version",
            f"{latest_reading(SHIFTED_FEATURES)} AS shifted_features",
            f"{unix_seconds('max(scraped_at)')} - {latest_reading(LAST_DRIFT_RUN)} AS drift_age_seconds",
        )
    )


def version_lag(samples: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compare each instance's served version with its model's champion version as of the scrape time.

    Version 0 is a model loaded from a file, which is not expected to track the registry.
    """
    series_keys = ["instance_name", "model_name"]
    served = samples.where(f"{is_gauge(MODEL_VERSION)} AND reading IS NOT NULL")
    served = served.selectExpr(
        *series_keys, "scraped_at", "reading", "true AS is_sample"
    ).distinct()
    changes = champion_changes(decisions).selectExpr(
        "model_name",
        "issued_at AS scraped_at",
        "false AS is_sample",
        "position",
        "champion",
    )
    timeline = with_last_preceding_row(
        served.unionByName(materialize(changes), allowMissingColumns=True),
        ["model_name"],
        ["scraped_at", "is_sample", "position"],
        ["champion"],
        "change",
        among="NOT is_sample",
        block=_SCRAPE_BLOCK,
    )
    flagged_samples = with_columns(
        timeline.where("is_sample"),
        expected="change.champion",
        stale="coalesce(reading != change.champion AND reading != 0, false)",
    )
    return flagged_samples.groupBy(*series_keys).agg(
        *exprs(
            "count(*) AS samples",
            "count_if(stale) AS stale_samples",
            "min(if(stale, scraped_at, NULL)) AS first_stale_at",
            "max(if(stale, scraped_at, NULL)) AS last_stale_at",
            "max_by(reading, scraped_at) AS active_version",
            "max_by(expected, scraped_at) AS expected_version",
            "max_by(stale, scraped_at) AS needs_switch",
        )
    )
