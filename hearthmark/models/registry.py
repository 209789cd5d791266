"""The model registry and run tracking, stored as tables in one folder."""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from hearthmark.functions.sql import create_literal_df, text
from hearthmark.operators.skew import join_lookup
from hearthmark.session import map_concurrently, materialize
from hearthmark.sources.outputs import UpsertTable, CompactedAppendLog
from hearthmark.sources.tables import SCHEMAS


def new_id() -> int:
    """Generate a time-ordered ID for a run or command."""
    return time.time_ns() // 1000


def utc_now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()


def artifact_folder(registry_folder: str, run_id: int) -> str:
    return f"{registry_folder}/artifacts/run-{run_id}"


def mark_champions(versions: DataFrame, champions: DataFrame) -> DataFrame:
    """Flag each model's current and previous champion versions."""
    return join_lookup(
        versions, champions.select("model_name", "champion", "previous"), ["model_name"]
    ).selectExpr(
        *versions.columns,
        "version <=> champion AS is_champion",
        "version <=> previous AS is_previous",
    )
