"""Batch and streaming readers for the input tables, ``<folder>/<name>.parquet``, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import FEATURE_TYPES, HOUSE_ID, PRICE
from hearthmark.contract import Contract
from hearthmark.functions.prices import HAS_PRICE
from hearthmark.functions.scalars import finite_or_null
from hearthmark.functions.sql import comma_join, with_columns
from hearthmark.session import configure

TRIAL_SETTINGS = (
    "n_estimators",
    "learning_rate",
    "max_depth",
    "min_child_weight",
    "subsample",
    "colsample_bytree",
    "reg_lambda",
    "reg_alpha",
    "gamma",
)

SCHEMAS = {
    "houses": {HOUSE_ID: "bigint", **FEATURE_TYPES, PRICE: "double"},
    "listings": {"listing_id": "bigint", "batch_id": "bigint", **FEATURE_TYPES},
    "csv_lines": {"file_path": "string", "line_no": "bigint", "line": "string"},
    "predict_requests": {
        "call_id": "bigint",
        "service": "string",
        "called_at": "timestamp_ntz",
        "route": "string",
        "request_id": "string",
        "traffic_source": "string",
        "body": "string",
    },
    "service_log": {
        "log_id": "bigint",
        "service": "string",
        "received_at": "timestamp_ntz",
        "line": "string",
    },
    "metric_samples": {
        "instance_name": "string",
        "model_name": "string",
        "metric": "string",
        "outcome": "string",
        "scraped_at": "timestamp_ntz",
        "reading": "double",
    },
    "training_runs": {
        "run_id": "bigint",
        "model_name": "string",
        "started_at": "timestamp_ntz",
        "cv_rmse_log": "double",
        "cv_rmse_log_std": "double",
        "holdout_rmse_log": "double",
        "sample_price": "double",
        "contract_hash": "string",
        "git_commit": "string",
        "contract_fields": "array<string>",
        "model_columns": "array<string>",
        "params": "string",
        "metrics": "string",
    },
    "registry_commands": {
        "command_id": "bigint",
        "model_name": "string",
        "issued_at": "timestamp_ntz",
        "verb": "string",
        "run_id": "bigint",
        "target_version": "int",
        "forced": "boolean",
    },
    "tuning_trials": {
        "trial_id": "bigint",
        "study_id": "bigint",
        "stage": "string",
        "trial_no": "int",
        "trial_state": "string",
        "settings": f"struct<{comma_join(f'{name}: double' for name in TRIAL_SETTINGS)}>",
        "rmse_log": "double",
        "rmse_log_std": "double",
        "fold_rmse": "array<double>",
    },
    "experiment_predictions": {
        "experiment_id": "bigint",
        "scenario": "string",
        "learner": "string",
        HOUSE_ID: "bigint",
        "fold": "int",
        "predicted": "double",
    },
    "field_rules": {
        "field": "string",
        "kind": "string",
        "min_value": "double",
        "max_value": "double",
        "allowed": "array<string>",
    },
    "feature_catalog": {
        "feature": "string",
        "feature_group": "string",
        "na_meaning": "string",
    },
    "deployments": {
        "service": "string",
        "model_name": "string",
        "model_source": "string",
        "file_run_id": "bigint",
        "started_at": "timestamp_ntz",
        "check_seconds": "int",
    },
    "registry_outages": {
        "outage_id": "bigint",
        "service": "string",
        "began_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
    },
    # ``fills`` is optional. It maps a field to the category that the model substitutes for its "has none" token.
    "model_artifacts": {
        "run_id": "bigint",
        "model_type": "string",
        "created_at": "timestamp_ntz",
        "training_rows": "bigint",
        "tree_count": "int",
        "base_log": "double",
        "fills": "map<string, string>",
    },
    "artifact_trees": {
        "run_id": "bigint",
        "tree_no": "int",
        "inputs": "array<string>",
        "thresholds": "array<double>",
        "leaves": "array<double>",
    },
}


def schema_of(table_name: str) -> str:
    return comma_join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )


def _nullify_non_finite(df: DataFrame, table_name: str) -> DataFrame:
    cleanup_exprs = {
        column: finite_or_null(column)
        for column, data_type in SCHEMAS[table_name].items()
        if data_type == "double"
    }
    return with_columns(df, **cleanup_exprs) if cleanup_exprs else df


def read_table(
    spark: SparkSession, folder: str, table_name: str, where: str | None = None
) -> DataFrame:
    """Read a table, replacing NaN and infinite doubles with null.

    Pass filters on double columns as ``where``. They are then also applied to the raw values, so predicate
    pushdown can skip Parquet row groups.
    """
    raw_df = (
        configure(spark)
        .read.schema(schema_of(table_name))
        .parquet(f"{folder}/{table_name}.parquet")
    )
    if where is None:
        return _nullify_non_finite(raw_df, table_name)
    return _nullify_non_finite(raw_df.where(where), table_name).where(where)


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    reader = configure(spark).readStream.schema(schema_of(table_name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or a glob. Using a glob also supports single-file tables.
    return _nullify_non_finite(
        reader.parquet(f"{folder}/{{{table_name}.parquet}}"), table_name
    )


def read_houses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "houses")


def read_priced_houses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "houses", where=HAS_PRICE)


def read_contract(spark: SparkSession, folder: str) -> Contract:
    return Contract.from_table(read_table(spark, folder, "field_rules"))


def read_serving_fields(spark: SparkSession, folder: str) -> list[str]:
    """Return the fields that the service has rules for. The rules are a small config table with one row per field."""
    return [
        rule.field
        for rule in read_table(spark, folder, "field_rules").select("field").collect()
    ]
