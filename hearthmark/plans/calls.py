"""Contract validation of prediction calls: validation errors, outcomes per client and model input features."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import MODEL_COLUMNS
from hearthmark.functions.sql import with_columns, exprs
from hearthmark.operators.features import with_model_columns
from hearthmark.session import output_folder
from hearthmark.sources.outputs import FileExport
from hearthmark.sources.requests import (
    accepted_houses,
    explode_validation_errors,
    validate_calls,
)
from hearthmark.sources.tables import read_contract, read_table


def _read_validated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_calls(
        read_table(spark, data_dir, "predict_requests"), read_contract(spark, data_dir)
    )


def request_contract_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error of each call, with the affected house and field."""
    return explode_validation_errors(_read_validated_calls(spark, data_dir))


def request_outcome_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count accepted and rejected calls per service and client, to identify clients that violate the contract.

    The calls are also written in a single pass to ``<out>/calls``, partitioned into
    ``outcome=accepted`` and ``outcome=rejected``.
    """
    calls_export = FileExport(
        spark, f"{output_folder(spark, out)}/calls", partition_by=["outcome"]
    )
    classified_calls = with_columns(
        _read_validated_calls(spark, data_dir),
        outcome="if(valid, 'accepted', 'rejected')",
        accepted_houses="if(valid, array_size(houses), 0)",
    )
    calls_export.replace(classified_calls.drop("valid", "houses"))
    counts = (
        calls_export.read()
        .groupBy("service", "client")
        .agg(
            *exprs(
                "count(*) AS calls",
                "count_if(outcome = 'accepted') AS accepted_calls",
                "count_if(outcome = 'rejected') AS rejected_calls",
                "sum(accepted_houses) AS accepted_houses",
            )
        )
    )
    return with_columns(
        counts, reject_share="rejected_calls / (rejected_calls + accepted_houses)"
    )


def prepare_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for the houses in valid calls, using the same preprocessing as for training rows."""
    houses = accepted_houses(_read_validated_calls(spark, data_dir))
    return with_model_columns(houses).select("call_id", "house_no", *MODEL_COLUMNS)
