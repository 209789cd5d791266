"""Batch scoring with the saved production model."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import CONTRACT_FIELDS
from hearthmark.contract import Contract, parse_house_struct, cast_contract_fields
from hearthmark.functions.sql import with_columns, exprs, case_when, text_array
from hearthmark.models.artifact import PriceModel
from hearthmark.operators.distribution import MEDIAN, describe
from hearthmark.operators.reshape import count_by_row
from hearthmark.operators.scan import with_row_number
from hearthmark.operators.skew import join_lookup
from hearthmark.plans.ingest import listing_batch_checkpoint
from hearthmark.plans.training import production_model, quoting_model
from hearthmark.session import materialize, output_folder, run_concurrently
from hearthmark.sources.deliveries import LINE_BLOCK, CsvFiles
from hearthmark.sources.outputs import FileExport
from hearthmark.sources.requests import MAX_BATCH_SIZE
from hearthmark.sources.tables import read_contract, read_table

_QUOTE = ("predicted_price", "lower_price", "upper_price")


def score_listings_submission(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    artifact: str | None = None,
) -> DataFrame:
    """Score the listings in every batch that passes the data quality checks.

    Publishes ``submissions``, a CSV of id and price, and ``refused_batches`` with the reason for each rejection.
    """
    out = output_folder(spark, out)
    model, validation_results = run_concurrently(
        spark,
        lambda: production_model(spark, data_dir, out, artifact),
        lambda: materialize(listing_batch_checkpoint(spark, data_dir)),
    )
    FileExport(spark, f"{out}/refused_batches", "json").replace(
        validation_results.where("verdict != 'accepted'")
    )

    listings = read_table(spark, data_dir, "listings").select(
        "batch_id", "listing_id", *CONTRACT_FIELDS
    )
    accepted = join_lookup(
        listings,
        validation_results.where("verdict = 'accepted'").select("batch_id"),
        ["batch_id"],
        "left_semi",
    )
    predictions = materialize(
        model.price(accepted).select("batch_id", "listing_id", "predicted_price")
    )
    FileExport(spark, f"{out}/submissions", "csv").replace(predictions.drop("batch_id"))
    return predictions


def _validate_uploads(
    headers: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Return one row per file with its status, missing and extra columns, and fields with invalid values."""
    invalid_fields = (
        rows.selectExpr("file_path", f"inline({contract.problems('house')})")
        .groupBy("file_path")
        .agg(*exprs("sort_array(collect_set(field)) AS bad_fields"))
    )
    expected_fields = text_array(CONTRACT_FIELDS)
    report = headers.join(invalid_fields, "file_path", "left").selectExpr(
        "file_path",
        f"array_except({expected_fields}, names) AS missing_columns",
        f"array_except(names, {expected_fields}) AS extra_columns",
        "array_intersect(coalesce(bad_fields, array()), names) AS bad_fields",
    )
    rejection_rules = {
        "wrong_columns": "array_size(missing_columns) + array_size(extra_columns) > 0",
        "rejected": "array_size(bad_fields) > 0",
    }
    return with_columns(report, status=case_when(rejection_rules, "scored"))


def score_uploads(
    lines: DataFrame, contract: Contract, model: PriceModel, out: str
) -> DataFrame:
    """Score uploaded CSV files and return one row per data row. Any validation error rejects the whole file.

    Publishes ``scored_files`` (CSV, one folder per file, with part files in row order), ``price_summary`` and
    ``refused_files``.
    """
    spark = lines.sparkSession
    files = CsvFiles(lines, CONTRACT_FIELDS)
    raw_rows = with_columns(
        files.rows(), **{name: files.value(name) for name in CONTRACT_FIELDS}
    )
    house_expr = parse_house_struct({name: name for name in CONTRACT_FIELDS})
    rows = materialize(
        raw_rows.selectExpr("file_path", "line_no", f"{house_expr} AS house")
    )
    validation_results = materialize(_validate_uploads(files.headers, rows, contract))
    FileExport(spark, f"{out}/refused_files", "json").replace(
        validation_results.where("status != 'scored'")
    )

    numbered = with_row_number(
        rows, ["file_path"], ["line_no"], "row_no", block=LINE_BLOCK
    )
    rows_with_status = join_lookup(
        numbered, validation_results.select("file_path", "status"), ["file_path"]
    )
    metadata_exprs = (
        "file_path",
        "row_no",
        f"(row_no - 1) DIV {MAX_BATCH_SIZE} + 1 AS chunk_no",
        "status",
    )
    scored = materialize(
        model.quote(
            rows_with_status.where("status = 'scored'").selectExpr(
                *metadata_exprs, *cast_contract_fields("house")
            )
        )
    )

    sorted_rows = scored.repartitionByRange("file_path", "row_no").sortWithinPartitions(
        "file_path", "row_no"
    )
    export_rows = sorted_rows.select("file_path", "row_no", *CONTRACT_FIELDS, *_QUOTE)
    FileExport(spark, f"{out}/scored_files", "csv", ["file_path"]).replace(export_rows)
    summary = describe(
        count_by_row(scored.selectExpr("file_path", "predicted_price AS value")),
        ["file_path"],
        MEDIAN,
    )
    FileExport(spark, f"{out}/price_summary", "json").replace(
        summary.selectExpr(
            "file_path",
            "value_count AS rows",
            "median",
            "min_value AS lowest",
            "max_value AS highest",
        )
    )
    rejected = rows_with_status.where("status != 'scored'").selectExpr(*metadata_exprs)
    return scored.select(*rejected.columns, *_QUOTE, "rmse_log").unionByName(
        rejected, allowMissingColumns=True
    )


def score_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    artifact: str | None = None,
) -> DataFrame:
    """Score the files under ``upload/``, with an 80% prediction interval for each house."""
    out = output_folder(spark, out)
    lines = read_table(spark, data_dir, "csv_lines").where(
        "startswith(file_path, 'upload/')"
    )
    return score_uploads(
        lines,
        read_contract(spark, data_dir),
        quoting_model(spark, data_dir, out, artifact),
        out,
    )
