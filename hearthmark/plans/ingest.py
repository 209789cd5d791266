"""Ingest and validate delivered files and batches."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import HOUSE_ID
from hearthmark.contract import Contract
from hearthmark.functions.scalars import finite_or_null
from hearthmark.functions.sql import alias_exprs, comma_join, with_columns, exprs
from hearthmark.operators.fingerprints import fingerprint_files
from hearthmark.operators.skew import join_lookup
from hearthmark.operators.validation import (
    check_houses,
    check_training_files,
    infer_column_types,
)
from hearthmark.session import materialize, output_folder
from hearthmark.sources.deliveries import CsvFiles
from hearthmark.sources.outputs import AppendLog, Snapshot
from hearthmark.sources.tables import SCHEMAS, read_contract, read_table


def _cast_to_training_schema(files: CsvFiles, accepted_paths: DataFrame) -> DataFrame:
    """Cast the rows of the accepted files to the training table's schema.

    Values that cannot be cast become null and are counted in ``unfit_cells``. Fractional values are never
    truncated to integers.
    """
    schema = SCHEMAS["houses"]
    numeric_cols = [name for name, dtype in schema.items() if dtype != "string"]
    cast_exprs = {name: files.value(name) for name in schema}
    for index, name in enumerate(numeric_cols):
        number = f"numbers[{index}]"
        int_cast = f"try_cast({number} AS {schema[name]})"
        if name == HOUSE_ID:
            # Cast from the string first: a double would lose precision on IDs of more than 15 digits.
            int_cast = f"coalesce(try_cast({cast_exprs[name]} AS BIGINT), {int_cast})"
        cast_exprs[name] = (
            finite_or_null(number)
            if schema[name] == "double"
            else f"if({number} = rint({number}), {int_cast}, NULL)"
        )
    non_null_count = f"array_size(array_compact(array({comma_join(map(files.value, numeric_cols))}))) AS given"
    accepted_rows = join_lookup(
        files.rows(numeric_cols), accepted_paths, ["file_path"], "left_semi"
    )
    typed_rows = accepted_rows.selectExpr(
        *alias_exprs(cast_exprs), "file_path", non_null_count
    )
    return with_columns(
        typed_rows,
        unfit_cells=f"given - array_size(array_compact(array({comma_join(numeric_cols)})))",
    ).drop("given")


def ingest_training_lines(lines: DataFrame, contract: Contract, out: str) -> DataFrame:
    """Check each training file and add those that pass to ``<out>/training_table``, each whole or not at all.

    The table itself says which files it holds, and a run's rows appear at one stroke. So a rerun, also after a
    stop, loads no file twice. The verdicts are returned and published as ``<out>/load_report``, there with the
    number of ``unfit_cells`` that each accepted file lost to its columns' types.
    """
    spark = lines.sparkSession
    files = CsvFiles(lines, list(SCHEMAS["houses"]))
    results = materialize(check_training_files(files, contract))
    table = AppendLog(spark, f"{out}/training_table")
    houses = materialize(
        _cast_to_training_schema(
            files, results.where("verdict = 'accepted'").select("file_path")
        )
    )
    cast_failures = houses.groupBy("file_path").agg(
        *exprs("sum(unfit_cells) AS unfit_cells")
    )
    Snapshot(spark, f"{out}/load_report").replace(
        results.join(cast_failures, "file_path", "left")
    )
    if table.exists():
        houses = join_lookup(
            houses,
            table.read().select("file_path").distinct(),
            ["file_path"],
            "left_anti",
        )
    table.append(houses.select(*SCHEMAS["houses"], "file_path"))
    return results


def load_training_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the files under ``train/`` that pass the data quality checks, and report on every file."""
    lines = read_table(spark, data_dir, "csv_lines").where(
        "startswith(file_path, 'train/')"
    )
    return ingest_training_lines(
        lines, read_contract(spark, data_dir), output_folder(spark, out)
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file, with counts of null, numeric and text values per column."""
    return infer_column_types(CsvFiles(read_table(spark, data_dir, "csv_lines")))


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, size in bytes and SHA-256 prefix of each delivered file."""
    return fingerprint_files(read_table(spark, data_dir, "csv_lines"))


def listing_batch_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on each batch of listings, reporting all counts and the first failed check."""
    listings = read_table(spark, data_dir, "listings")
    return check_houses(
        listings, read_contract(spark, data_dir), "listing_id", ["batch_id"]
    )
