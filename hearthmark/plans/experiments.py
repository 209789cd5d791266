"""Evaluate stored experiment predictions against actual sale prices."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import HOUSE_ID, PRICE
from hearthmark.functions.sql import exprs
from hearthmark.operators import evaluation
from hearthmark.operators.twins import find_holdout_leakage
from hearthmark.sources.tables import read_houses, read_priced_houses, read_table

CANDIDATE = ["experiment_id", "scenario", "learner"]
HOLDOUT, VALIDATION = "fold = 0", "fold >= 1"


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_priced_houses(spark, data_dir).select(HOUSE_ID, PRICE)


def _read_valid_predictions(
    spark: SparkSession, data_dir: str, folds: str
) -> DataFrame:
    """Read the finite predictions matching the ``folds`` filter, for houses with a sale price."""
    predictions = read_table(
        spark,
        data_dir,
        "experiment_predictions",
        where=f"{folds} AND predicted IS NOT NULL",
    )
    return predictions.join(_read_prices(spark, data_dir), HOUSE_ID)


def _read_split_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and holdout membership flags for each house in each experiment."""
    return (
        read_table(spark, data_dir, "experiment_predictions")
        .groupBy("experiment_id", HOUSE_ID)
        .agg(
            *exprs(
                f"bool_or({HOLDOUT}) AS in_holdout",
                f"bool_or({VALIDATION}) AS in_train",
            )
        )
    )


def holdout_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout houses that have a duplicate in the same experiment's training set."""
    return find_holdout_leakage(
        _read_split_members(spark, data_dir),
        read_houses(spark, data_dir),
        ["experiment_id"],
    )


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, overlap and price distribution of each experiment's train and holdout sets."""
    return evaluation.summarise_split_balance(
        _read_split_members(spark, data_dir),
        _read_prices(spark, data_dir),
        ["experiment_id"],
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log RMSE, mean absolute error and R squared per candidate and validation fold."""
    return evaluation.metrics(
        _read_valid_predictions(spark, data_dir, VALIDATION), [*CANDIDATE, "fold"]
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's candidates by cross-validated error and compare each feature set with baseline set A."""
    summary = evaluation.summarise_folds(fold_metrics(spark, data_dir), CANDIDATE).drop(
        "scored_rows"
    )
    rank_expr = "row_number() OVER (PARTITION BY experiment_id ORDER BY round(rmse_log_mean, 9), scenario, learner)"
    leaderboard = summary.selectExpr("*", f"{rank_expr} AS score_rank")
    return evaluation.compare_with_baseline(
        leaderboard, "scenario = 'A'", ["experiment_id", "learner"], "diff_vs_a"
    )


def blend_weight_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a grid of blend weights for the two boosters, and whether the gain justifies a second model."""
    scored = _read_valid_predictions(spark, data_dir, VALIDATION)
    grid = evaluation.evaluate_blend_weights(
        scored, ["experiment_id", "scenario"], "boost", "leaf_boost"
    )
    return grid.withColumnRenamed("tenths", "boost_tenths")


def holdout_generalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's holdout metrics and the gap between its holdout and cross-validated error."""
    holdout = _read_valid_predictions(spark, data_dir, HOLDOUT)
    validation = _read_valid_predictions(spark, data_dir, VALIDATION)
    return evaluation.evaluate_generalisation(holdout, validation, CANDIDATE)


def worst_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's ten largest holdout errors, ranked separately by dollar error and log error."""
    return evaluation.get_largest_errors(
        _read_valid_predictions(spark, data_dir, HOLDOUT), CANDIDATE
    )


def residual_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each candidate's holdout residuals by predicted price bin."""
    return evaluation.bin_residuals(
        _read_valid_predictions(spark, data_dir, HOLDOUT), CANDIDATE
    )
