"""Evaluate predictions against sale prices. The input has ``predicted`` and ``sale_price``, both in dollars."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthmark.columns import HOUSE_ID, PRICE
from hearthmark.functions.buckets import PRICE_USD_EDGES, bucket_index
from hearthmark.functions.prices import Z_80, clip_negative, to_log
from hearthmark.functions.scalars import percent
from hearthmark.functions.sql import (
    alias_exprs,
    comma_join,
    with_columns,
    exprs,
    partition_by,
    text,
)
from hearthmark.operators.distribution import MEDIAN, QUARTILES, describe
from hearthmark.operators.skew import join_lookup, top_k
from hearthmark.session import materialize

LOG_ERROR = f"({to_log('predicted')} - log1p({PRICE}))"

_MEAN_SQUARED_ERROR = f"avg(pow(predicted - {PRICE}, 2))"
METRICS = {
    "rmse_log": f"sqrt(avg(pow({LOG_ERROR}, 2)))",
    "mae": f"avg(abs(predicted - {PRICE}))",
    "r2": f"if(min({PRICE}) < max({PRICE}), 1 - try_divide({_MEAN_SQUARED_ERROR}, var_pop({PRICE})), NULL)",
}

# Minimum improvement, in percent, for a blend to justify training, deploying and monitoring a second model.
MIN_BLEND_GAIN_PCT = 1


def population_std(value: str) -> str:
    """Build a population standard deviation expression that is exactly zero for constant values.

    Plain ``stddev_pop`` can leave a rounding error, which callers would then divide by.
    """
    return f"if(min({value}) = max({value}), 0D, stddev_pop({value}))"


def clipped(predictions: DataFrame) -> DataFrame:
    """Clip negative predictions to zero, matching the prediction service."""
    return with_columns(predictions, predicted=clip_negative("predicted"))


def metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute log RMSE, mean absolute error, R squared and any ``extra_aggs`` per group."""
    return predictions.groupBy(*by).agg(
        *exprs(
            "count(*) AS scored_rows", *alias_exprs({**METRICS, **(extra_aggs or {})})
        )
    )


def summarise_folds(
    fold_metrics: DataFrame, by: Sequence[str], extra_metrics: Sequence[str] = ()
) -> DataFrame:
    """Average the per-fold :func:`metrics` of each group, weighting all folds equally."""
    return fold_metrics.groupBy(*by).agg(
        *exprs(
            "int(count(*)) AS folds",
            "sum(scored_rows) AS scored_rows",
            "avg(rmse_log) AS rmse_log_mean",
            "stddev_samp(rmse_log) AS rmse_log_std",
            f"{population_std('rmse_log')} AS rmse_log_std_pop",
            *(f"avg({name}) AS {name}_mean" for name in ("mae", "r2", *extra_metrics)),
        )
    )


def compare_with_baseline(
    summary: DataFrame, baseline_condition: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the log RMSE difference from the row matching ``baseline_condition``, as a value and a percentage."""
    baseline = (
        f"max(if({baseline_condition}, rmse_log_mean, NULL)) OVER ({partition_by(by)})"
    )
    return with_columns(
        summary,
        **{
            output_col: f"rmse_log_mean - {baseline}",
            "diff_pct": percent(f"rmse_log_mean - {baseline}", baseline),
        },
    )


def evaluate_blend_weights(
    predictions: DataFrame, by: Sequence[str], main_learner: str, partner_learner: str
) -> DataFrame:
    """Cross-validate log-space blends of two learners in weight steps of 0.1 and flag the chosen weight.

    All eleven weights are evaluated in one aggregation to avoid duplicating rows per weight.
    """

    def log_error_expr(learner: str) -> str:
        return f"max(if(learner = {text(learner)}, {LOG_ERROR}, NULL))"

    paired_errors = (
        predictions.where(f"learner IN ({text(main_learner)}, {text(partner_learner)})")
        .groupBy(*by, "fold", HOUSE_ID)
        .agg(
            *exprs(
                f"{log_error_expr(main_learner)} AS main",
                f"{log_error_expr(partner_learner)} AS partner",
            )
        )
        .where("main IS NOT NULL AND partner IS NOT NULL")
    )
    rmse_exprs = comma_join(
        f"sqrt(avg(pow({w / 10}D * main + {1 - w / 10}D * partner, 2)))"
        for w in range(11)
    )
    weight_grid = (
        paired_errors.groupBy(*by, "fold")
        .agg(*exprs("count(*) AS pairs", f"array({rmse_exprs}) AS errors"))
        .selectExpr(*by, "pairs", "posexplode(errors) AS (tenths, error)")
        .groupBy(*by, "tenths")
        .agg(
            *exprs(
                "sum(pairs) AS pairs",
                "avg(error) AS rmse_log_mean",
                f"{population_std('error')} AS rmse_log_std",
            )
        )
    )
    partition_clause = partition_by(by)
    main_rmse = f"max(if(tenths = 10, rmse_log_mean, NULL)) OVER ({partition_clause})"
    gains = with_columns(
        weight_grid,
        gain_pct=f"coalesce({percent(f'{main_rmse} - rmse_log_mean', main_rmse)}, 0D)",
    )
    chosen_weight = f"first(if(gain_pct >= {MIN_BLEND_GAIN_PCT}, tenths, 10))"
    return with_columns(
        gains,
        chosen=f"tenths = {chosen_weight} OVER ({partition_clause} ORDER BY round(rmse_log_mean, 9), tenths DESC)",
    )


def evaluate_generalisation(
    holdout: DataFrame, validation: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute holdout metrics, 80% prediction interval coverage and the gap to the cross-validated error."""
    holdout = materialize(clipped(holdout).select(*by, "predicted", PRICE))
    tolerance_aggs = {
        f"within_{pct}": f"avg(int(abs(predicted - {PRICE}) / {PRICE} < {pct / 100}D))"
        for pct in (10, 20)
    }
    half_widths = metrics(holdout, by).selectExpr(
        *by, f"{Z_80}D * rmse_log AS half_width"
    )
    coverage_agg = {"interval_coverage": f"avg(int(abs({LOG_ERROR}) <= half_width))"}
    holdout_metrics = metrics(
        join_lookup(holdout, half_widths, by), by, {**tolerance_aggs, **coverage_agg}
    )
    cv_summary = summarise_folds(metrics(validation, [*by, "fold"]), by)
    joined = holdout_metrics.join(
        cv_summary.selectExpr(*by, "rmse_log_mean AS cv_rmse_log", "rmse_log_std_pop"),
        list(by),
        "left",
    )
    gap = "rmse_log - cv_rmse_log"
    return (
        with_columns(
            joined,
            gap=gap,
            gap_pct=percent(gap, "cv_rmse_log"),
            gap_in_std=f"try_divide({gap}, rmse_log_std_pop)",
        )
        .drop("rmse_log_std_pop")
        .withColumnRenamed("scored_rows", "holdout_rows")
    )


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add the dollar error (positive for overestimates) and absolute percentage error of ``predicted_price``."""
    error = f"predicted_price - {PRICE}"
    return with_columns(
        predictions, error_usd=error, ape_pct=percent(f"abs({error})", PRICE)
    )


def get_largest_errors(
    predictions: DataFrame, by: Sequence[str], k: int = 10
) -> DataFrame:
    """Return each group's ``k`` largest errors, both in dollars and in log space.

    Expensive houses tend to dominate the dollar errors, and cheap houses the log errors.
    """
    errors = with_errors(
        clipped(predictions).selectExpr("*", "predicted AS predicted_price")
    )
    detail_cols = [HOUSE_ID, PRICE, "predicted_price", "error_usd", "ape_pct"]
    stacked_errors = errors.selectExpr(
        *by, *detail_cols, f"{LOG_ERROR} AS residual_log"
    ).selectExpr(
        "*",
        "stack(2, 'usd', abs(error_usd), 'log', abs(residual_log)) AS (measure, size)",
    )
    largest_errors = top_k(
        stacked_errors, [*by, "measure"], ["size DESC", HOUSE_ID], k, "error_rank"
    )
    return largest_errors.select(
        *by, "measure", "error_rank", *detail_cols, "residual_log"
    )


def bin_residuals(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise residuals (actual minus predicted) per prediction bin to reveal bias or heteroscedasticity."""
    keys = [*by, "bin"]
    counts = (
        clipped(predictions)
        .groupBy(
            *by,
            *exprs(
                f"{bucket_index('predicted', PRICE_USD_EDGES)} AS bin",
                f"{PRICE} - predicted AS value",
            ),
        )
        .agg(
            *exprs(
                "count(*) AS n",
                "sum(predicted) AS predicted",
                f"sum({PRICE}) AS actual",
            )
        )
    )
    mean_aggs = {
        "mean_predicted": "sum(predicted) / sum(n)",
        "mean_actual": "sum(actual) / sum(n)",
    }
    return describe(materialize(counts), keys, MEDIAN, mean_aggs).selectExpr(
        *keys,
        "value_count AS scored_rows",
        *mean_aggs,
        "mean AS residual_mean",
        "median AS residual_median",
        "std AS residual_std",
        "min_value AS residual_min",
        "max_value AS residual_max",
    )


def summarise_split_balance(
    assignments: DataFrame, prices: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Summarise the size, overlap and price distribution of each split's train and holdout sets.

    ``assignments`` has one row per split and house: (``by``..., house_id, in_holdout, in_train).
    """
    keys = [*by, "side"]
    counts = materialize(
        assignments.join(prices, HOUSE_ID, "left")
        .selectExpr(
            "*", "stack(2, 'holdout', in_holdout, 'train', in_train) AS (side, on_side)"
        )
        .where("on_side")
        .groupBy(*keys, *exprs(f"{PRICE} AS value"))
        .agg(*exprs("count(*) AS n", "count_if(in_holdout AND in_train) AS shared"))
    )
    sizes = counts.groupBy(*keys).agg(
        *exprs("sum(n) AS house_count", "sum(shared) AS on_both_sides")
    )
    return sizes.join(
        describe(counts.where("value IS NOT NULL"), keys), keys, "left"
    ).selectExpr(
        *keys,
        "house_count",
        f"{percent('house_count', f'sum(house_count) OVER ({partition_by(by)})')} AS share_pct",
        "on_both_sides",
        "coalesce(value_count, 0) AS priced",
        "mean",
        "std",
        "min_value AS min_price",
        *QUARTILES,
        "max_value AS max_price",
    )
