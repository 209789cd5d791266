"""Feature association measures beyond correlation: ANOVA, variance inflation factors and mutual information."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from hearthmark.functions.buckets import bucket_index
from hearthmark.functions.sql import (
    comma_join,
    with_columns,
    exprs,
    number,
    number_array,
    create_literal_df,
)
from hearthmark.functions.tails import f_tail
from hearthmark.operators.distribution import MEDIAN, add_cumulative_counts, describe
from hearthmark.operators.moments import moments
from hearthmark.operators.reshape import (
    unpivot_features,
    add_missing_features,
    count_by_row,
    values,
)
from hearthmark.operators.scan import with_group_totals
from hearthmark.session import materialize


def analyse_variance(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Compute eta squared and the one-way ANOVA F-test of ``target`` by each categorical feature.

    Single-row categories have no within-group variance, so they are excluded from the F-test.
    """
    group_stats_df = (
        values(df.where(f"{target} IS NOT NULL"), features, "string", [target])
        .groupBy("feature", "value")
        .agg(
            *exprs(
                "count(*) AS n",
                f"avg({target}) AS mean",
                f"min({target}) AS low",
                f"max({target}) AS high",
                f"if(min({target}) < max({target}), var_pop({target}) * count(*), 0D) AS squares",
            )
        )
    )
    total_aggs = {
        "all_rows": ("sum", "n"),
        "all_sum": ("sum", "n * mean"),
        "tested_rows": ("sum", "if(n > 1, n, 0)"),
        "tested_sum": ("sum", "if(n > 1, n * mean, 0D)"),
    }
    sum_squares_df = (
        with_group_totals(materialize(group_stats_df), ["feature"], "value", total_aggs)
        .groupBy("feature")
        .agg(
            *exprs(
                "count(*) AS categories",
                "min(low) < max(high) AS varies",
                "sum(squares) AS within",
                "sum(n * pow(mean - all_sum / all_rows, 2)) AS all_between",
                "sum(if(n > 1, n * pow(mean - tested_sum / tested_rows, 2), 0D)) AS tested_between",
                "count_if(n > 1) - 1 AS between_freedom",
                "max(tested_rows) - count_if(n > 1) AS within_freedom",
            )
        )
    )
    anova_df = with_columns(
        add_missing_features(sum_squares_df, features),
        categories="coalesce(categories, 0)",
        eta_squared="if(categories > 1 AND varies, try_divide(all_between, all_between + within), NULL)",
        f_statistic="try_divide(tested_between * within_freedom, within * between_freedom)",
    )
    p_value = F.round(f_tail("f_statistic", "between_freedom", "within_freedom"), 6)
    return anova_df.select(
        "feature", "categories", "eta_squared", "f_statistic", p_value.alias("p_value")
    )


def _compute_vif(
    correlation: np.ndarray, feature_index: int, other_indices: Sequence[int]
) -> float | None:
    """Return 1 / (1 - R2) for one feature regressed on the others, or None under perfect collinearity."""
    cross_correlation = correlation[other_indices, feature_index]
    coefficients = np.linalg.lstsq(
        correlation[np.ix_(other_indices, other_indices)],
        cross_correlation,
        rcond=1e-13,
    )[0]
    unexplained_variance = 1 - float(cross_correlation @ coefficients)
    return max(1 / unexplained_variance, 1.0) if unexplained_variance > 1e-9 else None


def compute_inflation_factors(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute variance inflation factors per feature set, after median imputation and dropping constant features.

    All regressions are derived from one correlation matrix, so the data is scanned only twice.
    """
    all_features = sorted(
        {feature for features in feature_sets.values() for feature in features}
    )
    non_constant_df = describe(
        count_by_row(values(df, all_features, "double")), ["feature"], MEDIAN
    ).where("distinct_values > 1")
    medians = dict(sorted(non_constant_df.select("feature", "median").collect()))
    result_rows = []
    if medians:
        imputed_exprs = comma_join(
            f"coalesce({feature}, {number(median)})"
            for feature, median in medians.items()
        )
        covariance = moments(
            df, f"array({imputed_exprs})", np.array(list(medians.values()))
        ).covariance
        stddev = np.sqrt(np.diag(covariance))
        correlation = covariance / np.outer(stddev, stddev)
        for set_name, features in feature_sets.items():
            feature_indices = {
                feature: i for i, feature in enumerate(medians) if feature in features
            }
            for feature, feature_index in feature_indices.items():
                other_indices = [
                    i for i in feature_indices.values() if i != feature_index
                ]
                result_rows.append(
                    (
                        set_name,
                        feature,
                        _compute_vif(correlation, feature_index, other_indices),
                    )
                )
    return create_literal_df(
        df.sparkSession,
        result_rows,
        feature_set="string",
        feature="string",
        vif="double",
    )


def _compute_quantile_bins(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> dict[str, list[Row]]:
    """Return each feature's non-empty quantile bins, ascending, with their minimum, row fraction and null fill value."""
    counts_df = materialize(count_by_row(unpivot_features(df, features, "double")))
    medians_df = describe(
        counts_df.where("value IS NOT NULL"), ["feature"], MEDIAN
    ).select("feature", "median")
    imputed_df = (
        counts_df.join(broadcast(materialize(medians_df)), "feature", "left")
        .groupBy(
            *exprs(
                "feature",
                "coalesce(median, 0D) AS fill",
                "coalesce(value, median, 0D) AS value",
            )
        )
        .agg(expr("sum(n) AS n"))
    )
    bins_df = (
        add_cumulative_counts(imputed_df, ["feature", "fill"])
        .groupBy(*exprs("feature", "fill", f"{num_bins} * below DIV total AS bin"))
        .agg(*exprs("min(value) AS lowest", "sum(n) / max(total) AS share"))
    )
    bins_by_feature = defaultdict(list)
    for row in sorted(bins_df.collect()):
        bins_by_feature[row.feature].append(row)
    return bins_by_feature


def binned_mutual_information(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    target: str,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the mutual information, in nats, between each feature and ``target``.

    Numeric features are binned by rank, so any increasing transform gives the same result. Categorical
    features get one bin per category, plus one for null.
    """
    bins_by_feature = _compute_quantile_bins(df, [*numeric_cols, target], num_bins)
    if not bins_by_feature:
        return create_literal_df(
            df.sparkSession,
            [],
            feature="string",
            bins="bigint",
            mutual_information="double",
        )

    def build_bin_expr(feature: str) -> str:
        first_bin, *upper_bins = bins_by_feature[feature]
        imputed_expr = f"coalesce({feature}, {number(first_bin.fill)})"
        return bucket_index(
            imputed_expr, [row.lowest for row in upper_bins], upper_inclusive=False
        )

    binned_df = with_columns(
        df,
        **{feature: build_bin_expr(feature) for feature in numeric_cols},
        target_bin=build_bin_expr(target),
    )
    numeric_counts_df = with_columns(
        count_by_row(unpivot_features(binned_df, numeric_cols, "int", ["target_bin"])),
        value="string(value)",
    )
    contingency_df = numeric_counts_df.union(
        count_by_row(
            unpivot_features(binned_df, categorical_cols, "string", ["target_bin"])
        )
    )
    target_prob = (
        f"{number_array(row.share for row in bins_by_feature[target])}[target_bin]"
    )
    return (
        contingency_df.groupBy("feature", "value")
        .agg(
            *exprs(
                "sum(n) AS size",
                f"sum(n * ln(n / {target_prob})) - sum(n) * ln(sum(n)) AS information",
            )
        )
        .groupBy("feature")
        .agg(
            *exprs(
                "count(*) AS bins",
                "if(count(*) > 1, greatest(sum(information) / sum(size), 0D), 0D) AS mutual_information",
            )
        )
    )
