"""Data profiling: descriptive statistics for many columns at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hearthmark.functions.scalars import percent
from hearthmark.functions.sql import alias_exprs, comma_join, exprs, case_when, text
from hearthmark.operators.distribution import IQR_FENCES, MEDIAN, QUARTILES, describe
from hearthmark.operators.reshape import (
    unpivot_features,
    add_missing_features,
    rank_report_rows,
    count_by_row,
    values,
)
from hearthmark.operators.scan import scan
from hearthmark.operators.skew import join_lookup, top_k
from hearthmark.session import materialize

RARE_BELOW = 10
NEAR_CONSTANT_PCT = 95


def profile_numbers(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute summary statistics for each numeric feature, flagging skewed and mostly zero features."""
    counts = materialize(count_by_row(unpivot_features(df, features, "double")))
    totals = counts.groupBy("feature").agg(
        *exprs(
            "sum(n) AS row_count",
            "sum(if(value IS NULL, n, 0)) AS null_count",
            "sum(if(value = 0, n, 0)) AS zeros",
        )
    )
    stats = describe(counts.where("value IS NOT NULL"), ["feature"], MEDIAN)
    profile = (
        add_missing_features(totals, features)
        .join(broadcast(stats), "feature", "left")
        .selectExpr(
            "feature",
            "mean",
            "median",
            "std",
            "min_value",
            "max_value",
            "coalesce(distinct_values, 0) AS distinct_values",
            "skew",
            "kurtosis",
            f"{percent('zeros', 'row_count')} AS zero_pct",
            f"{percent('null_count', 'row_count')} AS null_pct",
            f"{case_when({'extreme': 'abs(skew) > 3', 'high': 'abs(skew) > 1'}, 'low')} AS skew_level",
            "coalesce(2 * zeros > row_count, false) AS mostly_zero",
        )
    )
    return rank_report_rows(
        profile, ["round(abs(skew), 9) DESC", "feature"], "skew_rank"
    )


def approximate_distinct(*columns: str) -> str:
    """Build an approximate distinct count over ``columns`` using a 16 KB HLL sketch (standard error under 1%)."""
    return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({comma_join(columns)}), 15))"


def sketch_numbers(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate quartiles (within 0.1% rank error) and distinct counts for each numeric feature.

    Uses mergeable sketches, so it takes a single pass and avoids a large shuffle.
    """
    sketches = (
        values(df, features, "double")
        .groupBy("feature")
        .agg(
            *exprs(
                "count(*) AS value_count",
                "min(value) AS min_value",
                "approx_percentile(value, array(0.25, 0.5, 0.75), 1000) AS quartiles",
                "max(value) AS max_value",
                f"{approximate_distinct('value')} AS distinct_values",
            )
        )
    )
    return add_missing_features(sketches, features).selectExpr(
        "feature AS column_name",
        "coalesce(value_count, 0) AS value_count",
        "min_value",
        *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        "max_value",
        "coalesce(distinct_values, 0) AS distinct_values",
    )


def profile_scales(df: DataFrame, scales: Mapping[str, str]) -> DataFrame:
    """Profile one variable on several scales, with bias-corrected sample skewness and kurtosis."""
    stats = describe(count_by_row(values(df, scales, "double")), ["feature"])
    n = "double(value_count)"
    return add_missing_features(stats, list(scales)).selectExpr(
        "feature AS scale",
        "coalesce(value_count, 0) AS n",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
        f"try_divide(skew * sqrt({n} * ({n} - 1)), {n} - 2) AS skew",
        f"try_divide((({n} + 1) * kurtosis + 6) * ({n} - 1), ({n} - 2) * ({n} - 3)) AS kurtosis",
    )


def profile_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each categorical feature's mode, mode frequency and rare category count, with and without nulls."""

    def stats_expr(condition: str) -> str:
        return f"""struct(count_if({condition}) AS categories,
                          count_if({condition} AND n < {RARE_BELOW}) AS rare,
                          sum(if({condition}, n, 0)) AS size,
                          min(if({condition}, struct(-n AS lead, value IS NULL, value), NULL)) AS mode)"""

    stats = (
        count_by_row(unpivot_features(df, features, "string"))
        .groupBy("feature")
        .agg(
            *exprs(
                f"{stats_expr('value IS NOT NULL')} AS known",
                f"{stats_expr('true')} AS every",
            )
        )
    )
    stacked_stats = add_missing_features(stats, features).selectExpr(
        "*", "stack(2, false, known, true, every) AS (with_null, seen)"
    )
    return stacked_stats.selectExpr(
        "feature",
        "with_null",
        "coalesce(seen.categories, 0) AS categories",
        "seen.mode.value AS mode",
        f"{percent('-seen.mode.lead', 'seen.size')} AS mode_pct",
        "coalesce(seen.rare, 0) AS rare_categories",
        f"coalesce(mode_pct > {NEAR_CONSTANT_PCT}, false) AS near_constant",
        f"{percent('every.size - known.size', 'every.size')} AS null_pct",
    )


def code_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each category and assign it a zero-based ordinal code in sorted order. Null is encoded as -1."""
    counts = count_by_row(unpivot_features(df, features, "string"))
    indexed = scan(
        counts,
        ["feature"],
        ["value"],
        before={"earlier": ("sum", "int(value IS NOT NULL)")},
    )
    return indexed.selectExpr(
        "feature",
        "if(value IS NULL, -1, int(coalesce(earlier, 0))) AS code",
        "value AS category",
        "n AS house_count",
    )


def histograms(df: DataFrame, features: Sequence[str], bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram between each feature's minimum and maximum, including empty bins."""
    feature_values = values(df, features, "double")
    range_exprs = comma_join(
        f"struct({text(name)}, double(min({name})), double(max({name})))"
        for name in features
    )
    ranges = materialize(
        df.selectExpr(f"array({range_exprs}) AS ranges")
        .selectExpr("inline(ranges) AS (feature, low, high)")
        .where("low IS NOT NULL")
    )
    bin_index = f"int(least(coalesce(floor(try_divide({bins} * (value - low), high - low)), 0), {bins - 1}))"
    counts = count_by_row(
        feature_values.join(broadcast(ranges), "feature").selectExpr(
            "feature", f"{bin_index} AS bin"
        )
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, if(low = high, 0, {bins - 1}))) AS bin"
    )
    return all_bins.join(broadcast(counts), ["feature", "bin"], "left").selectExpr(
        "feature AS column_name",
        "bin",
        f"low + bin * (high - low) / {bins} AS lower_edge",
        f"low + (bin + 1) * (high - low) / {bins} AS upper_edge",
        "coalesce(n, 0) AS house_count",
    )


def count_outliers(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the values outside each feature's IQR fences.

    A feature with a zero IQR reports no outliers, since the rule would flag every value other than the median.
    """
    counts = materialize(count_by_row(values(df, features, "double")))
    fences = describe(counts, ["feature"]).selectExpr(
        "feature", "q1", "q3", *alias_exprs(IQR_FENCES)
    )
    outlier_count = (
        "sum(if(q1 < q3 AND value NOT BETWEEN lower_fence AND upper_fence, n, 0))"
    )
    outlier_stats = (
        counts.join(broadcast(fences), "feature")
        .groupBy(*fences.columns)
        .agg(
            *exprs(
                f"{outlier_count} AS outliers",
                f"{percent(outlier_count, 'sum(n)')} AS outlier_pct",
            )
        )
    )
    return add_missing_features(outlier_stats, features).fillna(0, ["outliers"])


def category_boxes(
    df: DataFrame, features: Sequence[str], target: str, top_n: int = 12
) -> DataFrame:
    """Compute box plot statistics of ``target`` for each feature's ``top_n`` categories by median."""
    keys = ["feature", "category"]
    counts = materialize(
        count_by_row(
            values(df, features, "string", [target]).selectExpr(
                "feature", "value AS category", f"{target} AS value"
            )
        )
    )
    quartiles = describe(counts, keys).selectExpr(
        *keys, "value_count AS house_count", *QUARTILES
    )
    top_categories = top_k(
        quartiles, ["feature"], ["median DESC", "category"], top_n, "price_rank"
    )
    within_fences = (
        f"value BETWEEN {IQR_FENCES['lower_fence']} AND {IQR_FENCES['upper_fence']}"
    )
    return (
        join_lookup(counts, top_categories, keys)
        .groupBy(*keys, "price_rank", "house_count", *QUARTILES)
        .agg(
            *exprs(
                f"min(if({within_fences}, value, NULL)) AS whisker_low",
                f"max(if({within_fences}, value, NULL)) AS whisker_high",
                f"sum(if({within_fences}, 0, n)) AS outliers",
            )
        )
    )


def bin_label(value: str, lower_bound: float, upper_edges: Mapping[str, float]) -> str:
    """Build an expression for the label of the right-closed bin containing ``value``, or null if out of range."""
    return case_when(
        {
            label: f"{value} > {lower_bound} AND {value} <= {edge}"
            for label, edge in upper_edges.items()
        }
    )


def group_medians(
    df: DataFrame, group_col: str, measures: Mapping[str, str]
) -> DataFrame:
    """Compute the row count and the exact median of each named expression per group."""
    counts = count_by_row(values(df, measures, "double", [group_col]))
    medians = (
        describe(counts, [group_col, "feature"], MEDIAN)
        .groupBy(group_col)
        .agg(
            *exprs(
                *(
                    f"max(if(feature = {text(name)}, median, NULL)) AS {name}"
                    for name in measures
                )
            )
        )
    )
    return (
        df.groupBy(group_col)
        .agg(expr("count(*) AS house_count"))
        .join(medians, group_col, "left")
    )
