"""Feature selection: association with the sale price and redundancy between features."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import (
    FULL_FEATURE_LIST,
    HOUSE_ID,
    NUMERIC_FEATURES,
    PRICE,
    REDUCED_FEATURE_LIST,
    TEXT_FEATURES,
    filter_numeric_features,
    filter_text_features,
)
from hearthmark.functions.scalars import percent
from hearthmark.functions.sql import with_columns, exprs, is_in
from hearthmark.operators.association import (
    analyse_variance,
    binned_mutual_information,
    compute_inflation_factors,
)
from hearthmark.operators.correlation import (
    correlate_with,
    rank_correlation_matrix,
    ranking_stability,
)
from hearthmark.operators.features import AGES_AT_SALE, derived_formulas, null_kept
from hearthmark.operators.reshape import (
    unpivot_features,
    add_missing_features,
    rank_report_rows,
    count_by_row,
)
from hearthmark.sources.tables import read_houses, read_priced_houses

# Each of these is a sum of other features, so including it would make their variance inflation factors infinite.
_TOTALS = ("gr_liv_area", "total_bsmt_sf")


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's Pearson and Spearman correlation with the price, ranked by absolute Spearman."""
    correlations = correlate_with(
        read_priced_houses(spark, data_dir), NUMERIC_FEATURES, PRICE
    )
    return rank_report_rows(
        correlations, ["round(abs(spearman), 9) DESC", "feature"], "strength_rank"
    )


def category_price_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of the price on each text feature, reporting explained variance and significance."""
    return analyse_variance(read_priced_houses(spark, data_dir), TEXT_FEATURES, PRICE)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations between the numeric features."""
    return rank_correlation_matrix(
        read_houses(spark, data_dir), NUMERIC_FEATURES, HOUSE_ID
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors for all numeric features except totals, and for the full and reduced lists."""
    feature_sets = {
        "all": [feature for feature in NUMERIC_FEATURES if feature not in _TOTALS],
        "full": filter_numeric_features(FULL_FEATURE_LIST),
        "reduced": filter_numeric_features(REDUCED_FEATURE_LIST),
    }
    return compute_inflation_factors(read_houses(spark, data_dir), feature_sets)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric and text feature's mutual information with the price, including nonlinear dependence."""
    return binned_mutual_information(
        read_priced_houses(spark, data_dir), NUMERIC_FEATURES, TEXT_FEATURES, PRICE
    )


def derived_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations of five candidate features with the price, flagging any that leak the sale date."""
    houses = read_priced_houses(spark, data_dir)
    row_count = f"{houses.count()}L"
    candidates = {**derived_formulas(null_kept), **AGES_AT_SALE}
    return correlate_with(
        with_columns(houses, **candidates), list(candidates), PRICE
    ).selectExpr(
        "feature AS candidate",
        "spearman",
        f"{percent(f'{row_count} - pairs', row_count)} AS null_pct",
        f"{is_in('feature', list(AGES_AT_SALE))} AS leaks",
    )


def feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each numeric feature ranks in the top 15 by correlation with the price across 10 subsamples."""
    return ranking_stability(
        read_priced_houses(spark, data_dir), NUMERIC_FEATURES, PRICE, HOUSE_ID
    )


def candidate_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shortlisted feature's type, cardinality, null percentage and association with the price."""
    priced_houses = read_priced_houses(spark, data_dir)
    text_features = filter_text_features(FULL_FEATURE_LIST)
    feature_stats = (
        count_by_row(
            unpivot_features(read_houses(spark, data_dir), FULL_FEATURE_LIST, "string")
        )
        .groupBy("feature")
        .agg(
            *exprs(
                "count(value) AS distinct_values",
                "sum(if(value IS NULL, n, 0)) AS nulls",
                "sum(n) AS total",
            )
        )
    )
    signals = correlate_with(
        priced_houses, filter_numeric_features(FULL_FEATURE_LIST), PRICE
    ).selectExpr("feature", "spearman AS signal")
    signals = signals.union(
        analyse_variance(priced_houses, text_features, PRICE).select(
            "feature", "eta_squared"
        )
    )
    is_text = is_in("feature", text_features)
    return (
        add_missing_features(feature_stats, FULL_FEATURE_LIST)
        .join(signals, "feature")
        .selectExpr(
            "feature",
            f"if({is_text}, 'text', 'numeric') AS kind",
            "coalesce(distinct_values, 0) AS distinct_values",
            f"{percent('nulls', 'total')} AS null_pct",
            f"if({is_text}, 'eta_squared', 'spearman') AS signal_metric",
            "signal",
            f"{is_in('feature', REDUCED_FEATURE_LIST)} AS in_reduced",
        )
    )
