"""DuckDB SQL equivalents of the queries in :mod:`hearthmark.plans.selection`."""

from hearthmark.columns import (
    FULL_FEATURE_LIST,
    NUMERIC_FEATURES,
    REDUCED_FEATURE_LIST,
    TEXT_FEATURES,
    filter_numeric_features,
    filter_text_features,
)
from hearthmark.plans.common_sql import HOUSES, unpivot_sql, names, quoted


def _correlations_sql(pairs_sql: str, group_by: str, y_col: str = "sale_price") -> str:
    def average_rank(column: str) -> str:
        tie_count = f"count(*) OVER (PARTITION BY {group_by}, {column})"
        return f"rank() OVER (PARTITION BY {group_by} ORDER BY {column}) + ({tie_count} - 1) / 2"

    has_variance = f"min(v) < max(v) AND min({y_col}) < max({y_col})"
    return f"""
        SELECT {group_by}, count(*) AS pairs, CASE WHEN {has_variance} THEN corr(v, {y_col}) END AS pearson,
               CASE WHEN {has_variance} THEN corr(x_rank, y_rank) END AS spearman
        FROM (SELECT *, {average_rank("v")} AS x_rank, {average_rank(y_col)} AS y_rank
              FROM ({pairs_sql}) WHERE v IS NOT NULL AND {y_col} IS NOT NULL)
        GROUP BY {group_by}"""


TARGET_CORRELATIONS = f"""
    WITH {HOUSES},
    found AS ({_correlations_sql(unpivot_sql("priced", NUMERIC_FEATURES, "DOUBLE", "sale_price"), "feature")})
    SELECT feature, coalesce(pairs, 0) AS pairs, pearson, spearman,
           row_number() OVER (ORDER BY round(abs(spearman), 9) DESC NULLS LAST, feature)::INT AS strength_rank
    FROM {names(NUMERIC_FEATURES)} LEFT JOIN found USING (feature)"""

_FEATURE_PAIRS_SQL = """
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.v, b.v AS w
    FROM numbers a JOIN numbers b ON a.house_id = b.house_id AND a.feature < b.feature"""
SPEARMAN_MATRIX = f"""
    WITH {HOUSES}, numbers AS ({unpivot_sql("homes", NUMERIC_FEATURES, "DOUBLE", "house_id")}),
    found AS ({_correlations_sql(_FEATURE_PAIRS_SQL, "feature_a, feature_b", "w")})
    SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(pairs, 0) AS pairs, spearman
    FROM {names(NUMERIC_FEATURES)} a JOIN {names(NUMERIC_FEATURES)} b ON a.feature < b.feature
    LEFT JOIN found ON found.feature_a = a.feature AND found.feature_b = b.feature"""

MUTUAL_INFORMATION = f"""
    WITH {HOUSES},
    filled AS (
        SELECT house_id, feature, coalesce(v, quantile_cont(v, 0.5) OVER (PARTITION BY feature), 0) AS v
        FROM ({unpivot_sql("priced", (*NUMERIC_FEATURES, "sale_price"), "DOUBLE", "house_id")})),
    binned AS (
        SELECT house_id, feature,
               (10 * (rank() OVER (PARTITION BY feature ORDER BY v) - 1)
                // count(*) OVER (PARTITION BY feature))::VARCHAR AS bin
        FROM filled
        UNION ALL {unpivot_sql("priced", TEXT_FEATURES, "VARCHAR", "house_id")}),
    joint AS (
        SELECT x.feature, x.bin AS x_bin, y.bin AS y_bin, count(*) / (SELECT count(*) FROM priced) AS p
        FROM binned x JOIN binned y USING (house_id)
        WHERE x.feature != 'sale_price' AND y.feature = 'sale_price' GROUP BY x.feature, x.bin, y.bin)
    SELECT feature, count(DISTINCT [x_bin]) AS bins, sum(p * ln(p / (px * py))) AS mutual_information
    FROM (SELECT *, sum(p) OVER (PARTITION BY feature, x_bin) AS px, sum(p) OVER (PARTITION BY feature, y_bin) AS py
          FROM joint)
    GROUP BY feature"""

_PROPOSED_FEATURES = ("total_sf", "total_bath", "qual_x_area", "house_age", "remod_age")
DERIVED_FEATURE_SCREENING = f"""
    WITH {HOUSES},
    proposed AS (
        SELECT sale_price, total_bsmt_sf + gr_liv_area AS total_sf, overall_qual * gr_liv_area AS qual_x_area,
               full_bath + bsmt_full_bath + (half_bath + bsmt_half_bath) / 2 AS total_bath,
               yr_sold - year_built AS house_age, yr_sold - year_remod_add AS remod_age
        FROM priced),
    found AS ({_correlations_sql(unpivot_sql("proposed", _PROPOSED_FEATURES, "DOUBLE", "sale_price"), "feature")})
    SELECT feature AS candidate, spearman,
           100 - 100 * coalesce(pairs, 0) / (SELECT nullif(count(*), 0) FROM priced) AS null_pct,
           feature IN ('house_age', 'remod_age') AS leaks
    FROM {names(_PROPOSED_FEATURES)} LEFT JOIN found USING (feature)"""

CANDIDATE_REVIEW = f"""
    WITH {HOUSES},
    signals AS (
        SELECT feature, spearman AS signal
        FROM ({_correlations_sql(unpivot_sql("priced", filter_numeric_features(FULL_FEATURE_LIST), "DOUBLE", "sale_price"), "feature")})
        UNION ALL
        SELECT feature, CASE WHEN min(v) < max(v) AND min(sale_price) < max(sale_price)
                             THEN var_pop(group_mean) / var_pop(sale_price) END
        FROM (SELECT *, avg(sale_price) OVER (PARTITION BY feature, v) AS group_mean
              FROM ({unpivot_sql("priced", filter_text_features(FULL_FEATURE_LIST), "VARCHAR", "sale_price")}) WHERE v IS NOT NULL)
        GROUP BY feature),
    sizes AS (
        SELECT feature, count(DISTINCT v) AS kinds, 100 * avg((v IS NULL)::INT) AS null_pct
        FROM ({unpivot_sql("homes", FULL_FEATURE_LIST, "VARCHAR")}) GROUP BY feature)
    SELECT feature, CASE WHEN feature IN {quoted(TEXT_FEATURES)} THEN 'text' ELSE 'numeric' END AS kind,
           coalesce(kinds, 0) AS distinct_values, null_pct,
           CASE kind WHEN 'text' THEN 'eta_squared' ELSE 'spearman' END AS signal_metric, signal,
           feature IN {quoted(REDUCED_FEATURE_LIST)} AS in_reduced
    FROM {names(FULL_FEATURE_LIST)} LEFT JOIN sizes USING (feature) LEFT JOIN signals USING (feature)"""
