"""DuckDB SQL equivalents of the queries in :mod:`hearthmark.plans.profiling`."""

from hearthmark.columns import NUMERIC_FEATURES, TEXT_FEATURES
from hearthmark.plans.common_sql import HOUSES, unpivot_sql, names

_NUMERIC_VALUE_CTES = f"""
    {HOUSES},
    numbers AS (
        SELECT * FROM {names(NUMERIC_FEATURES)}
        LEFT JOIN ({unpivot_sql("homes", NUMERIC_FEATURES, "DOUBLE", "house_id")}) USING (feature))"""
_CATEGORY_COUNT_CTES = f"""
    counts AS (SELECT feature, v, count(*) AS n FROM ({unpivot_sql("houses", TEXT_FEATURES, "VARCHAR")}) GROUP BY ALL)"""

NUMERIC_PROFILE = f"""
    WITH {_NUMERIC_VALUE_CTES},
    described AS (
        SELECT feature, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std, min(v) AS min_value,
               max(v) AS max_value, count(DISTINCT v) AS distinct_values,
               CASE WHEN distinct_values > 1 THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew,
               CASE WHEN distinct_values > 1 THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis,
               100 * count(*) FILTER (v = 0) / nullif(count(house_id), 0) AS zero_pct,
               100 * (count(house_id) - count(v)) / nullif(count(house_id), 0) AS null_pct
        FROM (SELECT *, v - avg(v) OVER (PARTITION BY feature) AS d FROM numbers) GROUP BY feature)
    SELECT *, CASE WHEN abs(skew) > 3 THEN 'extreme' WHEN abs(skew) > 1 THEN 'high' ELSE 'low' END AS skew_level,
           coalesce(zero_pct > 50, false) AS mostly_zero,
           row_number() OVER (ORDER BY round(abs(skew), 9) DESC NULLS LAST, feature)::INT AS skew_rank
    FROM described"""

TARGET_PROFILE = f"""
    WITH {HOUSES}, scales AS (SELECT sale_price AS raw, ln(1 + sale_price) AS log FROM priced)
    SELECT feature AS scale, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
           max(v) AS max_value, CASE WHEN min(v) < max(v) THEN skewness(d) END AS skew,
           CASE WHEN min(v) < max(v) THEN kurtosis(d) END AS kurtosis
    FROM {names(("raw", "log"))} LEFT JOIN (
        SELECT *, v - avg(v) OVER (PARTITION BY feature) AS d FROM ({unpivot_sql("scales", ("raw", "log"), "DOUBLE")})
    ) USING (feature)
    GROUP BY feature"""

CATEGORICAL_PROFILE = f"""
    WITH {_CATEGORY_COUNT_CTES},
    views AS (SELECT feature, unnest([false, true]) AS with_null FROM {names(TEXT_FEATURES)})
    SELECT feature, with_null, count(n) FILTER (seen) AS categories,
           first(v ORDER BY n DESC, v NULLS LAST) FILTER (seen) AS mode,
           100 * max(n) FILTER (seen) / sum(n) FILTER (seen) AS mode_pct,
           count(*) FILTER (seen AND n < 10) AS rare_categories, coalesce(mode_pct > 95, false) AS near_constant,
           100 * coalesce(sum(n) FILTER (v IS NULL), 0) / sum(n) AS null_pct
    FROM (SELECT *, with_null OR v IS NOT NULL AS seen FROM views LEFT JOIN counts USING (feature))
    GROUP BY feature, with_null"""

CATEGORY_COUNTS_AND_CODES = f"""
    WITH {_CATEGORY_COUNT_CTES}
    SELECT feature, (count(v) OVER (PARTITION BY feature ORDER BY v NULLS FIRST) - 1)::INT AS code,
           v AS category, n AS house_count
    FROM counts"""

NUMERIC_HISTOGRAMS = f"""
    WITH {HOUSES},
    numbers AS (
        SELECT * FROM ({unpivot_sql("homes", (*NUMERIC_FEATURES, "sale_price"), "DOUBLE")}) WHERE v IS NOT NULL),
    spans AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM numbers GROUP BY feature),
    bins AS (SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 20 END))::INT AS bin FROM spans),
    placed AS (
        SELECT feature, v, CASE WHEN lo = hi THEN 0 WHEN v = hi THEN 19 ELSE floor(20 * (v - lo) / (hi - lo)) END AS k
        FROM numbers JOIN spans USING (feature))
    SELECT bins.feature AS column_name, bin, lo + bin * (hi - lo) / 20 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 20 AS upper_edge, count(v) AS house_count
    FROM bins LEFT JOIN placed ON bins.feature = placed.feature AND bin = k GROUP BY ALL"""

IQR_OUTLIERS = f"""
    WITH {_NUMERIC_VALUE_CTES},
    fences AS (
        SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM numbers GROUP BY feature)
    SELECT fences.*, count(*) FILTER (q1 != q3 AND (v < lower_fence OR v > upper_fence)) AS outliers,
           100 * outliers / nullif(count(v), 0) AS outlier_pct
    FROM fences JOIN numbers USING (feature) GROUP BY feature, q1, q3, lower_fence, upper_fence"""

EXTREME_HOUSES = f"""
    WITH {HOUSES}
    SELECT house_id, gr_liv_area, overall_qual, sale_price, sale_condition,
           row_number() OVER (ORDER BY gr_liv_area DESC, house_id) AS area_rank
    FROM homes WHERE gr_liv_area > 4000"""

CATEGORY_PRICE_BOXES = f"""
    WITH {HOUSES},
    sold AS (SELECT * FROM ({unpivot_sql("priced", TEXT_FEATURES, "VARCHAR", "sale_price")}) WHERE v IS NOT NULL),
    boxes AS (
        SELECT feature, v, count(*) AS house_count, quantile_cont(sale_price, 0.25) AS q1,
               quantile_cont(sale_price, 0.5) AS median, quantile_cont(sale_price, 0.75) AS q3,
               row_number() OVER (PARTITION BY feature ORDER BY median DESC, v)::INT AS price_rank
        FROM sold GROUP BY feature, v QUALIFY price_rank <= 12)
    SELECT feature, v AS category, price_rank, house_count, q1, median, q3,
           min(sale_price) FILTER (inside) AS whisker_low, max(sale_price) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT *, sale_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
          FROM boxes JOIN sold USING (feature, v))
    GROUP BY ALL"""

QUALITY_BAND_INTERACTION = f"""
    WITH {HOUSES}
    SELECT CASE WHEN overall_qual <= 4 THEN '<=4' WHEN overall_qual <= 6 THEN '5-6'
                WHEN overall_qual = 7 THEN '7' ELSE '8-10' END AS band,
           count(*) AS house_count, quantile_cont(sale_price, 0.5) FILTER (sale_price > 0) AS median_price,
           quantile_cont(gr_liv_area, 0.5) AS median_living_area
    FROM homes WHERE overall_qual BETWEEN 1 AND 10 GROUP BY band"""
