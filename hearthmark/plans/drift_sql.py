"""DuckDB SQL equivalents of the plans in :mod:`hearthmark.plans.drift`."""

from collections.abc import Sequence

from hearthmark.columns import (
    CONTRACT_FIELDS,
    CONTRACT_NUMERIC,
    CONTRACT_TEXT,
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from hearthmark.plans.common_sql import (
    HOUSES,
    LISTINGS,
    LOG,
    unpivot_sql,
    names,
    quoted,
)

PSI_SEVERITY = "CASE WHEN psi >= 0.25 THEN 'besar' WHEN psi >= 0.10 THEN 'sedang' WHEN psi IS NOT NULL THEN 'stabil' END"
MONITORED_NUMERIC_FIELDS = (*CONTRACT_NUMERIC, "prediksi")

_COLUMNS_WITH_NONE_TOKEN = "* REPLACE (coalesce(bsmt_qual, 'None') AS bsmt_qual)"


def drift_test_ctes(numeric_cols: Sequence[str], text_cols: Sequence[str]) -> str:
    """Build the ``psi``, ``ks`` and ``chi`` CTEs, comparing each (grp, feature) of ``live`` with all of ``homes``."""
    return f"""
    base AS (SELECT {_COLUMNS_WITH_NONE_TOKEN}, sale_price AS prediksi FROM homes),
    base_numbers AS (SELECT * FROM ({unpivot_sql("base", numeric_cols, "DOUBLE")}) WHERE v IS NOT NULL),
    live_numbers AS (SELECT * FROM ({unpivot_sql("live", numeric_cols, "DOUBLE", "grp")}) WHERE v IS NOT NULL),
    numbers AS (
        SELECT grp, feature, v, sum(r) AS r, sum(q) AS q
        FROM (SELECT grp, feature, v, 0 AS r, 1 AS q FROM live_numbers
              UNION ALL
              SELECT grp, feature, v, r, 0 FROM (SELECT DISTINCT grp, feature FROM live_numbers)
              JOIN (SELECT feature, v, count(*) AS r FROM base_numbers GROUP BY ALL) USING (feature))
        GROUP BY ALL),
    live_words AS ({unpivot_sql("live", text_cols, "VARCHAR", "grp")}),
    base_words AS (SELECT feature, v, count(*) AS r FROM ({unpivot_sql("base", text_cols, "VARCHAR")}) GROUP BY ALL),
    words AS (
        SELECT grp, feature, v, 0 AS r, 1 AS q FROM live_words SEMI JOIN base_words USING (feature)
        UNION ALL
        SELECT grp, feature, v, r, 0
        FROM (SELECT DISTINCT grp, feature FROM live_words) JOIN base_words USING (feature)),
    cuts AS (
        SELECT feature, list_sort(list_distinct(list_transform(
                   quantile_cont(v, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]),
                   lambda edge: round(edge, 6))))[2:-2] AS edges
        FROM base_numbers GROUP BY feature),
    binned AS (
        SELECT grp, feature, bin, sum(r) AS base_n, sum(q) AS live_n, sum(r) FILTER (known) AS base_known,
               sum(q) FILTER (known) AS live_known, sum(sum(q)) OVER whole AS size,
               sum(r) / sum(sum(r)) OVER whole AS base_share, sum(q) / sum(sum(q)) OVER whole AS live_share
        FROM (SELECT grp, feature, coalesce(v, 'nan') AS bin, v IS NOT NULL AS known, r, q FROM words
              UNION ALL
              SELECT grp, feature, len(list_filter(edges, lambda edge: edge <= v))::VARCHAR, true, r, q
              FROM numbers JOIN cuts USING (feature))
        GROUP BY grp, feature, bin WINDOW whole AS (PARTITION BY grp, feature)),
    psi AS (
        SELECT grp, feature, count(*)::INT AS occupied,
               coalesce(sum(base_known) > 0 AND sum(live_known) > 0, false) AS both_known,
               sum((live_share - base_share) * ln((live_share + 1e-6) / (base_share + 1e-6))) AS psi
        FROM binned GROUP BY grp, feature),
    distances AS (
        SELECT grp, feature, max(gap) AS statistic, statistic * sqrt(sum(r) * sum(q) / (sum(r) + sum(q))) AS scaled
        FROM (SELECT *, abs(sum(r) OVER (whole ORDER BY v) / nullif(sum(r) OVER whole, 0)
                            - sum(q) OVER (whole ORDER BY v) / sum(q) OVER whole) AS gap
              FROM numbers WINDOW whole AS (PARTITION BY grp, feature))
        GROUP BY grp, feature),
    ks AS (
        SELECT grp, feature, statistic,
               CASE WHEN scaled < 0.1 THEN 1 ELSE list_sum(list_transform(
                   range(1, 101), lambda k: 2 * (-1) ** (k - 1) * exp(-2 * (k * scaled) ** 2))) END AS p
        FROM distances),
    squares AS (
        SELECT grp, feature, count(*)::INT AS categories, sum((live_n - expected) ** 2 / expected) AS statistic,
               coalesce(list(bin ORDER BY bin) FILTER (base_n = 0), []) AS new_categories
        FROM (SELECT *, floored * size / sum(floored) OVER (PARTITION BY grp, feature) AS expected
              FROM (SELECT *, greatest(base_share * size, 1e-6) AS floored FROM binned WHERE feature IN {quoted(text_cols)}))
        GROUP BY grp, feature),
    chi AS (
        SELECT *, CASE WHEN a = 0 THEN NULL WHEN x = 0 THEN 1 WHEN x > 2 * a + 100 THEN 0
                       ELSE greatest(1 - list_sum(list_transform(
                           range(400 + 2 * categories), lambda k: exp((a + k) * ln(x) - x - lgamma(a + k + 1)))), 0)
                  END AS p
        FROM (SELECT *, (categories - 1) / 2 AS a, statistic / 2 AS x FROM squares))"""


def _service_test_ctes(window: int, alpha_expr: str) -> str:
    return f"""
    {HOUSES}, {LOG},
    recent AS (
        SELECT *, row_number() OVER (PARTITION BY service ORDER BY received_at DESC, log_id DESC)::INT AS recency
        FROM production QUALIFY recency <= {window}),
    live AS (SELECT *, service AS grp FROM recent QUALIFY count(*) OVER (PARTITION BY service) >= 30),
    {drift_test_ctes(MONITORED_NUMERIC_FIELDS, CONTRACT_TEXT)},
    tests AS (
        SELECT grp AS service, feature, statistic, round(p, 6) AS p_value, psi, {PSI_SEVERITY} AS magnitude,
               coalesce(p < {alpha_expr}, false) AS significant, significant AND round(psi, 4) >= 0.10 AS shifted
        FROM psi JOIN (SELECT * FROM ks UNION ALL SELECT grp, feature, statistic, p FROM chi) USING (grp, feature)
        WHERE both_known)"""


DRIFT_REPORT = f"WITH {_service_test_ctes(200, '0.05 / count(*) OVER (PARTITION BY grp)')} SELECT * FROM tests"

DRIFT_STATUS_SUMMARY = f"""
    WITH {_service_test_ctes(500, "0.05")},
    sizes AS (
        SELECT service, count(log_id) AS live_rows
        FROM (SELECT DISTINCT service FROM service_log) LEFT JOIN recent USING (service) GROUP BY service),
    placed AS (SELECT *, list_position({quoted((*CONTRACT_FIELDS, "prediksi"))}, feature) AS place FROM tests)
    SELECT service, live_rows,
           CASE WHEN live_rows < 30 THEN 'data_kurang' WHEN bool_or(shifted) THEN 'drift_terdeteksi'
                ELSE 'stabil' END AS status,
           count(feature)::INT AS features_tested,
           coalesce(list(feature ORDER BY place) FILTER (shifted), []) AS shifted_features,
           coalesce(list(feature ORDER BY round(psi, 4) DESC, place) FILTER (place > 0), [])[1:10] AS top_features
    FROM sizes LEFT JOIN placed USING (service) GROUP BY service, live_rows"""

RECENT_PRODUCTION_PREDICTIONS = f"""
    WITH {LOG}
    SELECT log_id, service,
           row_number() OVER (PARTITION BY service ORDER BY received_at DESC, log_id DESC)::INT AS recency,
           ts, request_id, neighborhood, gr_liv_area, prediksi
    FROM production QUALIFY recency <= 200"""

_LISTING_TEST_CTES = f"""
    {HOUSES}, {LISTINGS}, live AS (SELECT {_COLUMNS_WITH_NONE_TOKEN}, 0 AS grp FROM offers),
    {drift_test_ctes(NUMERIC_FEATURES, TEXT_FEATURES)}"""

LISTING_PSI = f"""
    WITH {_LISTING_TEST_CTES}
    SELECT feature, CASE WHEN occupied > 0 THEN coalesce(len(edges) + 1, occupied)::INT END AS bins, psi,
           {PSI_SEVERITY} AS magnitude
    FROM {names(FEATURES)} LEFT JOIN psi USING (feature) LEFT JOIN cuts USING (feature)"""

LISTING_KS_TEST = f"""
    WITH {_LISTING_TEST_CTES}
    SELECT feature, coalesce(n, 0) AS ref_count, coalesce(m, 0) AS live_count, ref_mean, live_mean, statistic,
           round(p, 6) AS p_value
    FROM {names(NUMERIC_FEATURES)}
    LEFT JOIN (SELECT feature, count(*) AS n, avg(v) AS ref_mean FROM base_numbers GROUP BY feature) USING (feature)
    LEFT JOIN (SELECT feature, count(*) AS m, avg(v) AS live_mean FROM live_numbers GROUP BY feature) USING (feature)
    LEFT JOIN ks USING (feature)"""

LISTING_CHI_SQUARE = f"""
    WITH {_LISTING_TEST_CTES}
    SELECT feature, categories, statistic, round(p, 6) AS p_value, new_categories FROM chi"""
