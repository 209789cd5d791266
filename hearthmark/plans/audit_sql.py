"""DuckDB reference queries for :mod:`hearthmark.plans.audit`."""

from hearthmark.columns import (
    CONTRACT_FIELDS,
    CONTRACT_NUMERIC,
    CONTRACT_TEXT,
    FEATURES,
    TEXT_FEATURES,
)
from hearthmark.plans.common_sql import (
    HOUSES,
    is_number,
    comma_separated,
    unpivot_sql,
    names,
    quoted,
)


def _rule_sql(
    name: str, column: str, violation_condition: str, row_filter: str = "true"
) -> str:
    return f"""
    SELECT '{name}' AS rule, count(*) AS checked, count(*) FILTER ({violation_condition}) AS violations,
           min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value FROM homes WHERE {row_filter}"""


def _sum_rule_sql(name: str, total_col: str, sum_expr: str) -> str:
    return _rule_sql(
        name, total_col, f"coalesce({total_col} != 0::DOUBLE + {sum_expr}, true)"
    )


CONSISTENCY_AUDIT = f"WITH {HOUSES}" + " UNION ALL".join(
    [
        *(
            _rule_sql(f"positive_{column}", column, f"{column} <= 0")
            for column in (
                "lot_area",
                "gr_liv_area",
                "sale_price",
                "year_built",
                "year_remod_add",
            )
        ),
        _rule_sql(
            "remod_before_built", "year_remod_add", "year_remod_add < year_built"
        ),
        _rule_sql("garage_in_future", "garage_yr_blt", "garage_yr_blt > 2010"),
        _rule_sql(
            "remod_1950", "year_remod_add", "year_remod_add = 1950", "year_built < 1950"
        ),
        _sum_rule_sql(
            "living_area_sum",
            "gr_liv_area",
            "first_flr_sf + second_flr_sf + low_qual_fin_sf",
        ),
        _sum_rule_sql(
            "basement_sum", "total_bsmt_sf", "bsmt_fin_sf1 + bsmt_fin_sf2 + bsmt_unf_sf"
        ),
    ]
)

TEXT_AUDIT = rf"""
    SELECT feature, count(v) AS value_count,
           count(*) FILTER (regexp_matches(v, '^[\s\v\x85\p{{Z}}]|[\s\v\x85\p{{Z}}]$')) AS padded_values,
           count(DISTINCT v) AS distinct_values, count(DISTINCT lower(v)) AS distinct_lower,
           distinct_values != distinct_lower AS case_collision,
           avg({is_number("v")}::INT) AS number_share, coalesce(number_share > 0.5, false) AS mostly_numeric
    FROM {names(TEXT_FEATURES)} LEFT JOIN ({unpivot_sql("houses", TEXT_FEATURES, "VARCHAR")}) USING (feature)
    GROUP BY feature"""

ALLOWED_VALUES_DIFF = f"""
    WITH seen AS (
        SELECT feature AS field, v AS category, count(*) AS houses_with
        FROM ({unpivot_sql("houses", CONTRACT_TEXT, "VARCHAR")}) GROUP BY ALL),
    offered AS (
        SELECT DISTINCT field, unnest(allowed) AS category, true AS is_offered
        FROM field_rules WHERE field IN {quoted(CONTRACT_TEXT)})
    SELECT field, category, coalesce(houses_with, 0) AS house_count,
           CASE WHEN houses_with IS NULL THEN 'contract_only' WHEN is_offered THEN 'both' ELSE 'data_only' END AS status
    FROM seen FULL JOIN offered USING (field, category)
    WHERE category IS NOT NULL AND NOT (field = 'bsmt_qual' AND category = 'None')"""

CONTRACT_SPEC_FROM_DATA = f"""
    WITH {HOUSES}
    SELECT feature AS field,
           CASE WHEN feature IN ('gr_liv_area', 'total_bsmt_sf', 'lot_area') THEN 'float' ELSE 'int' END AS kind,
           min(v) AS min_value, max(v) AS max_value, NULL::VARCHAR[] AS allowed, NULL::INT AS value_count
    FROM {names(CONTRACT_NUMERIC)} LEFT JOIN ({unpivot_sql("homes", CONTRACT_NUMERIC, "DOUBLE")}) USING (feature)
    GROUP BY feature
    UNION ALL
    SELECT feature, 'text', NULL, NULL, coalesce(list(DISTINCT v ORDER BY v) FILTER (v IS NOT NULL), []),
           count(DISTINCT v)::INT
    FROM {names(CONTRACT_TEXT)}
    LEFT JOIN ({unpivot_sql("homes", CONTRACT_TEXT, "VARCHAR")} UNION ALL SELECT 'bsmt_qual', 'None') USING (feature)
    GROUP BY feature"""

TWIN_GROUPS = f"""
    WITH {HOUSES},
    found AS (
        SELECT min(house_id) AS first_house_id, count(*) AS house_count, list(house_id ORDER BY house_id) AS house_ids,
               min(sale_price) FILTER (sale_price > 0) AS min_price,
               max(sale_price) FILTER (sale_price > 0) AS max_price, (max_price / min_price - 1) * 100 AS spread_pct
        FROM homes GROUP BY {comma_separated(CONTRACT_FIELDS)} HAVING count(*) > 1)
    SELECT *, avg(spread_pct) OVER () AS mean_spread_pct FROM found"""

TWIN_MEMBERS = f"""
    WITH {HOUSES}
    SELECT house_id, sale_price, first_house_id, house_count, min_price, max_price, spread_pct
    FROM (SELECT *, unnest(house_ids) AS house_id FROM ({TWIN_GROUPS})) JOIN homes USING (house_id)"""

MISSING_VALUE_MAP = f"""
    WITH {HOUSES},
    counted AS (
        SELECT feature, count(*) - count(v) AS null_count, 100 * null_count / count(*) AS null_pct
        FROM ({unpivot_sql("homes", (*FEATURES, "sale_price"), "VARCHAR")}) GROUP BY feature HAVING null_count > 0)
    SELECT feature AS column_name, null_count, null_pct, na_meaning,
           CASE WHEN na_meaning IS NULL THEN 'to_check' ELSE 'structural' END AS kind,
           row_number() OVER (ORDER BY null_count DESC, feature)::INT AS null_rank
    FROM counted LEFT JOIN feature_catalog USING (feature)"""

JOINT_MISSINGNESS = f"""
    WITH {HOUSES},
    gaps AS (
        SELECT house_id, feature, count(*) OVER (PARTITION BY feature) AS total
        FROM ({unpivot_sql("homes", FEATURES, "VARCHAR", "house_id")}) WHERE v IS NULL)
    SELECT a.feature AS feature_a, b.feature AS feature_b, max(a.total) AS nulls_a, max(b.total) AS nulls_b,
           count(*) AS nulls_both, nulls_a = nulls_both AND nulls_b = nulls_both AS always_together
    FROM gaps a JOIN gaps b ON a.house_id = b.house_id AND a.feature < b.feature GROUP BY a.feature, b.feature"""

FEATURE_GROUP_COMPLETENESS = f"""
    WITH {HOUSES},
    grouped AS (
        SELECT feature, unnest([coalesce(feature_group, '(unlisted)'), '(all)']) AS feature_group
        FROM {names(FEATURES)} LEFT JOIN feature_catalog USING (feature)),
    per_house AS (
        SELECT feature_group, house_id, count(*) - count(v) AS gaps
        FROM grouped JOIN ({unpivot_sql("homes", FEATURES, "VARCHAR", "house_id")}) USING (feature) GROUP BY ALL)
    SELECT feature_group, features, coalesce(sum(gaps), 0)::BIGINT AS null_cells,
           count(*) FILTER (gaps = 0) AS complete_houses, 100 * avg((gaps = 0)::INT) AS complete_pct
    FROM (SELECT feature_group, count(*)::INT AS features FROM grouped GROUP BY ALL)
    LEFT JOIN per_house USING (feature_group) GROUP BY feature_group, features"""
