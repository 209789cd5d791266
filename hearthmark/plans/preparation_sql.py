"""DuckDB SQL equivalents of the queries in :mod:`hearthmark.plans.preparation`."""

from hearthmark.columns import (
    CONTRACT_NUMERIC,
    CONTRACT_TEXT,
    DERIVED_FIELDS,
    NUMERIC_FEATURES,
    REDUCED_FEATURE_LIST,
    STRUCTURAL_NUMERIC,
    STRUCTURAL_TEXT,
    filter_numeric_features,
)
from hearthmark.plans.common_sql import (
    HOUSES,
    LISTINGS,
    comma_separated,
    unpivot_sql,
    quoted,
)

BROAD_FEATURES = f"""
    WITH {HOUSES},
    zeroed AS (SELECT house_id, {comma_separated(f"coalesce({c}, 0)::DOUBLE AS {c}" for c in NUMERIC_FEATURES)} FROM homes)
    SELECT house_id, total_bsmt_sf + first_flr_sf + second_flr_sf AS total_sf,
           full_bath + bsmt_full_bath + (half_bath + bsmt_half_bath) / 2 AS total_bath,
           open_porch_sf + three_ssn_porch + enclosed_porch + screen_porch + wood_deck_sf AS total_porch_sf,
           overall_qual * gr_liv_area AS qual_x_area,
           bsmt_fin_sf1 + bsmt_fin_sf2 + first_flr_sf + second_flr_sf AS finished_sf,
           tot_rms_abv_grd + full_bath + half_bath AS total_rooms, overall_qual * garage_cars AS qual_x_garage,
           overall_qual * total_sf AS qual_x_total_sf, overall_qual * overall_cond AS qual_x_cond,
           gr_liv_area / nullif(tot_rms_abv_grd + 1, 0) AS area_per_room
    FROM zeroed"""

STRUCTURAL_FILL = f"""
    WITH {HOUSES}
    SELECT house_id, {comma_separated(f"coalesce({c}, 'None') AS {c}" for c in STRUCTURAL_TEXT)},
           {comma_separated(f"coalesce({c}, 0) AS {c}" for c in STRUCTURAL_NUMERIC)}
    FROM homes"""

_NUMERIC_MODEL_FEATURES = CONTRACT_NUMERIC + DERIVED_FIELDS
_MODEL_COLUMNS = """
    * REPLACE (nullif(bsmt_qual, 'None') AS bsmt_qual),
    coalesce(total_bsmt_sf, 0) + coalesce(gr_liv_area, 0) AS total_sf,
    coalesce(full_bath, 0) + coalesce(bsmt_full_bath, 0)
        + (coalesce(half_bath, 0) + coalesce(bsmt_half_bath, 0)) / 2 AS total_bath,
    coalesce(overall_qual * gr_liv_area, 0) AS qual_x_area"""
_LAYOUT_CTES = f"""
    {HOUSES}, training AS (SELECT {_MODEL_COLUMNS} FROM priced),
    learned AS (
        SELECT feature, NULL::VARCHAR AS category, quantile_cont(v, 0.5) AS fill_number, NULL::BOOLEAN AS is_fill
        FROM ({unpivot_sql("training", _NUMERIC_MODEL_FEATURES, "DOUBLE")}) WHERE v IS NOT NULL GROUP BY feature
        UNION ALL
        SELECT feature, v, NULL, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, v) = 1
        FROM ({unpivot_sql("training", CONTRACT_TEXT, "VARCHAR")}) WHERE v IS NOT NULL GROUP BY feature, v),
    layout AS (
        SELECT (row_number() OVER (ORDER BY list_position({quoted(_NUMERIC_MODEL_FEATURES + CONTRACT_TEXT)}, feature), category)
                - 1)::INT AS input_no, *
        FROM learned)"""

PREPROCESSOR_FIT = f"WITH {_LAYOUT_CTES} SELECT * FROM layout"

ENCODE_LISTINGS = f"""
    WITH {_LAYOUT_CTES}, {LISTINGS},
    given AS MATERIALIZED (SELECT row_number() OVER () AS row_no, {_MODEL_COLUMNS} FROM offers),
    entries AS (
        SELECT row_no, input_no, coalesce(v, fill_number) AS entry
        FROM ({unpivot_sql("given", _NUMERIC_MODEL_FEATURES, "DOUBLE", "row_no")}) JOIN layout USING (feature)
        UNION ALL
        SELECT row_no, input_no, coalesce(v = category, is_fill)::DOUBLE
        FROM ({unpivot_sql("given", CONTRACT_TEXT, "VARCHAR", "row_no")}) JOIN layout USING (feature))
    SELECT listing_id, batch_id, coalesce(list(entry ORDER BY input_no) FILTER (entry IS NOT NULL), []) AS inputs
    FROM given LEFT JOIN entries USING (row_no) GROUP BY row_no, listing_id, batch_id"""


def _z_score_sql(feature: str) -> str:
    imputed = f"coalesce({feature}, (SELECT quantile_cont({feature}, 0.5) FROM priced))"
    stddev_sql = f"SELECT coalesce(nullif(stddev_pop({imputed}), 0), 1) FROM priced"
    return f"({imputed} - (SELECT avg({imputed}) FROM priced)) / ({stddev_sql}) AS z_{feature}"


STANDARDIZE_LISTINGS = f"""
    WITH {HOUSES}, {LISTINGS}
    SELECT listing_id, batch_id, {comma_separated(map(_z_score_sql, filter_numeric_features(REDUCED_FEATURE_LIST)))} FROM offers"""
