"""Column names, types and feature groups for the housing data."""

HOUSE_ID = "house_id"
PRICE = "sale_price"

# Required fields of a prediction request, in model input order.
CONTRACT_NUMERIC = (
    "overall_qual",
    "overall_cond",
    "gr_liv_area",
    "total_bsmt_sf",
    "lot_area",
    "year_built",
    "year_remod_add",
    "garage_cars",
    "full_bath",
    "half_bath",
    "bsmt_full_bath",
    "bsmt_half_bath",
    "fireplaces",
)
CONTRACT_TEXT = (
    "neighborhood",
    "ms_zoning",
    "exter_qual",
    "bsmt_qual",
    "kitchen_qual",
    "heating_qc",
    "central_air",
)
CONTRACT_FIELDS = CONTRACT_NUMERIC + CONTRACT_TEXT
DERIVED_FIELDS = ("total_sf", "total_bath", "qual_x_area")
MODEL_COLUMNS = CONTRACT_FIELDS + DERIVED_FIELDS

NUMERIC_FEATURES = CONTRACT_NUMERIC + (
    "lot_frontage",
    "mas_vnr_area",
    "ms_sub_class",
    "bsmt_fin_sf1",
    "bsmt_fin_sf2",
    "bsmt_unf_sf",
    "first_flr_sf",
    "second_flr_sf",
    "low_qual_fin_sf",
    "bedroom_abv_gr",
    "kitchen_abv_gr",
    "tot_rms_abv_grd",
    "garage_yr_blt",
    "garage_area",
    "wood_deck_sf",
    "open_porch_sf",
    "enclosed_porch",
    "three_ssn_porch",
    "screen_porch",
    "pool_area",
    "misc_val",
    "mo_sold",
    "yr_sold",
)
TEXT_FEATURES = CONTRACT_TEXT + (
    "bldg_type",
    "house_style",
    "condition1",
    "condition2",
    "street",
    "alley",
    "lot_shape",
    "land_contour",
    "lot_config",
    "land_slope",
    "utilities",
    "functional",
    "roof_style",
    "roof_matl",
    "exterior1st",
    "exterior2nd",
    "mas_vnr_type",
    "exter_cond",
    "foundation",
    "bsmt_cond",
    "bsmt_exposure",
    "bsmt_fin_type1",
    "bsmt_fin_type2",
    "heating",
    "electrical",
    "fireplace_qu",
    "garage_type",
    "garage_finish",
    "garage_qual",
    "garage_cond",
    "paved_drive",
    "pool_qc",
    "fence",
    "misc_feature",
    "sale_type",
    "sale_condition",
)
FEATURES = NUMERIC_FEATURES + TEXT_FEATURES

_DOUBLE_FEATURES = (
    "gr_liv_area",
    "total_bsmt_sf",
    "lot_area",
    "lot_frontage",
    "mas_vnr_area",
)
FEATURE_TYPES = {
    **{
        name: "double" if name in _DOUBLE_FEATURES else "int"
        for name in NUMERIC_FEATURES
    },
    **dict.fromkeys(TEXT_FEATURES, "string"),
}

# Known only after the sale, so models must exclude them to avoid target leakage.
LEAKAGE_COLUMNS = ("mo_sold", "yr_sold", "sale_type", "sale_condition")
LEAK_FREE_FEATURES = tuple(name for name in FEATURES if name not in LEAKAGE_COLUMNS)

# Feature selection results: the reduced list excludes redundant features, the full list includes them.
REDUCED_FEATURE_LIST = (
    "overall_qual",
    "overall_cond",
    "gr_liv_area",
    "total_bsmt_sf",
    "garage_cars",
    "year_built",
    "full_bath",
    "fireplaces",
    "lot_area",
    "neighborhood",
    "kitchen_qual",
    "heating_qc",
    "central_air",
    "ms_zoning",
)
FULL_FEATURE_LIST = REDUCED_FEATURE_LIST + (
    "first_flr_sf",
    "garage_area",
    "tot_rms_abv_grd",
    "year_remod_add",
)

# Features with structurally missing values: null means "not present" rather than "unknown".
STRUCTURAL_TEXT = (
    "mas_vnr_type",
    "bsmt_qual",
    "bsmt_cond",
    "bsmt_exposure",
    "bsmt_fin_type1",
    "bsmt_fin_type2",
    "fireplace_qu",
    "garage_type",
    "garage_finish",
    "garage_qual",
    "garage_cond",
    "pool_qc",
    "fence",
    "misc_feature",
)
STRUCTURAL_NUMERIC = (
    "mas_vnr_area",
    "bsmt_fin_sf1",
    "bsmt_fin_sf2",
    "bsmt_unf_sf",
    "total_bsmt_sf",
    "bsmt_full_bath",
    "bsmt_half_bath",
    "garage_cars",
    "garage_area",
    "pool_area",
    "misc_val",
)

# Callers cannot send null, so these fields use a sentinel value for "not present".
NONE_TOKEN = "None"
TOKEN_FIELDS = ("bsmt_qual",)

# Names used in the service log for the served prediction and the production traffic client.
SERVED_PRICE = "prediksi"
PRODUCTION_CLIENT = "produksi"


def filter_numeric_features(names: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(name for name in names if name in NUMERIC_FEATURES)


def filter_text_features(names: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(name for name in names if name in TEXT_FEATURES)
