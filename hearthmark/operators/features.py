"""Row-level feature engineering. The transforms are stateless, so they cannot leak data between rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthmark.columns import (
    NONE_TOKEN,
    STRUCTURAL_NUMERIC,
    STRUCTURAL_TEXT,
    TOKEN_FIELDS,
)
from hearthmark.functions.sql import with_columns

# Maps an input column name to the SQL expression used for it in a feature formula.
Term = Callable[[str], str]

# These depend on the year of sale, so they are for analysis only and must not be used in serving.
AGES_AT_SALE = {
    "house_age": "double(yr_sold) - year_built",
    "remod_age": "double(yr_sold) - year_remod_add",
}


def token_to_null(df: DataFrame) -> DataFrame:
    """Replace ``NONE_TOKEN``, which callers send for an absent amenity, with null as in the training table."""
    return with_columns(
        df, **{field: f"nullif({field}, '{NONE_TOKEN}')" for field in TOKEN_FIELDS}
    )


def null_to_token(df: DataFrame) -> DataFrame:
    """Replace the training table's null for an absent amenity with the ``NONE_TOKEN`` that callers use."""
    return df.fillna(NONE_TOKEN, list(TOKEN_FIELDS))


def fill_structural_nulls(df: DataFrame) -> DataFrame:
    """Fill structural nulls (absent amenities), leaving nulls that represent unknown values."""
    return df.fillna(NONE_TOKEN, list(STRUCTURAL_TEXT)).fillna(
        0, list(STRUCTURAL_NUMERIC)
    )


def null_as_zero(df: DataFrame) -> Term:
    """Return a ``Term`` that treats nulls and columns missing from ``df`` as zero."""
    existing_cols = set(df.columns)
    return lambda name: (
        f"coalesce(double({name}), 0D)" if name in existing_cols else "0D"
    )


def null_kept(name: str) -> str:
    return f"double({name})"


def _sum_terms(term: Term, *columns: str) -> str:
    return f"({' + '.join(map(term, columns))})"


def derived_formulas(term: Term) -> dict[str, str]:
    """Return SQL expressions for the features derived only from contract fields."""
    half_baths = _sum_terms(term, "half_bath", "bsmt_half_bath")
    return {
        "total_sf": _sum_terms(term, "total_bsmt_sf", "gr_liv_area"),
        "total_bath": f"{_sum_terms(term, 'full_bath', 'bsmt_full_bath')} + {half_baths} / 2",
        "qual_x_area": f"{term('overall_qual')} * {term('gr_liv_area')}",
    }


def research_formulas(term: Term) -> dict[str, str]:
    """Return SQL expressions for the research features.

    Per-floor areas are available here, so ``total_sf`` uses them instead of the living area.
    """
    derived = derived_formulas(term)
    quality = term("overall_qual")
    total_sf = _sum_terms(term, "total_bsmt_sf", "first_flr_sf", "second_flr_sf")
    porch_cols = (
        "open_porch_sf",
        "three_ssn_porch",
        "enclosed_porch",
        "screen_porch",
        "wood_deck_sf",
    )
    return {
        "total_sf": total_sf,
        "total_bath": derived["total_bath"],
        "total_porch_sf": _sum_terms(term, *porch_cols),
        "qual_x_area": derived["qual_x_area"],
        "finished_sf": _sum_terms(
            term, "bsmt_fin_sf1", "bsmt_fin_sf2", "first_flr_sf", "second_flr_sf"
        ),
        "total_rooms": _sum_terms(term, "tot_rms_abv_grd", "full_bath", "half_bath"),
        "qual_x_garage": f"{quality} * {term('garage_cars')}",
        "qual_x_total_sf": f"{quality} * {total_sf}",
        "qual_x_cond": f"{quality} * {term('overall_cond')}",
        "area_per_room": f"try_divide({term('gr_liv_area')}, {term('tot_rms_abv_grd')} + 1)",
    }


def with_model_columns(df: DataFrame) -> DataFrame:
    """Apply the preprocessing shared by training rows, listings and requests."""
    return with_columns(token_to_null(df), **derived_formulas(null_as_zero(df)))


def with_broad_features(df: DataFrame) -> DataFrame:
    return with_columns(df, **research_formulas(null_as_zero(df)))
