"""Upper-tail probabilities (p-values) of test statistics. Computed on one result row per test, never on raw data."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf, struct

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)
_PANELS = 256


def kolmogorov_tail(scaled_distance: str) -> str:
    """Compute the upper tail of the limiting Kolmogorov distribution using the faster-converging of its two series."""
    x = f"({scaled_distance})"
    small_x_series = " + ".join(
        f"exp({-((2 * k - 1) * math.pi) ** 2 / 8}D / pow({x}, 2))" for k in range(1, 4)
    )
    large_x_series = " + ".join(
        f"{2 * (-1) ** (k - 1)} * exp({-2 * k * k} * pow({x}, 2))" for k in range(1, 6)
    )
    return f"CASE WHEN {x} < 0.1 THEN 1D WHEN {x} < 1 THEN 1 - sqrt(2 * pi()) / {x} * ({small_x_series}) ELSE {large_x_series} END"


def _integrate_upper_tail(
    log_density: Callable[[np.ndarray], np.ndarray], ratio: ArrayLike, scale: ArrayLike
) -> np.ndarray:
    """Compute the mass above ``ln(ratio)`` of log-concave densities with mode 0, using Gauss-Legendre quadrature.

    Dividing by the total integral avoids the gamma functions in the normalizing constant,
    which lose all precision at the degrees of freedom reached with billions of rows.
    """
    limit = 80 * scale

    def integrate(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        half_width = (end - start) / (2 * _PANELS)
        panels = (
            start + np.multiply.outer(_NODES + 2 * panel + 1, half_width)
            for panel in range(_PANELS)
        )
        return (
            sum(_WEIGHTS @ np.exp(log_density(nodes)) for nodes in panels) * half_width
        )

    log_ratio = np.log(np.maximum(ratio, 0)).clip(-limit, limit)
    upper_mass = integrate(log_ratio, limit)
    return upper_mass / (upper_mass + integrate(-limit, log_ratio))


def chi_square_probability(statistic: ArrayLike, freedom: ArrayLike) -> np.ndarray:
    """Compute chi-square P(X > statistic) by integrating over ``t = ln(X / freedom)``; NaN at zero degrees of freedom."""
    with np.errstate(all="ignore"):
        return _integrate_upper_tail(
            lambda t: freedom / 2 * (t - np.expm1(t)),
            np.divide(statistic, freedom),
            np.sqrt(np.divide(2, freedom)),
        )


def f_probability(
    statistic: ArrayLike, between: ArrayLike, within: ArrayLike
) -> np.ndarray:
    """Compute F-distribution P(X > statistic) by integrating over ``t = ln(X)``; NaN at zero degrees of freedom."""
    total_dof = np.where(
        np.minimum(between, within) > 0, np.add(between, within), np.nan
    )
    with np.errstate(all="ignore"):
        return _integrate_upper_tail(
            lambda t: between / 2 * t
            - total_dof / 2 * np.log1p(between / total_dof * np.expm1(t)),
            statistic,
            np.sqrt(2 * total_dof / between / within),
        )


def _apply_tail_udf(
    probability_fn: Callable[..., np.ndarray], *arguments: str
) -> Column:
    @pandas_udf("double")
    def tail_udf(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(probability_fn(*batch.to_numpy(dtype=float).T))

    return tail_udf(struct(*(expr(f"double({argument})") for argument in arguments)))


def chi_square_tail(statistic: str, freedom: str) -> Column:
    return _apply_tail_udf(chi_square_probability, statistic, freedom)


def f_tail(statistic: str, between: str, within: str) -> Column:
    return _apply_tail_udf(f_probability, statistic, between, within)
