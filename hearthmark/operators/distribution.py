"""Exact quantiles and moments for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. Here the input is a table of
value counts (``group_cols``..., value, n), which tasks pre-aggregate, and a blockwise cumulative count locates the
values on either side of each quantile. Each block is a range with the same number of values, regardless of spacing.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from hearthmark.functions.sql import alias_exprs, with_columns, exprs
from hearthmark.operators.scan import scan

MEDIAN = {"median": Fraction(1, 2)}
QUARTILES = {"q1": Fraction(1, 4), **MEDIAN, "q3": Fraction(3, 4)}

# Tukey's fences, beyond which a value counts as an outlier.
IQR_FENCES = {
    "lower_fence": "q1 - 1.5D * (q3 - q1)",
    "upper_fence": "q3 + 1.5D * (q3 - q1)",
}


def add_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str], block: str | None = None
) -> DataFrame:
    """Add ``below`` (the count of rows with a smaller value), ``total`` and ``value_sum``, all within each group."""
    cumulative_df = scan(
        counts_df,
        group_cols,
        ["value"],
        block=block,
        before={"below": ("sum", "n")},
        totals={"total": ("sum", "n"), "value_sum": ("sum", "n * value")},
    )
    return with_columns(cumulative_df, below="coalesce(below, 0)")


def quantile(level: Fraction) -> str:
    """Build an interpolated quantile aggregate over :func:`add_cumulative_counts`, located with integer arithmetic."""
    scaled_position = f"(total - 1) * {level.numerator}"
    denominator = level.denominator
    lower = f"max(if(below <= {scaled_position} DIV {denominator}, value, NULL))"
    upper = f"max(if(below <= {scaled_position} DIV {denominator} + 1, value, NULL))"
    return f"{lower} + ({upper} - {lower}) * (max({scaled_position} % {denominator}) / {denominator})"


def describe(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    quantile_levels: Mapping[str, Fraction] = QUARTILES,
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row of summary statistics per group. Those the caller does not select are never computed.

    ``std`` has divisor n - 1. ``variance``, ``skew`` and ``kurtosis`` (excess) come from central moments with
    divisor n. ``extra_aggs`` adds aggregates over the value counts. Undefined statistics are null.
    """

    def central_moment(order: int) -> str:
        return f"(sum(n * pow(value - value_sum / total, {order})) / sum(n))"

    variance = f"if(count(*) > 1, {central_moment(2)}, 0D)"
    statistics = {
        "value_count": "sum(n)",
        "distinct_values": "count(*)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean": "if(count(*) > 1, max(value_sum / total), min(value))",
        "variance": variance,
        "std": f"sqrt(try_divide({variance} * sum(n), sum(n) - 1))",
        "skew": f"try_divide({central_moment(3)}, pow({variance}, 1.5))",
        "kurtosis": f"try_divide({central_moment(4)}, pow({variance}, 2)) - 3",
        **{name: quantile(level) for name, level in quantile_levels.items()},
        **(extra_aggs or {}),
    }
    return (
        add_cumulative_counts(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(*exprs(*alias_exprs(statistics)))
    )
