"""Reshape wide tables to long format and build per-column reports, so all columns share one query plan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hearthmark.functions.sql import comma_join, create_literal_df, text_array


def unpivot_features(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    value_type: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns or named expressions to (``id_cols``..., feature, value), keeping nulls."""
    named_exprs = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    if not named_exprs:
        return df.where("false").selectExpr(
            *id_cols, "'' AS feature", f"CAST(NULL AS {value_type}) AS value"
        )
    value_array = f"array({comma_join(f'CAST({expression} AS {value_type})' for expression in named_exprs.values())})"
    # ``unpivot`` generates code per column; ``posexplode`` is one small loop, which the JVM JIT-compiles sooner.
    return df.selectExpr(
        *id_cols, f"posexplode({value_array}) AS (_place, value)"
    ).selectExpr(*id_cols, f"{text_array(named_exprs)}[_place] AS feature", "value")


def values(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    value_type: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot with :func:`unpivot_features` and drop null values."""
    return unpivot_features(df, columns, value_type, id_cols).where("value IS NOT NULL")


def count_by_row(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count as ``n``."""
    return df.groupBy(*df.columns).agg(expr("count(*) AS n"))


def add_missing_features(results: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature missing from ``results``.

    ``results`` is broadcast, so it should have at most one small row per feature.
    """
    feature_names = create_literal_df(
        results.sparkSession, [(name,) for name in features], feature="string"
    )
    return feature_names.join(broadcast(results), "feature", "left")


def rank_report_rows(
    report: DataFrame, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a global row number to a report whose size is bounded by the schema, such as one row per column."""
    return report.selectExpr(
        "*", f"row_number() OVER (ORDER BY {comma_join(order_by)}) AS {rank_col}"
    )
