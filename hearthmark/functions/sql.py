"""Helpers for building SQL expression strings.

The tables are wide. A SQL string takes a single JVM call, while the same expression built from ``Column``
operators takes one call per node, which adds seconds of overhead across eighty columns.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def exprs(*expressions: str) -> list[Column]:
    return [expr(expression) for expression in expressions]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def comma_join(parts: Iterable[str]) -> str:
    return ", ".join(parts)


def partition_by(keys: Sequence[str]) -> str:
    """Build a window's ``PARTITION BY`` clause, or an empty string if there are no keys."""
    return f"PARTITION BY {comma_join(keys)}" if keys else ""


def text(value: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def number(value: float | None) -> str:
    """Build a SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"{float(value)!r}D"


def text_array(values: Iterable[str]) -> str:
    return f"CAST(array({comma_join(map(text, values))}) AS ARRAY<STRING>)"


def number_array(values: Iterable[float]) -> str:
    return f"CAST(array({comma_join(map(number, values))}) AS ARRAY<DOUBLE>)"


def weight_array(values: Iterable[float]) -> str:
    """Like :func:`number_array`, but encode the values as JSON so the SQL parser sees a single token."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'ARRAY<DOUBLE>')"


def is_in(expression: str, values: Sequence[str]) -> str:
    return f"{expression} IN ({comma_join(map(text, values))})" if values else "false"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the label of the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {text(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else text(otherwise)} END"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], /, **types: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it needs no Python worker."""
    records = json.dumps([dict(zip(types, row, strict=True)) for row in rows])
    schema = f"ARRAY<STRUCT<{comma_join(f'{name}: {data_type}' for name, data_type in types.items())}>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records), schema))
    )
