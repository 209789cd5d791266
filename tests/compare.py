"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthmark.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a connection with a view for each table in ``data_dir``, whether a single file or a directory of files."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    return connect_duckdb(data_dir).sql(statement).to_arrow_table()


def close(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def _sort_key(value: object) -> tuple:
    if value is None:
        return ()
    if isinstance(value, (list, tuple)):
        return (tuple(map(_sort_key, value)),)
    return (round(value, 5) if isinstance(value, float) else value,)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_columns = sorted(
        table.column_names, key=lambda name: "double" in str(table[name].type)
    )
    rows = sorted(
        table.to_pylist(),
        key=lambda row: _sort_key([row[name] for name in sort_columns]),
    )
    return [tuple(row.values()) for row in rows]


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    mismatches = [
        pair
        for pair in zip(_sorted_rows(actual), _sorted_rows(expected))
        if not close(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"
    assert actual.num_rows == expected.num_rows


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table into pandas for brute-force reference implementations. Infinities become null, as in the library."""
    table = pd.read_parquet(Path(data_dir, f"{name}.parquet"))
    return table.mask(table.isin([math.inf, -math.inf]))


def priced_frame(data_dir: str) -> pd.DataFrame:
    return (
        read_pandas_table(data_dir, "houses")
        .query("sale_price > 0")
        .set_index("house_id")
        .sort_index()
    )


def rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def spearman(left: pd.Series, right: pd.Series) -> float:
    both_non_null = left.notna() & right.notna()
    return left[both_non_null].rank().corr(right[both_non_null].rank())
