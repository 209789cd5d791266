"""Common table expressions shared by the DuckDB reference queries.

The queries favour clarity over scalability. They deliberately duplicate the rules and constants, and
import only column definitions from the library.
"""

from collections.abc import Iterable

from hearthmark.columns import CONTRACT_NUMERIC, CONTRACT_TEXT, FEATURE_TYPES


def comma_separated(names: Iterable[str]) -> str:
    return ", ".join(names)


def quoted(names: Iterable[str]) -> str:
    return "[" + comma_separated(f"'{name}'" for name in names) + "]"


def nullify_non_finite(table: str, columns: Iterable[str]) -> str:
    replacements = comma_separated(
        f"CASE WHEN isfinite({column}) THEN {column} + 0 END AS {column}"
        for column in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def unpivot_sql(
    table: str, columns: Iterable[str], data_type: str, id_cols: str = ""
) -> str:
    """Return SQL that unpivots ``columns`` into (``id_cols``..., feature, v) rows, including nulls."""
    casts = comma_separated(f"{column}::{data_type}" for column in columns)
    return f"SELECT {id_cols and id_cols + ','} unnest({quoted(columns)}) AS feature, unnest([{casts}]) AS v FROM {table}"


def names(columns: Iterable[str]) -> str:
    return f"(SELECT unnest({quoted(columns)}) AS feature)"


def is_number(value: str) -> str:
    return rf"regexp_full_match({value}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def members(table: str, keys: str, json_col: str) -> str:
    """Return SQL selecting (``keys``..., name, value, kind) per top-level JSON key, keeping the last if repeated."""
    return f"""
        SELECT {keys}, e.key AS name, e.value, e.type AS kind
        FROM {table}, json_each(CASE WHEN json_valid({json_col})
                                     THEN CASE WHEN json_type({json_col}) = 'OBJECT' THEN {json_col} END END) e
        QUALIFY e.id = max(e.id) OVER (PARTITION BY {keys}, e.key)"""


JSON_NUMBERS = "('UBIGINT', 'BIGINT', 'DOUBLE')"

_DOUBLES = [name for name, data_type in FEATURE_TYPES.items() if data_type == "double"]
HOUSES = f"""
    homes AS ({nullify_non_finite("houses", [*_DOUBLES, "sale_price"])}),
    priced AS (SELECT * FROM homes WHERE sale_price > 0)"""
LISTINGS = f"offers AS ({nullify_non_finite('listings', _DOUBLES)})"
RULES = f"rules AS ({nullify_non_finite('field_rules', ['min_value', 'max_value'])})"
RUNS = f"runs AS ({nullify_non_finite('training_runs', ['cv_rmse_log', 'cv_rmse_log_std', 'holdout_rmse_log', 'sample_price'])})"
SAMPLES = f"samples AS (SELECT DISTINCT * FROM ({nullify_non_finite('metric_samples', ['reading'])}))"

_LOG_STRINGS = (
    "ts",
    "event",
    "request_id",
    "klien",
    "method",
    "path",
    "ke",
    *CONTRACT_TEXT,
)
_LOG_NUMBERS = ("prediksi", "latency_ms", "durasi_ms", *CONTRACT_NUMERIC)
LOG = rf"""
    log_lines AS (SELECT DISTINCT * FROM service_log),
    log_members AS ({members("log_lines", "log_id", "line")}),
    log_values AS (
        SELECT log_id,
            {comma_separated(f"max(value ->> '$') FILTER (name = '{k}' AND kind = 'VARCHAR') AS {k}" for k in _LOG_STRINGS)},
            {comma_separated(f"max(amount) FILTER (name = '{k}' AND isfinite(amount)) AS {k}" for k in _LOG_NUMBERS)},
            max(try_cast(value AS INT)) FILTER (name = 'status' AND kind IN ('UBIGINT', 'BIGINT')) AS status,
            any_value(value) FILTER (name = 'field' AND kind = 'ARRAY') AS field
        FROM (SELECT *, CASE WHEN kind IN {JSON_NUMBERS} THEN value::DOUBLE END AS amount FROM log_members)
        GROUP BY log_id),
    records AS (
        SELECT * REPLACE (CASE WHEN regexp_full_match(ts, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d')
                               THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%S') END AS ts)
        FROM log_lines LEFT JOIN log_values USING (log_id)),
    production AS (SELECT * FROM records WHERE event = 'prediksi' AND coalesce(klien, 'produksi') = 'produksi'),
    http AS (SELECT * FROM records WHERE event = 'http_request' AND path IS DISTINCT FROM '/metrics'),
    outcomes AS (
        SELECT service, ts, 'sukses' AS outcome FROM records WHERE event = 'prediksi'
        UNION ALL
        SELECT service, ts, CASE status WHEN 422 THEN 'ditolak' ELSE 'gagal' END
        FROM http WHERE starts_with(path, '/predict') AND status IN (422, 500))"""

HTTP_EDGES = "[5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000]"
PRICE_EDGES = "[50e3, 100e3, 150e3, 200e3, 250e3, 300e3, 400e3, 500e3, 750e3, 1000e3]"
