"""DuckDB SQL equivalents of the plans in :mod:`hearthmark.plans.ingest`."""

from hearthmark.columns import CONTRACT_FIELDS, CONTRACT_NUMERIC, FEATURES
from hearthmark.plans.common_sql import (
    LISTINGS,
    RULES,
    is_number,
    comma_separated,
    unpivot_sql,
    quoted,
)

_CELL_CTES = """
    split AS (
        SELECT file_path, line_no, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
               list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                              lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS parts
        FROM csv_lines WHERE line != ''),
    heads AS (
        SELECT file_path, column_name, min(place)::INT AS column_no
        FROM (SELECT file_path, unnest(parts) AS column_name, generate_subscripts(parts, 1) AS place
              FROM split WHERE is_header)
        GROUP BY ALL),
    cells AS (
        SELECT file_path, line_no, column_name, column_no, nullif(nullif(parts[column_no], ''), 'NA') AS cell
        FROM split JOIN heads USING (file_path) WHERE NOT is_header)"""

LOAD_TRAINING_FILES = f"""
    WITH {_CELL_CTES}, {RULES},
    data AS (
        SELECT file_path, line_no, [max(cell) FILTER (column_name = 'house_id')] AS id,
               [list(cell ORDER BY column_no) FILTER (column_name != 'house_id')] AS content,
               count(*) FILTER (column_name = 'sale_price' AND (is_word OR x <= 0)) AS bad_prices,
               count(*) FILTER (column_name IN {quoted(CONTRACT_NUMERIC)}
                                AND (is_word OR x < min_value OR x > max_value)) AS bad_values
        FROM (SELECT *, NOT {is_number("cell")} AS is_word, try_cast(cell AS DOUBLE) AS x FROM cells)
        LEFT JOIN rules ON field = column_name
        GROUP BY file_path, line_no),
    files AS (
        SELECT file_path, bool_or(column_name = 'house_id') AS has_id,
               (21 - count(*) FILTER (column_name IN {quoted((*CONTRACT_FIELDS, "sale_price"))}))::INT AS lacking
        FROM heads WHERE starts_with(file_path, 'train/') GROUP BY file_path),
    counted AS (
        SELECT file_path, count(line_no) AS data_rows, lacking AS missing_columns,
               CASE WHEN has_id THEN count(line_no) - count(DISTINCT id) ELSE 0 END AS repeated_ids,
               count(line_no) - count(DISTINCT content) AS repeated_rows,
               coalesce(sum(bad_prices), 0)::BIGINT AS bad_prices, coalesce(sum(bad_values), 0)::BIGINT AS bad_values
        FROM files LEFT JOIN data USING (file_path) GROUP BY file_path, lacking, has_id)
    SELECT *, CASE WHEN data_rows = 0 THEN 'empty' WHEN missing_columns > 0 THEN 'missing_columns'
                   WHEN repeated_ids > 0 THEN 'repeated_ids' WHEN repeated_rows > 0 THEN 'repeated_rows'
                   WHEN bad_prices > 0 THEN 'bad_prices' WHEN bad_values > 0 THEN 'bad_values'
                   ELSE 'accepted' END AS verdict
    FROM counted"""

CSV_COLUMN_TYPES = f"""
    WITH {_CELL_CTES}
    SELECT file_path, column_no, column_name, count(line_no) - count(cell) AS null_cells,
           count(*) FILTER ({is_number("cell")}) AS number_cells,
           count(*) FILTER (NOT {is_number("cell")}) AS text_cells,
           CASE WHEN text_cells = 0 THEN 'numeric' ELSE 'text' END AS column_type,
           text_cells > 0 AND number_cells > text_cells AS mostly_numeric
    FROM heads LEFT JOIN cells USING (file_path, column_no, column_name)
    GROUP BY file_path, column_no, column_name"""

FILE_FINGERPRINTS = """
    SELECT file_path, count(*) AS lines, sum(strlen(line) + 1)::BIGINT AS content_bytes,
           sha256(string_agg(line || chr(10), '' ORDER BY line_no))[1:12] AS fingerprint
    FROM csv_lines GROUP BY file_path"""

LISTING_BATCH_CHECKPOINT = f"""
    WITH {LISTINGS}, {RULES},
    bad AS (
        SELECT batch_id, count(*) AS cells, list(DISTINCT feature ORDER BY feature) AS fields
        FROM ({unpivot_sql("offers", CONTRACT_NUMERIC, "DOUBLE", "batch_id")}) JOIN rules ON field = feature
        WHERE v < min_value OR v > max_value GROUP BY batch_id),
    repeats AS (
        SELECT batch_id, count(*) AS row_count, count(*) - count(DISTINCT listing_id) AS repeated_ids,
               count(*) - count(DISTINCT row({comma_separated(FEATURES)})) AS repeated_rows
        FROM offers GROUP BY batch_id)
    SELECT repeats.*, coalesce(cells, 0) AS bad_values, coalesce(fields, []) AS bad_fields,
           CASE WHEN repeated_ids > 0 THEN 'repeated_ids' WHEN repeated_rows > 0 THEN 'repeated_rows'
                WHEN cells > 0 THEN 'bad_values' ELSE 'accepted' END AS verdict
    FROM repeats LEFT JOIN bad USING (batch_id)"""
