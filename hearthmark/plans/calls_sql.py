"""DuckDB reference queries for :mod:`hearthmark.plans.calls`."""

from hearthmark.columns import (
    CONTRACT_FIELDS,
    CONTRACT_NUMERIC,
    CONTRACT_TEXT,
    FEATURE_TYPES,
)
from hearthmark.plans.common_sql import (
    JSON_NUMBERS,
    RULES,
    is_number,
    comma_separated,
    members,
    quoted,
)

_VALIDATION_CTES = f"""
    {RULES},
    bodies AS (
        SELECT *, route = '/predict/batch' AS is_batch,
               coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
        FROM predict_requests),
    envelope AS ({members("(SELECT * FROM bodies WHERE is_batch)", "call_id", "body")}),
    batches AS (
        SELECT call_id, json_extract(value, '$[*]') AS list FROM envelope
        WHERE name = 'houses' AND kind = 'ARRAY' AND json_array_length(value) BETWEEN 1 AND 100),
    items AS (
        SELECT call_id, 1 AS house_no, body::JSON AS item FROM bodies WHERE is_object AND NOT is_batch
        UNION ALL
        SELECT call_id, generate_subscripts(list, 1)::INT, unnest(list) FROM batches),
    sent AS (
        SELECT *, CASE WHEN kind = 'VARCHAR' THEN value ->> '$' END AS word,
               CASE WHEN kind IN {JSON_NUMBERS} THEN value::DOUBLE WHEN {is_number("word")} THEN word::DOUBLE END AS x
        FROM ({members("items", "call_id, house_no", "item")})),
    findings AS (
        SELECT call_id, 0 AS house_no, 'body' AS field, 'json' AS problem FROM bodies WHERE NOT is_object
        UNION ALL
        SELECT call_id, 0, name, 'extra' FROM envelope WHERE name != 'houses'
        UNION ALL
        SELECT call_id, 0, 'houses', 'size' FROM bodies ANTI JOIN batches USING (call_id) WHERE is_object AND is_batch
        UNION ALL
        SELECT call_id, house_no, 'house', 'type' FROM items WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
        UNION ALL
        SELECT call_id, house_no, name, 'extra' FROM sent WHERE name NOT IN {quoted(CONTRACT_FIELDS)}
        UNION ALL
        SELECT i.call_id, i.house_no, field,
               CASE WHEN name IS NULL THEN 'missing'
                    WHEN r.kind = 'text' THEN CASE WHEN list_contains(allowed, word) THEN NULL ELSE 'choice' END
                    WHEN x IS NULL OR r.kind = 'int' AND x != floor(x) THEN 'type'
                    WHEN x < min_value OR x > max_value THEN 'range' END
        FROM items i JOIN rules r ON json_type(item) = 'OBJECT'
        LEFT JOIN sent s ON s.call_id = i.call_id AND s.house_no = i.house_no AND name = field),
    problems AS (SELECT * FROM findings WHERE problem IS NOT NULL)"""

REQUEST_CONTRACT_ERRORS = f"WITH {_VALIDATION_CTES} SELECT * FROM problems"

REQUEST_OUTCOME_COUNTS = f"""
    WITH {_VALIDATION_CTES},
    accepted AS (SELECT call_id, count(*) AS size FROM items ANTI JOIN problems USING (call_id) GROUP BY call_id)
    SELECT service, coalesce(nullif(traffic_source, ''), 'produksi') AS client, count(*) AS calls,
           count(size) AS accepted_calls, count(*) - count(size) AS rejected_calls,
           coalesce(sum(size), 0)::BIGINT AS accepted_houses,
           rejected_calls / (rejected_calls + accepted_houses) AS reject_share
    FROM predict_requests LEFT JOIN accepted USING (call_id) GROUP BY service, client"""

PREPARE_REQUEST_FEATURES = f"""
    WITH {_VALIDATION_CTES},
    typed AS (
        SELECT call_id, house_no,
               {comma_separated(f"(max(x) FILTER (name = '{f}'))::{FEATURE_TYPES[f]} AS {f}" for f in CONTRACT_NUMERIC)},
               {comma_separated(f"max(word) FILTER (name = '{f}') AS {f}" for f in CONTRACT_TEXT)}
        FROM sent ANTI JOIN problems USING (call_id) GROUP BY call_id, house_no)
    SELECT * REPLACE (nullif(bsmt_qual, 'None') AS bsmt_qual), total_bsmt_sf + gr_liv_area AS total_sf,
           full_bath + bsmt_full_bath + (half_bath + bsmt_half_bath) / 2 AS total_bath,
           overall_qual * gr_liv_area AS qual_x_area
    FROM typed"""
