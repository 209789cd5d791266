"""DuckDB SQL equivalents of the queries in :mod:`hearthmark.plans.monitoring`."""

from collections.abc import Mapping

from hearthmark.plans.common_sql import (
    HTTP_EDGES,
    LOG,
    PRICE_EDGES,
    SAMPLES,
    comma_separated,
)

HTTP_REQUEST_COUNTERS = f"""
    WITH {LOG}
    SELECT service, method,
           CASE WHEN path IN ('/', '/health', '/ready', '/model-info', '/model/status', '/predict', '/predict/batch',
                              '/monitoring/drift', '/admin/reload', '/admin/rollback') THEN path
                ELSE 'other' END AS route,
           status, count(*) AS requests, coalesce(sum(durasi_ms), 0) / 1000 AS total_seconds
    FROM http WHERE method IS NOT NULL AND path IS NOT NULL AND status IS NOT NULL GROUP BY ALL"""

METRIC_HISTOGRAMS = f"""
    WITH {LOG},
    observed AS (
        SELECT service, 'http_ms' AS histogram, durasi_ms AS v, {HTTP_EDGES}::DOUBLE[] AS edges FROM http
        UNION ALL
        SELECT service, 'inference_ms', latency_ms, [1, 5, 10, 25, 50, 100, 250, 500]
        FROM records WHERE event = 'prediksi'
        UNION ALL
        SELECT service, 'price_usd', prediksi, {PRICE_EDGES} FROM records WHERE event = 'prediksi')
    SELECT service, histogram, bucket_no, edges[bucket_no] AS upper_edge,
           count(*) FILTER (coalesce(v <= edges[bucket_no], true)) AS cumulative_count
    FROM (SELECT *, unnest(range(1, len(edges) + 2))::INT AS bucket_no FROM observed WHERE v IS NOT NULL)
    GROUP BY ALL"""


def sliding_quantiles(
    source_sql: str,
    edges: str,
    window_minutes: int,
    count_alias: str,
    levels: Mapping[str, float],
) -> str:
    """Build a query that estimates quantiles from histogram buckets over a sliding window.

    ``source_sql`` must select (ts, v) from the CTEs in ``LOG``.
    """

    def quantile_sql(level: float) -> str:
        interpolated = (
            f"low + (high - low) * ({level}::DOUBLE * size - (through - n)) / n"
        )
        return f"first(coalesce({interpolated}, low) ORDER BY bucket) FILTER (through >= {level}::DOUBLE * size)"

    return f"""
    WITH {LOG},
    counts AS (
        SELECT date_trunc('minute', ts) + to_minutes(ahead) AS window_end,
               len(list_filter({edges}, lambda edge: edge < v)) + 1 AS bucket, count(*) AS n
        FROM ({source_sql}), range(1, {window_minutes + 1}) steps(ahead) WHERE ts IS NOT NULL AND v IS NOT NULL GROUP BY ALL),
    running AS (
        SELECT *, list_prepend(0, {edges})[bucket] AS low, ({edges})[bucket] AS high,
               sum(n) OVER (PARTITION BY window_end ORDER BY bucket) AS through,
               sum(n) OVER (PARTITION BY window_end) AS size
        FROM counts)
    SELECT window_end, sum(n)::BIGINT AS {count_alias},
           {comma_separated(f"{quantile_sql(level)} AS {name}" for name, level in levels.items())}
    FROM running GROUP BY window_end"""


PRICE_QUANTILE_SERIES = sliding_quantiles(
    "SELECT ts, prediksi AS v FROM records WHERE event = 'prediksi'",
    PRICE_EDGES,
    30,
    "predictions",
    {"p50_usd": 0.5, "p90_usd": 0.9},
)

REQUEST_TRACE = f"""
    WITH {LOG},
    answered AS (
        SELECT service, request_id, count(*) AS calls, max(status) AS worst_status, max(durasi_ms) AS slowest_ms
        FROM http WHERE method = 'POST' AND path IN ('/predict', '/predict/batch') AND request_id IS NOT NULL
        GROUP BY ALL),
    served AS (
        SELECT service, id AS request_id, count(*) AS made, min(prediksi) AS min_price, max(prediksi) AS max_price
        FROM (SELECT *, unnest(list_distinct([request_id, regexp_replace(request_id, '-[0-9]+$', '')])) AS id
              FROM records WHERE event = 'prediksi')
        GROUP BY service, id),
    refused AS (
        SELECT service, request_id, list_sort(list(DISTINCT entry ->> '$')) AS fields
        FROM (SELECT *, unnest(json_extract(field, '$[*]')) AS entry FROM records WHERE event = 'request_ditolak')
        WHERE json_type(entry) = 'VARCHAR' GROUP BY ALL)
    SELECT answered.*, coalesce(made, 0) AS predictions, min_price, max_price, coalesce(fields, []) AS rejected_fields
    FROM answered LEFT JOIN served USING (service, request_id) LEFT JOIN refused USING (service, request_id)"""

PREDICTIONS_BY_MODEL_VERSION = f"""
    WITH {LOG},
    switches AS (
        SELECT *, CASE WHEN regexp_full_match(ke, 'registry:v[0-9]{{1,9}}') THEN ke[11:]::INT ELSE 0 END AS version
        FROM records WHERE event = 'model_reload_sukses'),
    timeline AS (
        SELECT *, last_value(version IGNORE NULLS) OVER (PARTITION BY service ORDER BY ts, log_id) AS in_service
        FROM (SELECT * FROM production UNION ALL BY NAME SELECT * FROM switches) WHERE ts IS NOT NULL)
    SELECT service, coalesce(in_service, -1) AS model_version, count(*) AS predictions, min(ts) AS first_ts,
           max(ts) AS last_ts, avg(prediksi) AS mean_price, avg(latency_ms) AS mean_latency_ms
    FROM timeline WHERE event = 'prediksi' GROUP BY ALL"""

TRAFFIC_ALERTS = f"""
    WITH {LOG},
    judged AS (
        SELECT service, ts, 'error_share' AS alert, 5 AS threshold, 5 AS minutes,
               coalesce(status BETWEEN 500 AND 599, false) AS bad FROM http
        UNION ALL
        SELECT service, ts, 'slow_p95', 5, 5, durasi_ms > 500 FROM http WHERE durasi_ms IS NOT NULL
        UNION ALL
        SELECT service, ts, 'reject_share', 30, 10, outcome = 'ditolak' FROM outcomes),
    true_ticks AS (
        SELECT service, alert, minutes, time_bucket(INTERVAL 15 SECOND, ts) + to_seconds(15 * ahead) AS tick
        FROM (SELECT *, unnest(range(1, 4 * minutes + 1)) AS ahead FROM judged WHERE ts IS NOT NULL)
        GROUP BY ALL HAVING 100 * count(*) FILTER (bad) > max(threshold) * count(*)),
    islands AS (
        SELECT *, tick - to_seconds(15 * row_number() OVER (PARTITION BY service, alert ORDER BY tick)) AS island
        FROM true_ticks)
    SELECT service, alert, min(tick) AS pending_at, min(tick) + to_minutes(minutes) AS fired_at,
           max(tick) + INTERVAL 15 SECOND AS resolved_at
    FROM islands GROUP BY service, alert, minutes, island HAVING max(tick) >= fired_at"""

MODEL_CHANGE_POINTS = f"""
    WITH {SAMPLES}
    SELECT instance_name, scraped_at AS changed_at, lag(scraped_at) OVER series AS previous_at,
           lag(reading) OVER series AS from_version, reading AS to_version,
           CASE WHEN to_version > from_version THEN 'up' ELSE 'down' END AS direction
    FROM samples WHERE metric = 'model_version' AND outcome = '' AND reading IS NOT NULL
    WINDOW series AS (PARTITION BY instance_name ORDER BY scraped_at) QUALIFY from_version != to_version"""

RELOAD_OUTCOME_COUNTS = f"""
    WITH {SAMPLES}
    SELECT instance_name, outcome, count(*) AS samples,
           coalesce(sum(CASE WHEN reading < earlier THEN reading ELSE reading - earlier END), 0) AS increase,
           count(*) FILTER (reading < earlier) AS resets
    FROM (SELECT *, lag(reading) OVER (PARTITION BY instance_name, outcome ORDER BY scraped_at) AS earlier
          FROM samples WHERE metric = 'model_reload_total' AND reading IS NOT NULL)
    GROUP BY instance_name, outcome"""
