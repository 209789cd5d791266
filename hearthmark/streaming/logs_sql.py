"""DuckDB reference queries for the final results of :mod:`hearthmark.streaming.logs`."""

from hearthmark.columns import CONTRACT_TEXT
from hearthmark.plans.common_sql import HOUSES, HTTP_EDGES, LOG
from hearthmark.plans.drift_sql import (
    PSI_SEVERITY,
    MONITORED_NUMERIC_FIELDS,
    drift_test_ctes,
)
from hearthmark.plans.monitoring_sql import TRAFFIC_ALERTS, sliding_quantiles

LOG_INGEST_STREAM = f"""
    WITH {LOG}
    SELECT service, coalesce(ts, received_at)::DATE AS log_date,
           CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
                THEN coalesce(records.event, '(none)') ELSE '(broken)' END AS event,
           count(*) AS lines, count(*) FILTER (received_at > ts + INTERVAL 300 SECOND) AS late_lines
    FROM records GROUP BY 1, 2, 3"""

REQUEST_RATE_STREAM = f"""
    WITH {LOG},
    labelled AS (
        SELECT ts, 'http' AS metric, status::VARCHAR AS label FROM http WHERE status IS NOT NULL
        UNION ALL
        SELECT ts, 'prediction', outcome FROM outcomes)
    SELECT date_trunc('minute', ts) + to_minutes(ahead) AS window_end, metric, label, count(*) AS events,
           count(*) / 300 AS per_second
    FROM labelled, range(1, 6) steps(ahead) WHERE ts IS NOT NULL GROUP BY ALL"""

LATENCY_QUANTILE_STREAM = sliding_quantiles(
    "SELECT ts, durasi_ms AS v FROM http",
    HTTP_EDGES,
    5,
    "requests",
    {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
)

TRAFFIC_ALERT_STREAM = TRAFFIC_ALERTS

HOURLY_DRIFT_STREAM = f"""
    WITH {HOUSES}, {LOG},
    live AS (SELECT *, date_trunc('hour', ts) AS grp FROM production WHERE ts IS NOT NULL),
    {drift_test_ctes(MONITORED_NUMERIC_FIELDS, CONTRACT_TEXT)}
    SELECT grp AS hour_start, feature, live_rows, CASE WHEN live_rows >= 30 THEN psi END AS psi,
           CASE WHEN live_rows >= 30 THEN {PSI_SEVERITY} ELSE 'data_kurang' END AS magnitude
    FROM psi JOIN (SELECT grp, count(*) AS live_rows FROM live GROUP BY grp) USING (grp) WHERE both_known"""
