"""DuckDB reference queries for the final results of :mod:`hearthmark.streaming.fleet`."""

from hearthmark.plans.common_sql import SAMPLES
from hearthmark.plans.releases_sql import DECISIONS


def _latest_reading_sql(gauge: str) -> str:
    return f"arg_max(reading, scraped_at) FILTER (metric = '{gauge}' AND outcome = '' AND reading IS NOT NULL)"


INSTANCE_STATUS_STREAM = f"""
    WITH {SAMPLES}
    SELECT instance_name, max(scraped_at) AS last_scrape_at, {_latest_reading_sql("up")} AS up,
           {_latest_reading_sql("model_siap")} AS model_ready, {_latest_reading_sql("model_version")} AS model_version,
           {_latest_reading_sql("drift_fitur_bergeser")} AS shifted_features,
           epoch_us(max(scraped_at)) / 1e6 - {_latest_reading_sql("drift_terakhir_unix")} AS drift_age_seconds
    FROM samples GROUP BY instance_name"""

GAUGE_ALERT_STREAM = f"""
    WITH {SAMPLES},
    alerts(metric, alert, minutes) AS (
        VALUES ('up', 'unreachable', 1), ('model_siap', 'model_not_loaded', 2),
               ('drift_fitur_bergeser', 'drift_detected', 15), ('drift_terakhir_unix', 'drift_stale', 30)),
    judged AS (
        SELECT *, coalesce(CASE alert WHEN 'drift_detected' THEN reading > 0
                                      WHEN 'drift_stale' THEN epoch_us(scraped_at) / 1e6 - reading > 86400
                                      ELSE reading = 0 END, false) AS met
        FROM samples JOIN alerts USING (metric) WHERE outcome = ''),
    breaks AS (
        SELECT *, NOT met OR scraped_at > lag(scraped_at) OVER series + INTERVAL 5 MINUTE AS is_break
        FROM judged WINDOW series AS (PARTITION BY instance_name, alert ORDER BY scraped_at)),
    numbered AS (
        SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY instance_name, alert ORDER BY scraped_at) AS run
        FROM breaks QUALIFY met)
    SELECT instance_name, alert, pending_at,
           min(scraped_at) FILTER (scraped_at >= pending_at + to_minutes(minutes)) AS fired_at,
           max(scraped_at) AS last_true_at
    FROM (SELECT *, min(scraped_at) OVER (PARTITION BY instance_name, alert, run) AS pending_at FROM numbered)
    GROUP BY instance_name, alert, pending_at HAVING fired_at IS NOT NULL"""

CHAMPION_STATE_STREAM = f"""
    WITH RECURSIVE {DECISIONS}
    SELECT model_name, count(*) AS commands, count(new_version)::INT AS versions,
           count(*) FILTER (changed) AS champion_changes, last(champion ORDER BY step) AS champion,
           last(previous ORDER BY step) AS previous, max(issued_at) FILTER (changed) AS champion_since
    FROM (SELECT *, outcome IN ('forced', 'first', 'wins', 'moved') AS changed FROM decisions) GROUP BY model_name"""
