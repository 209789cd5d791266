"""DuckDB SQL equivalents of the queries in :mod:`hearthmark.plans.releases`."""

from hearthmark.columns import LEAKAGE_COLUMNS, MODEL_COLUMNS
from hearthmark.plans.common_sql import JSON_NUMBERS, RUNS, SAMPLES, members, quoted

QUALITY_GATE_CHECKS = f"""
    WITH {RUNS},
    tuned AS (
        SELECT run_id FROM ({members("runs", "run_id", "params")}) WHERE starts_with(name, 'hp_') AND kind != 'NULL'),
    checks AS (
        SELECT run_id,
               unnest(['rmse_limit', 'baseline', 'holdout_gap', 'in_contract', 'no_leakage', 'hyperparameters'])
                   AS check_name,
               unnest([cv_rmse_log <= 0.15, cv_rmse_log <= 0.12936,
                       holdout_rmse_log - cv_rmse_log <= 2 * cv_rmse_log_std,
                       len(list_filter(model_columns, lambda c: c IN {quoted(MODEL_COLUMNS)})) = len(model_columns),
                       len(list_filter(model_columns, lambda c: c IN {quoted(LEAKAGE_COLUMNS)})) = 0,
                       run_id IN (SELECT run_id FROM tuned)]) IS TRUE AS passed
        FROM runs)
    SELECT *, bool_and(passed) OVER (PARTITION BY run_id) AS run_passed FROM checks"""

CANDIDATE_VALIDATION = f"""
    WITH {RUNS},
    sets AS (
        SELECT *, list_distinct(coalesce(contract_fields, [])) AS own,
               (SELECT coalesce(list(field), []) FROM field_rules) AS serving
        FROM runs)
    SELECT run_id, list_sort(list_filter(serving, lambda f: NOT list_contains(own, f))) AS missing_fields,
           list_sort(list_filter(own, lambda f: NOT list_contains(serving, f))) AS extra_fields,
           CASE WHEN list_sort(own) != list_sort(serving) THEN 'contract_mismatch'
                WHEN sample_price IS NULL THEN 'no_prediction'
                WHEN sample_price > 0 AND sample_price < 1e8 THEN 'ok' ELSE 'absurd_price' END AS verdict
    FROM sets"""

RUN_TRACKING_RECORDS = f"""
    WITH kept AS (
        SELECT *, 'param' AS role FROM ({members("training_runs", "run_id", "params")}) WHERE kind != 'NULL'
        UNION ALL
        SELECT *, 'metric' FROM ({members("training_runs", "run_id", "metrics")})
        WHERE kind IN {JSON_NUMBERS} OR kind = 'BOOLEAN')
    SELECT run_id, role AS kind, name,
           CASE WHEN kept.kind IN {JSON_NUMBERS} THEN value::DOUBLE
                WHEN kept.kind = 'BOOLEAN' THEN value::BOOLEAN::DOUBLE END AS number_value,
           CASE WHEN kept.kind = 'VARCHAR' THEN value ->> '$' END AS text_value
    FROM kept"""


def _decision_ctes(margin_factor: float, same_contract: bool) -> str:
    return f"""
    {RUNS},
    ordered AS MATERIALIZED (
        SELECT c.*, cv_rmse_log, cv_rmse_log_std, holdout_rmse_log, contract_hash, git_commit,
               row_number() OVER history AS step,
               count(cv_rmse_log) FILTER (verb = 'register') OVER history AS versions,
               CASE WHEN verb = 'register' AND cv_rmse_log IS NOT NULL THEN versions::INT END AS new_version
        FROM (SELECT DISTINCT * FROM registry_commands) c LEFT JOIN runs USING (run_id)
        WINDOW history AS (PARTITION BY c.model_name ORDER BY issued_at, command_id)),
    walk(model_name, step, outcome, champion, previous) AS (
        SELECT DISTINCT model_name, 0::BIGINT, NULL::VARCHAR, NULL::INT, NULL::INT FROM ordered
        UNION ALL
        SELECT model_name, step, verdict,
               CASE WHEN verdict IN ('forced', 'first', 'wins', 'moved') THEN challenger ELSE champion END,
               CASE WHEN verdict IN ('forced', 'first', 'wins', 'moved') THEN champion ELSE previous END
        FROM (
            SELECT c.model_name, c.step, champion, previous, round(held.cv_rmse_log, 5) - c.cv_rmse_log AS gain,
                   CASE c.verb WHEN 'register' THEN c.new_version WHEN 'rollback' THEN previous
                               ELSE c.target_version END AS challenger,
                   CASE WHEN c.new_version IS NOT NULL THEN
                            CASE WHEN c.forced THEN 'forced'
                                 WHEN {same_contract} AND c.contract_hash != held.contract_hash THEN 'other_contract'
                                 WHEN champion IS NULL THEN 'first'
                                 WHEN gain > 0 AND gain > {margin_factor} * coalesce(c.cv_rmse_log_std, 0) THEN 'wins'
                                 WHEN gain > 0 THEN 'within_noise' ELSE 'loses' END
                        WHEN c.verb = 'set_champion' AND c.target_version BETWEEN 1 AND c.versions
                             AND c.target_version IS DISTINCT FROM champion THEN 'moved'
                        WHEN c.verb = 'rollback' AND previous IS NOT NULL THEN 'moved'
                        ELSE 'refused' END AS verdict
            FROM walk JOIN ordered c ON c.model_name = walk.model_name AND c.step = walk.step + 1
            LEFT JOIN ordered held ON held.model_name = walk.model_name AND held.new_version = champion)),
    decisions AS (SELECT * FROM ordered JOIN walk USING (model_name, step))"""


def _policy_backtest_sql(policy: str, margin_factor: float, same_contract: bool) -> str:
    # A margin can end in 5 (a rounding tie), so round its decimal representation rather than the binary double.
    return f"""(
    WITH RECURSIVE {_decision_ctes(margin_factor, same_contract)}
    SELECT '{policy}' AS policy, d.command_id, d.model_name, d.new_version, earlier.champion AS rival_version,
           round(greatest({margin_factor} * d.cv_rmse_log_std, 0)::VARCHAR::DECIMAL(38, 24), 6)::DOUBLE AS margin,
           round((round(rival.cv_rmse_log, 5) - d.cv_rmse_log)::VARCHAR::DECIMAL(38, 24), 6)::DOUBLE AS difference,
           d.outcome, d.outcome IN ('forced', 'first', 'wins') AS promoted
    FROM decisions d JOIN walk earlier ON earlier.model_name = d.model_name AND earlier.step = d.step - 1
    LEFT JOIN ordered rival ON rival.model_name = d.model_name AND rival.new_version = earlier.champion
    WHERE d.new_version IS NOT NULL)"""


DECISIONS = _decision_ctes(0.25, True)

PROMOTION_POLICY_BACKTEST = " UNION ALL ".join(
    [
        _policy_backtest_sql("standard", 0.25, True),
        _policy_backtest_sql("no_margin", 0, True),
        _policy_backtest_sql("any_contract", 0.25, False),
    ]
)

REGISTRY_REPLAY = f"""
    WITH RECURSIVE {DECISIONS}
    SELECT command_id, model_name, outcome, new_version, champion, previous FROM decisions"""

REGISTRY_STATUS = f"""
    WITH RECURSIVE {DECISIONS},
    final AS (SELECT * FROM walk QUALIFY step = max(step) OVER (PARTITION BY model_name))
    SELECT model_name, new_version AS version, run_id, round(cv_rmse_log, 5) AS cv_rmse_log,
           round(holdout_rmse_log, 5) AS holdout_rmse_log, contract_hash, git_commit,
           new_version IS NOT DISTINCT FROM champion AS is_champion,
           new_version IS NOT DISTINCT FROM previous AS is_previous
    FROM ordered JOIN final USING (model_name) WHERE new_version IS NOT NULL"""

SERVING_VERSION_LAG = f"""
    WITH RECURSIVE {DECISIONS}, {SAMPLES},
    moments AS (SELECT * FROM decisions QUALIFY step = max(step) OVER (PARTITION BY model_name, issued_at)),
    served AS (SELECT * FROM samples WHERE metric = 'model_version' AND outcome = '' AND reading IS NOT NULL),
    compared AS (
        SELECT s.*, champion, champion IS NOT NULL AND reading NOT IN (0, champion) AS stale
        FROM served s ASOF LEFT JOIN moments m ON s.model_name = m.model_name AND scraped_at >= issued_at)
    SELECT instance_name, model_name, count(*) AS samples, count(*) FILTER (stale) AS stale_samples,
           min(scraped_at) FILTER (stale) AS first_stale_at, max(scraped_at) FILTER (stale) AS last_stale_at,
           last(reading ORDER BY scraped_at) AS active_version, last(champion ORDER BY scraped_at) AS expected_version,
           last(stale ORDER BY scraped_at) AS needs_switch
    FROM compared GROUP BY instance_name, model_name"""
