"""DuckDB SQL equivalents of the study reports in :mod:`hearthmark.plans.tuning`."""

from hearthmark.plans.common_sql import nullify_non_finite, comma_separated
from hearthmark.sources.tables import TRIAL_SETTINGS

_TRIAL_CTES = f"""
    trials AS ({nullify_non_finite("(SELECT *, settings.* FROM tuning_trials)", ("rmse_log", "rmse_log_std", *TRIAL_SETTINGS))}),
    scored AS (SELECT * FROM trials WHERE trial_state = 'complete' AND rmse_log IS NOT NULL),
    base AS (
        SELECT * FROM scored WHERE stage = 'baseline'
        QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY trial_no, trial_id) = 1)"""

SEARCH_CONVERGENCE = f"""
    WITH {_TRIAL_CTES},
    running AS (
        SELECT *, min(rmse_log) OVER so_far AS best_so_far,
               coalesce(rmse_log < min(rmse_log) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                        true) AS improved
        FROM scored WINDOW so_far AS (PARTITION BY study_id, stage ORDER BY trial_no, trial_id))
    SELECT trial_id, study_id, stage, trial_no, rmse_log, best_so_far,
           min(trial_no) OVER (PARTITION BY study_id, stage, best_so_far) AS best_trial_no, improved
    FROM running"""

MASTER_TUNING_LOG = f"""
    WITH {_TRIAL_CTES}
    SELECT t.trial_id, study_id, t.stage, t.trial_no, t.rmse_log, t.rmse_log_std,
           row_number() OVER (PARTITION BY study_id ORDER BY t.rmse_log, t.trial_id)::INT AS score_rank,
           {comma_separated(f"coalesce(t.{name}, base.{name}) AS {name}" for name in TRIAL_SETTINGS)}
    FROM scored t LEFT JOIN base USING (study_id) WHERE t.stage != 'confirm'"""

TUNING_JOURNEY = f"""
    WITH {_TRIAL_CTES},
    stages AS (
        SELECT t.study_id, t.stage, count(*) AS trials, count(s.trial_id) AS scored_trials,
               5 * count(*) AS approx_fits, min(s.rmse_log) AS best_rmse_log,
               first(s.trial_no ORDER BY s.rmse_log NULLS LAST, s.trial_no) AS best_trial_no
        FROM trials t LEFT JOIN scored s ON s.trial_id = t.trial_id WHERE t.stage != 'confirm' GROUP BY ALL)
    SELECT stages.*, 100 * (base.rmse_log - best_rmse_log) / nullif(base.rmse_log, 0) AS improvement_pct
    FROM stages LEFT JOIN base USING (study_id)"""

CONFIRMED_CANDIDATE = f"""
    WITH {_TRIAL_CTES},
    finalists AS (
        SELECT trial_id, study_id, trial_no, count(*)::INT AS folds, avg(score) AS mean, stddev_pop(score) AS std
        FROM (SELECT *, unnest(fold_rmse) AS score FROM trials WHERE stage = 'confirm' AND trial_state = 'complete')
        WHERE isfinite(score) GROUP BY ALL)
    SELECT study_id, f.trial_no, folds, mean AS rmse_log_mean, std AS rmse_log_std,
           row_number() OVER (PARTITION BY study_id ORDER BY round(mean, 9), f.trial_no, f.trial_id) = 1 AS selected,
           100 * (base.rmse_log - mean) / nullif(base.rmse_log, 0) AS improvement_pct
    FROM finalists f LEFT JOIN base USING (study_id)"""
