"""DuckDB SQL equivalents of the plans in :mod:`hearthmark.plans.experiments`."""

from hearthmark.columns import CONTRACT_FIELDS
from hearthmark.plans.common_sql import HOUSES, PRICE_EDGES

_CANDIDATE_KEYS = "experiment_id, scenario, learner"


def _accuracy_metrics_sql(prediction_col: str) -> str:
    return f"""sqrt(avg(log_error ** 2)) AS rmse_log, avg(abs({prediction_col} - sale_price)) AS mae,
               CASE WHEN min(sale_price) < max(sale_price)
                    THEN 1 - avg(({prediction_col} - sale_price) ** 2) / var_pop(sale_price) END AS r2"""


_VALID_PREDICTION_CTES = f"""
    {HOUSES},
    usable AS (
        SELECT p.*, sale_price, greatest(predicted, 0) AS clipped, ln(1 + clipped) - ln(1 + sale_price) AS log_error
        FROM experiment_predictions p JOIN priced USING (house_id) WHERE isfinite(predicted)),
    per_fold AS (
        SELECT {_CANDIDATE_KEYS}, fold, count(*) AS scored_rows, {_accuracy_metrics_sql("predicted")}
        FROM usable WHERE fold >= 1 GROUP BY ALL)"""
_SPLIT_MEMBER_CTES = f"""
    {HOUSES},
    sides AS (
        SELECT DISTINCT experiment_id, CASE WHEN fold = 0 THEN 'holdout' ELSE 'train' END AS side, house_id
        FROM experiment_predictions WHERE fold >= 0)"""

HOLDOUT_CONTAMINATION = f"""
    WITH {_SPLIT_MEMBER_CTES}, known AS (SELECT * FROM sides JOIN homes USING (house_id))
    SELECT h.experiment_id, h.house_id, h.sale_price, count(*) AS train_twins, min(t.house_id) AS first_twin_id,
           min(t.sale_price) FILTER (t.sale_price > 0) AS twin_min_price,
           max(t.sale_price) FILTER (t.sale_price > 0) AS twin_max_price
    FROM known h JOIN known t ON h.experiment_id = t.experiment_id
        AND {" AND ".join(f"h.{field} IS NOT DISTINCT FROM t.{field}" for field in CONTRACT_FIELDS)}
    WHERE h.side = 'holdout' AND t.side = 'train' GROUP BY ALL"""

SPLIT_BALANCE_REPORT = f"""
    WITH {_SPLIT_MEMBER_CTES}
    SELECT experiment_id, side, count(*) AS house_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY experiment_id) AS share_pct,
           count(*) FILTER (places = 2) AS on_both_sides, count(sale_price) AS priced, avg(sale_price) AS mean,
           stddev_samp(sale_price) AS std, min(sale_price) AS min_price, quantile_cont(sale_price, 0.25) AS q1,
           quantile_cont(sale_price, 0.5) AS median, quantile_cont(sale_price, 0.75) AS q3, max(sale_price) AS max_price
    FROM (SELECT *, count(*) OVER (PARTITION BY experiment_id, house_id) AS places FROM sides)
    LEFT JOIN priced USING (house_id) GROUP BY experiment_id, side"""

FOLD_METRICS = f"WITH {_VALID_PREDICTION_CTES} SELECT * FROM per_fold"

MODEL_LEADERBOARD = f"""
    WITH {_VALID_PREDICTION_CTES},
    board AS (
        SELECT {_CANDIDATE_KEYS}, count(*)::INT AS folds, avg(rmse_log) AS rmse_log_mean,
               stddev_samp(rmse_log) AS rmse_log_std, stddev_pop(rmse_log) AS rmse_log_std_pop,
               avg(mae) AS mae_mean, avg(r2) AS r2_mean
        FROM per_fold GROUP BY ALL)
    SELECT b.*,
           row_number() OVER (PARTITION BY b.experiment_id
                              ORDER BY round(b.rmse_log_mean, 9), b.scenario, b.learner)::INT AS score_rank,
           b.rmse_log_mean - a.rmse_log_mean AS diff_vs_a, 100 * diff_vs_a / nullif(a.rmse_log_mean, 0) AS diff_pct
    FROM board b
    LEFT JOIN board a ON a.scenario = 'A' AND a.experiment_id = b.experiment_id AND a.learner = b.learner"""

BLEND_WEIGHT_GRID = f"""
    WITH {_VALID_PREDICTION_CTES},
    blended AS (
        SELECT experiment_id, scenario, fold, w::INT AS boost_tenths, count(*) AS pairs,
               sqrt(avg((w / 10 * a.log_error + (1 - w / 10) * b.log_error) ** 2)) AS error
        FROM usable a JOIN usable b USING (experiment_id, scenario, house_id, fold), range(11) weights(w)
        WHERE a.learner = 'boost' AND b.learner = 'leaf_boost' AND fold >= 1 GROUP BY ALL),
    means AS (
        SELECT experiment_id, scenario, boost_tenths, sum(pairs)::BIGINT AS pairs, avg(error) AS rmse_log_mean,
               stddev_pop(error) AS rmse_log_std
        FROM blended GROUP BY ALL),
    gains AS (
        SELECT m.*, coalesce(100 * (s.rmse_log_mean - m.rmse_log_mean) / nullif(s.rmse_log_mean, 0), 0) AS gain_pct
        FROM means m JOIN means s USING (experiment_id, scenario) WHERE s.boost_tenths = 10),
    best AS (
        SELECT * FROM gains QUALIFY 1 = row_number()
            OVER (PARTITION BY experiment_id, scenario ORDER BY round(rmse_log_mean, 9), boost_tenths DESC))
    SELECT g.*, g.boost_tenths = CASE WHEN best.gain_pct >= 1 THEN best.boost_tenths ELSE 10 END AS chosen
    FROM gains g JOIN best USING (experiment_id, scenario)"""

HOLDOUT_GENERALISATION = f"""
    WITH {_VALID_PREDICTION_CTES},
    held AS (
        SELECT {_CANDIDATE_KEYS}, count(*) AS holdout_rows, {_accuracy_metrics_sql("clipped")},
               avg((abs(clipped - sale_price) / sale_price < 0.1)::INT) AS within_10,
               avg((abs(clipped - sale_price) / sale_price < 0.2)::INT) AS within_20,
               avg((abs(log_error) <= 1.2816 * typical)::INT) AS interval_coverage
        FROM (SELECT *, sqrt(avg(log_error ** 2) OVER (PARTITION BY {_CANDIDATE_KEYS})) AS typical
              FROM usable WHERE fold = 0)
        GROUP BY ALL),
    cv AS (SELECT {_CANDIDATE_KEYS}, avg(rmse_log) AS cv_rmse_log, stddev_pop(rmse_log) AS std FROM per_fold GROUP BY ALL)
    SELECT held.*, cv_rmse_log, rmse_log - cv_rmse_log AS gap, 100 * gap / nullif(cv_rmse_log, 0) AS gap_pct,
           gap / nullif(std, 0) AS gap_in_std
    FROM held LEFT JOIN cv USING ({_CANDIDATE_KEYS})"""

WORST_HOLDOUT_ERRORS = f"""
    WITH {_VALID_PREDICTION_CTES}
    SELECT {_CANDIDATE_KEYS}, measure,
           row_number() OVER (PARTITION BY {_CANDIDATE_KEYS}, measure ORDER BY abs(miss) DESC, house_id)::INT AS error_rank,
           house_id, sale_price, clipped AS predicted_price, clipped - sale_price AS error_usd,
           100 * abs(error_usd) / sale_price AS ape_pct, log_error AS residual_log
    FROM (SELECT *, unnest(['usd', 'log']) AS measure, unnest([clipped - sale_price, log_error]) AS miss
          FROM usable WHERE fold = 0)
    QUALIFY error_rank <= 10"""

RESIDUAL_BINS = f"""
    WITH {_VALID_PREDICTION_CTES}
    SELECT {_CANDIDATE_KEYS}, bin, count(*) AS scored_rows, avg(clipped) AS mean_predicted, avg(sale_price) AS mean_actual,
           avg(residual) AS residual_mean, quantile_cont(residual, 0.5) AS residual_median,
           stddev_samp(residual) AS residual_std, min(residual) AS residual_min, max(residual) AS residual_max
    FROM (SELECT *, sale_price - clipped AS residual,
                 len(list_filter({PRICE_EDGES}, lambda edge: edge < clipped))::INT AS bin
          FROM usable WHERE fold = 0)
    GROUP BY ALL"""
