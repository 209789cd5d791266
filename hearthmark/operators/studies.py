"""Trial analysis for hyperparameter studies. Trials may be arbitrarily skewed towards a single study."""

from pyspark.sql import DataFrame

from hearthmark.functions.scalars import finite_or_null, percent
from hearthmark.functions.sql import comma_join, with_columns, exprs
from hearthmark.operators.scan import scan, with_group_totals, with_row_number
from hearthmark.operators.skew import join_lookup
from hearthmark.operators.splits import FOLDS
from hearthmark.session import materialize
from hearthmark.sources.tables import TRIAL_SETTINGS

# Exclude pruned trials: they stopped after their easiest folds, so their scores are optimistically biased.
SCORED = "trial_state = 'complete' AND rmse_log IS NOT NULL"

_TRIAL = ("trial_id", "study_id", "stage", "trial_no", "rmse_log")


def _get_baseline_trials(trials: DataFrame) -> DataFrame:
    """Return (study_id, baseline) with the score and settings of each study's first scored baseline trial."""
    settings = comma_join(
        f"{finite_or_null(f'settings.{name}')} AS {name}" for name in TRIAL_SETTINGS
    )
    return (
        trials.where(f"stage = 'baseline' AND {SCORED}")
        .groupBy("study_id")
        .agg(
            *exprs(f"min(struct(trial_no, trial_id, rmse_log, {settings})) AS baseline")
        )
    )


def _improvement_pct(score: str) -> str:
    return f"{percent(f'baseline.rmse_log - {score}', 'baseline.rmse_log')} AS improvement_pct"


def compute_convergence(trials: DataFrame) -> DataFrame:
    """Compute the running best score at each scored trial of a stage. Ties do not count as improvements."""
    running_best = scan(
        trials.where(SCORED).select(*_TRIAL),
        ["study_id", "stage"],
        ["trial_no", "trial_id"],
        before={"best": ("min", "struct(rmse_log, trial_no)")},
    )
    improved = "coalesce(rmse_log < best.rmse_log, true)"
    return running_best.selectExpr(
        *_TRIAL,
        "least(rmse_log, best.rmse_log) AS best_so_far",
        f"if({improved}, trial_no, best.trial_no) AS best_trial_no",
        f"{improved} AS improved",
    )


def rank_trials(trials: DataFrame) -> DataFrame:
    """Rank each study's trials across all search stages, filling missing settings from the baseline."""
    completed = join_lookup(
        trials.where(f"stage != 'confirm' AND {SCORED}"),
        _get_baseline_trials(trials),
        ["study_id"],
        "left",
    ).selectExpr(
        *_TRIAL,
        "rmse_log_std",
        *(
            f"coalesce({finite_or_null(f'settings.{name}')}, baseline.{name}) AS {name}"
            for name in TRIAL_SETTINGS
        ),
    )
    return with_row_number(
        completed, ["study_id"], ["rmse_log", "trial_id"], "place"
    ).selectExpr(*_TRIAL, "rmse_log_std", "int(place) AS score_rank", *TRIAL_SETTINGS)


def summarise_search_stages(trials: DataFrame) -> DataFrame:
    """Summarise each search stage's cost and its improvement over the baseline."""
    stages = (
        trials.where("stage != 'confirm'")
        .groupBy("study_id", "stage")
        .agg(
            *exprs(
                "count(*) AS trials",
                f"count_if({SCORED}) AS scored_trials",
                f"min(if({SCORED}, struct(rmse_log, trial_no), NULL)) AS best",
            )
        )
    )
    return stages.join(_get_baseline_trials(trials), "study_id", "left").selectExpr(
        "study_id",
        "stage",
        "trials",
        "scored_trials",
        f"trials * {len(FOLDS)} AS approx_fits",
        "best.rmse_log AS best_rmse_log",
        "best.trial_no AS best_trial_no",
        _improvement_pct("best.rmse_log"),
    )


def confirm(trials: DataFrame) -> DataFrame:
    """Select each study's best finalist on common folds, since the best search score has selection bias."""
    sum_sql = "aggregate(scores, 0D, (sum, score) -> sum + {})"
    finalists = (
        trials.where("stage = 'confirm' AND trial_state = 'complete'")
        .selectExpr(
            "*",
            f"filter(fold_rmse, score -> {finite_or_null('score')} IS NOT NULL) AS scores",
        )
        .selectExpr("*", "array_size(scores) AS folds")
        .where("folds > 0")
    )
    finalists = with_columns(
        finalists, rmse_log_mean=f"{sum_sql.format('score')} / folds"
    )
    finalists = with_columns(
        finalists,
        rmse_log_std=f"sqrt({sum_sql.format('pow(score - rmse_log_mean, 2)')} / folds)",
    )
    score_columns = ["study_id", "trial_no", "folds", "rmse_log_mean", "rmse_log_std"]
    compared = join_lookup(
        finalists, _get_baseline_trials(trials), ["study_id"], "left"
    ).selectExpr(*score_columns, "trial_id", _improvement_pct("rmse_log_mean"))
    aggregates = {
        "winner": (
            "min",
            "struct(round(rmse_log_mean, 9) AS score, trial_no, trial_id)",
        )
    }
    return with_group_totals(
        materialize(compared), ["study_id"], "trial_id", aggregates
    ).selectExpr(
        *score_columns, "trial_id = winner.trial_id AS selected", "improvement_pct"
    )
