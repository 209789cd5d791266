"""Model releases: quality gates for training runs and champion tracking in the registry."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import DERIVED_FIELDS, LEAKAGE_COLUMNS, PRICE
from hearthmark.functions.documents import json_members, json_value
from hearthmark.functions.sql import (
    comma_join,
    with_columns,
    exprs,
    is_in,
    text,
    text_array,
)
from hearthmark.models.deployments import FILE_VERSION, Rollout
from hearthmark.models.exports import Releases
from hearthmark.models.registry import Registry, mark_champions
from hearthmark.operators.champions import (
    CHANGES,
    STANDARD_POLICY,
    Policy,
    champion_state,
    registered_versions,
    replay,
    with_evidence,
)
from hearthmark.operators.gauges import (
    MODEL_READY,
    MODEL_SCORE,
    TRAINING_ROWS,
    version_lag,
)
from hearthmark.operators.runs import (
    STANDARD_GATE,
    Gate,
    apply_gate,
    validate_candidates,
)
from hearthmark.operators.skew import spread
from hearthmark.session import map_concurrently, materialize, output_folder
from hearthmark.sources.outputs import FileExport, Snapshot
from hearthmark.sources.tables import read_serving_fields, read_table

_CARD_SCORES = ("cv_rmse_log", "cv_rmse_log_std", "holdout_rmse_log")


def _read_commands_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "registry_commands"), read_table(
        spark, data_dir, "training_runs"
    )


def read_releases(
    spark: SparkSession, data_dir: str, registry: str | None = None
) -> Releases:
    """Read releases from ``registry`` (the training job's output folder) if given, otherwise from the input tables."""
    if registry:
        return Registry(spark, registry).releases()
    commands, runs = _read_commands_and_runs(spark, data_dir)
    exports = (
        read_table(spark, data_dir, name)
        for name in ("model_artifacts", "artifact_trees")
    )
    return Releases(replay(with_evidence(commands, runs)), runs, *exports)


def read_rollout(spark: SparkSession, data_dir: str, releases: Releases) -> Rollout:
    return Rollout.of(
        *(
            read_table(spark, data_dir, name)
            for name in ("deployments", "registry_outages")
        ),
        releases,
    )


def quality_gate_checks(
    spark: SparkSession, data_dir: str, *, gate: Gate = STANDARD_GATE
) -> DataFrame:
    """Evaluate every quality gate check for each training run."""
    return apply_gate(
        spread(read_table(spark, data_dir, "training_runs"), "run_id"), gate
    )


def candidate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's model could replace the serving model."""
    return validate_candidates(
        read_table(spark, data_dir, "training_runs"),
        read_serving_fields(spark, data_dir),
    )


def run_tracking_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the parameters and metrics of all runs into ``<out>/tracking``, and return that table."""
    registry = Registry(spark, output_folder(spark, out))
    registry.track(read_table(spark, data_dir, "training_runs"))
    return registry.tracking.read()


def registry_replay(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Apply the command log to the registry in ``out``, and return each command's outcome."""
    decisions = Registry(spark, output_folder(spark, out), policy).submit(
        *_read_commands_and_runs(spark, data_dir)
    )
    return decisions.select(
        "command_id", "model_name", "outcome", "new_version", "champion", "previous"
    )


def registry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all model versions with their metrics and run metadata, flagging the current and previous champions."""
    decisions = materialize(
        replay(with_evidence(*_read_commands_and_runs(spark, data_dir)))
    )
    return mark_champions(registered_versions(decisions), champion_state(decisions))


def serving_version_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each instance served a version other than its model's champion, and whether it still does."""
    decisions = replay(with_evidence(*_read_commands_and_runs(spark, data_dir)))
    return version_lag(read_table(spark, data_dir, "metric_samples"), decisions)


def promotion_policy_backtest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Backtest promotion decisions under ``policy`` as given, without its margin, and without its contract check.

    Each variant tracks its own champions, and no registry is modified. The decisions are published with their
    settings and reasons as ``<out>/policy_backtest``.
    """
    policies = {
        "standard": policy,
        "no_margin": replace(policy, margin_factor=0.0),
        "any_contract": replace(policy, same_contract=False),
    }
    commands = materialize(with_evidence(*_read_commands_and_runs(spark, data_dir)))

    def replay_with_policy(name: str) -> DataFrame:
        return with_columns(replay(commands, policy=policies[name]), policy=text(name))

    columns = [
        "policy",
        "command_id",
        "model_name",
        "new_version",
        "rival_version",
        "margin",
        "difference",
        "outcome",
    ]
    decisions = reduce(
        DataFrame.union, map_concurrently(spark, replay_with_policy, policies)
    ).where("new_version IS NOT NULL")
    snapshot = Snapshot(spark, f"{output_folder(spark, out)}/policy_backtest")
    snapshot.replace(
        decisions.select(*columns, "reason", "margin_factor", "same_contract")
    )
    return snapshot.read().selectExpr(
        *columns, f"{is_in('outcome', CHANGES)} AS promoted"
    )


def _model_cards_to_gauges(cards: DataFrame) -> DataFrame:
    gauges = [(MODEL_READY, "", "ready"), (TRAINING_ROWS, "", "training_rows")]
    gauges += [(MODEL_SCORE, score, score) for score in _CARD_SCORES]
    stack_args = comma_join(
        f"{text(metric)}, {text(name)}, double({column})"
        for metric, name, column in gauges
    )
    return cards.selectExpr(
        "service", f"stack({len(gauges)}, {stack_args}) AS (metric, name, reading)"
    ).dropna()


def model_card(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Build a model card for each service's final serving model, covering its source, training data and metrics.

    ``needs_switch`` flags a served registry version that differs from the champion. Publishes ``model_cards`` as JSON,
    with the target and the run's other metrics, and ``model_gauges``. ``registry`` is the output folder of the
    training job; without it the commands, runs and exports come from the input tables.
    """
    out = output_folder(spark, out)
    releases = read_releases(spark, data_dir, registry)
    rollout = read_rollout(spark, data_dir, releases)
    champions = releases.decisions.groupBy("model_name").agg(
        *exprs("max_by(champion, position) AS champion_version")
    )
    model_columns_expr = "coalesce(model_columns, array())"
    model_metadata = rollout.exports.selectExpr(
        "run_id",
        "coalesce(model_type, 'tidak-diketahui') AS model_type",
        "created_at",
        "coalesce(training_rows, 0) AS training_rows",
        "contract_fields",
        f"sort_array(array_intersect({text_array(DERIVED_FIELDS)}, {model_columns_expr})) AS derived_fields",
        f"sort_array(array_except({text_array(LEAKAGE_COLUMNS)}, {model_columns_expr})) AS leakage_removed",
        *_CARD_SCORES,
        "holdout_rmse_log - cv_rmse_log AS holdout_cv_gap",
        "try_divide(holdout_rmse_log - cv_rmse_log, cv_rmse_log_std) AS gap_in_std",
        "metrics",
    )
    serving_models = read_table(spark, data_dir, "deployments").join(
        rollout.at_the_end(), "service"
    )
    cards = materialize(
        serving_models.join(champions, "model_name", "left")
        .join(model_metadata, "run_id", "left")
        .selectExpr(
            "service",
            "model_version IS NOT NULL AS ready",
            "champion_version",
            f"(model_version > {FILE_VERSION} AND NOT model_version <=> champion_version) IS TRUE AS needs_switch",
            f"CASE model_version > {FILE_VERSION} WHEN true THEN 'registry' WHEN false THEN 'file' END AS loaded_from",
            "model_version",
            *model_metadata.columns,
        )
    )
    numeric_metrics = f"transform_values({json_members('metrics')}, (name, member) -> {json_value('member', 'double')})"
    documents = with_columns(
        cards,
        target=f"if(ready, '{PRICE}', NULL)",
        target_transformation="if(ready, 'log1p', NULL)",
        metrics=f"map_filter({numeric_metrics}, (name, score) -> score IS NOT NULL)",
        metrics_note=json_value(f"{json_members('metrics')}['metrics_note']", "string"),
    )
    FileExport(spark, f"{out}/model_cards", "json").replace(documents)
    Snapshot(spark, f"{out}/model_gauges").replace(_model_cards_to_gauges(cards))
    return cards.drop("metrics")
