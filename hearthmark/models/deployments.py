"""Resolve which model each service is serving at any point in time.

A deployment polls for its model at startup and then every ``check_seconds``. Source 'registry' loads only the champion,
and 'file' loads only the local export. Source 'auto' prefers the champion, but falls back permanently to the local
export if no champion can be fetched and no model is loaded yet. Only valid models are loaded. A failed poll, including
one during a registry outage, leaves the current model in place.

State can only change at the first poll after startup, a champion change, or the start or end of an outage, so only
those polls produce rows. They depend only on the registry and the deployments, so calls are independent of each other
regardless of their timestamps.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthmark.functions.sql import with_columns, exprs, case_when
from hearthmark.models.exports import Releases
from hearthmark.operators.champions import champion_changes, registered_versions
from hearthmark.operators.scan import scan, with_last_preceding_row
from hearthmark.operators.skew import broadcast_if_small, estimate_task_count
from hearthmark.session import materialize

# Poll outcomes, matching the labels of the reload counter.
SWITCHED = "sukses"
FAILED = "gagal"
UNCHANGED = "tidak_perlu"
FILE_VERSION, NO_VERSION = 0, -1

# Calls are sorted along with their payloads, which can hold a whole batch of houses.
CALLS_PER_TASK = 50_000
# A champion change fans out to every service using the model, so events far outnumber stored rows.
EVENTS_PER_TASK = 200_000

_LOOK_BLOCK = "look DIV 4096"


def format_model_identity(version: str) -> str:
    """Return a SQL expression for the model identifier used in the log."""
    return f"if({version} = {FILE_VERSION}, 'file', concat('registry:v', {version}))"


def _get_state_changes(
    deployments: DataFrame, outages: DataFrame, champions: DataFrame
) -> DataFrame:
    """Return the net change in open outages and any new champion, per service and poll (``look``)."""
    outage_events = outages.where("ended_at IS NULL OR ended_at > began_at").selectExpr(
        "service", "stack(2, began_at, 1, ended_at, -1) AS (moment, opened)"
    )
    events = (
        with_columns(deployments, moment="started_at")
        .unionByName(
            deployments.join(champions, "model_name"), allowMissingColumns=True
        )
        .unionByName(
            deployments.join(outage_events, "service"), allowMissingColumns=True
        )
        .where("moment <= started_at OR moment > started_at AND check_seconds > 0")
    )
    poll_index = "if(moment <= started_at, 0L, bigint(ceil(CAST(moment - started_at AS DECIMAL(18, 6)) / check_seconds)))"
    indexed = materialize(with_columns(events, look=poll_index))
    partitioned = indexed.repartition(
        estimate_task_count(indexed.sparkSession, indexed.count(), EVENTS_PER_TASK),
        "service",
        "look",
    )
    return partitioned.groupBy(*deployments.columns, "look").agg(
        *exprs("coalesce(sum(opened), 0) AS opened", "max(champion) AS crowned")
    )


def _looks(state_changes: DataFrame) -> DataFrame:
    state_aggs = {"open": ("sum", "opened"), "reigning": ("max", "crowned")}
    running_state = scan(
        materialize(state_changes),
        ["service"],
        ["look"],
        block=_LOOK_BLOCK,
        before=state_aggs,
    )
    failure_conditions = {
        "outage": "coalesce(open, 0) + opened > 0",
        "no_champion": "champion IS NULL",
        "incomplete_artifact": "champion.sound IS NULL",
        "unsound_artifact": "NOT champion.sound",
    }
    polls = with_columns(
        with_columns(running_state, champion="coalesce(crowned, reigning)"),
        obstacle=case_when(failure_conditions),
    )
    candidate = f"""CASE WHEN source != 'file' AND obstacle IS NULL THEN struct(champion.version, champion.run_id)
                       WHEN file_is_sound AND (source = 'file' OR source = 'auto' AND obstacle != 'unsound_artifact')
                       THEN struct({FILE_VERSION} AS version, file_run_id AS run_id) END"""
    candidate_aggs = {
        "first": ("min", "if(offer IS NULL, NULL, struct(look, offer))"),
        "last": (
            "max",
            f"if(offer.version > {FILE_VERSION}, struct(look, offer), NULL)",
        ),
    }
    history = scan(
        materialize(with_columns(polls, offer=candidate)),
        ["service"],
        ["look"],
        block=_LOOK_BLOCK,
        before=candidate_aggs,
    )
    with_previous = with_columns(
        history,
        former=f"if(first.offer.version = {FILE_VERSION}, first.offer, last.offer)",
    )
    should_switch = f"""(offer IS NOT NULL AND (former IS NULL
                    OR least(former.version, offer.version) > {FILE_VERSION} AND former.version != offer.version))"""
    is_unchanged = f"former.version IN ({FILE_VERSION}, offer.version)"
    outcomes = with_columns(
        with_previous,
        reload_outcome=case_when(
            {SWITCHED: should_switch, UNCHANGED: is_unchanged}, FAILED
        ),
    )
    return outcomes.selectExpr(
        "service",
        "model_name",
        "started_at + look * coalesce(check_seconds, 0) * INTERVAL '1' SECOND AS checked_at",
        "champion.version AS champion_version",
        "reload_outcome",
        f"if(reload_outcome = '{FAILED}', if(source = 'file', 'unsound_file', obstacle), NULL) AS reason",
        "former.version AS former_version",
        f"if({should_switch}, offer, former).version AS model_version",
        f"if({should_switch}, offer, former).run_id AS run_id",
    )


@dataclass(frozen=True)
class Rollout:
    """The polls (``looks``) at which a service's model can change, and the inspected ``exports`` they can reference."""

    looks: DataFrame
    exports: DataFrame

    @classmethod
    def of(
        cls, deployments: DataFrame, outages: DataFrame, releases: Releases
    ) -> "Rollout":
        decisions = materialize(
            releases.decisions.join(deployments, "model_name", "semi")
        )
        changes = champion_changes(decisions).selectExpr(
            "model_name", "issued_at", "position", "champion AS version"
        )
        champion_versions = changes.join(
            registered_versions(decisions), ["model_name", "version"]
        )
        exports = materialize(
            releases.inspect(
                champion_versions.select("run_id").union(
                    deployments.select("file_run_id")
                )
            )
        )
        export_validity = broadcast_if_small(exports.select("run_id", "sound"))

        champions = champion_versions.join(
            export_validity, "run_id", "left"
        ).selectExpr(
            "model_name",
            "issued_at AS moment",
            "struct(position, version, run_id, sound) AS champion",
        )
        source_expr = "lower(trim(model_source))"
        with_source = with_columns(
            deployments,
            source=f"if({source_expr} IN ('registry', 'file'), {source_expr}, 'auto')",
        )
        with_file_validity = with_source.join(
            export_validity.toDF("file_run_id", "file_is_sound"), "file_run_id", "left"
        )
        return cls(
            _looks(_get_state_changes(with_file_validity, outages, champions)), exports
        )

    def at_time_of(self, calls: DataFrame, block: str) -> DataFrame:
        """As-of join calls to the latest poll at or before ``called_at``. ``model_version`` is -1 if no model was loaded."""
        state_cols = [
            "model_name",
            "model_version",
            "run_id",
            "champion_version",
            "reload_outcome",
        ]
        polls = self.looks.selectExpr(
            "service", "checked_at AS called_at", "false AS is_call", *state_cols
        )
        events = with_columns(calls, is_call="true").unionByName(
            polls, allowMissingColumns=True
        )
        order_by = ["called_at", "is_call"]
        num_tasks = estimate_task_count(
            calls.sparkSession, calls.count(), CALLS_PER_TASK
        )
        with_poll = with_last_preceding_row(
            events,
            ["service"],
            order_by,
            state_cols,
            "look",
            among="NOT is_call",
            block=block,
            tasks=num_tasks,
        )
        enriched_calls = with_poll.where("is_call").selectExpr(
            *calls.columns, *(f"look.{name}" for name in state_cols)
        )
        return enriched_calls.fillna(NO_VERSION, ["model_version"])

    def at_the_end(self) -> DataFrame:
        """Return the final (service, model_version, run_id) per service, with nulls if it has no model."""
        latest_agg = exprs("max_by(struct(model_version, run_id), checked_at) AS last")
        return (
            self.looks.groupBy("service").agg(*latest_agg).select("service", "last.*")
        )
