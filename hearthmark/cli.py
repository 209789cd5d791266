"""The command line: ``hearthmark <command> ...``.

Every job is a command, with its docstring as help and its keyword arguments as options. A few more commands
work on folders of CSV or log files and on a registry.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from hearthmark.models.artifact import PriceModel
from hearthmark.models.registry import Registry
from hearthmark.plans import (
    audit,
    calls,
    drift,
    experiments,
    ingest,
    monitoring,
    preparation,
    profiling,
    releases,
    research,
    scoring,
    selection,
    training,
    tuning,
)
from hearthmark.session import build_session
from hearthmark.sources.deliveries import read_lines
from hearthmark.sources.log import log_from_files
from hearthmark.sources.outputs import Snapshot
from hearthmark.sources.tables import read_contract
from hearthmark.streaming import fleet, hot_swap, logs, serving

_JOB_MODULES = (
    ingest,
    audit,
    profiling,
    selection,
    preparation,
    research,
    tuning,
    experiments,
    training,
    scoring,
    calls,
    releases,
    drift,
    monitoring,
    logs,
    fleet,
    serving,
    hot_swap,
)
_MAX_DISPLAY_ROWS = 40

# Runs a command and returns its exit status.
Command = Callable[[SparkSession, argparse.Namespace], int]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions that need only a session and the folder of the tables, and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(function)
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    if annotation is bool:
        how = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is Mapping:
        how = {"type": json.loads, "metavar": "JSON"}
    else:
        how = {"type": (typing.get_args(annotation) or [annotation])[0]}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **how,
    )


def _add_job(parser: argparse.ArgumentParser, job: Callable[..., DataFrame]) -> Command:
    """A keyword argument becomes an option, and one that is a dataclass becomes an option per field.

    If two dataclasses share a field, the options of the later one begin with its name, as in ``--forest-trees``.
    """
    parameters = inspect.signature(job).parameters
    options = [
        parameter
        for parameter in parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--out",
        required="out" in parameters,
        help="the folder for the result and other outputs",
    )
    fields_of: dict[str, list[str]] = {}
    for option in options:
        if dataclasses.is_dataclass(option.default):
            fields = dataclasses.fields(option.default)
            clashes = any(
                field.name in taken for field in fields for taken in fields_of.values()
            )
            fields_of[option.name] = [
                f"{option.name}_{field.name}" if clashes else field.name
                for field in fields
            ]
            for name, field in zip(fields_of[option.name], fields):
                _add_option(
                    parser, name, field.type, getattr(option.default, field.name)
                )
        else:
            _add_option(parser, option.name, option.annotation, option.default)

    def value_of(option: inspect.Parameter, given: Mapping[str, object]) -> object:
        if option.name in fields_of:
            return type(option.default)(
                *(given[name] for name in fields_of[option.name])
            )
        return given[option.name]

    def run(spark: SparkSession, arguments: argparse.Namespace) -> int:
        keywords = {
            option.name: value_of(option, vars(arguments)) for option in options
        }
        result = job(
            spark,
            arguments.data_dir,
            *([arguments.out] if "out" in parameters else []),
            **keywords,
        )
        if arguments.out:
            published = Snapshot(spark, f"{arguments.out}/results/{job.__name__}")
            print(f"result in {published.replace(result)}")
            result = published.read()
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
        return int(
            job is training.train_gate_register
            and result.first().status in training.FAILURES
        )

    return run


def _load_folder(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Check the training CSV files in a folder, and load those that pass and are not loaded yet."""
    lines = read_lines(spark, arguments.folder, "*.csv")
    contract = read_contract(spark, arguments.data_dir)
    ingest.ingest_training_lines(lines, contract, arguments.out).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return 0


def _score_folder(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Price the houses in a folder of CSV files with a saved model."""
    lines = read_lines(spark, arguments.folder, "*.csv")
    contract = read_contract(spark, arguments.data_dir)
    rows = scoring.score_uploads(
        lines, contract, PriceModel.load(spark, arguments.artifact), arguments.out
    )
    rows.groupBy("status").count().show()
    return 0


def _import_log(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Create the table service_log from JSON-lines files that lie in one folder per service."""
    log_from_files(read_lines(spark, arguments.folder)).write.parquet(
        f"{arguments.data_dir}/service_log.parquet"
    )
    return 0


def _versions(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List the newest versions of a model, and name the artifact of its champion."""
    registry = Registry(spark, arguments.registry)
    status = registry.status()
    status.where(status.model_name == arguments.model_name).orderBy(
        status.version.desc()
    ).show(_MAX_DISPLAY_ROWS)
    print(f"champion in {registry.champion_artifact(arguments.model_name)}")
    return 0


def _report_champion_change(decision: Row) -> int:
    print(
        f"{decision.outcome}: champion {decision.champion}, previous {decision.previous}"
    )
    return int(decision.outcome == "refused")


def _rollback(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Make a model's previous champion its champion again."""
    return _report_champion_change(
        Registry(spark, arguments.registry).rollback(arguments.model_name)
    )


def _set_champion(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Make a registered version its model's champion."""
    return _report_champion_change(
        Registry(spark, arguments.registry).set_champion(
            arguments.model_name, arguments.version
        )
    )


_UTILITY_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "load_folder": (_load_folder, ["folder", "data_dir", "out"]),
    "score_folder": (_score_folder, ["folder", "data_dir", "artifact", "out"]),
    "import_log": (_import_log, ["folder", "data_dir"]),
    "versions": (_versions, ["registry", "model_name"]),
    "rollback": (_rollback, ["registry", "model_name"]),
    "set_champion": (_set_champion, ["registry", "model_name", "version"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthmark", description="Jobs of a home valuation service, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command_for(name: str, function: Callable) -> argparse.ArgumentParser:
        about = inspect.getdoc(function).replace("``", "")
        summary = about.splitlines()[0].replace("%", "%%")
        return commands.add_parser(
            name.replace("_", "-"), help=summary, description=about
        )

    for name, job in discover_jobs().items():
        command = command_for(name, job)
        command.set_defaults(run=_add_job(command, job))
    for name, (tool, positionals) in _UTILITY_COMMANDS.items():
        command = command_for(name, tool)
        command.set_defaults(run=tool)
        for positional in positionals:
            command.add_argument(
                positional, type=int if positional == "version" else str
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("hearthmark").setLevel(logging.INFO)
    return arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
