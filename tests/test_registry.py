"""Tests for model promotion, rollback and the model registry tables."""

import pytest

from hearthmark.cli import main
from hearthmark.plans import releases, releases_sql
from hearthmark.sources.tables import read_table
from tests.compare import assert_tables_equal, rows, run_sql
from tests.made_up import timestamp_at, row, write_tables

CHAMPION = {"version": 1, "score": 0.124, "contract_hash": "one"}


def write_challenger_runs(data_dir, run_ids: range, part_name: str = "all") -> str:
    """Write training runs and commands that register them in run ID order. Run 0 has the best score."""
    runs = [
        row(
            "training_runs",
            run_id,
            "m",
            timestamp_at(0),
            0.2 - run_id % 5 / 100 if run_id else 0.1,
            0.01,
        )
        for run_id in run_ids
    ]
    commands = [
        row("registry_commands", run_id, "m", timestamp_at(run_id), "register", run_id)
        for run_id in run_ids
    ]
    return write_tables(
        data_dir, part_name, training_runs=runs, registry_commands=commands
    )


def test_run_tracking_is_idempotent(spark, odd, out):
    assert rows(releases.run_tracking_records(spark, odd, out)) == rows(
        releases.run_tracking_records(spark, odd, out)
    )


def test_cli_sets_and_rolls_back_champion(spark, out, tmp_path, capsys):
    runs = [
        row("training_runs", run_id, "m", timestamp_at(0), score)
        for run_id, score in ((11, 0.12), (12, 0.13))
    ]
    commands = [
        row(
            "registry_commands",
            run["run_id"],
            "m",
            timestamp_at(0),
            "register",
            run["run_id"],
        )
        for run in runs
    ]
    releases.registry_replay(
        spark,
        write_tables(tmp_path, training_runs=runs, registry_commands=commands),
        out,
    )
    cli_calls = [
        ["rollback"],
        ["set-champion", "2"],
        ["rollback"],
        ["rollback"],
        ["versions"],
    ]
    assert [main([subcommand, out, "m", *args]) for subcommand, *args in cli_calls] == [
        1,
        0,
        0,
        0,
        0,
    ]
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines[:4] == [
        "refused: champion 1, previous None",
        "moved: champion 2, previous 1",
        "moved: champion 1, previous 2",
        "moved: champion 2, previous 1",
    ]
    assert output_lines[-1].endswith("artifacts/run-12")
