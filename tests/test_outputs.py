"""Tests that output writes are atomic and idempotent."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from hearthmark.functions.sql import create_literal_df
from hearthmark.session import configure, shared_folder
from hearthmark.sources.outputs import (
    DailyTable,
    FileExport,
    AppendLog,
    UpsertTable,
    CompactedAppendLog,
    Snapshot,
)
from hearthmark.streaming.runner import TriggerConfig, run_stream
from tests.compare import rows


def test_append_log_is_idempotent_and_ignores_failed_writes(spark, out):
    append_log = AppendLog(spark, out)
    append_log.append(spark.range(2), batch_id=0)
    append_log.append(spark.range(2), batch_id=0)
    with pytest.raises(Exception, match="lost"):
        append_log.append(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            batch_id=1,
        )
    assert rows(append_log.read()) == [(0,), (1,)]
    append_log.append(spark.range(5, 6), batch_id=1)
    assert rows(append_log.read()) == [(0,), (1,), (5,)]


@pytest.mark.parametrize("form", ["parquet", "json", "csv"])
def test_snapshot_reads_latest_run_and_retains_previous_runs(spark, out, form):
    snapshot = Snapshot(spark, out, form, partition_by=["folder"])
    first_run_path = snapshot.replace(
        create_literal_df(spark, [("old", "a")], word="string", folder="string")
    )
    latest_rows = [(' say "hi", ', "a/b.csv"), ("x", "007")]
    snapshot.replace(
        create_literal_df(spark, latest_rows, word="string", folder="string")
    )
    assert rows(snapshot.read()) == latest_rows
    assert Path(first_run_path).exists()
    snapshot.replace(create_literal_df(spark, [], word="string", folder="string"))
    assert rows(snapshot.read()) == []


def get_scanned_partitions(table: UpsertTable | CompactedAppendLog) -> set[int]:
    return {
        int(re.search(r"/part=(\d+)/", path)[1]) for path in table.read().inputFiles()
    }


def test_upsert_table_keeps_latest_row_per_key_across_compactions(spark, out):
    table = UpsertTable(spark, out, ["key"])
    expected = {}
    table.fan_in = 2
    for step in range(8):
        updates = {step: step, step // 2: step, None: step}
        table.upsert(create_literal_df(spark, updates.items(), key="int", step="int"))
        expected |= updates
        assert dict(table.read().collect()) == expected and table.read().count() == len(
            expected
        )
    assert get_scanned_partitions(table) == {7}


def test_compacted_log_scans_few_partitions_without_rewriting_old_rows(spark, out):
    compacted_log = CompactedAppendLog(spark, out)
    compacted_log.fan_in = 3
    for step in range(13):
        if step == 8:
            with pytest.raises(Exception, match="lost"):
                compacted_log.append(
                    spark.range(1).selectExpr(
                        "if(id = 0, raise_error('lost'), id) AS id"
                    )
                )
        compacted_log.append(create_literal_df(spark, [[step // 2]], id="bigint"))
    assert rows(compacted_log.read()) == [(step // 2,) for step in range(13)]
    assert get_scanned_partitions(compacted_log) == {8, 11, 12}
    assert rows(spark.read.parquet(compacted_log.parts()[11])) == [(4,), (5,), (5,)]


@pytest.mark.parametrize("form", ["json", "csv"])
def test_file_export_exposes_only_last_successful_write_to_external_readers(
    spark, out, form
):
    export = FileExport(spark, f"{out}/result", form)
    export.replace(spark.range(10))
    export.replace(spark.range(10, 12))
    with pytest.raises(Exception, match="lost"):
        export.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert (
        rows(spark.read.load(f"{out}/result", form, "id long", header=True))
        == rows(export.read())
        == [(10,), (11,)]
    )
    assert len(list(Path(out).glob("_runs/result/*/replaced"))) == 1


def test_file_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileExport(spark, str(tmp_path)).replace(spark.range(1))


@pytest.mark.parametrize("keys", [[], ["day", "key"]])
def test_daily_table_compacts_without_data_loss(spark, out, keys):
    table, written_rows = DailyTable(spark, out, "day", keys), []
    table.fan_in = 2
    for batch_id in range(7):
        updates = [(0, batch_id % 3, batch_id), (-1 - batch_id, 0, batch_id)]
        batch_df = create_literal_df(spark, updates, day="int", key="int", step="int")
        for _ in range(2):
            table.add(batch_df, table.days_of(batch_df), batch_id)
        written_rows += updates
    assert rows(table.read()) == sorted(
        {row[:2]: row for row in written_rows}.values() if keys else written_rows
    )
    assert len(table.read([0]).inputFiles()) == 3
    assert (
        rows(table.read([0], batch_id=1)) == [(0, 0, 0), (0, 1, 1)]
        and rows(table.read([77])) == []
    )


def test_configure_preserves_user_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    assert configure(session).conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


def test_long_running_stream_requires_checkpoint_cleanup():
    stream_df = Mock()
    stream_df.sparkSession.conf.get.return_value = "false"
    with pytest.raises(RuntimeError, match="cleanCheckpoints"):
        run_stream(stream_df, print, "unused", TriggerConfig(every="1 minute"))


@pytest.mark.parametrize("kind", [AppendLog, CompactedAppendLog, Snapshot])
def test_reading_missing_output_raises_file_not_found(spark, out, kind):
    with pytest.raises(FileNotFoundError):
        kind(spark, out).read()


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


@pytest.mark.parametrize(
    ("in_use", "moves"),
    [(None, True), ("hdfs://nn/own/1", True), ("hdfs://nn/shared/1", False)],
)
def test_configured_checkpoint_dir_is_used(in_use, moves):
    session = Mock()
    (
        session.conf.get.return_value,
        session.sparkContext.getCheckpointDir.return_value,
    ) = ("hdfs:///shared/", in_use)
    shared_folder(session)
    assert session.sparkContext.setCheckpointDir.called == moves
