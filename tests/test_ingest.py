"""Test file ingestion and the partitioning of requests into accepted and rejected outputs."""

import hashlib
from pathlib import Path

import pytest

from hearthmark.cli import main
from hearthmark.plans import calls, ingest
from hearthmark.sources.files import FileStore
from hearthmark.sources.outputs import AppendLog, Snapshot
from tests.compare import rows
from tests.made_up import make_csv_files, read_rows


def write_csv_files(folder: Path, *names: str) -> str:
    folder.mkdir(exist_ok=True)
    for name in names:
        Path(folder, Path(name).name).write_text(
            "".join(f"{line}\r\n" for line in make_csv_files()[name]), newline=""
        )
    return str(folder)


def test_accepted_files_are_loaded_exactly_once_with_typed_columns(
    spark, odd, out, monkeypatch
):
    original_create = FileStore.create

    def fail_before_commit(store: FileStore, path: str, content: str = "") -> None:
        if "training_table" in path and path.endswith("_COMMITTED"):
            raise InterruptedError
        original_create(store, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileStore, "create", fail_before_commit)
        ingest.load_training_files(spark, odd, out)
    ingest.load_training_files(spark, odd, out)
    ingest.load_training_files(spark, odd, out)

    loaded_df = AppendLog(spark, f"{out}/training_table").read()
    assert rows(
        loaded_df.select(
            "file_path",
            "house_id",
            "overall_qual",
            "full_bath",
            "mas_vnr_type",
            "sale_price",
        )
    ) == [
        ("train/good.csv", 2, 3, 2, 'Brick, "old"', None),
        ("train/good.csv", 2**53 + 1, 3, 3, "None", 100_000),
        ("train/no_ids.csv", None, 3, 2, 'Brick, "old"', None),
        ("train/no_ids.csv", None, 3, 3, "None", 100_000),
        ("train/reordered.csv", 3, 9, 3, "None", 100_000),
    ]


def test_load_folder_command_ingests_files_incrementally(spark, odd, out, tmp_path):
    for names in (["train/good.csv", "train/prices.csv"], ["train/reordered.csv"]):
        assert (
            main(["load-folder", write_csv_files(tmp_path / "inbox", *names), odd, out])
            == 0
        )
    assert rows(
        AppendLog(spark, f"{out}/training_table").read().select("house_id")
    ) == [(2,), (3,), (2**53 + 1,)]
    verdicts_df = Snapshot(spark, f"{out}/load_report").read().select("verdict")
    assert rows(verdicts_df) == [("accepted",), ("accepted",), ("bad_prices",)]


def test_each_request_is_written_to_exactly_one_outcome_partition(spark, odd, out):
    calls.request_outcome_counts(spark, odd, out)
    accepted_df, rejected_df = (
        spark.read.parquet(f"{out}/calls/outcome={outcome}")
        for outcome in ("accepted", "rejected")
    )
    invalid_ids_df = (
        calls.request_contract_errors(spark, odd).select("call_id").distinct()
    )
    assert rows(rejected_df.select("call_id")) == rows(invalid_ids_df)
    input_rows = sorted(
        (call["call_id"], call["body"]) for call in read_rows(odd, "predict_requests")
    )
    assert rows(accepted_df.union(rejected_df).select("call_id", "body")) == input_rows
