"""Tests that archives are standard WARC files and every record is indexed. All pages are synthetic."""

import gzip
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from hearthmark.llm import queries, queries_sql
from hearthmark.llm.capture_index import CaptureIndex, read_shards
from hearthmark.llm.urls import url_key
from hearthmark.llm.warc import ArchiveLayout, write_archive
from hearthmark.llm.warc_records import Folder, Record
from tests.compare import assert_tables_equal, rows
from tests.llm.made_up import table

SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "not a\turl\r\nWARC-Type: x", ""),
    (3, "http://a.example/é", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    *((page_id, "http://a.example/same", "é" * 500) for page_id in (-4, 10, 9)),
    *((page_id, "http://a.example/same", "x" * 999) for page_id in (11, 12, 12)),
    (13, "http://b.example/", "long " * 2_000_000),
]


def run_reference_sql(data_dir: str):
    pages = pd.read_parquet(
        Path(data_dir, "pages.parquet"), columns=["page_id", "html"]
    )
    return (
        duckdb.connect()
        .register("pages", pages)
        .sql(queries_sql.ARCHIVE_ROUND_TRIP)
        .to_arrow_table()
    )


def test_round_trip_matches_reference_on_default_dataset(spark, usual):
    assert_tables_equal(
        queries.archive_round_trip(spark, usual).toArrow(), run_reference_sql(usual)
    )


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    table(spark, EDGE_CASE_PAGES, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_tables_equal(
        queries.archive_round_trip(spark, str(tmp_path)).toArrow(),
        run_reference_sql(tmp_path),
    )
    null_id_df = table(spark, [(None, "u", "p" * 1000), (1, "v", "p" * 1000)], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert rows(write_archive(null_id_df).fetch(null_id_df))[0] == (
        None,
        "u",
        "revisit",
        1,
        b"p" * 1000,
    )
    assert rows(write_archive(empty_df).fetch(null_id_df)) == []


@pytest.fixture(scope="module")
def archive(spark):
    urls = [
        f"https://www.site{i % 3}.example/{'hot' if i % 2 else i}" for i in range(600)
    ]
    pages_df = table(
        spark, [(i, url, f"page {i % 500}") for i, url in enumerate(urls)], SCHEMA
    )
    return write_archive(
        pages_df, layout=ArchiveLayout(revisit_bytes=1, file_bytes=9000, block_lines=7)
    )


def test_files_can_be_read_sequentially(archive):
    records, files = [], list(
        Path(archive.folder.removeprefix("file:")).glob("records/*.warc.gz")
    )
    for path in files:
        _, *parts = gzip.decompress(path.read_bytes()).split(b"WARC/1.1")
        records += [Record.parse(b"WARC/1.1" + part) for part in parts]
    type_counts = (
        pd.Series([record.fields["WARC-Type"] for record in records])
        .value_counts()
        .to_dict()
    )
    assert (
        type_counts == {"response": 500, "revisit": 100, "warcinfo": len(files)}
        and len(files) > 16
    )
    digests = {
        record.fields["WARC-Record-ID"]: record.fields.get("WARC-Payload-Digest")
        for record in records
    }
    for record in (
        record for record in records if record.fields["WARC-Type"] == "revisit"
    ):
        assert (
            digests[record.fields["WARC-Refers-To"]]
            == record.fields["WARC-Payload-Digest"]
            and not record.payload
        )


def test_index_lookup_reads_one_directory_and_one_block(spark, archive):
    folder_spy = Mock(wraps=Folder(archive.folder))
    index = CaptureIndex(folder_spy, read_shards(spark, archive.folder))
    assert (
        len(list(index.find(*["example,site0)/hot 303"] * 2))) == 1
        and folder_spy.read_member.call_count == 2
    )
    assert list(index.find("zzz", "zzz")) == list(index.find("", "")) == []


def test_fetches_pages_by_url_prefix(spark, archive):
    prefixes_df = spark.sql(
        "FROM VALUES ('http://site1.example'), ('site1.example/ho'), ('x.example') AS t(url)"
    )
    result_df = archive.fetch_under(prefixes_df).select("page_id", "payload")
    assert rows(result_df) == [
        (i, f"page {i % 500}".encode()) for i in range(1, 600, 3)
    ]


def test_url_key_reverses_host(spark):
    urls = [
        "https://me@www.Example.org:443/A?y=1&x=2#top",
        "http://b.a.example:8080",
        None,
    ]
    keys = spark.range(1).select(*(url_key(lit(url)) for url in urls)).first()
    assert tuple(keys) == ("org,example)/A?x=2&y=1", "example,a,b:8080)/", ")/")
