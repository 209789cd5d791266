"""Tests that one CLI command can read the table written by another."""

from hearthmark.llm.__main__ import main
from tests.compare import rows
from tests.llm.test_warc_scan import OK_STATUS_LINE, member


def test_extracts_page_text_from_scanned_warc_archive(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        member("response", "//a/", OK_STATUS_LINE + b"\r\n<nav>menu</nav><p>story")
    )
    main(["scan-archives", str(tmp_path), "--out", f"{tmp_path}/tables/pages.parquet"])
    main(["page-texts", f"{tmp_path}/tables", "--out", f"{tmp_path}/texts"])
    assert rows(spark.read.parquet(f"{tmp_path}/texts").select("url", "text")) == [
        ("//a/", "story")
    ]
