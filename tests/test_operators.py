"""Tests for the core operators against brute-force references, including on skewed data."""

import numpy as np
import pandas as pd
import pytest

from hearthmark.functions.sql import create_literal_df
from hearthmark.operators import skew
from hearthmark.operators.distribution import add_cumulative_counts, describe
from hearthmark.operators.moments import moments
from hearthmark.operators.reshape import count_by_row
from hearthmark.operators.scan import (
    scan,
    with_group_totals,
    with_last_preceding_row,
    with_row_number,
)
from tests.compare import rows


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 0 and some have a null key."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "id",
        "if(id % 3 > 0, 0, nullif(id % 41, 7)) AS key",
        "pmod(xxhash64(id), 997) / 7 - 50 AS value",
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so that small shuffle partitions stay separate, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("block", [None, "id DIV 100", "0"])
def test_scan_matches_window_aggregation(lopsided, uncoalesced, block):
    preceding_aggs = {"count": ("sum", "1L"), "low": ("min", "value")}
    total_aggs = {"high": ("max", "value")}
    preceding_window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    group_window = "OVER (PARTITION BY key)"
    expected_df = lopsided.selectExpr(
        "*",
        f"sum(1) {preceding_window}",
        f"min(value) {preceding_window}",
        f"max(value) {group_window}",
    )
    assert rows(
        scan(
            lopsided,
            ["key"],
            ["id"],
            block=block,
            before=preceding_aggs,
            totals=total_aggs,
        )
    ) == rows(expected_df)


def test_hot_key_is_distributed_across_tasks(lopsided, uncoalesced):
    for result_df in (
        with_row_number(lopsided, ["key"], ["id"], "place", block="id DIV 50"),
        with_group_totals(lopsided, ["key"], "id", {"size": ("sum", "1L")}),
    ):
        result_pdf = result_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toPandas()
        rows_per_task = result_pdf.query("key == 0").task.value_counts()
        assert rows_per_task.max() < 0.4 * rows_per_task.sum()


def test_last_preceding_row_propagates_across_empty_blocks(lopsided):
    result_df = with_last_preceding_row(
        lopsided, [], ["id"], [], "mark", among="id IN (10, 4000)", block="id DIV 7"
    )
    assert rows(result_df.selectExpr("mark.id").groupBy("id").count()) == [
        (None, 11),
        (10, 3990),
        (4000, 1999),
    ]


def test_top_k_deduplicates_rows(spark):
    duplicates_df = spark.range(90_000, numPartitions=3).selectExpr(
        "0 AS key", "if(id % 3 = 0, id, 0) AS id"
    )
    assert rows(
        skew.top_k(duplicates_df, ["key"], ["id"], 3, "place", drop_copies=True)
    ) == [(0, 0, 1), (0, 3, 2), (0, 6, 3)]


def test_cumulative_counts_distribute_close_values_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts_df = session.range(4000).selectExpr(
        "'f' AS feature", "1 + id * 1e-9D AS value", "1L AS n"
    )
    result_pdf = (
        add_cumulative_counts(counts_df, ["feature"])
        .selectExpr("value", "below", "spark_partition_id() AS task")
        .toPandas()
    )
    assert list(result_pdf.sort_values("value").below) == list(range(4000))
    assert result_pdf.task.value_counts().max() <= 2100


def test_top_k_matches_full_sort(lopsided):
    ranked_df = lopsided.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value DESC, id) AS place"
    )
    assert rows(
        skew.top_k(lopsided, ["key"], ["value DESC", "id"], 9, "place")
    ) == rows(ranked_df.where("place <= 9"))


def test_join_lookup_broadcasts_only_below_size_threshold(
    spark, lopsided, monkeypatch, capsys
):
    def get_plan_and_rows():
        joined_df = skew.join_lookup(
            lopsided, lopsided.groupBy("key").count(), ["key"], "left"
        )
        joined_df.explain(extended=True)
        return capsys.readouterr().out, rows(joined_df)

    small_plan, small_rows = get_plan_and_rows()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    large_plan, large_rows = get_plan_and_rows()
    assert "strategy=broadcast" in small_plan and "strategy=broadcast" not in large_plan
    assert small_rows == large_rows
    assert (
        skew.size_in_bytes(
            create_literal_df(
                spark, [("x" * 5000, ["y" * 5000])], a="string", b="array<string>"
            )
        )
        > 10_000
    )


def test_describe_matches_pandas(lopsided):
    non_null_df = lopsided.where("key IS NOT NULL")
    result_pdf = (
        describe(count_by_row(non_null_df.select("key", "value")), ["key"])
        .toPandas()
        .set_index("key")
        .sort_index()
    )
    expected_pdf = non_null_df.toPandas().groupby("key").value.describe()
    columns = [
        "value_count",
        "mean",
        "std",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    ]
    np.testing.assert_allclose(result_pdf[columns], expected_pdf, rtol=1e-9)


def test_moments_are_numerically_stable_with_large_offset(lopsided):
    result = moments(
        lopsided, "array(value + 1e9, double(id), 0.1D)", np.array([1e9, 0, 0.1])
    )
    expected_pdf = pd.DataFrame(lopsided.select("value", "id").collect()).cov(ddof=0)
    np.testing.assert_allclose(result.covariance[:2, :2], expected_pdf, rtol=1e-6)
    assert result.rows == 6000 and not result.covariance[2].any()
