"""Test scan counts, partition balance and deduplication of log micro-batches. All log lines are synthetic."""

from collections import Counter

from pyspark.sql import DataFrame

from hearthmark.sources import log
from hearthmark.sources.tables import schema_of
from hearthmark.streaming.runner import with_log_deduplication
from tests.compare import rows
from tests.made_up import timestamp_at


def make_log_batch(spark, lines) -> DataFrame:
    return spark.createDataFrame(lines, schema_of("service_log"))


def collect_deduplicated_rows(
    batch_df: DataFrame,
    folder: str,
    batch_id: int = 0,
    columns: tuple[str, ...] = ("*",),
) -> list[tuple]:
    collected = []
    with_log_deduplication(
        lambda deduplicated_df, _: collected.extend(
            rows(deduplicated_df.selectExpr(*columns))
        ),
        folder,
    )(batch_df, batch_id)
    return collected


def test_micro_batch_is_scanned_once_for_count_and_once_for_shuffle(spark, out):
    rows_read = spark.sparkContext.accumulator(0)
    lines = [(i, "svc", timestamp_at(1000 * i), "{}") for i in range(200)]

    def count_read(line: tuple) -> tuple:
        rows_read.add(1)
        return line

    assert (
        sorted(
            collect_deduplicated_rows(
                make_log_batch(
                    spark, spark.sparkContext.parallelize(lines, 2).map(count_read)
                ),
                out,
            )
        )
        == lines
    )
    assert rows_read.value == 2 * len(lines)


def test_partitioning_balances_timestamp_skew_and_colocates_low_volume_days(
    spark, out, monkeypatch
):
    monkeypatch.setattr(log, "LINES_PER_TASK", 20_000)
    num_tasks = spark.sparkContext.defaultParallelism + 3
    received_at_expr = f"TIMESTAMP_NTZ '{timestamp_at(0)}' + if(id % 2 = 0, 0, id % 60) * INTERVAL '1' DAY AS received_at"
    batch_df = spark.range(20_000 * num_tasks).selectExpr(
        "id AS log_id", received_at_expr
    )
    partition_days = collect_deduplicated_rows(
        batch_df, out, columns=("spark_partition_id()", "dayofyear(received_at)")
    )
    partition_sizes = Counter(partition_id for partition_id, _ in partition_days)
    assert len(partition_sizes) == num_tasks and max(partition_sizes.values()) < 25_000
    assert len(set(partition_days)) < num_tasks + len(
        {day for _, day in partition_days}
    )


def test_deduplication_is_null_safe_and_drops_only_exact_duplicates(spark, out):
    lines = [
        (1, "svc", timestamp_at(0), "{}"),
        (1, "svc", timestamp_at(0), "another line under the same id"),
        (1, "svc", timestamp_at(86_400), "{}"),
        (-2, None, timestamp_at(-3e9), None),
        (3, "svc", None, ""),
        (None, "svc", timestamp_at(3e10), "{}"),
    ]
    assert Counter(
        collect_deduplicated_rows(make_log_batch(spark, 2 * lines), out)
    ) == Counter(lines)


def test_seen_ids_persist_across_empty_batches_and_compaction(spark, out):
    assert collect_deduplicated_rows(make_log_batch(spark, []), out) == []
    lines = [(i, "svc", timestamp_at(i), "{}") for i in range(5)]
    for batch_id, line in enumerate(lines, 1):
        assert collect_deduplicated_rows(
            make_log_batch(spark, lines[:batch_id]), out, batch_id
        ) == [line]
