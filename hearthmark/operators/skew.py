"""Join and top-k operators that keep partitions balanced under data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hearthmark.functions.sql import comma_join, with_columns, exprs
from hearthmark.session import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_SHARE = 20_000


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to distribute a group across all shuffle tasks."""
    return 2 * max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a task count that uses every core and scales with ``rows`` to keep per-task memory bounded.

    The session's shuffle partition count is fixed, and adaptive query execution (AQE) only ever lowers it.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if the input has too few splits to use most of them.

    Larger and streaming inputs are returned unchanged. ``keys`` must be nearly unique. Without keys,
    partitioning is round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.select().rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, *keys)


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``. This triggers a full scan, so materialize it first."""
    variable_size_exprs = [
        f"coalesce(octet_length({name if dtype in ('string', 'binary') else f'to_json({name})'}), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *variable_size_exprs])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size is at most ``BROADCAST_BYTES``."""
    return broadcast(df) if size_in_bytes(df) <= BROADCAST_BYTES else df


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a lookup table of per-key results.

    A small lookup table is broadcast to avoid shuffling ``facts``; a large one uses a shuffle join.
    Materializing it matters in that case too: AQE only splits a hot key if both sides come directly
    from a shuffle, which the output of an aggregation does not.
    """
    return facts.join(broadcast_if_small(materialize(lookup)), list(on), how)


def join_lookup_partitioned(
    facts: DataFrame, lookup: DataFrame, key: str, salt: str, tasks: int
) -> DataFrame:
    """Join ``facts`` to a lookup table of large values using a salted shuffle hash join.

    Each of the ``tasks`` holds only its partition of the lookup table, and no sort is needed. AQE does not split
    skewed keys when the partition count is explicit, so hot keys are bucketed by ``salt`` and their lookup rows
    are replicated to each bucket. This makes an extra pass to count ``facts``, which should be cheap to compute.
    """
    bucket_counts = facts.groupBy(key).agg(
        *exprs(f"ceil(count(*) / {ROWS_PER_SHARE}) AS _shares")
    )
    hot_keys = broadcast(materialize(bucket_counts.where("_shares > 1")))
    num_buckets = "coalesce(_shares, 1L)"

    def salt_and_repartition(rows: DataFrame, bucket_expr: str) -> DataFrame:
        return (
            with_columns(rows.join(hot_keys, key, "left"), _share=bucket_expr)
            .drop("_shares")
            .repartition(tasks, key, "_share")
        )

    replicated_lookup = salt_and_repartition(
        lookup, f"explode(sequence(0L, {num_buckets} - 1))"
    ).hint("shuffle_hash")
    return (
        salt_and_repartition(facts, f"pmod(xxhash64({salt}), {num_buckets})")
        .join(replicated_lookup, [key, "_share"])
        .drop("_share")
    )


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_col: str,
    *,
    drop_copies: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Each task keeps its local top ``k``. These are reduced per salt bucket, so only a few candidates per group
    reach the final ranking. ``drop_copies`` deduplicates rows, and assumes that only exact duplicates tie.
    """

    def rank_and_filter(
        rows: DataFrame, rank_function: str, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        rank_expr = f"{rank_function}() OVER (PARTITION BY {comma_join(keys)} ORDER BY {comma_join(order_by)})"
        return rows.selectExpr("*", f"{rank_expr} AS {output_col}").where(
            f"{output_col} <= {k}"
        )

    salted = df.selectExpr(
        "*", f"spark_partition_id() % {salt_count(df.sparkSession)} AS _heat"
    )
    candidates = rank_and_filter(
        salted, "dense_rank" if drop_copies else "row_number", [*by, "_heat"], "_place"
    ).select(df.columns)
    return rank_and_filter(
        candidates.distinct() if drop_copies else candidates, "row_number", by, rank_col
    )
