"""Running aggregates (prefix scans) over ordered groups of any size.

``OVER (PARTITION BY key ORDER BY ...)`` sorts a whole group in one task. This module splits each group into
consecutive blocks and aggregates each block to one row. A window over those partial aggregates computes the
carry-in from preceding blocks, which is prepended to each block as an extra row. The window over the data then
never spans more than one block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from hearthmark.functions.sql import comma_join, with_columns, exprs, partition_by
from hearthmark.operators.skew import salt_count
from hearthmark.session import materialize

# Output column name -> ("sum", "min" or "max", the expression to aggregate).
Aggregates = Mapping[str, tuple[str, str]]

# Pass as ``block`` to use a single plain window when every group is known to be small.
SMALL_GROUPS = ""

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def scan(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *,
    block: str | None = None,
    before: Aggregates | None = None,
    totals: Aggregates | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add aggregates over each group's strictly preceding rows (``before``) and over the whole group (``totals``).

    ``order_by`` lists ascending sort expressions. ``block`` is an expression that is non-decreasing in that order,
    such as a timestamp truncated to the hour. If omitted, range partitioning creates equal-sized blocks, at the
    cost of a sampling pass and a checkpoint. ``before`` aggregates are null on a group's first row. ``tasks`` sets
    the partition count for the blocks and their summaries, and defaults to the session's shuffle partitions.
    """
    before, totals = before or {}, totals or {}
    all_aggs = {**before, **totals}

    def build_window_exprs(
        keys: Sequence[str],
        sort_keys: Sequence[str],
        aggs: Aggregates,
        totals_frame: str,
    ) -> list[str]:
        spec = f"{partition_by(keys)} ORDER BY {comma_join(sort_keys or ['NULL'])}"
        return [
            f"{function}({expr}) OVER ({spec} {_PRECEDING_ROWS_FRAME if name in before else totals_frame}) AS {name}"
            for name, (function, expr) in aggs.items()
        ]

    def maybe_repartition(input_df: DataFrame, *keys: str) -> DataFrame:
        return input_df.repartition(tasks, *keys) if tasks and keys else input_df

    if block == SMALL_GROUPS:
        return df.selectExpr(
            "*", *build_window_exprs(by, order_by, all_aggs, _FULL_PARTITION_FRAME)
        )
    if block is None:
        range_partitioned = df.repartitionByRange(*exprs(*by, *order_by))
        blocks = materialize(
            range_partitioned.withColumn("_block", spark_partition_id())
        )
    else:
        blocks = df.selectExpr("*", f"{block} AS _block")

    block_summaries = (
        maybe_repartition(blocks, *by, "_block")
        .groupBy(*by, "_block")
        .agg(
            *exprs(
                *(
                    f"{function}({expr}) AS {name}"
                    for name, (function, expr) in all_aggs.items()
                )
            )
        )
    )
    merge_aggs = {name: (function, name) for name, (function, _) in all_aggs.items()}
    carry_rows = maybe_repartition(block_summaries, *by).selectExpr(
        *by,
        "_block",
        "false AS _is_data",
        *build_window_exprs(by, ["_block"], merge_aggs, _FULL_PARTITION_FRAME),
    )
    data_rows = blocks.selectExpr(
        "*",
        "true AS _is_data",
        *(f"{expr} AS {name}" for name, (_, expr) in before.items()),
    )
    running_exprs = build_window_exprs(
        [*by, "_block"], ["_is_data", *order_by], merge_aggs, _PRECEDING_ROWS_FRAME
    )
    combined = data_rows.unionByName(carry_rows, allowMissingColumns=True)
    return (
        maybe_repartition(combined, *by, "_block")
        .selectExpr(*df.columns, "_is_data", *running_exprs)
        .where("_is_data")
        .drop("_is_data")
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], salt: str, totals: Aggregates
) -> DataFrame:
    """Add group-level aggregates to every row. ``salt`` is any expression that varies within a group."""
    return scan(
        df,
        by,
        [],
        block=f"pmod(xxhash64({salt}), {salt_count(df.sparkSession)})",
        totals=totals,
    )


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    block: str | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    counted = scan(df, by, order_by, block=block, before={output_col: ("sum", "1L")})
    return with_columns(counted, **{output_col: f"coalesce({output_col}, 0) + 1"})


def with_last_preceding_row(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
    *,
    among: str = "true",
    block: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add a struct of ``order_by`` and ``value_cols`` from the last preceding row matching the ``among`` predicate.

    With the default predicate this is ``lag``. Over a union of events and observations it is an as-of join.
    """
    candidate = f"if({among}, struct({comma_join([*order_by, *value_cols])}), NULL)"
    return scan(
        df,
        by,
        order_by,
        block=block,
        before={output_col: ("max", candidate)},
        tasks=tasks,
    )
