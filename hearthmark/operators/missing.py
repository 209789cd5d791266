"""Missing value analysis: null counts, co-occurrence and completeness."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmark.functions.scalars import percent
from hearthmark.functions.sql import (
    comma_join,
    with_columns,
    exprs,
    is_in,
    text,
    text_array,
)
from hearthmark.operators.reshape import (
    unpivot_features,
    rank_report_rows,
    count_by_row,
)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (feature, null_count, row_count) for each column, using a single aggregation."""
    totals = df.selectExpr(
        "count(*) AS row_count", *(f"count({name}) AS {name}" for name in columns)
    )
    return unpivot_features(totals, columns, "bigint", ["row_count"]).selectExpr(
        "feature", "row_count - value AS null_count", "row_count"
    )


def summarise_missing_values(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank columns with nulls by descending null count. Nulls with a catalog ``na_meaning`` are structural."""
    annotated_counts = (
        null_counts(df, df.columns)
        .where("null_count > 0")
        .join(catalog, "feature", "left")
    )
    report = annotated_counts.selectExpr(
        "feature AS column_name",
        "null_count",
        f"{percent('null_count', 'row_count')} AS null_pct",
        "na_meaning",
        "if(na_meaning IS NULL, 'to_check', 'structural') AS kind",
    )
    return rank_report_rows(report, ["null_count DESC", "column_name"], "null_rank")


def count_joint_nulls(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count null co-occurrences for each pair of features.

    Rows are first grouped by null pattern. Summing the patterns in which a feature is null gives its row of
    the co-occurrence matrix, without exploding each input row into feature pairs.
    """
    names = sorted(features)
    null_flags = comma_join(f"if({name} IS NULL, '1', '0')" for name in names)
    patterns = count_by_row(
        df.selectExpr(f"concat({null_flags}) AS pattern")
    ).selectExpr("n", "split(pattern, '') AS marks")
    sum_exprs = comma_join(
        f"sum(if(marks[{i}] = '1', n, 0))" for i in range(len(names))
    )
    matrix = (
        patterns.selectExpr("*", "posexplode(marks) AS (a, mark)")
        .where("mark = '1'")
        .groupBy("a")
        .agg(*exprs("sum(n) AS nulls_a", f"array({sum_exprs}) AS together"))
        .selectExpr("a", "nulls_a", "posexplode(together) AS (b, nulls_both)")
        .selectExpr("*", "max(nulls_both) OVER (PARTITION BY b) AS nulls_b")
    )
    return matrix.where("a < b AND nulls_both > 0").selectExpr(
        f"{text_array(names)}[a] AS feature_a",
        f"{text_array(names)}[b] AS feature_b",
        "nulls_a",
        "nulls_b",
        "nulls_both",
        "nulls_a = nulls_both AND nulls_b = nulls_both AS always_together",
    )


def group_completeness(
    df: DataFrame, catalog: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count nulls and complete rows for each catalog feature group and for all features combined."""
    group_by_feature = dict(
        catalog.where(is_in("feature", features))
        .select("feature", "feature_group")
        .collect()
    )
    groups = defaultdict(list)
    for feature in features:
        groups[group_by_feature.get(feature, "(unlisted)")].append(feature)

    null_count_exprs = (
        " + ".join(f"int({column} IS NULL)" for column in columns)
        for columns in groups.values()
    )
    row_nulls = df.selectExpr(
        *(f"{null_count} AS gaps{i}" for i, null_count in enumerate(null_count_exprs))
    )
    group_specs = [
        *zip(groups, map(len, groups.values()), row_nulls.columns),
        ("(all)", len(features), " + ".join(row_nulls.columns)),
    ]
    summary_exprs = comma_join(
        f"""struct({text(group)} AS feature_group, {feature_count} AS features,
                   coalesce(sum({null_count}), 0) AS null_cells, count_if({null_count} = 0) AS complete_houses)"""
        for group, feature_count, null_count in group_specs
    )
    report = row_nulls.selectExpr(
        "count(*) AS row_count", f"array({summary_exprs}) AS summaries"
    )
    return with_columns(
        report.selectExpr("row_count", "inline(summaries)"),
        complete_pct=percent("complete_houses", "row_count"),
    ).drop("row_count")
