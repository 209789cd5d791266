"""Exact rank correlations without sorting the rows.

A value's rank follows from the counts of smaller values, so ranks are computed on value counts and then
looked up. Each pair of columns is ranked over the rows where both are non-null, and ties get their average
rank. Ranks are centred on zero, which reduces a correlation to three sums.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hearthmark.functions.hashing import SEED, uniform
from hearthmark.functions.sql import (
    comma_join,
    with_columns,
    exprs,
    number_array,
    is_in,
    create_literal_df,
    text_array,
)
from hearthmark.operators import skew
from hearthmark.operators.missing import null_counts
from hearthmark.operators.moments import as_matrix, sum_over_batches
from hearthmark.operators.reshape import unpivot_features, add_missing_features, values
from hearthmark.operators.scan import scan
from hearthmark.session import materialize, run_concurrently

# Maps a record batch to its non-null mask (rows x features) and its ranks (rows x features x subsets).
_RankReader = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def _find_features_with_nulls(df: DataFrame, features: Sequence[str]) -> list[str]:
    return [
        row.feature for row in null_counts(df, features).collect() if row.null_count
    ]


def _compute_centred_ranks(long_df: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Return materialized (feature, value, ranks) with each value's rank in every subset of its feature's rows."""
    subset_indices = range(len(subsets))
    counts_df = long_df.groupBy("feature", "value").agg(
        *exprs(*(f"sum(int({subsets[i]})) AS n{i}" for i in subset_indices))
    )
    cumulative_df = scan(
        counts_df,
        ["feature"],
        ["value"],
        before={f"below{i}": ("sum", f"n{i}") for i in subset_indices},
        totals={f"total{i}": ("sum", f"n{i}") for i in subset_indices},
    )
    rank_exprs = comma_join(
        f"coalesce(below{i}, 0) + (n{i} - total{i}) / 2" for i in subset_indices
    )
    return materialize(
        cumulative_df.selectExpr("feature", "value", f"array({rank_exprs}) AS ranks")
    )


def _split_by_cardinality(
    ranks_df: DataFrame, num_subsets: int
) -> tuple[list[str], list[str]]:
    """Split features into the lowest-cardinality ones whose combined ranks can be broadcast, and the rest.

    Low-cardinality features have very frequent values, such as an area of 0, which would be hot keys in a shuffle.
    """
    cardinalities = sorted(
        (count, feature)
        for feature, count in ranks_df.groupBy("feature").count().collect()
    )
    num_broadcast = sum(
        num_rows * 8 * (num_subsets + 8) <= skew.BROADCAST_BYTES
        for num_rows in accumulate(count for count, _ in cardinalities)
    )
    names = [feature for _, feature in cardinalities]
    return names[:num_broadcast], names[num_broadcast:]


def _build_ranked_pairs(
    df: DataFrame, features: Sequence[str], target: str, subsets: Sequence[str]
) -> DataFrame:
    """Return ``value``, ``target``, their ranks and a flag per subset, for each input row and non-null feature.

    The target is ranked once for all features without nulls, and again over the non-null rows of each other feature.
    All target ranks are attached in a single join before unpivoting.
    """
    flags = [f"in{i}" for i in range(len(subsets))]
    flagged_df = df.where(f"{target} IS NOT NULL").selectExpr(
        *features,
        f"double({target}) AS target",
        *(f"{subset} AS {flag}" for subset, flag in zip(subsets, flags)),
    )
    cols_with_nulls = _find_features_with_nulls(flagged_df, features)
    flagged_df = skew.spread(flagged_df)
    target_subsets = [
        f"{flag} AND {name} IS NOT NULL"
        for name in ("value", *cols_with_nulls)
        for flag in flags
    ]
    target_ranks_df, value_ranks_df = run_concurrently(
        df.sparkSession,
        lambda: skew.broadcast_if_small(
            _compute_centred_ranks(
                values(flagged_df, ["target"], "double", [*flags, *cols_with_nulls]),
                target_subsets,
            )
        ),
        lambda: _compute_centred_ranks(
            values(flagged_df, features, "double", flags), flags
        ),
    )
    ranked_df = flagged_df.join(
        target_ranks_df.selectExpr("value AS target", "ranks AS all_ranks"), "target"
    )
    target_ranks_expr = f"slice(all_ranks, int(array_position({text_array(cols_with_nulls)}, feature)) * {len(flags)} + 1, {len(flags)})"

    def join_value_ranks(
        names: Sequence[str], join_hint: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        lookup_df = value_ranks_df.where(is_in("feature", names)).withColumnRenamed(
            "ranks", "value_ranks"
        )
        long_df = values(ranked_df, names, "double", ["target", "all_ranks", *flags])
        return (
            with_columns(long_df, target_ranks=target_ranks_expr)
            .drop("all_ranks")
            .join(join_hint(lookup_df), ["feature", "value"])
        )

    broadcast_cols, shuffle_cols = _split_by_cardinality(value_ranks_df, len(flags))
    return join_value_ranks(broadcast_cols, broadcast).union(
        join_value_ranks(shuffle_cols, lambda lookup_df: lookup_df)
    )


def _spearman(subset_index: int) -> str:
    """Build the Spearman aggregate for a subset. It is null if either side is constant (all centred ranks are zero)."""

    def sum_products(left: str, right: str) -> str:
        return f"sum(if(in{subset_index}, {left}_ranks[{subset_index}] * {right}_ranks[{subset_index}], 0D))"

    denominator = (
        f"sqrt({sum_products('value', 'value')} * {sum_products('target', 'target')})"
    )
    return f"try_divide({sum_products('value', 'target')}, {denominator})"


def correlate_with(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return (feature, pairs, pearson, spearman) for each feature against ``target``."""
    pearson = (
        "try_divide(covar_pop(value, target), sqrt(var_pop(value) * var_pop(target)))"
    )
    correlations_df = (
        _build_ranked_pairs(df, features, target, ["true"])
        .groupBy("feature")
        .agg(
            *exprs(
                "count(*) AS pairs",
                f"if({_spearman(0)} IS NULL, NULL, {pearson}) AS pearson",
                f"{_spearman(0)} AS spearman",
            )
        )
    )
    return add_missing_features(correlations_df, features).fillna(0, ["pairs"])


def ranking_stability(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    key: str,
    *,
    num_draws: int = 10,
    sample_fraction: float = 0.8,
    top_k: int = 15,
    min_pairs: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Count the random subsamples in which each feature is in the ``top_k`` by absolute Spearman correlation.

    All subsamples share the same two passes over the data.
    """
    subsets = [
        f"{uniform(key, f'draw-{draw}', seed)} < {sample_fraction}"
        for draw in range(num_draws)
    ]
    abs_correlations = comma_join(
        f"if(count_if(in{i}) >= {min_pairs}, abs({_spearman(i)}), NULL)"
        for i in range(num_draws)
    )
    correlations_df = (
        _build_ranked_pairs(df, features, target, [*subsets, "true"])
        .groupBy("feature")
        .agg(
            *exprs(
                f"array({abs_correlations}) AS strengths",
                f"abs({_spearman(num_draws)}) AS full_abs_spearman",
            )
        )
    )
    return (
        add_missing_features(correlations_df, features)
        .selectExpr("*", f"explode(sequence(0, {num_draws - 1})) AS draw")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY draw ORDER BY strengths[draw] DESC, feature) AS place",
        )
        .groupBy("feature")
        .agg(
            *exprs(
                f"int(count_if(place <= {top_k})) AS times_in_top",
                "max(full_abs_spearman) AS full_abs_spearman",
            )
        )
    )


def _attach_ranks(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    ranks_df: DataFrame,
    num_subsets: int,
) -> tuple[DataFrame, _RankReader]:
    """Return a DataFrame of feature arrays and a function that reads the ranks for each of its batches.

    Low-cardinality features use a broadcast lookup. Only the remaining features are joined to their ranks.
    """
    broadcast_cols, shuffle_cols = map(
        sorted, _split_by_cardinality(ranks_df, num_subsets)
    )
    features_df = skew.spread(df.select(key, *features), key)
    values_expr = f"array({comma_join(f'double({name})' for name in features)})"
    if shuffle_cols:
        rank_struct = f"struct(feature, coalesce(ranks, {number_array([0] * num_subsets)}) AS ranks)"
        grouped_ranks = (
            unpivot_features(features_df, shuffle_cols, "double", [key])
            .join(ranks_df, ["feature", "value"], "left")
            .groupBy(key)
        )
        features_df = features_df.join(
            grouped_ranks.agg(
                *exprs(
                    f"flatten(sort_array(collect_list({rank_struct})).ranks) AS ranks"
                )
            ),
            key,
        )

    rank_table = (
        ranks_df.where(is_in("feature", broadcast_cols)).toArrow().sort_by("value")
    )
    tables_by_index = {
        features.index(name): rank_table.filter(pc.field("feature") == name)
        for name in broadcast_cols
    }
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(
        {
            i: (
                table["value"].to_numpy(),
                as_matrix(table["ranks"].combine_chunks(), num_subsets),
            )
            for i, table in tables_by_index.items()
        }
    )

    def read_ranks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        batch_values = as_matrix(batch.column(0), len(features))
        not_null = ~np.isnan(batch_values)
        ranks = np.zeros((*batch_values.shape, num_subsets))
        for i, (sorted_values, rank_rows) in broadcast_ranks.value.items():
            ranks[not_null[:, i], i] = rank_rows[
                np.searchsorted(sorted_values, batch_values[not_null[:, i], i])
            ]
        if shuffle_cols:
            indices = [features.index(name) for name in shuffle_cols]
            ranks[:, indices] = as_matrix(
                batch.column(1), len(shuffle_cols) * num_subsets
            ).reshape(-1, len(shuffle_cols), num_subsets)
        return not_null, ranks

    return (
        features_df.selectExpr(values_expr, *(["ranks"] if shuffle_cols else [])),
        read_ranks,
    )


def rank_correlation_matrix(
    df: DataFrame, features: Sequence[str], key: str
) -> DataFrame:
    """Compute the Spearman correlation of every pair of features. ``key`` must uniquely identify each row.

    Within a pair, a feature's ranks depend on the other feature only through its nulls. Each value is therefore
    ranked once over all rows and once per feature with nulls, and tasks sum the rank products as small matrices.
    """
    names = sorted(features)
    cols_with_nulls = _find_features_with_nulls(df, names)
    subset_indices = [
        cols_with_nulls.index(name) + 1 if name in cols_with_nulls else 0
        for name in names
    ]
    flags = [f"has_{name}" for name in cols_with_nulls]
    flagged_df = df.selectExpr(
        *names, *(f"{name} IS NOT NULL AS has_{name}" for name in cols_with_nulls)
    )
    ranks_df = _compute_centred_ranks(
        values(flagged_df, names, "double", flags), ["true", *flags]
    )
    features_df, read_ranks = _attach_ranks(df, names, key, ranks_df, len(flags) + 1)

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((3, len(names), len(names)))
        for start in range(0, batch.num_rows, 256):
            not_null, ranks = read_ranks(batch.slice(start, 256))
            not_null = not_null.astype(float)
            pairwise_ranks = ranks[:, :, subset_indices]
            total[0] += not_null.T @ not_null
            total[1] += np.einsum("rab,rba->ab", pairwise_ranks, pairwise_ranks)
            total[2] += np.einsum(
                "rab,rab,rb->ab", pairwise_ranks, pairwise_ranks, not_null
            )
        return total

    pair_counts, sum_products, sum_squares = sum_over_batches(
        features_df, (3, len(names), len(names)), compute_batch_sums
    )
    denominator = np.sqrt(sum_squares * sum_squares.T)
    result_rows = [
        (
            names[a],
            names[b],
            int(pair_counts[a, b]),
            sum_products[a, b] / denominator[a, b] if denominator[a, b] else None,
        )
        for a, b in combinations(range(len(names)), 2)
    ]
    return create_literal_df(
        df.sparkSession,
        result_rows,
        feature_a="string",
        feature_b="string",
        pairs="bigint",
        spearman="double",
    )
