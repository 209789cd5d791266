"""Imputation and one-hot encoding, fitted on training data only and applied without access to it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from hearthmark.columns import (
    FULL_FEATURE_LIST,
    LEAK_FREE_FEATURES,
    LEAKAGE_COLUMNS,
    MODEL_COLUMNS,
    REDUCED_FEATURE_LIST,
)
from hearthmark.functions.sql import (
    comma_join,
    with_columns,
    exprs,
    number,
    create_literal_df,
    text,
    text_array,
)
from hearthmark.operators.distribution import MEDIAN, describe
from hearthmark.operators.features import with_broad_features, with_model_columns
from hearthmark.operators.reshape import unpivot_features, count_by_row, values
from hearthmark.operators.scan import with_group_totals, with_row_number
from hearthmark.operators.skew import broadcast_if_small
from hearthmark.session import materialize

# Up to this many categories, an inline array lookup is faster than a join. The encoding is the same either way.
LISTED_CATEGORIES = 64
# Up to this many inputs, a dense vector is cheaper to build than a sparse one. Models are the same either way.
DENSE_INPUTS = 128
# Vectors that are materialized and read repeatedly stay dense only up to this many zeros.
STORED_ZEROS = 16
# A row's scope membership is stored as a bitmask in a single long.
SCOPES_PER_SCAN = 63


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns, with an optional row-wise transform that derives those not stored in the table."""

    columns: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        if leakage_cols := sorted(set(self.columns) & set(LEAKAGE_COLUMNS)):
            raise ValueError(f"known only after the sale: {comma_join(leakage_cols)}")

    def prepared(self, houses: DataFrame) -> DataFrame:
        return self.prepare(houses) if self.prepare else houses


PRODUCTION = FeatureSet(MODEL_COLUMNS, with_model_columns)
REDUCED = FeatureSet(REDUCED_FEATURE_LIST)
FULL = FeatureSet(FULL_FEATURE_LIST)
LEAK_FREE = FeatureSet(LEAK_FREE_FEATURES)
BROAD = FeatureSet(
    (*LEAK_FREE_FEATURES, "total_sf", "total_bath", "total_porch_sf", "qual_x_area"),
    with_broad_features,
)


def count_values_by_scope(
    df: DataFrame, features: Sequence[str], kind: str, scopes: Sequence[str]
) -> DataFrame:
    """Return value counts as (scope, feature, value, n) for the rows matching each of up to 63 predicates.

    Rows are aggregated once by scope bitmask; only the counts are exploded per scope.
    """
    scope_mask = " + ".join(
        f"if({scope}, {1 << bit}L, 0L)" for bit, scope in enumerate(scopes)
    )
    counts = count_by_row(
        values(
            df.selectExpr("*", f"{scope_mask} AS scopes"), features, kind, ["scopes"]
        )
    )
    return (
        counts.selectExpr("*", f"explode(sequence(0, {len(scopes) - 1})) AS scope")
        .where("getbit(scopes, scope) = 1")
        .groupBy("scope", "feature", "value")
        .agg(expr("sum(n) AS n"))
    )


def _split_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    dtypes = dict(df.dtypes)
    categorical_cols = [name for name in columns if dtypes[name] == "string"]
    return [name for name in columns if name not in categorical_cols], categorical_cols


def fit_input_stats(
    df: DataFrame, columns: tuple[str, ...], scopes: Sequence[str] = ("true",)
) -> DataFrame:
    """Return one row per scope and model input: a numeric feature with its median, or a category with a mode flag.

    Category rows also include the ``size`` of their feature's vocabulary.
    """
    keys, (numeric_cols, categorical_cols) = [
        "scope",
        "feature",
    ], _split_columns_by_type(df, columns)
    medians = describe(
        count_values_by_scope(df, numeric_cols, "double", scopes), keys, MEDIAN
    )
    aggs = {"mode": ("min", "struct(-n, value)"), "size": ("sum", "1L")}
    categories = with_group_totals(
        count_values_by_scope(df, categorical_cols, "string", scopes),
        keys,
        "value",
        aggs,
    )
    return categories.selectExpr(
        *keys,
        "value AS category",
        "double(NULL) AS fill_number",
        "value = mode.value AS is_fill",
        "size",
    ).union(medians.selectExpr(*keys, "NULL", "median", "NULL", "NULL"))


def build_input_layout(houses: DataFrame, features: FeatureSet) -> DataFrame:
    """Return the fitted preprocessing as a table indexed in input order: numeric features, then sorted categories."""
    prepared = features.prepared(houses)
    numeric_cols, categorical_cols = _split_columns_by_type(prepared, features.columns)
    stats = fit_input_stats(prepared, features.columns).drop("scope", "size")
    order_by = [
        f"array_position({text_array(numeric_cols + categorical_cols)}, feature)",
        "category",
    ]
    return with_row_number(stats, [], order_by, "place").selectExpr(
        "int(place - 1) AS input_no", *stats.columns
    )


@dataclass(frozen=True)
class Preprocessor:
    """A fitted imputer and one-hot encoder.

    Columns that were entirely null in training are omitted, and unseen categories encode as all zeros.

    ``sizes`` holds each categorical feature's cardinality. Low-cardinality features are listed in ``categories``. The
    rest are encoded by joining to the ``vocabulary`` lookup table of (feature, category, place).
    """

    medians: dict[str, float]
    modes: dict[str, str]
    sizes: dict[str, int]
    categories: dict[str, list[str]]
    vocabulary: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def from_layout(cls, layout: DataFrame, features: FeatureSet) -> "Preprocessor":
        """Restore a preprocessor from the saved output of :func:`build_input_layout`."""
        stats = with_group_totals(
            with_columns(layout, scope="0"),
            ["feature"],
            "category",
            {"size": ("sum", "1L")},
        )
        return _build_preprocessors(stats, features.columns, 1)[0]

    def only(self, columns: Sequence[str]) -> "Preprocessor":
        """Return a preprocessor for just ``columns``. Equivalent to refitting, since columns are fitted independently."""
        stats = (self.medians, self.modes, self.sizes, self.categories)
        high_cardinality_cols = [
            name
            for name in columns
            if name in self.modes and name not in self.categories
        ]
        vocabulary = (
            self.vocabulary.where(col("feature").isin(high_cardinality_cols))
            if high_cardinality_cols
            else None
        )
        return Preprocessor(
            *({name: stat[name] for name in columns if name in stat} for stat in stats),
            vocabulary,
        )

    @property
    def width(self) -> int:
        return len(self.medians) + sum(self.sizes.values())

    @property
    def spans(self) -> dict[str, range]:
        """The range of vector indices occupied by each feature."""
        sizes = dict.fromkeys(self.medians, 1) | self.sizes
        return {
            name: range(end - sizes[name], end)
            for name, end in zip(sizes, accumulate(sizes.values()))
        }

    def encode(self, prepared: DataFrame) -> DataFrame:
        """Add ``inputs``, a struct of imputed ``numbers`` and one ``hot`` index per categorical feature (null if unseen)."""
        df = prepared
        one_hot_indices = []
        spans = self.spans
        for feature, mode in self.modes.items():
            imputed, position = (
                f"coalesce({feature}, {text(mode)})",
                f"_place_{len(one_hot_indices)}",
            )
            if feature in self.categories:
                position = f"nullif(array_position({text_array(self.categories[feature])}, {imputed}), 0)"
            else:
                lookup = self.vocabulary.where(col("feature") == feature).select(
                    "category", "place"
                )
                df = df.join(
                    lookup.toDF("_word", position), expr(f"_word = {imputed}"), "left"
                ).drop("_word")
            one_hot_indices.append(f"{position} + {spans[feature].start - 1}")
        numeric_sql = comma_join(self._filled_numbers)
        fields = f"CAST(array({numeric_sql}) AS ARRAY<DOUBLE>) AS numbers, CAST(array({comma_join(one_hot_indices)}) AS ARRAY<INT>) AS hot"
        return with_columns(df, inputs=f"struct({fields})").drop(
            *(f"_place_{position}" for position in range(len(one_hot_indices)))
        )

    def with_vector(self, prepared: DataFrame) -> DataFrame:
        """Add only ``features``. Narrow vectors that need no join are built directly from the columns, skipping ``inputs``."""
        if self.width > DENSE_INPUTS or len(self.categories) < len(self.modes):
            return self.encode(prepared).select(*prepared.columns, self.vector)
        input_exprs = self._filled_numbers + [
            f"double(coalesce({feature}, {text(mode)}) = {text(category)})"
            for feature, mode in self.modes.items()
            for category in self.categories[feature]
        ]
        array = expr(f"CAST(array({comma_join(input_exprs)}) AS ARRAY<DOUBLE>)")
        return prepared.withColumn("features", array_to_vector(array))

    @property
    def _filled_numbers(self) -> list[str]:
        return [
            f"coalesce(double({feature}), {number(median)})"
            for feature, median in self.medians.items()
        ]

    @property
    def dense(self) -> str:
        """A SQL expression that expands ``inputs`` into a dense array of doubles."""
        segments = ["inputs.numbers"]
        for position, span in enumerate(map(self.spans.get, self.modes)):
            index = f"inputs.hot[{position}]"
            one_hot = f"concat(array_repeat(0D, {index} - {span.start}), array(1D), array_repeat(0D, {span[-1]} - {index}))"
            segments.append(f"coalesce({one_hot}, array_repeat(0D, {len(span)}))")
        return f"concat({comma_join(segments)})"

    @property
    def vector(self) -> Column:
        """``inputs`` as a Spark ML ``features`` vector."""
        use_dense = self.width <= DENSE_INPUTS
        return (
            array_to_vector(expr(self.dense))
            if use_dense
            else sparse_vector(self.width)
        ).alias("features")

    @property
    def stored_vector(self) -> Column:
        """Like ``vector``, but favors sparse storage: each fit reads and checks every stored entry three times, even zeros."""
        num_zeros = self.width - len(self.medians) - len(self.modes)
        return (
            self.vector
            if num_zeros <= STORED_ZEROS
            else sparse_vector(self.width).alias("features")
        )

    def input_names(self, spark: SparkSession) -> DataFrame:
        """Return (input_no, input_name), where the name is a numeric feature's name or 'feature=category'."""
        spans = self.spans
        name_rows = [(spans[feature].start, feature) for feature in self.medians]
        for feature, categories in self.categories.items():
            name_rows += zip(
                spans[feature], (f"{feature}={category}" for category in categories)
            )
        names = create_literal_df(spark, name_rows, input_no="int", input_name="string")
        if self.vocabulary is None:
            return names
        offsets = comma_join(
            f"{text(feature)}, {span.start - 1}" for feature, span in spans.items()
        )
        return names.union(
            self.vocabulary.selectExpr(
                f"int(map({offsets})[feature] + place)",
                "concat(feature, '=', category)",
            )
        )


def sparse_vector(width: int) -> Column:
    """Convert ``inputs`` to a Spark ML sparse vector using a vectorized Arrow UDF."""

    @arrow_udf(VectorUDT())
    def build_vectors(numeric_values: pa.Array, one_hot_indices: pa.Array) -> pa.Array:
        num_rows = len(numeric_values)
        dense, active_indices = (
            array.flatten().to_numpy(zero_copy_only=False).reshape(num_rows, -1)
            for array in (numeric_values, one_hot_indices)
        )
        indices = np.hstack(
            [np.broadcast_to(np.arange(dense.shape[1]), dense.shape), active_indices]
        )
        is_valid = ~np.isnan(indices)
        offsets = pa.array(np.append(0, is_valid.sum(axis=1).cumsum()), pa.int32())
        fields = {
            "type": np.zeros(num_rows, np.int8),
            "size": np.full(num_rows, width, np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, indices[is_valid].astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, np.hstack([dense, np.ones(active_indices.shape)])[is_valid]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return build_vectors("inputs.numbers", "inputs.hot")


def _build_preprocessors(
    inputs: DataFrame, columns: Sequence[str], num_scopes: int
) -> list[Preprocessor]:
    stats = materialize(inputs)
    is_high_cardinality = f"size > {LISTED_CATEGORIES}"
    rows = stats.where(f"is_fill IS NOT false OR NOT {is_high_cardinality}").collect()
    vocabularies = [None] * num_scopes
    if any(row.is_fill and row.size > LISTED_CATEGORIES for row in rows):
        categories = stats.where(is_high_cardinality).select(
            "scope", "feature", "category"
        )
        indexed = broadcast_if_small(
            materialize(
                with_row_number(categories, ["scope", "feature"], ["category"], "place")
            )
        )
        vocabularies = [
            indexed.where(f"scope = {scope}").drop("scope")
            for scope in range(num_scopes)
        ]

    preprocessors = [
        Preprocessor({}, {}, {}, {}, vocabulary) for vocabulary in vocabularies
    ]
    for row in sorted(
        rows, key=lambda row: (row.scope, columns.index(row.feature), row.category)
    ):
        preprocessor = preprocessors[row.scope]
        if row.category is None:
            preprocessor.medians[row.feature] = row.fill_number
        elif row.size <= LISTED_CATEGORIES:
            preprocessor.categories.setdefault(row.feature, []).append(row.category)
        if row.is_fill:
            preprocessor.modes[row.feature], preprocessor.sizes[row.feature] = (
                row.category,
                row.size,
            )
    return preprocessors


def fit_preprocessors(
    houses: DataFrame, features: FeatureSet, scopes: Sequence[str]
) -> list[Preprocessor]:
    """Fit one preprocessor on the rows matching each predicate in ``scopes``, all from the same scan."""
    stats = fit_input_stats(features.prepared(houses), features.columns, scopes)
    return _build_preprocessors(stats, features.columns, len(scopes))


def fit_preprocessor(houses: DataFrame, features: FeatureSet) -> Preprocessor:
    return fit_preprocessors(houses, features, ["true"])[0]


def fit_scaling(houses: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression per feature that imputes the median and standardizes against the imputed training data."""
    counts = materialize(count_by_row(unpivot_features(houses, features, "double")))
    medians = describe(counts.where("value IS NOT NULL"), ["feature"], MEDIAN).select(
        "feature", "median"
    )
    # Values are centered on the median, so imputed nulls contribute zero to both sums.
    moment_aggs = exprs(
        "sum(n * (value - median)) / sum(n) AS lean",
        "sum(n * pow(value - median, 2)) / sum(n) AS square",
    )
    moments = (
        counts.join(broadcast(medians), "feature")
        .groupBy("feature", "median")
        .agg(*moment_aggs)
        .selectExpr(
            "feature",
            "median",
            "median + lean AS mean",
            "sqrt(square - lean * lean) AS deviation",
        )
    )
    scaling_exprs = dict.fromkeys(features, number(None))
    for feature, median, mean, stddev in moments.collect():
        scaling_exprs[feature] = (
            f"(coalesce({feature}, {number(median)}) - {number(mean)}) / {number(stddev or 1)}"
        )
    return scaling_exprs


def fill_from_other_folds(
    df: DataFrame, columns: tuple[str, ...], folds: Sequence[int]
) -> DataFrame:
    """Impute each fold's nulls with the median or mode of the other folds."""
    fill_values = (
        fit_input_stats(df, columns, [f"fold != {fold}" for fold in folds])
        .where("is_fill IS NOT false")
        .groupBy(expr(f"array({comma_join(map(str, folds))})[scope] AS fold"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(feature, struct(fill_number, category)))) AS fills"
            )
        )
    )
    numeric_cols, categorical_cols = _split_columns_by_type(df, columns)
    impute_exprs = {
        **{
            name: f"coalesce({name}, fills['{name}'].fill_number)"
            for name in numeric_cols
        },
        **{
            name: f"coalesce({name}, fills['{name}'].category)"
            for name in categorical_cols
        },
    }
    return with_columns(
        df.join(broadcast(fill_values), "fold", "left"), **impute_exprs
    ).select(df.columns)
