"""Model families. Each learner fits a training set and returns a price model."""

import math
import threading
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p

from hearthmark.columns import HOUSE_ID, PRICE
from hearthmark.functions.hashing import SEED
from hearthmark.functions.prices import to_dollars, to_log
from hearthmark.functions.sql import with_columns, number, weight_array
from hearthmark.models import memory
from hearthmark.models.forest import ForestModel, Growth, learn_bins
from hearthmark.models.linear import solve
from hearthmark.models.preprocessing import FeatureSet, Preprocessor, fit_preprocessor
from hearthmark.operators.moments import SparseMoments, sparse_moments
from hearthmark.session import map_concurrently, materialize, output_folder

# Tree training runs many short stages. Smaller tasks are not worth their overhead; larger ones strain the cache.
_LEAST_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 250_000
_USUAL_TASKS = 64
# Per-row cache overhead for the label and latest errors, on top of four bytes per input.
_BYTES_PER_ROW = 220


def training_tasks(rows: int, num_sets: int = 1) -> int:
    """Derive the partition count from the row count, never the cluster size, because Spark ML samples per partition.

    When ``num_sets`` training sets are fitted concurrently they share the cluster, so each gets fewer, larger tasks.
    """
    target_tasks = math.ceil(rows / (num_sets * _LEAST_ROWS_PER_TASK))
    return max(min(target_tasks, _USUAL_TASKS), math.ceil(rows / _MOST_ROWS_PER_TASK))


def materialize_for_training(houses: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized houses and their row count. Raise ``ValueError`` if there are none."""
    materialized = materialize(houses)
    if not (rows := materialized.count()):
        raise ValueError("there are no priced houses to learn from")
    return materialized, rows


class TrainingSet:
    """Houses with known prices, encoded by a preprocessor fitted on the same rows.

    ``rows`` is their row count, or that of their source table, if the caller already has it.
    ``num_sets`` is the number of training sets fitted concurrently.
    """

    def __init__(
        self,
        houses: DataFrame,
        features: FeatureSet,
        preprocessor: Preprocessor | None = None,
        rows: int | None = None,
        num_sets: int = 1,
    ) -> None:
        self.features = features
        self._size = rows
        self._sets = num_sets
        self.preprocessor = preprocessor or fit_preprocessor(houses, features)
        self._rows = self.preprocessor.encode(features.prepared(houses)).select(
            HOUSE_ID, "inputs", PRICE
        )
        self._lock = threading.Lock()
        self._moments: SparseMoments | None = None
        self._vectors: DataFrame | None = None

    def encode(self, houses: DataFrame) -> DataFrame:
        """Add the ``inputs`` struct and ``features`` vector expected by models fitted on this set."""
        return self.preprocessor.encode(self.features.prepared(houses)).select(
            "*", self.preprocessor.vector
        )

    def moments(self) -> SparseMoments:
        """Return the moments of (log price, price, inputs), computed in one pass and shared by all linear learners."""
        with self._lock:
            if self._moments is None:
                numeric_expr = f"concat(array(log1p({PRICE}), {PRICE}), inputs.numbers)"
                origin = np.array([0.0, 0.0, *self.preprocessor.medians.values()])
                one_hot_expr = "transform(inputs.hot, entry -> entry + 2)"
                self._moments = sparse_moments(
                    self._rows,
                    numeric_expr,
                    origin,
                    one_hot_expr,
                    self.preprocessor.width + 2,
                )
            return self._moments

    def vectors(self) -> DataFrame:
        """Return (features, label) for Spark ML. All boosters share one materialized copy, which keeps their tasks small.

        Rows are partitioned and sorted by ID so that a given seed produces the same model on any cluster.
        """
        with self._lock:
            if self._vectors is None:
                self._size = self._size or self._rows.count()
                num_partitions = training_tasks(self._size, self._sets)
                partitioned = self._rows.repartition(
                    num_partitions, HOUSE_ID
                ).sortWithinPartitions(HOUSE_ID)
                label = log1p(PRICE).alias("label")
                self._vectors = materialize(
                    partitioned.select(self.preprocessor.stored_vector, label)
                )
            return self._vectors

    def labelled_inputs(self) -> DataFrame:
        """Return (house_id, numbers, hot, label), materialized in partitions of bounded size."""
        num_partitions = training_tasks(self._size or self._rows.count(), self._sets)
        labelled = self._rows.selectExpr(
            HOUSE_ID, "inputs.*", f"log1p({PRICE}) AS label"
        )
        return materialize(labelled.repartition(num_partitions, HOUSE_ID))

    def cached_bytes(self) -> int:
        """Estimate the peak number of bytes Spark ML caches while fitting trees."""
        self.vectors()
        return self._size * (_BYTES_PER_ROW + 4 * self.preprocessor.width)

    def grow(self, trees: GBTRegressor) -> "TreeModel":
        """Fit the trees once enough executor memory is available."""
        vectors = self.vectors()
        with memory.room_for(vectors.sparkSession, self.cached_bytes()):
            return TreeModel(trees.fit(vectors))


class Model(Protocol):
    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add ``predicted_log`` and ``predicted`` (in dollars) to rows that have ``inputs`` and ``features``."""


class Learner(Protocol):
    def fit(self, training: TrainingSet) -> Model:
        """Fit a price model on the training set."""


@dataclass(frozen=True)
class LinearModel:
    """``standard_weights`` and ``standard_intercept`` apply to standardized numeric features and unscaled indicators."""

    weights: np.ndarray
    intercept: float
    standard_weights: np.ndarray
    standard_intercept: float
    log_target: bool

    def predict(self, encoded: DataFrame) -> DataFrame:
        weights = weight_array(self.weights)
        terms = f"""concat(transform(inputs.numbers, (input, place) -> input * {weights}[place]),
                           transform(array_compact(inputs.hot), place -> {weights}[place]))"""
        prediction = (
            f"aggregate({terms}, {number(self.intercept)}, (sum, term) -> sum + term)"
        )
        if self.log_target:
            return with_columns(
                with_columns(encoded, predicted_log=prediction),
                predicted=to_dollars("predicted_log"),
            )
        return with_columns(
            with_columns(encoded, predicted=prediction),
            predicted_log=to_log("predicted"),
        )


@dataclass(frozen=True)
class Linear:
    """Linear regression with optional regularization.

    Penalties apply to standardized numeric features and unscaled indicators, but not to the intercept. ``l1`` and
    ``l2`` are relative to the mean squared error. ``ridge`` is relative to the sum of squared errors, so its effect
    shrinks as the row count grows.
    """

    l1: float = 0.0
    l2: float = 0.0
    ridge: float = 0.0
    log_target: bool = True

    def fit(self, training: TrainingSet) -> LinearModel:
        moments = training.moments()
        target_index = 0 if self.log_target else 1
        mean = moments.mean[2:]
        variance = moments.variance[2:]
        is_numeric = np.arange(len(mean)) < len(training.preprocessor.medians)
        scale = np.where(is_numeric & (variance > 0), np.sqrt(variance), 1.0)
        standard_weights = solve(
            lambda weights: moments.covariance_times(
                np.concatenate([[0, 0], weights / scale])
            )[2:]
            / scale,
            variance / scale**2,
            moments.covariance_times(np.arange(len(moments.mean)) == target_index)[2:]
            / scale,
            self.l1,
            self.l2 + self.ridge / max(moments.rows, 1),
        )
        weights = standard_weights / scale
        intercept = moments.mean[target_index] - weights @ mean
        return LinearModel(
            weights,
            intercept,
            standard_weights,
            intercept + weights @ (mean * is_numeric),
            self.log_target,
        )


LEAST_SQUARES = Linear()
RIDGE = Linear(ridge=10.0)
LASSO = Linear(l1=0.001)
ELASTIC_NET = Linear(l1=0.0005, l2=0.0005)


@dataclass(frozen=True)
class TreeModel:
    ensemble: GBTRegressionModel

    def predict(self, encoded: DataFrame) -> DataFrame:
        scored = self.ensemble.transform(encoded)
        return with_columns(
            scored, predicted_log="prediction", predicted=to_dollars("prediction")
        ).drop("prediction")

    def smallest_leaf(self, spark: SparkSession) -> int:
        """Return the minimum training row count of any leaf. Spark ML only exposes these counts in the saved model."""
        model_path = output_folder(spark, None)
        self.ensemble.save(model_path)
        return (
            spark.read.parquet(f"{model_path}/data")
            .selectExpr("min(nodeData.rawCount)")
            .collect()[0][0]
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees, sampling ``row_share`` of the rows per tree and ``column_share`` of the inputs per split.

    At the default learning rate, validation error plateaus at about 80 trees; lower rates need more.
    """

    trees: int = 80
    learning_rate: float = 0.3
    max_depth: int = 2
    min_leaf_rows: int = 5
    row_share: float = 0.8
    column_share: float = 1.0
    seed: int = SEED

    def fit(self, training: TrainingSet) -> TreeModel:
        booster = GBTRegressor(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            seed=self.seed,
            checkpointInterval=16,
        )
        return training.grow(booster)


@dataclass(frozen=True)
class Forest:
    trees: int = 200
    max_depth: int = 8
    min_leaf_rows: int = 3
    column_share: float = 0.4
    seed: int = SEED

    def fit(self, training: TrainingSet) -> ForestModel:
        if (
            min(self.trees, self.min_leaf_rows) < 1
            or self.max_depth < 0
            or not 0 < self.column_share <= 1
        ):
            raise ValueError(f"no forest can be grown with these settings: {self}")
        rows = training.labelled_inputs()
        bins = learn_bins(rows, training.preprocessor)
        return Growth(
            bins,
            self.trees,
            self.max_depth,
            self.min_leaf_rows,
            self.column_share,
            self.seed,
        ).forest(rows)


def fit_all(
    spark: SparkSession,
    training: TrainingSet,
    learners: Sequence[Learner],
    threads: int,
) -> list[Model]:
    """Fit the learners concurrently and return their models in the same order.

    Boosters that differ only in ``min_leaf_rows`` are fitted in ascending order of it. Because it only excludes splits,
    a model whose leaves all meet the next minimum is identical to what that booster would produce, and is reused.
    """
    groups = defaultdict(list)
    for index, learner in enumerate(learners):
        groups[
            replace(learner, min_leaf_rows=1) if type(learner) is Boosting else index
        ].append(index)

    def fit_group(indices: list[int]) -> dict[int, Model]:
        models, model = {}, None
        for index in sorted(
            indices, key=lambda index: getattr(learners[index], "min_leaf_rows", 1)
        ):
            if (
                model is None
                or model.smallest_leaf(spark) < learners[index].min_leaf_rows
            ):
                model = learners[index].fit(training)
            models[index] = model
        return models

    fitted_groups = map_concurrently(spark, fit_group, groups.values(), threads)
    models_by_index = {
        index: model for models in fitted_groups for index, model in models.items()
    }
    return [models_by_index[index] for index in range(len(learners))]
