"""Tests for model training costs: shared feature vectors, vector formats and memory limits."""

import threading
from dataclasses import dataclass

import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from hearthmark.models import memory, preprocessing
from hearthmark.models.learners import Boosting, TrainingSet
from hearthmark.models.preprocessing import FeatureSet
from hearthmark.session import map_concurrently
from tests.compare import rows

FEATURES = FeatureSet(("gr_liv_area", "neighborhood"))


@dataclass(frozen=True)
class FlatRate(Boosting):
    """Stub learner that predicts a constant price, for tests that do not depend on model fitting."""

    def fit(self, training_set: TrainingSet) -> "FlatRate":
        return self

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.drop("predicted_log", "predicted").selectExpr(
            "*", "0D AS predicted_log", "0D AS predicted"
        )


def make_synthetic_houses(spark, num_rows: int) -> DataFrame:
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS house_id",
        "double(500 + id % 97 * 20) AS gr_liv_area",
        "concat('n', id % 5) AS neighborhood",
        "gr_liv_area * (80 + id % 5 * 30) AS sale_price",
    )


def test_tree_models_reuse_feature_vectors(spark):
    houses_df = make_synthetic_houses(spark, 100)
    training_set = TrainingSet(houses_df, FEATURES)
    vectors_df = training_set.encode(houses_df).select("house_id", "features")
    scored_df = Boosting(trees=1).fit(training_set).predict(vectors_df)
    assert scored_df.columns == ["house_id", "features", "predicted_log", "predicted"]
    assert len(set(rows(scored_df.select("predicted")))) == 4


def test_small_feature_set_uses_dense_vectors_without_changing_predictions(
    spark, monkeypatch
):
    houses_df = make_synthetic_houses(spark, 300)
    test_df = houses_df.replace({"n0": "unseen", "n1": None}, subset="neighborhood")
    preprocessor = preprocessing.fit_preprocessor(houses_df, FEATURES)

    def fit_and_predict(vector_type: type) -> list[tuple]:
        training_set = TrainingSet(houses_df, FEATURES, preprocessor)
        assert isinstance(training_set.vectors().first().features, vector_type)
        return rows(
            Boosting(trees=3)
            .fit(training_set)
            .predict(training_set.encode(test_df))
            .select("house_id", "predicted")
        )

    dense_predictions = fit_and_predict(DenseVector)
    monkeypatch.setattr(preprocessing, "DENSE_INPUTS", 0)
    assert dense_predictions == fit_and_predict(SparseVector)


@pytest.mark.parametrize(
    ("numbers", "hot", "expected"),
    [
        (
            "0.1D, id",
            "if(id = 0, 3, NULL), 5",
            [{0: 0.1, 1: 0, 3: 1, 5: 1}, {0: 0.1, 1: 1, 5: 1}],
        ),
        ("", "if(id = 0, NULL, 2)", [{}, {2: 1}]),
        ("-1 - id", "", [{0: -1}, {0: -2}]),
    ],
)
def test_sparse_vectors_are_built_without_json_serialization(
    spark, capsys, numbers, hot, expected
):
    fields_sql = f"CAST(array({numbers}) AS ARRAY<DOUBLE>) AS numbers, CAST(array({hot}) AS ARRAY<INT>) AS hot"
    inputs_df = (
        spark.range(4, numPartitions=2)
        .where("id < 2")
        .selectExpr(f"struct({fields_sql}) AS inputs")
    )
    vectors_df = inputs_df.select(preprocessing.sparse_vector(6))
    assert [vector for (vector,) in vectors_df.collect()] == [
        SparseVector(6, entries) for entries in expected
    ]
    vectors_df.explain()
    assert "json" not in capsys.readouterr().out.lower()


@pytest.mark.parametrize(("room", "together"), [(0.5, 1), (2.5, 2), (4, 4)])
def test_concurrent_fits_are_limited_by_cache_memory(
    spark, monkeypatch, room, together
):
    preprocessor = preprocessing.Preprocessor({"gr_liv_area": 0.0}, {}, {}, {})
    training_set = TrainingSet(
        make_synthetic_houses(spark, 100), FEATURES, preprocessor
    )
    assert memory.cache_bytes(spark) > 4 * training_set.cached_bytes()
    active_fits = []
    concurrency_levels = []
    all_started = threading.Event()

    def fake_fit(regressor: GBTRegressor, vectors_df: DataFrame) -> None:
        active_fits.append(regressor)
        concurrency_levels.append(len(active_fits))
        if len(concurrency_levels) == 4:
            all_started.set()
        all_started.wait(1)
        active_fits.remove(regressor)

    monkeypatch.setattr(GBTRegressor, "fit", fake_fit)
    monkeypatch.setattr(
        memory, "cache_bytes", lambda _: room * training_set.cached_bytes()
    )
    map_concurrently(spark, lambda learner: learner.fit(training_set), [Boosting()] * 4)
    assert len(concurrency_levels) == 4 and max(concurrency_levels) == together


def test_mostly_zero_training_vectors_are_stored_sparse_without_changing_predictions(
    spark, monkeypatch
):
    houses_df = make_synthetic_houses(spark, 300).selectExpr(
        "*", "concat('s', house_id % 40) AS street"
    )
    features = FeatureSet(("gr_liv_area", "street"))
    preprocessor = preprocessing.fit_preprocessor(houses_df, features)

    def fit_and_predict(num_stored_values: int) -> list[tuple]:
        training_set = TrainingSet(houses_df, features, preprocessor)
        assert len(training_set.vectors().first().features.values) == num_stored_values
        return rows(
            Boosting(trees=3)
            .fit(training_set)
            .predict(training_set.encode(houses_df))
            .select("house_id", "predicted")
        )

    sparse_predictions = fit_and_predict(2)
    monkeypatch.setattr(preprocessing, "STORED_ZEROS", 39)
    assert sparse_predictions == fit_and_predict(41)
