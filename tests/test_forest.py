"""Compare the random forest implementation with Spark ML on synthetic housing data."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from hearthmark.models import learners
from hearthmark.models.learners import Forest, Model, TrainingSet, TreeModel
from hearthmark.models.preprocessing import FeatureSet, Preprocessor

NEIGHBORHOODS = [f"n{i}" for i in range(6)]
FITTED_PREPROCESSOR = Preprocessor(
    {"overall_qual": 5.0, "year_built": 1960.0, "lot_area": 9000.0},
    {"neighborhood": "n0"},
    {"neighborhood": len(NEIGHBORHOODS)},
    {"neighborhood": NEIGHBORHOODS},
)
LOW_CARDINALITY_COLUMNS = ("overall_qual", "year_built", "neighborhood")


@pytest.fixture
def houses(spark) -> DataFrame:
    return spark.range(3200, numPartitions=2).selectExpr(
        "id AS house_id",
        "1 + pmod(hash(id, 1), 10) AS overall_qual",
        "1900 + 4 * pmod(hash(id, 2), 30) AS year_built",
        "double(id * id) AS lot_area",
        "concat('n', id % 6) AS neighborhood",
        "exp(overall_qual / 9 + year_built / 200 + id % 6 % 4 / 5 + pmod(hash(id, 3), 9973) / 5e4) AS sale_price",
    )


def make_training_set(houses: DataFrame, *columns: str) -> TrainingSet:
    return TrainingSet(houses, FeatureSet(columns), FITTED_PREPROCESSOR.only(columns))


def predict_log_prices(
    model: Model, training_set: TrainingSet, houses: DataFrame
) -> np.ndarray:
    predictions = (
        model.predict(training_set.encode(houses))
        .select("house_id", "predicted_log")
        .collect()
    )
    return np.array(sorted(predictions))[:, 1]


@pytest.mark.parametrize(
    "columns", [LOW_CARDINALITY_COLUMNS, ("year_built",), ("neighborhood",)]
)
def test_single_tree_without_sampling_matches_spark_ml(houses, columns):
    training_set = make_training_set(houses, *columns)
    scoring_df = houses.replace({"n1": "unseen", "n2": None}, subset="neighborhood")
    spark_regressor = RandomForestRegressor(
        numTrees=1, maxDepth=4, minInstancesPerNode=150, bootstrap=False
    )
    expected = predict_log_prices(
        TreeModel(spark_regressor.fit(training_set.vectors())), training_set, scoring_df
    )
    actual = predict_log_prices(
        Forest(1, max_depth=4, min_leaf_rows=150, column_share=1).fit(training_set),
        training_set,
        scoring_df,
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-8)


def test_forest_holdout_rmse_is_close_to_spark_ml(houses):
    training_set = make_training_set(
        houses.where("house_id < 2400"), *LOW_CARDINALITY_COLUMNS
    )
    holdout_df = houses.where("house_id >= 2400")
    spark_regressor = RandomForestRegressor(
        numTrees=60,
        maxDepth=8,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.4",
        seed=1,
    )
    labels = np.log1p(holdout_df.toPandas().sort_values("house_id").sale_price)
    models = Forest(trees=60).fit(training_set), TreeModel(
        spark_regressor.fit(training_set.vectors())
    )
    actual_rmse, expected_rmse = (
        np.sqrt(
            np.mean((predict_log_prices(model, training_set, holdout_df) - labels) ** 2)
        )
        for model in models
    )
    assert actual_rmse == pytest.approx(expected_rmse, rel=0.1)


def test_forest_skips_vector_assembly_and_is_independent_of_task_count(
    houses, monkeypatch
):
    monkeypatch.setattr(
        TrainingSet, "vectors", lambda _: pytest.fail("the indicators were written out")
    )

    def fit_and_predict(num_tasks: int) -> np.ndarray:
        monkeypatch.setattr(learners, "training_tasks", lambda *_: num_tasks)
        training_set = make_training_set(
            houses, "overall_qual", "lot_area", "neighborhood"
        )
        model = Forest(trees=5, max_depth=3).fit(training_set)
        assert len(model.trees) == 5
        return predict_log_prices(model, training_set, houses)

    np.testing.assert_array_equal(fit_and_predict(1), fit_and_predict(3))
