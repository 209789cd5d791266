"""Tests for statistics that are approximate or not expressible in SQL, against brute-force pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from hearthmark.columns import (
    FULL_FEATURE_LIST,
    NUMERIC_FEATURES,
    REDUCED_FEATURE_LIST,
    filter_numeric_features,
)
from hearthmark.functions.hashing import uniform
from hearthmark.functions.sql import create_literal_df
from hearthmark.functions.tails import f_probability
from hearthmark.operators import skew
from hearthmark.operators.association import compute_inflation_factors
from hearthmark.operators.traffic import KNOWN_PATHS
from hearthmark.plans import monitoring, selection, selection_sql
from hearthmark.plans.common_sql import LOG, quoted
from hearthmark.sources.tables import read_priced_houses
from tests.compare import (
    assert_tables_equal,
    read_pandas_table,
    priced_frame,
    run_sql,
    spearman,
)

pytestmark = pytest.mark.filterwarnings("ignore::RuntimeWarning")


@pytest.fixture(params=["usual", "odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_anova_matches_pandas(spark, tables):
    houses_pdf = priced_frame(tables)
    for row in selection.category_price_anova(spark, tables).collect():
        groups = houses_pdf.dropna(subset=row.feature).groupby(row.feature).sale_price
        assert row.categories == groups.ngroups
        if groups.ngroups < 2:
            assert row[2:] == (None, None, None)
            continue
        assert row.eta_squared == pytest.approx(
            groups.transform("mean").var() / groups.obj.var()
        )
        non_singleton = groups.transform("size") > 1
        prices = groups.obj[non_singleton]
        means = groups.transform("mean")[non_singleton]
        k = (groups.size() > 1).sum()
        if k > 1:
            f_stat = (((means - prices.mean()) ** 2).sum() / (k - 1)) / (
                ((prices - means) ** 2).sum() / (len(prices) - k)
            )
            assert row.f_statistic == pytest.approx(f_stat)
            assert row.p_value == pytest.approx(
                f_probability(f_stat, k - 1, len(prices) - k), abs=1e-6
            )


def test_variance_inflation_matches_numpy(spark, tables):
    numeric_pdf = read_pandas_table(tables, "houses")[list(NUMERIC_FEATURES)].astype(
        float
    )
    imputed_pdf = numeric_pdf.fillna(numeric_pdf.median()).loc[
        :, numeric_pdf.nunique() > 1
    ]
    feature_sets = {
        "all": imputed_pdf.drop(columns=["gr_liv_area", "total_bsmt_sf"]),
        "full": imputed_pdf[list(filter_numeric_features(FULL_FEATURE_LIST))],
        "reduced": imputed_pdf[list(filter_numeric_features(REDUCED_FEATURE_LIST))],
    }
    expected = {}
    for name, features_pdf in feature_sets.items():
        for feature, target in features_pdf.items():
            predictors = features_pdf.drop(columns=feature).assign(intercept=1.0)
            expected[name, feature] = (
                target.var()
                / (target - predictors @ np.linalg.lstsq(predictors, target)[0]).var()
            )
    actual = {
        (name, feature): vif
        for name, feature, vif in selection.variance_inflation(spark, tables).collect()
    }
    assert actual == pytest.approx(expected)


def test_vif_is_null_only_for_perfectly_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "id % 7 AS a", "id % 11 AS b", "a + 2 * b AS c", "id % 2 AS d", "4 AS constant"
    )
    actual = {
        row.feature: row.vif
        for row in compute_inflation_factors(df, {"set": df.columns}).collect()
    }
    assert actual == {"a": None, "b": None, "c": None, "d": pytest.approx(1, abs=0.05)}
    assert (
        compute_inflation_factors(
            create_literal_df(spark, [], a="int"), {"set": ["a"]}
        ).count()
        == 0
    )


@pytest.mark.parametrize("room", [0, 10_000])
def test_rank_correlations_are_independent_of_broadcast_threshold(
    spark, odd, monkeypatch, room
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", room)
    assert_tables_equal(
        selection.spearman_matrix(spark, odd).toArrow(),
        run_sql(selection_sql.SPEARMAN_MATRIX, odd),
    )
    assert_tables_equal(
        selection.target_correlations(spark, odd).toArrow(),
        run_sql(selection_sql.TARGET_CORRELATIONS, odd),
    )


def test_feature_stability_matches_per_subsample_ranking(spark, tables):
    def compute_abs_spearman(pdf: pd.DataFrame) -> pd.Series:
        names = sorted(NUMERIC_FEATURES)
        return pd.Series(
            {
                name: abs(spearman(pdf[name].astype(float), pdf.sale_price))
                for name in names
            }
        )

    houses_pdf = priced_frame(tables)
    ids_df = read_priced_houses(spark, tables).select("house_id")
    subsamples = [
        ids_df.where(f"{uniform('house_id', f'draw-{i}')} < 0.8").toPandas().house_id
        for i in range(10)
    ]
    top_counts = sum(
        compute_abs_spearman(houses_pdf.loc[ids]).rank(method="first", ascending=False)
        <= 15
        for ids in subsamples
    )
    result_pdf = (
        selection.feature_stability(spark, tables)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    np.testing.assert_allclose(
        result_pdf.full_abs_spearman, compute_abs_spearman(houses_pdf), atol=1e-9
    )
    assert list(result_pdf.times_in_top) == list(top_counts) and top_counts.sum() == 150
    assert len({frozenset(ids) for ids in subsamples}) == 10


def test_label_cardinality_estimate_is_within_tolerance(spark, tables):
    exact_counts_sql = f"""
        WITH {LOG}
        SELECT ts::DATE AS day, count(*), count(DISTINCT path), count(DISTINCT (service, method, path, status)),
               count(DISTINCT (service, method, if(path IN {quoted(KNOWN_PATHS)}, path, 'other'), status))
        FROM http WHERE ts IS NOT NULL AND method || path || status IS NOT NULL GROUP BY day ORDER BY day"""
    estimates = sorted(monitoring.label_cardinality_watch(spark, tables).collect())
    for estimate, expected in zip(
        estimates, run_sql(exact_counts_sql, tables).to_pylist(), strict=True
    ):
        assert estimate[:2] == tuple(expected.values())[:2]
        assert estimate[2:] == pytest.approx(
            tuple(expected.values())[2:], rel=0.05, abs=2
        )
