"""Tests for holdout splits, cross-validation folds, sampling and preprocessing."""

import math

import pandas as pd
import pytest

from hearthmark.columns import CONTRACT_FIELDS, MODEL_COLUMNS
from hearthmark.functions.sql import with_columns, create_literal_df
from hearthmark.models import preprocessing
from hearthmark.models.preprocessing import (
    PRODUCTION,
    FeatureSet,
    Preprocessor,
    fit_preprocessor,
)
from hearthmark.operators.features import (
    fill_structural_nulls,
    null_to_token,
    with_broad_features,
    with_model_columns,
)
from hearthmark.operators.splits import HoldoutSplit, require_partition, sample
from hearthmark.plans import drift, preparation
from hearthmark.sources.outputs import FileExport, Snapshot
from hearthmark.sources.tables import read_houses, read_priced_houses
from tests.compare import read_pandas_table, rows


@pytest.mark.parametrize("tables", ["usual", "odd"])
def test_holdout_excludes_duplicates_of_training_rows(request, spark, out, tables):
    data_dir = request.getfixturevalue(tables)
    houses_pdf = read_pandas_table(data_dir, "houses").merge(
        preparation.split_and_purify_holdout(spark, data_dir, out).toPandas()
    )
    grouped_train_flags = (
        houses_pdf.assign(trained=houses_pdf.split == "train")
        .groupby(list(CONTRACT_FIELDS), dropna=False)
        .trained
    )
    is_holdout_candidate = houses_pdf.split != "train"
    assert (houses_pdf.twins == grouped_train_flags.transform("size") - 1).all()
    assert (
        (houses_pdf.split == "excluded")
        == (is_holdout_candidate & grouped_train_flags.transform("any"))
    ).all()
    assert abs(is_holdout_candidate.sum() - len(houses_pdf) / 5) <= 2 * math.sqrt(
        len(houses_pdf)
    )

    for output_name, split in {
        "train": "train",
        "holdout": "holdout",
        "excluded_ids": "excluded",
    }.items():
        output_pdf = Snapshot(spark, f"{out}/{output_name}").read().toPandas()
        assert (
            sorted(output_pdf.house_id)
            == sorted(houses_pdf.house_id[houses_pdf.split == split])
            != []
        )
        assert len(output_pdf.columns) == (1 if split == "excluded" else 81)
    report = FileExport(spark, f"{out}/split_report", "json").read().first()
    assert (report.holdout_rows_before, report.holdout_rows_after) == (
        is_holdout_candidate.sum(),
        (houses_pdf.split == "holdout").sum(),
    )


def test_split_depends_on_seed_but_not_partitioning(spark, small):
    houses_df = read_houses(spark, small)
    assignments = rows(HoldoutSplit(houses_df).assignment)
    assert assignments == rows(
        HoldoutSplit(houses_df.orderBy("lot_area").repartition(7)).assignment
    )
    assert assignments != rows(HoldoutSplit(houses_df, seed=1).assignment)


@pytest.mark.parametrize("second_part", ["house_id > 5", "house_id > 3"])
def test_split_with_missing_or_duplicate_house_is_rejected(spark, second_part):
    houses_df = spark.range(9).toDF("house_id")
    with pytest.raises(ValueError, match="lost or repeated 1 houses"):
        require_partition(
            houses_df, houses_df.where("house_id < 5"), houses_df.where(second_part)
        )


@pytest.mark.parametrize("tables", ["usual", "odd"])
def test_imputation_uses_out_of_fold_statistics(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    imputed_pdf = (
        preparation.fold_safe_imputation(spark, data_dir)
        .toPandas()
        .set_index("house_id")
    )
    houses_pdf = (
        read_pandas_table(data_dir, "houses")
        .set_index("house_id")
        .loc[imputed_pdf.index]
    )
    for fold in range(1, 6):
        in_fold = imputed_pdf.fold == fold
        assert abs(in_fold.sum() - len(imputed_pdf) / 5) <= 2 * math.sqrt(
            len(imputed_pdf)
        )
        for column in preparation.OFTEN_UNKNOWN:
            train_values = houses_pdf[column][~in_fold].dropna()
            fill_value = (
                min(train_values.mode())
                if train_values.dtype == object
                else train_values.median()
            )
            pd.testing.assert_series_equal(
                imputed_pdf[column][in_fold],
                houses_pdf[column][in_fold].fillna(fill_value),
            )


def test_resamples_match_population_distributions(spark, usual):
    houses_pdf = read_pandas_table(usual, "houses")
    result_pdf = drift.reference_resample(spark, usual).toPandas()
    for name, population_pdf in {
        "quiet": houses_pdf,
        "loud": houses_pdf.query("overall_qual >= 8 and gr_liv_area > 2000"),
    }.items():
        sample_pdf = result_pdf[result_pdf["sample"] == name]
        assert (
            sorted(sample_pdf.draw_no) == list(range(1, 201))
            and sample_pdf.house_id.isin(population_pdf.house_id).all()
        )
        assert sample_pdf.house_id.is_unique == (name == "quiet")
        for column in ("house_id", "gr_liv_area"):
            assert (
                max(
                    abs(
                        (sample_pdf[column] <= x).mean()
                        - (population_pdf[column] <= x).mean()
                    )
                    for x in sample_pdf[column]
                )
                < 0.2
            )


def test_sample_handles_small_and_empty_tables(spark):
    houses_df = spark.range(3).toDF("house_id")
    assert sample(houses_df, 10).count() == 3
    assert rows(sample(houses_df, 60, replace=True)) == rows(
        sample(houses_df.repartition(2), 60, replace=True)
    )
    assert (
        sample(houses_df, 60, replace=True).select("house_id").distinct().count() == 3
    )
    assert sample(houses_df.where("false"), 10, replace=True).count() == 0


def test_broad_features_treat_missing_columns_as_zero(spark):
    house = with_broad_features(
        create_literal_df(
            spark, [(7, 1500.0)], overall_qual="int", gr_liv_area="double"
        )
    ).first()
    assert (house.qual_x_area, house.total_sf, house.area_per_room) == (10_500, 0, 1500)


def test_null_token_is_equivalent_to_null_and_null_filling_is_idempotent(spark, odd):
    houses_df = read_houses(spark, odd)
    from_nulls_df, from_tokens_df = (
        with_model_columns(df).select(*MODEL_COLUMNS)
        for df in (houses_df, null_to_token(houses_df))
    )
    assert rows(from_nulls_df) == rows(from_tokens_df)
    assert rows(fill_structural_nulls(fill_structural_nulls(houses_df))) == rows(
        fill_structural_nulls(houses_df)
    )


def test_saved_preprocessor_loads_without_training_data(spark, odd, out):
    preparation.preprocessor_fit(spark, odd, out)
    restored = Preprocessor.from_layout(
        Snapshot(spark, f"{out}/preprocessing").read(), PRODUCTION
    )
    assert restored == fit_preprocessor(read_priced_houses(spark, odd), PRODUCTION)


def test_encode_listings_writes_report(spark, odd, out):
    vector_size = len(preparation.encode_listings(spark, odd, out).first().inputs)
    listings_pdf = read_pandas_table(odd, "listings")
    null_count = (
        listings_pdf[list(CONTRACT_FIELDS)].isna().sum().sum()
        + (listings_pdf.bsmt_qual == "None").sum()
    )
    assert rows(FileExport(spark, f"{out}/encoding_report", "json").read()) == [
        (len(listings_pdf), 81, 23, vector_size, null_count)
    ]


def test_feature_set_rejects_leakage_columns():
    with pytest.raises(ValueError, match="yr_sold"):
        FeatureSet(("lot_area", "yr_sold"))


def test_inline_and_join_based_category_encodings_match(spark, odd, monkeypatch):
    inline_encoded_rows = rows(preparation.encode_listings(spark, odd))
    monkeypatch.setattr(preprocessing, "LISTED_CATEGORIES", 0)
    assert rows(preparation.encode_listings(spark, odd)) == inline_encoded_rows


def test_derived_string_column_is_categorical(spark):
    houses_df = spark.range(5).selectExpr("id AS lot_area")
    features = FeatureSet(
        ("plot", "lot_area"),
        lambda df: with_columns(df, plot="if(lot_area > 2, 'large', 'small')"),
    )
    preprocessor = fit_preprocessor(houses_df, features)
    assert (preprocessor.medians, preprocessor.categories) == (
        {"lot_area": 2},
        {"plot": ["large", "small"]},
    )
