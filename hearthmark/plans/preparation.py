"""Data preparation: train/holdout splits, derived features, imputation and encoding."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import (
    HOUSE_ID,
    MODEL_COLUMNS,
    REDUCED_FEATURE_LIST,
    STRUCTURAL_NUMERIC,
    STRUCTURAL_TEXT,
    filter_numeric_features,
)
from hearthmark.functions.hashing import SEED
from hearthmark.functions.sql import alias_exprs
from hearthmark.models.preprocessing import (
    PRODUCTION,
    fill_from_other_folds,
    fit_preprocessor,
    fit_scaling,
    build_input_layout,
)
from hearthmark.operators.features import (
    research_formulas,
    fill_structural_nulls,
    null_as_zero,
)
from hearthmark.operators.splits import (
    FOLDS,
    HOLDOUT_SHARE,
    HoldoutSplit,
    require_partition,
    with_folds,
)
from hearthmark.session import map_concurrently, output_folder
from hearthmark.sources.outputs import Snapshot, publish_summary_metrics
from hearthmark.sources.tables import read_houses, read_priced_houses, read_table

# Features where null may mean that the value was not recorded.
OFTEN_UNKNOWN = (
    "lot_frontage",
    "mas_vnr_area",
    "garage_yr_blt",
    "mas_vnr_type",
    "electrical",
)


def split_and_purify_holdout(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    seed: int = SEED,
    share: float = HOLDOUT_SHARE,
) -> DataFrame:
    """Sample the holdout set, exclude duplicates of training houses, and return each house's split assignment.

    Publishes ``train`` and ``holdout`` with all columns, ``excluded_ids`` and ``split_report``.
    """
    out, houses = output_folder(spark, out), read_houses(spark, data_dir)
    split = HoldoutSplit(houses, share, seed)
    subsets = {
        "train": split.train,
        "holdout": split.holdout,
        "excluded_ids": split.excluded_ids,
    }
    require_partition(houses, *subsets.values())
    map_concurrently(
        spark,
        lambda name: Snapshot(spark, f"{out}/{name}").replace(subsets[name]),
        subsets,
    )
    sizes = split.sizes
    publish_summary_metrics(
        spark,
        f"{out}/split_report",
        houses=sum(sizes.values()),
        train_rows=sizes["train"],
        holdout_rows_before=sizes["holdout"] + sizes["excluded"],
        holdout_rows_after=sizes["holdout"],
        excluded_rows=sizes["excluded"],
    )
    return split.assignment


def broad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the area, room and quality features used by the research models."""
    houses = read_houses(spark, data_dir)
    return houses.selectExpr(
        HOUSE_ID, *alias_exprs(research_formulas(null_as_zero(houses)))
    )


def structural_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features where null means "not present", with nulls replaced by a placeholder category or zero."""
    return fill_structural_nulls(
        read_houses(spark, data_dir).select(
            HOUSE_ID, *STRUCTURAL_TEXT, *STRUCTURAL_NUMERIC
        )
    )


def preprocessor_fit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Learn the production fills and one-hot layout, and publish them as ``<out>/preprocessing``.

    ``Preprocessor.from_layout`` applies that table to other houses.
    """
    snapshot = Snapshot(spark, f"{output_folder(spark, out)}/preprocessing")
    snapshot.replace(
        build_input_layout(read_priced_houses(spark, data_dir), PRODUCTION)
    )
    return snapshot.read()


def encode_listings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Encode listings as feature vectors for the production model, and publish an ``encoding_report``."""
    preprocessor = fit_preprocessor(read_priced_houses(spark, data_dir), PRODUCTION)
    listings = read_table(spark, data_dir, "listings")
    prepared = PRODUCTION.prepared(listings)
    null_count_expr = " + ".join(
        f"count_if({column} IS NULL)" for column in MODEL_COLUMNS
    )
    row_count, nulls_before_filling = prepared.selectExpr(
        "count(*)", f"{null_count_expr} AS nulls"
    ).collect()[0]
    publish_summary_metrics(
        spark,
        f"{output_folder(spark, out)}/encoding_report",
        rows=row_count,
        columns_in=len(listings.columns),
        model_columns=len(MODEL_COLUMNS),
        columns_out=preprocessor.width,
        nulls_before_filling=nulls_before_filling,
    )
    return preprocessor.encode(prepared).selectExpr(
        "listing_id", "batch_id", f"{preprocessor.dense} AS inputs"
    )


def standardize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the listings' numeric features in the reduced list, using training set statistics."""
    z_score_exprs = fit_scaling(
        read_priced_houses(spark, data_dir),
        filter_numeric_features(REDUCED_FEATURE_LIST),
    )
    return read_table(spark, data_dir, "listings").selectExpr(
        "listing_id",
        "batch_id",
        *(
            f"{expression} AS z_{feature}"
            for feature, expression in z_score_exprs.items()
        ),
    )


def fold_safe_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each house to a fold and impute its missing values using only the other folds."""
    houses_with_folds = with_folds(read_houses(spark, data_dir)).select(
        HOUSE_ID, "fold", *OFTEN_UNKNOWN
    )
    return fill_from_other_folds(houses_with_folds, OFTEN_UNKNOWN, FOLDS)
