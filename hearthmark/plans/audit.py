"""Data quality audits of the training table: inconsistent values, malformed text, duplicates and nulls."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.columns import FEATURES, TEXT_FEATURES
from hearthmark.operators import missing, twins, validation
from hearthmark.sources.tables import read_contract, read_houses, read_table


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for impossible values, cross-column inconsistencies and a year that looks like a default."""
    return validation.audit_rules(read_houses(spark, data_dir), validation.HOUSE_RULES)


def text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check text features for whitespace padding, categories that differ only in case, and mostly numeric values."""
    return validation.audit_text(read_houses(spark, data_dir), TEXT_FEATURES)


def allowed_values_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the contract's allowed values with the training categories, flagging those found on only one side."""
    return validation.compare_choices(
        read_houses(spark, data_dir), read_contract(spark, data_dir)
    )


def contract_spec_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the contract's field rules from the training data."""
    return validation.derive_contract(read_houses(spark, data_dir))


def twin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of houses that match on all contract fields, with each group's price spread."""
    return twins.find_duplicate_groups(read_houses(spark, data_dir))


def twin_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate house with its group. Unlike an id list per group, this scales to any group size."""
    return twins.find_duplicate_members(read_houses(spark, data_dir))


def missing_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that contain nulls, and whether the data dictionary explains them."""
    return missing.summarise_missing_values(
        read_houses(spark, data_dir), read_table(spark, data_dir, "feature_catalog")
    )


def joint_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature pairs that are null together, which suggests the house lacks the amenity they describe."""
    return missing.count_joint_nulls(read_houses(spark, data_dir), FEATURES)


def feature_group_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the houses with no nulls in each feature group."""
    catalog = read_table(spark, data_dir, "feature_catalog")
    return missing.group_completeness(read_houses(spark, data_dir), catalog, FEATURES)
