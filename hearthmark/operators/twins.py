"""Detect duplicates ("twins"): houses that match on all contract fields and are indistinguishable to a model.

A holdout house with a duplicate in the training set causes data leakage. Duplicates are found by grouping on a
row hash rather than by pairwise comparison, and a group of any size is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmark.columns import CONTRACT_FIELDS, HOUSE_ID, PRICE
from hearthmark.functions.hashing import row_digest
from hearthmark.functions.prices import HAS_PRICE
from hearthmark.functions.sql import with_columns, exprs, number
from hearthmark.operators.scan import with_group_totals
from hearthmark.operators.skew import spread
from hearthmark.session import materialize

_PRICE_IF_PRICED = f"if({HAS_PRICE}, {PRICE}, NULL)"
_GROUP_AGGREGATES = {
    "first_house_id": ("min", HOUSE_ID),
    "house_count": ("sum", "1L"),
    "min_price": ("min", _PRICE_IF_PRICED),
    "max_price": ("max", _PRICE_IF_PRICED),
}
_SPREAD_PCT = "(max_price / min_price - 1) * 100"


def compute_duplicate_keys(houses: DataFrame) -> DataFrame:
    """Return (house_id, sale_price, twin_key), where duplicates share the same key."""
    projected = spread(houses.select(HOUSE_ID, PRICE, *CONTRACT_FIELDS), HOUSE_ID)
    return projected.selectExpr(
        HOUSE_ID, PRICE, f"{row_digest(CONTRACT_FIELDS)} AS twin_key"
    )


def find_duplicate_members(houses: DataFrame) -> DataFrame:
    """Return one row per house that has a duplicate, with its group's first id, size and price spread."""
    grouped = with_group_totals(
        materialize(compute_duplicate_keys(houses)),
        ["twin_key"],
        HOUSE_ID,
        _GROUP_AGGREGATES,
    )
    return with_columns(
        grouped.where("house_count > 1").drop("twin_key"), spread_pct=_SPREAD_PCT
    )


def find_duplicate_groups(houses: DataFrame) -> DataFrame:
    """Return one row per duplicate group, with all its ids. The mean spread gives a lower bound on model error.

    A group's ids must fit in one row. :func:`find_duplicate_members` reports the same groups without that limit.
    """
    aggregates = [
        f"{function}({expression}) AS {name}"
        for name, (function, expression) in _GROUP_AGGREGATES.items()
    ]
    groups = materialize(
        compute_duplicate_keys(houses)
        .groupBy("twin_key")
        .agg(*exprs(*aggregates, f"sort_array(collect_list({HOUSE_ID})) AS house_ids"))
        .where("house_count > 1")
        .selectExpr(
            "first_house_id",
            "house_count",
            "house_ids",
            "min_price",
            "max_price",
            f"{_SPREAD_PCT} AS spread_pct",
        )
    )
    return with_columns(
        groups,
        mean_spread_pct=number(groups.selectExpr("avg(spread_pct)").collect()[0][0]),
    )


def find_holdout_leakage(
    assignments: DataFrame, houses: DataFrame, split_keys: Sequence[str]
) -> DataFrame:
    """Return the holdout houses that have duplicates in the same split's training set.

    ``assignments`` has one row per split and house: (``split_keys``..., house_id, in_holdout, in_train).
    """
    train_aggregates = {
        "train_twins": ("sum", "bigint(in_train)"),
        "first_twin_id": ("min", f"if(in_train, {HOUSE_ID}, NULL)"),
        "twin_min_price": ("min", f"if(in_train, {_PRICE_IF_PRICED}, NULL)"),
        "twin_max_price": ("max", f"if(in_train, {_PRICE_IF_PRICED}, NULL)"),
    }
    keyed = materialize(assignments.join(compute_duplicate_keys(houses), HOUSE_ID))
    return (
        with_group_totals(keyed, [*split_keys, "twin_key"], HOUSE_ID, train_aggregates)
        .where("in_holdout AND train_twins > 0")
        .select(*split_keys, HOUSE_ID, PRICE, *train_aggregates)
    )
