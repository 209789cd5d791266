"""Holdout splits, folds and samples. Each depends only on the ids and a seed, not on row order or partitioning."""

import random
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from hearthmark.columns import HOUSE_ID
from hearthmark.functions.hashing import SEED, uniform
from hearthmark.functions.sql import with_columns, create_literal_df
from hearthmark.operators.reshape import rank_report_rows
from hearthmark.operators.scan import with_group_totals
from hearthmark.operators.twins import compute_duplicate_keys
from hearthmark.session import materialize

HOLDOUT_SHARE = 0.2
FOLDS = (1, 2, 3, 4, 5)


def is_holdout_candidate(fraction: float = HOLDOUT_SHARE, seed: int = SEED) -> str:
    if not 0 < fraction < 1:
        raise ValueError(f"the holdout share must lie between 0 and 1, not {fraction}")
    return f"({uniform(HOUSE_ID, 'holdout', seed)} < {fraction})"


def with_folds(houses: DataFrame, seed: int = SEED) -> DataFrame:
    return with_columns(
        houses, fold=f"1 + int({uniform(HOUSE_ID, 'fold', seed)} * {len(FOLDS)})"
    )


@dataclass(frozen=True)
class HoldoutSplit:
    """A random split that excludes holdout candidates with a duplicate in train. All training rows are kept."""

    houses: DataFrame
    share: float = HOLDOUT_SHARE
    seed: int = SEED

    @cached_property
    def assignment(self) -> DataFrame:
        """Return (house_id, split, twins), where split is 'train', 'holdout' or 'excluded'."""
        keyed = materialize(
            with_columns(
                compute_duplicate_keys(self.houses),
                drawn=is_holdout_candidate(self.share, self.seed),
            )
        )
        aggregates = {"group_size": ("sum", "1L"), "all_drawn": ("min", "drawn")}
        return materialize(
            with_group_totals(keyed, ["twin_key"], HOUSE_ID, aggregates).selectExpr(
                HOUSE_ID,
                "CASE WHEN NOT drawn THEN 'train' WHEN all_drawn THEN 'holdout' ELSE 'excluded' END AS split",
                "group_size - 1 AS twins",
            )
        )

    @cached_property
    def sizes(self) -> dict[str, int]:
        counts = dict(self.assignment.groupBy("split").count().collect())
        return {
            split: counts.get(split, 0) for split in ("train", "holdout", "excluded")
        }

    @property
    def train(self) -> DataFrame:
        return self.houses.where(f"NOT {is_holdout_candidate(self.share, self.seed)}")

    @property
    def holdout(self) -> DataFrame:
        candidates = self.houses.where(is_holdout_candidate(self.share, self.seed))
        return candidates.join(self.excluded_ids, HOUSE_ID, "left_anti")

    @property
    def excluded_ids(self) -> DataFrame:
        return self.assignment.where("split = 'excluded'").select(HOUSE_ID)


def require_partition(houses: DataFrame, *splits: DataFrame) -> None:
    """Raise unless every row of ``houses`` is in exactly one split and the splits contain no other houses."""
    signed_counts = houses.selectExpr(HOUSE_ID, "-1 AS balance")
    for split in splits:
        signed_counts = signed_counts.union(split.selectExpr(HOUSE_ID, "1 AS balance"))
    mismatch_count = (
        signed_counts.groupBy(HOUSE_ID)
        .sum("balance")
        .where("`sum(balance)` != 0")
        .count()
    )
    if mismatch_count:
        raise ValueError(f"the split lost or repeated {mismatch_count} houses")


def sample(
    houses: DataFrame, size: int, *, replace: bool = False, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` houses uniformly, numbered by ``draw_no``. Without replacement, return all if there are fewer.

    A sample with replacement contains at most ``size`` distinct houses, which by symmetry form a sample without
    replacement. Only the pattern of repeats therefore needs the row count, and the full table is never sorted.
    """
    randomized = houses.selectExpr(
        "*", f"{uniform(HOUSE_ID, f'sample-{replace}', seed)} AS _lot"
    )
    sampled = rank_report_rows(
        randomized.orderBy("_lot", HOUSE_ID).limit(size), ["_lot", HOUSE_ID], "_place"
    )
    if not replace:
        return sampled.selectExpr("_place AS draw_no", *houses.columns)
    row_count, ranks = houses.count(), {}
    indices = random.Random(seed).choices(range(row_count), k=size) if row_count else []
    draw_ranks = [
        (draw_no, ranks.setdefault(index, len(ranks) + 1))
        for draw_no, index in enumerate(indices, start=1)
    ]
    draws = create_literal_df(
        houses.sparkSession, draw_ranks, draw_no="int", _place="int"
    )
    return draws.join(sampled, "_place").select("draw_no", *houses.columns)
