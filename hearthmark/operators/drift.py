"""Has live data moved away from the training data? PSI, chi-square and Kolmogorov-Smirnov, per group.

The training side is summarised once, however many groups are compared with it. It is never repeated per group:
every statistic is a sum or maximum over the values that a group has, plus a closed form for those it lacks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hearthmark.functions.sql import (
    comma_join,
    with_columns,
    exprs,
    case_when,
    number_array,
    is_in,
    partition_by,
)
from hearthmark.functions.tails import chi_square_tail, kolmogorov_tail
from hearthmark.operators.distribution import add_cumulative_counts, describe
from hearthmark.operators.reshape import unpivot_features, count_by_row, values
from hearthmark.operators.scan import SMALL_GROUPS, scan, with_group_totals
from hearthmark.operators.skew import broadcast_if_small, join_lookup
from hearthmark.session import materialize, run_concurrently

# Stands in for an empty bin, whose logarithm or reciprocal would be infinite.
EPSILON = "1e-6D"
PSI_BINS = 10
PSI_MODERATE = 0.10
PSI_LARGE = 0.25
ALPHA = 0.05
# With fewer live rows the tests have no power, and no verdict is given.
MIN_LIVE_ROWS = 30

# The words in which dashboards and alerts expect the verdicts, and the category that null text counts as.
LARGE = "besar"
MODERATE = "sedang"
STABLE = "stabil"
DRIFTED = "drift_terdeteksi"
TOO_FEW_ROWS = "data_kurang"
NULL_CATEGORY = "nan"

PSI_SEVERITY = case_when(
    {
        LARGE: f"psi >= {PSI_LARGE}",
        MODERATE: f"psi >= {PSI_MODERATE}",
        STABLE: "psi >= 0",
    }
)


def _psi_term(live_share: str, base_share: str) -> str:
    return f"({live_share} - {base_share}) * ln(({live_share} + {EPSILON}) / ({base_share} + {EPSILON}))"


def _with_bin_index(numbers: DataFrame, edges: DataFrame, most: int) -> DataFrame:
    """Add ``place``: how many of the feature's ``edges``, at most ``most``, lie at or below ``value``.

    It is a binary search, unrolled into one projection per step so that it stays in generated code.
    """
    placed = numbers.join(broadcast(edges), "feature").selectExpr("*", "0 AS place")
    for step in (1 << power for power in reversed(range(most.bit_length()))):
        placed = with_columns(
            placed,
            place=f"place + if(get(edges, place + {step - 1}) <= value, {step}, 0)",
        )
    return placed


@dataclass
class Baseline:
    """The training data as the yardstick. Each summary is computed when first needed and then kept."""

    rows: DataFrame
    numeric: Sequence[str] = ()
    text: Sequence[str] = ()

    @cached_property
    def value_counts(self) -> DataFrame:
        return materialize(count_by_row(values(self.rows, self.numeric, "double")))

    @property
    def sizes(self) -> DataFrame:
        """(feature, ref_count, ref_mean) of the numeric features that have values."""
        return self.value_counts.groupBy("feature").agg(
            *exprs("sum(n) AS ref_count", "sum(n * value) / sum(n) AS ref_mean")
        )

    @cached_property
    def edges(self) -> DataFrame:
        """The inner edges of each numeric feature's PSI bins.

        They come from the baseline alone. Edges from both sides would follow a shift and so hide it.
        """
        levels = {
            f"level{step}": Fraction(step, PSI_BINS) for step in range(PSI_BINS + 1)
        }
        distinct = f"array_distinct(array({comma_join(f'round({level}, 6) + 0D' for level in levels)}))"
        return materialize(
            describe(self.value_counts, ["feature"], levels)
            .selectExpr("feature", f"{distinct} AS edges")
            .selectExpr(
                "feature",
                "slice(edges, 2, greatest(array_size(edges) - 2, 0)) AS edges",
            )
        )

    def keep_edges(self, saved: DataFrame) -> None:
        """Use edges that were saved earlier. Call this before anything is counted."""
        self.edges = saved

    def _count_values(self, live: DataFrame, by: Sequence[str]) -> DataFrame:
        return count_by_row(unpivot_features(live, self.numeric, "double", by))

    def _count_bins(
        self, numbers: DataFrame, rows: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """``numbers`` are value counts, so each value is placed once; the text features are taken from ``rows``."""
        counts = (
            unpivot_features(rows, self.text, "string", by)
            .groupBy(*by, "feature", expr(f"coalesce(value, '{NULL_CATEGORY}') AS bin"))
            .agg(*exprs("count(*) AS n", "count(value) AS known"))
        )
        if not self.numeric:
            return counts
        return counts.union(
            _with_bin_index(numbers, self.edges, PSI_BINS)
            .groupBy(*by, "feature", expr("if(value IS NULL, NULL, place) AS bin"))
            .agg(expr("sum(n) AS n"))
            .selectExpr(*by, "feature", "string(bin)", "n", "if(bin IS NULL, 0, n)")
        )

    def bin_counts(self, live: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """(``by``..., feature, bin, n, known): rows per bin, and how many of them are not null.

        A null number has a null bin. Counts of separate sets of rows may be added up.
        """
        return self._count_bins(self._count_values(live, by), live, by)

    @cached_property
    def bins(self) -> DataFrame:
        """(feature, bin, base_n, base_known) of the occupied bins, ready to be joined."""
        counts = self._count_bins(self.value_counts, self.rows, [])
        return broadcast_if_small(
            materialize(counts.toDF("feature", "bin", "base_n", "base_known"))
        )

    @cached_property
    def totals(self) -> DataFrame:
        """One row per feature: its size, and what a group that had none of its bins would score.

        Bins are first grouped by their count. Different counts that add up to n number at most the root of 2n,
        which bounds the window, and the list ``tiny`` of shares whose expected count can fall under the floor.
        """
        alike = (
            self.bins.groupBy("feature", "base_n")
            .agg(*exprs("count(*) AS bins", "sum(base_known) AS known"))
            .selectExpr(
                "*", "base_n / sum(bins * base_n) OVER (PARTITION BY feature) AS share"
            )
        )
        return materialize(
            alike.groupBy("feature").agg(
                *exprs(
                    "sum(bins * base_n) AS base_size",
                    "sum(bins) AS base_bins",
                    "sum(known) > 0 AS base_has_values",
                    f"sum(bins * {_psi_term('0', 'share')}) AS psi_of_none",
                    f"collect_list(if(share < {EPSILON}, struct(share, bins), NULL)) AS tiny",
                )
            )
        )

    def compare_bins(
        self, counts: DataFrame, by: Sequence[str] = (), *, small_groups: bool = False
    ) -> DataFrame:
        """PSI and chi-square from :meth:`bin_counts`, for each group and feature that both sides can count."""
        keys = [*by, "feature"]
        sizes = {"live_rows": ("sum", "n"), "size": ("sum", "if(bin IS NULL, 0, n)")}
        if small_groups:
            live = scan(counts, keys, [], block=SMALL_GROUPS, totals=sizes)
        else:
            live = with_group_totals(materialize(counts), keys, "bin", sizes)
        base_share = "coalesce(base_n / base_size, 0D)"
        expected = f"greatest({base_share} * size, {EPSILON})"
        seen = (
            live.where("bin IS NOT NULL")
            .join(self.bins, ["feature", "bin"], "left")
            .join(broadcast(self.totals.select("feature", "base_size")), "feature")
            .groupBy(*keys, *sizes)
            .agg(
                *exprs(
                    "sum(known) AS live_known",
                    "count(base_n) AS old_bins",
                    "count_if(base_n IS NULL) AS new_bins",
                    "sort_array(collect_list(if(base_n IS NULL, bin, NULL))) AS new_categories",
                    f"sum({_psi_term('n / size', base_share)}) AS psi_seen",
                    f"sum({_psi_term('0', base_share)}) AS psi_if_unseen",
                    f"sum(pow(n - {expected}, 2) / {expected}) AS chi_seen",
                    f"sum({expected}) AS expected_seen",
                )
            )
        )
        # Floors make the expected counts exceed the live rows by ``surplus``; they are scaled back by that.
        floored = f"aggregate(tiny, 0D, (sum, t) -> sum + t.bins * greatest({EPSILON} - t.share * size, 0D))"
        completed = with_columns(
            seen.join(self.totals, "feature"),
            surplus=f"new_bins * {EPSILON} + {floored}",
            lacks_bins="old_bins < base_bins",
        )
        chi_unseen = "if(lacks_bins, greatest(size + surplus - expected_seen, 0D), 0D)"
        chi_square = f"(1 + surplus / size) * (chi_seen + {chi_unseen}) - surplus * surplus / size"
        compared = completed.selectExpr(
            *keys,
            "live_rows",
            "live_known > 0 AND base_has_values AS both_known",
            "int(base_bins + new_bins) AS categories",
            "new_categories",
            "psi_seen + if(lacks_bins, greatest(psi_of_none - psi_if_unseen, 0D), 0D) AS psi",
            f"if({is_in('feature', self.text)}, greatest({chi_square}, 0D), NULL) AS chi_square",
        )
        return compared.withColumn(
            "chi_square_p", chi_square_tail("chi_square", "categories - 1")
        )

    def kolmogorov_smirnov(self, live: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """The exact two-sample distance and its limiting p-value, for each group and feature with live values."""
        return self._distances(materialize(self._count_values(live, by)), by)

    def _distances(
        self, live_counts: DataFrame, by: Sequence[str], block: str | None = None
    ) -> DataFrame:
        """The distance peaks at a live value or just below one, so the baseline's shares are needed only there.

        The distinct live values of all groups learn them by joining the baseline's values with a count of zero.
        """
        keys = [*by, "feature"]
        counts = live_counts.where("value IS NOT NULL")
        merged = (
            counts.selectExpr("feature", "value", "0L AS n")
            .union(self.value_counts)
            .groupBy("feature", "value")
            .agg(*exprs("sum(n) AS n", "min(n) = 0 AS is_live"))
        )
        base = (
            add_cumulative_counts(materialize(merged), ["feature"])
            .where("is_live")
            .selectExpr(
                "feature",
                "value",
                "try_divide(below, total) AS base_below",
                "try_divide(below + n, total) AS base_at",
            )
        )
        tests = (
            join_lookup(
                add_cumulative_counts(counts, keys, block), base, ["feature", "value"]
            )
            .groupBy(*keys)
            .agg(
                *exprs(
                    "sum(n) AS live_count",
                    "sum(n * value) / sum(n) AS live_mean",
                    "max(greatest(abs(below / total - base_below), abs((below + n) / total - base_at))) AS statistic",
                )
            )
            .join(broadcast(self.sizes), "feature", "left")
        )
        scaled = with_columns(
            tests,
            scaled="statistic * sqrt(ref_count / (ref_count + live_count) * live_count)",
        )
        return with_columns(scaled, p_value=kolmogorov_tail("scaled")).drop("scaled")

    def approximate_distance(
        self, live: DataFrame, by: Sequence[str], cuts: int = 126
    ) -> DataFrame:
        """The Kolmogorov-Smirnov distance to within about ``1 / cuts``, from a bounded count table per group.

        Both sides are counted at and between the baseline's approximate quantiles. A cut has a cell of its
        own, so ties cost nothing, and the error is at most the baseline's share between two cuts.
        """
        levels = number_array(step / cuts for step in range(cuts + 1))
        base = values(self.rows, self.numeric, "double")
        edges = materialize(
            base.groupBy("feature").agg(
                expr(
                    f"array_distinct(approx_percentile(value, {levels}, 2000)) AS edges"
                )
            )
        )

        def cell_counts(numbers: DataFrame, keys: Sequence[str]) -> DataFrame:
            cell = "2 * place - int(get(edges, place - 1) <=> value) AS cell"
            return count_by_row(
                _with_bin_index(numbers, edges, cuts + 1).selectExpr(*keys, cell)
            )

        def running_shares(
            counts: DataFrame, keys: Sequence[str], side: str
        ) -> DataFrame:
            group = partition_by(keys)
            through = f"sum(n) OVER ({group} ORDER BY cell)"
            total = f"sum(n) OVER ({group})"
            return counts.selectExpr(
                *keys,
                "cell",
                f"{total} AS {side}_count",
                f"({through} - n) / {total} AS {side}_below",
                f"{through} / {total} AS {side}_through",
            )

        keys = [*by, "feature"]
        all_cells = edges.selectExpr(
            "feature", "explode(sequence(0, 2 * array_size(edges))) AS cell"
        )
        base_cells = all_cells.join(
            broadcast(cell_counts(base, ["feature"])), ["feature", "cell"], "left"
        )
        live_cells = cell_counts(values(live, self.numeric, "double", by), keys)
        return (
            running_shares(live_cells, keys, "live")
            .join(
                broadcast(running_shares(base_cells.fillna(0), ["feature"], "base")),
                ["feature", "cell"],
            )
            .groupBy(*keys, "live_count")
            .agg(
                expr(
                    "max(greatest(abs(live_below - base_below), abs(live_through - base_through))) AS distance"
                )
            )
        )

    def test(
        self,
        live: DataFrame,
        by: Sequence[str],
        *,
        alpha: float = ALPHA,
        bonferroni: bool = True,
    ) -> DataFrame:
        """The verdict on each feature that has values on both sides, for live windows of a bounded size.

        A feature has shifted only if its test is significant and its PSI is at least moderate: with many rows
        a trifle is significant, and with few a large PSI can be chance. Without the Bonferroni correction,
        twenty features raise about one false alarm per run.
        """
        keys = [*by, "feature"]
        numbers = materialize(self._count_values(live, by))
        binned, distances = run_concurrently(
            live.sparkSession,
            lambda: materialize(
                self.compare_bins(
                    self._count_bins(numbers, live, by), by, small_groups=True
                )
            ),
            lambda: materialize(self._distances(numbers, by, SMALL_GROUPS)),
        )
        joined = binned.where("both_known").join(distances, keys, "left")
        is_text = is_in("feature", self.text)
        tests = f"count(*) OVER ({partition_by(by)})" if bonferroni else "1"
        judged = joined.selectExpr(
            *keys,
            "live_rows",
            f"if({is_text}, 'chi-square', 'kolmogorov-smirnov') AS test",
            f"if({is_text}, chi_square, statistic) AS statistic",
            f"if({is_text}, chi_square_p, p_value) AS p_value",
            "psi",
            f"{PSI_SEVERITY} AS magnitude",
            f"{alpha}D / {tests} AS alpha",
            "ref_mean",
            "live_mean",
            f"if({is_text}, new_categories, NULL) AS new_categories",
        )
        significant = "coalesce(p_value < alpha, false)"
        return with_columns(
            judged,
            p_value="round(p_value, 6)",
            significant=significant,
            shifted=f"{significant} AND round(psi, 4) >= {PSI_MODERATE}",
        )
