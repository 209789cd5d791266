"""SetSketch (Ertl, 2021): a fixed-size, mergeable sketch for estimating set similarity.

Each element generates a sequence of points with exponentially distributed gaps, and each point is assigned to a random
register. A register stores the quantised negative logarithm of its smallest point. The sketch of a union is the
register-wise maximum. The probability that two sets match in a register is at least their Jaccard similarity, which
makes the registers suitable for LSH banding.
"""

import numpy as np

from hearthmark.llm.ragged import Ragged
from hearthmark.llm.words import GOLDEN_RATIO_64, mix

REGISTERS = 256
# With this base and rate, 16-bit registers cover cardinalities from one to far beyond the size of any document.
_BASE, _RATE = 1.001, 20.0
_LOG_BASE = np.log(_BASE)
_POINTS_PER_BATCH = 1 << 20


def sketch(sets: Ragged) -> np.ndarray:
    """Compute a row of registers for each row of 64-bit element hashes. An empty set produces all zeros."""
    minima = np.full((len(sets), REGISTERS), np.inf)
    seeds = sets.values
    set_ids = sets.owners()
    last_points = np.zeros(len(sets.values))
    n_generated = 0
    while len(seeds):
        count = max(1, min(n_generated // 3, _POINTS_PER_BATCH // len(seeds)))
        bits = mix(
            np.arange(n_generated + 1, n_generated + count + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO_64
            + seeds
        )
        points = -np.log(((bits >> 11).view(np.int64) + 0.5) * 2.0**-53)
        for row in points:
            row += last_points
            last_points = row
        register_indices = set_ids * REGISTERS + (bits & REGISTERS - 1).view(np.int64)
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        # Points increase monotonically, so drop an element once its last point exceeds every minimum of its set.
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_ids])
        seeds = seeds[active]
        set_ids = set_ids[active]
        last_points = last_points[active]
        n_generated = n_generated + count
    return (
        np.floor(1 - np.log(minima / (_RATE * REGISTERS)) / _LOG_BASE)
        .clip(0, 2**16 - 1)
        .astype("<u2")
    )


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.maximum(first, second)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sets of known size, based on register-wise sketch comparison."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ) -> None:
        self._greater = (first > second).sum(axis=1)
        self._smaller = (first < second).sum(axis=1)
        self._share = first_size / (first_size + second_size)
        self._ceiling = np.minimum(first_size, second_size) / np.maximum(
            first_size, second_size
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_exceeds(
            rel_size: np.ndarray, other_rel_size: np.ndarray
        ) -> np.ndarray:
            return np.maximum(
                -np.log1p(
                    (other_rel_size * similarity - rel_size) * (_BASE - 1) / _BASE
                )
                / _LOG_BASE,
                1e-300,
            )

        p_gt = prob_exceeds(self._share, 1 - self._share)
        p_lt = prob_exceeds(1 - self._share, self._share)
        n_equal = REGISTERS - self._greater - self._smaller
        return (
            self._greater * np.log(p_gt)
            + self._smaller * np.log(p_lt)
            + n_equal * np.log1p(-p_gt - p_lt)
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using ternary search since the log-likelihood is concave."""
        low = np.zeros(len(self._ceiling))
        high = self._ceiling
        for _ in range(24):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(left) < self.log_likelihood(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def may_reach(self, threshold: float, n_sigma: float = 5.5) -> np.ndarray:
        """Return False where the set sizes or a likelihood-ratio test at ``n_sigma`` rule out ``threshold``."""
        estimate = self.similarity()
        lr_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
        )
        return (self._ceiling >= threshold) & (
            (estimate >= threshold) | (lr_statistic <= n_sigma**2)
        )
