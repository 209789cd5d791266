"""Sums of column cross-products: the sufficient statistics for linear models and collinearity checks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Sum the fixed-shape output of ``batch_fn`` over all batches: per partition, then element-wise in a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch)
        yield pa.record_batch({"cell": np.arange(total.size), "amount": total.ravel()})

    partial_sums = df.mapInArrow(sum_partition, "cell long, amount double")
    sums = partial_sums.groupBy("cell").agg(expr("sum(amount) AS amount")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return result


def as_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


@dataclass(frozen=True)
class Moments:
    rows: int
    mean: np.ndarray
    covariance: np.ndarray


def moments(df: DataFrame, vector_expr: str, origin: np.ndarray) -> Moments:
    """Compute the mean and population covariance of a null-free array expression in one pass.

    ``origin`` is any point within the range of the data, such as the medians. Centring on it avoids
    catastrophic cancellation and gives a constant column a variance of exactly zero.
    """
    width = len(origin)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = np.column_stack(
            [np.ones(batch.num_rows), as_matrix(batch.column(0), width) - origin]
        )
        return design_matrix.T @ design_matrix

    sums = sum_over_batches(
        df.selectExpr(f"{vector_expr} AS vector"),
        (width + 1, width + 1),
        compute_gram_matrix,
    )
    averages = sums / max(sums[0, 0], 1)
    offset = averages[0, 1:]
    return Moments(
        int(sums[0, 0]), origin + offset, averages[1:, 1:] - np.outer(offset, offset)
    )


@dataclass(frozen=True)
class SparseMoments:
    """Moments of numeric columns followed by one-hot indicator columns.

    ``left``, ``right`` and ``products`` hold the mean cross-products of co-occurring columns in COO format.
    """

    rows: int
    origin: np.ndarray
    offset: np.ndarray
    left: np.ndarray
    right: np.ndarray
    products: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.origin + self.offset

    @property
    def variance(self) -> np.ndarray:
        mean_squares = np.bincount(
            self.left, self.products * (self.left == self.right), len(self.offset)
        )
        return (mean_squares - self.offset**2).clip(min=0)

    def covariance_times(self, weights: np.ndarray) -> np.ndarray:
        raw_product = np.bincount(
            self.left, self.products * weights[self.right], len(self.offset)
        )
        return raw_product - self.offset * (self.offset @ weights)


def sparse_moments(
    df: DataFrame, numeric_expr: str, origin: np.ndarray, indices_expr: str, width: int
) -> SparseMoments:
    """Compute sparse :func:`moments` for ``width`` columns: the ``numeric_expr`` array, then one-hot indicators.

    ``indices_expr`` is an array of the column indices whose indicator is 1. It must have the same length in every
    row and may contain nulls. The cost per row is independent of ``width``.
    """

    def compute_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            active_indices = np.nan_to_num(
                as_matrix(batch["hot"], len(batch["hot"][0])), nan=-1
            ).astype(np.int64)
            # Append a column of ones so that its cross-products give the column sums.
            dense = np.column_stack(
                [as_matrix(batch["numbers"], len(origin)) - origin, np.ones(len(batch))]
            )
            dense_indices = np.append(np.arange(len(origin)), width)
            blocks = [(dense_indices[:, None], dense_indices, dense.T @ dense)]
            for column in active_indices.T:
                unique_indices, inverse = np.unique(column, return_inverse=True)
                sums = np.array([np.bincount(inverse, values) for values in dense.T])
                pairs, counts = np.unique(
                    inverse[:, None] * (width + 1) + active_indices + 1,
                    return_counts=True,
                )
                blocks += [
                    (dense_indices[:, None], unique_indices, sums),
                    (unique_indices, dense_indices[:, None], sums),
                ]
                blocks.append(
                    (
                        unique_indices[pairs // (width + 1)],
                        pairs % (width + 1) - 1,
                        counts,
                    )
                )
            coo_parts = zip(*(np.broadcast_arrays(*block) for block in blocks))
            yield pa.record_batch(
                [np.concatenate(part, axis=None) for part in coo_parts],
                ["left", "right", "amount"],
            )

    encoded = df.selectExpr(f"{numeric_expr} AS numbers", f"{indices_expr} AS hot")
    partial_sums = encoded.mapInArrow(
        compute_cross_products, "left long, right long, amount double"
    ).where("least(left, right) >= 0")
    totals = partial_sums.groupBy("left", "right").sum("amount").toArrow()
    left, right, product_sums = map(
        np.asarray,
        totals.sort_by([("left", "ascending"), ("right", "ascending")]).columns,
    )
    row_count = int(product_sums[-1]) if len(product_sums) else 0
    averages = product_sums / max(row_count, 1)
    is_feature_pair = np.maximum(left, right) < width
    offset = np.bincount(left, averages * (right == width), width + 1)[:width]
    return SparseMoments(
        row_count,
        np.pad(origin, (0, width - len(origin))),
        offset,
        left[is_feature_pair],
        right[is_feature_pair],
        averages[is_feature_pair],
    )
