"""Exact top-k inner product search with block-max pruning.

The index is a table of *segments*. A segment stores similar vectors contiguously and splits them into blocks.
Each block holds its vectors, as a forward index, and the maximum of every term. A term is a signed component,
so query weights are never negative and the weighted sum of a block's maxima is an upper bound on its scores.
Each query visits blocks in descending order of that bound and stops when the bound falls below its k-th score.
Queries in a group advance in rounds, so all queries that need the same block score it in one matrix product.

Queries are batched into groups, and each task streams a subset of the segments against one group, so neither side is
broadcast or collected. Pruning depends on the data: most blocks are skipped for clustered vectors, few for uniformly
random ones.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from hearthmark.llm.ragged import Ragged
from hearthmark.llm.tasks import (
    Columns,
    map_batches,
    map_shards,
    rebatch,
    materialize_table,
)
from hearthmark.operators.skew import top_k

BLOCK_VECTORS = 32
SEGMENT_VECTORS = 4096
GROUP_QUERIES = 4096
# A task scans about this many segments per query group, carrying the k-th scores over as pruning thresholds.
LANE_SEGMENTS = 8
# In each round a query may visit this multiple of the number of blocks it has already visited.
_ROUND_GROWTH = 3

_LONG = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``terms``, computed as floor(scale * x) for each component of ``embedding``.

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    terms = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = vectors.where(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("long"), terms.alias("terms"))


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    rows = Ragged.from_lengths(
        lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
    )
    matrix = np.zeros((len(rows), max(rows.lengths.max(), 1)), np.int64)
    matrix[rows.owners(), rows.places()] = rows.values
    return matrix


def _order_by_locality(points: np.ndarray) -> np.ndarray:
    """Order points by recursive bisection along their principal direction, which keeps block bounds tight."""
    if len(points) <= BLOCK_VECTORS:
        return np.arange(len(points))
    centred = points - points.mean(axis=0)
    direction = centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(4):
        direction = (centred @ direction) @ centred
        direction /= max(np.abs(direction).max(), 1.0)
    middle = -(-len(points) // (2 * BLOCK_VECTORS)) * BLOCK_VECTORS
    halves = np.split(np.argsort(centred @ direction, kind="stable"), [middle])
    return np.concatenate([half[_order_by_locality(points[half])] for half in halves])


@dataclass(frozen=True)
class Segment:
    """Vectors and bounds indexed by block. The last block is padded with duplicates, which ``real`` masks out."""

    ids: np.ndarray
    real: np.ndarray
    forward: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, terms: np.ndarray) -> Self:
        order = np.pad(
            _order_by_locality(terms.astype(float)),
            (0, -len(ids) % BLOCK_VECTORS),
            "edge",
        )
        blocks = order.reshape(-1, BLOCK_VECTORS)
        min_dtype = np.min_scalar_type(min(terms.min(), -1 - terms.max()))
        forward = terms.astype(min_dtype)[blocks]
        valid = np.arange(order.size).reshape(blocks.shape) < len(ids)
        return cls(
            ids[blocks], valid, forward, forward.max(axis=1), forward.min(axis=1)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        return cls(**np.load(io.BytesIO(content)))

    def __bytes__(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()


class TopKCandidates:
    """Tracks the current top ``k`` candidates for each query in a group."""

    def __init__(
        self, query_ids: np.ndarray, terms: np.ndarray, k: int, skip_own: bool
    ) -> None:
        self.query_ids = query_ids
        self._terms = terms
        self._skip_own = skip_own
        self.scores = np.full((len(query_ids), k), _LONG.min)
        self.ids = np.full((len(query_ids), k), _LONG.max)
        self.blocks_scored = 0

    def search(self, segment: Segment) -> None:
        width = min(self._terms.shape[1], segment.forward.shape[2])
        arrays = [
            array[..., :width]
            for array in (self._terms, segment.forward, segment.highest, segment.lowest)
        ]
        # Floating point is fastest, and exact while every sum fits in the mantissa. Otherwise use Python integers.
        score_bound = (
            np.abs(arrays[0].astype(float)).sum(axis=1).max()
            * np.abs(arrays[1].astype(float)).max()
        )
        dtype = (
            np.float32
            if score_bound < 2**24
            else np.float64 if score_bound < 2**52 else object
        )
        queries, forward, block_max, block_min = (
            array.astype(dtype) for array in arrays
        )

        bounds = _as_long(
            np.maximum(queries, 0) @ block_max.T + np.minimum(queries, 0) @ block_min.T
        )
        # A block whose bound equals the k-th score matters only if it holds a smaller id.
        min_ids = segment.ids.min(axis=1)
        block_order = np.lexsort((np.broadcast_to(min_ids, bounds.shape), ~bounds))
        active, num_visited = np.arange(len(queries)), 0
        while len(active) and num_visited < len(forward):
            round_blocks = block_order[
                active, num_visited : (1 + _ROUND_GROWTH) * num_visited + 1
            ]
            competitive = self._would_lead(
                active, bounds[active[:, None], round_blocks], min_ids[round_blocks]
            )
            score_mask = np.zeros((len(forward), len(queries)), bool)
            score_mask[round_blocks, active[:, None]] = competitive
            for block in np.flatnonzero(score_mask.any(axis=1)):
                rows = np.flatnonzero(score_mask[block])
                valid = segment.real[block]
                self._consider(
                    rows,
                    forward[block, valid] @ queries.take(rows, axis=0).T,
                    segment.ids[block, valid],
                )
            active = active[competitive[:, -1]]
            num_visited = num_visited + round_blocks.shape[1]

    def _would_lead(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def _consider(
        self, rows: np.ndarray, products: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one block into the top k of the queries at ``rows``. ``products`` has shape (vectors, queries)."""
        self.blocks_scored += len(rows)
        competitive = np.flatnonzero(
            _as_long(products.max(axis=0)) >= self.scores[rows, -1]
        )
        if len(competitive):
            is_self_match = self._skip_own & (
                ids == self.query_ids[rows[competitive], None]
            )
            scores = np.where(
                is_self_match, _LONG.min, _as_long(products.T[competitive])
            )
            self._admit(
                rows[competitive], scores, np.where(is_self_match, _LONG.max, ids)
            )

    def _admit(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], ids])
        best = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, best, 1
        ), np.take_along_axis(ids, best, 1)


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LONG.min + 1, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def build_index(vectors: DataFrame) -> DataFrame:
    """Materialize one row per ``segment`` of quantized vectors, clustered by the signs of their leading components."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch(batches, SEGMENT_VECTORS):
            ids = batch["vec_id"].to_numpy()
            yield [ids[:1], [bytes(Segment.build(ids, _to_matrix(batch["terms"])))]]

    signs = aggregate(
        F.slice("terms", 1, 24),
        lit(0),
        lambda acc, term: 2 * acc + (term >= 0).cast("int"),
    )
    sorted_df = (
        vectors.withColumn("signs", signs)
        .repartitionByRange("signs", "vec_id")
        .sortWithinPartitions("signs")
    )
    return materialize_table(
        map_batches(
            sorted_df.select("vec_id", "terms"),
            build_segments,
            "first_id bigint, segment binary",
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, *, skip_own: bool = True
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of the top ``k`` vectors per quantized query."""
    deduped = materialize_table(
        queries.groupBy("vec_id").agg(F.max("terms").alias("terms"))
    )
    groups = max(1, -(-deduped.count() // GROUP_QUERIES))
    lanes = max(1, -(-index.count() // LANE_SEGMENTS))

    def hash_bucket(num_buckets: int, key: str) -> Column:
        return pmod(xxhash64(key), lit(num_buckets))

    def replicate(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def search_tile(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        query_batches, candidates = [], None
        for batch in batches:
            query_batches.append(
                batch.filter(batch["segment"].is_null()).select(["vec_id", "terms"])
            )
            for segment in batch["segment"].drop_null():
                if candidates is None:
                    if not len(rows := pa.concat_batches(query_batches)):
                        return
                    candidates = TopKCandidates(
                        rows["vec_id"].to_numpy(),
                        _to_matrix(rows["terms"]),
                        k,
                        skip_own,
                    )
                candidates.search(Segment.from_bytes(segment.as_py()))
        if candidates is not None:
            valid = candidates.scores > _LONG.min
            yield [
                candidates.query_ids[np.nonzero(valid)[0]],
                candidates.ids[valid],
                candidates.scores[valid],
            ]

    query_rows = deduped.select(
        "*",
        hash_bucket(groups, "vec_id").alias("group"),
        replicate(lanes).alias("lane"),
    )
    segment_rows = index.select(
        "segment",
        replicate(groups).alias("group"),
        hash_bucket(lanes, "first_id").alias("lane"),
    )
    tiles = query_rows.unionByName(segment_rows, allowMissingColumns=True).select(
        (col("group") * lanes + col("lane")).alias("tile"), "vec_id", "terms", "segment"
    )
    hits = map_shards(
        tiles,
        [col("segment").isNotNull()],
        search_tile,
        "query_id bigint, vec_id bigint, score bigint",
    )
    return top_k(hits, ["query_id"], ["score DESC", "vec_id"], k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256
) -> DataFrame:
    """Return up to ``k`` vectors with the highest integer inner product for each query, excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding``; other columns and rows dropped by ``quantize`` are ignored. Ties are
    broken by ascending id. Shorter or empty vectors are zero-padded, and scores saturate at the 64-bit limits.
    Duplicate candidates are kept; queries are deduplicated by id, keeping the lexicographically greatest vector.
    If either input is empty, the result is empty.
    """
    return search_index(
        build_index(quantize(vectors, scale)), quantize(queries, scale), k
    )
