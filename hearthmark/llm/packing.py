"""Pack documents into training sequences using best-fit decreasing bin packing with three capacity constraints.

Each sequence has limits on token count, document count and attention cost. With per-document attention masking, that
cost is the sum of the squared lengths. Chunks are assigned longest first, each to the sequence left with the smallest
weighted norm of remaining capacity, among those where it fits within every limit.

Chunks are hash-partitioned into shards of a few thousand, so each shard follows the corpus's length distribution and
is packed independently. The overhead is about half a sequence per shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthmark.llm.ragged import Ragged, ranges
from hearthmark.llm.tasks import (
    Columns,
    map_batches,
    map_shards,
    rebatch,
    slice_by_bytes,
    materialize_table,
    sanitize_text,
)
from hearthmark.llm.tokenization import broadcast_tokenizer


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits. ``attention`` is a fraction of the attention cost of a single full-length chunk.

    ``weights`` sets the relative importance of unused token, document and attention capacity when choosing a sequence.
    """

    tokens: int = 4096
    documents: int = 512
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-7, 1e-7)

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention * self.tokens**2])


def chunk_documents(
    docs: DataFrame,
    max_length: int = 4096,
    separator: int = 1,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``separator``, and split the result only if it exceeds ``max_length`` tokens.

    Each chunk has ``doc_id``, its index ``piece``, its ``start`` offset in the document, its ``length``, and its
    ``token_ids`` as little-endian uint32 values. A null or empty text yields only the separator. Duplicate rows and
    rows with a null id are chunked like any other. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_ids, texts in (
            batch[rows].columns
            for batch in batches
            for rows in slice_by_bytes(batch.column(1))
        ):
            encoded = tokenizer.value.encode(texts)
            ids = np.insert(encoded.values, encoded.offsets[1:], separator).astype(
                "<u4"
            )
            doc_lengths = encoded.lengths + 1
            chunk_indices = ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // max_length)
            )
            doc_indices = chunk_indices.owners()
            starts = chunk_indices.values * max_length
            lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
            yield [
                doc_ids.take(doc_indices),
                chunk_indices.values,
                starts,
                lengths,
                Ragged.from_lengths(ids, lengths).to_bytes(),
            ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_batches(
        docs.select("doc_id", sanitize_text("text")), chunk_batches, schema
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence index and its offset in that sequence. Ties go to the lowest index."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity.tokens:
        raise ValueError(f"pieces must have 0 to {capacity.tokens} tokens")
    limits = capacity.limits
    weights = np.array(capacity.weights) / limits**2
    remaining = np.tile(limits[:, None], len(lengths))
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_idx in np.argsort(-lengths, kind="stable"):
        demand = np.array([lengths[chunk_idx], 1, lengths[chunk_idx] ** 2])
        candidates = np.flatnonzero(remaining[0, :num_sequences] >= demand[0])
        residual = remaining[:, candidates] - demand[:, None]
        fits = residual.min(axis=0) >= 0
        sequence_idx = (
            candidates[np.where(fits, weights @ residual**2, np.inf).argmin()]
            if fits.any()
            else num_sequences
        )
        num_sequences = max(num_sequences, sequence_idx + 1)
        sequences[chunk_idx], offsets[chunk_idx] = (
            sequence_idx,
            capacity.tokens - remaining[0, sequence_idx],
        )
        remaining[:, sequence_idx] -= demand
    return sequences, offsets


def pack_chunks(
    chunks: DataFrame, capacity: Capacity = Capacity(), shard_pieces: int = 8192
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, is assigned exactly once, and the result does not depend on input partitioning.
    A null length counts as 0. A chunk that exceeds the attention limit by itself gets its own sequence. Other columns
    are passed through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input gives empty
    output.
    """
    materialized_df = materialize_table(chunks.drop("sequence_id", "offset"))
    num_chunks = materialized_df.count()
    num_shards = max(1, -(-num_chunks // shard_pieces))

    def pack_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_sequence = 0
        # Only duplicates of a row can make a shard oversized, in which case it is packed in multiple batches.
        for batch in rebatch(batches, 2 * shard_pieces):
            sequences, offsets = best_fit(
                batch["length"].fill_null(0).to_numpy().astype(np.int64), capacity
            )
            yield [
                *batch.columns,
                (first_sequence + sequences) * num_shards + shard,
                offsets,
            ]
            first_sequence += sequences.max() + 1

    sharded_df = materialized_df.select(
        pmod(xxhash64("doc_id", "piece"), lit(num_shards)).alias("sequence_id"), "*"
    )
    schema = StructType(
        [
            *materialized_df.schema.fields,
            *StructType.fromDDL("sequence_id bigint, offset bigint").fields,
        ]
    )
    return map_shards(sharded_df, ["doc_id", "piece", "length"], pack_shard, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``token_ids`` and chunk ``offsets`` for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "token_ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return grouped_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.offset").alias("offsets"),
    )
