"""Exact corpus word counts, and the smoothed unigram score used as a baseline for language models.

A bounded number of the most frequent words are broadcast for map-side lookup. Only the rarer words are shuffled for a
join, so the vocabulary can be any size and no frequent word becomes a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    octet_length,
    when,
)

from hearthmark.llm.ragged import Ragged
from hearthmark.llm.tasks import (
    Columns,
    map_batches,
    map_contents,
    materialize_table,
    sanitize_text,
)
from hearthmark.llm.tokenization import Tokenizer
from hearthmark.llm.words import Words, hash_strings

SMOOTHING = 0.1
# End-of-text token. It cannot collide with a real word.
_END_TOKEN = " "
_MAX_BROADCAST_WORD_LENGTH = 32


@dataclass(frozen=True)
class FrequentWords:
    """The broadcast subset of the counts. ``tokens`` and ``distinct`` are corpus-wide totals, including end tokens.

    Each word's subword ``ids`` are precomputed, so tasks do not have to re-encode it.
    """

    words: pa.Array
    counts: np.ndarray
    hashes: pd.Index
    ids: Ragged
    ends: int
    tokens: int
    distinct: int

    def _find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the frequent words in ``words``, and their indices in this lookup table."""
        lookup_indices = self.hashes.get_indexer(hash_strings(words).view(np.int64))
        hash_matches = np.flatnonzero(lookup_indices >= 0)
        frequent_indices = hash_matches[
            np.asarray(
                pc.equal(
                    words.take(hash_matches),
                    self.words.take(lookup_indices[hash_matches]),
                )
            )
        ]
        return frequent_indices, lookup_indices[frequent_indices]

    def read(self, texts: pa.Array, tokenizer: Tokenizer) -> Columns:
        """Return ``n_tokens``, ``n_known``, ``base_score``, the rare words and all subword ids of each text.

        ``n_known`` and ``base_score`` treat rare words (those not in this lookup table) as unknown.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_ids, (frequent_indices, lookup_indices) = words.numbers, self._find(
            words.distinct
        )
        counts = np.zeros(len(words.distinct), np.int64)
        n_tokens = word_ids.lengths + 1
        counts[frequent_indices] = self.counts[lookup_indices]
        scores = word_ids.sums(
            np.log10(counts + SMOOTHING).take(word_ids.values)
        ) + np.log10(self.ends + SMOOTHING)
        scores -= n_tokens * np.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        rare_word_ids = word_ids.where((counts == 0).take(word_ids.values))
        rare_indices = np.flatnonzero(counts == 0)
        rare_words = pa.LargeListArray.from_arrays(
            rare_word_ids.offsets, words.distinct.take(rare_word_ids.values)
        )

        encoded_words = self.ids.take(lookup_indices).followed_by(
            tokenizer.encode(words.distinct.take(rare_indices))
        )
        subword_ids = word_ids.expand(
            encoded_words.take(
                np.argsort(
                    np.concatenate([frequent_indices, rare_indices]), kind="stable"
                )
            )
        )
        return [
            n_tokens,
            word_ids.lengths - rare_word_ids.lengths + (self.ends > 0),
            scores,
            rare_words,
            subword_ids.to_bytes(),
        ]


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each ASCII-lowercased ``word`` in the texts and its ``count``."""

    def count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts in (batch.column(0) for batch in batches):
            words = Words.of(pc.ascii_lower(texts))
            yield [
                words.distinct,
                np.bincount(words.numbers.values, minlength=len(words.distinct)),
            ]
            yield [[_END_TOKEN], [len(texts)]]

    partial_counts = map_batches(
        docs.select(sanitize_text("text")),
        count_batch_words,
        "word string, count bigint",
    ).where("count > 0")
    return materialize_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def get_frequent_words(
    counts: DataFrame, tokenizer: Broadcast, limit: int
) -> FrequentWords:
    """Collect up to ``limit`` short words, using the lowest power-of-two count threshold that fits within the limit."""
    end_count = F.sum(when(col("word") == _END_TOKEN, col("count")).otherwise(0)).alias(
        "ends"
    )
    bucketed = counts.withColumn("level", floor(log2("count")))
    histogram = bucketed.groupBy("level").agg(
        count("*").alias("words"), F.sum("count").alias("tokens"), end_count
    )
    buckets = sorted(histogram.collect(), reverse=True)
    cumulative_sizes = accumulate(bucket.words for bucket in buckets)
    selected_levels = [
        bucket.level
        for bucket, size in zip(buckets, cumulative_sizes, strict=True)
        if size <= limit
    ]
    frequent_words = bucketed.where(
        col("level").isin(selected_levels)
        & (octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    )

    def encode_words(words: pa.Array) -> Columns:
        subword_ids = tokenizer.value.encode(words)
        packed_ids = Ragged(
            subword_ids.values.astype(tokenizer.value.id_type), subword_ids.offsets
        ).to_bytes()
        return [words, hash_strings(words).view(np.int64), packed_ids]

    table = map_contents(
        frequent_words.select("count", "word"),
        encode_words,
        "word string, hash bigint, ids binary",
    ).toArrow()
    # On a hash collision, keep the first word and treat the others as rare.
    table = table.take(np.unique(table["hash"], return_index=True)[1])
    word_counts, words, hashes, packed_ids = (
        column.combine_chunks() for column in table.columns
    )
    encoded_words = Ragged.from_bytes(packed_ids, tokenizer.value.id_type)
    totals = (
        sum(bucket[name] for bucket in buckets) for name in ("ends", "tokens", "words")
    )
    return FrequentWords(
        words,
        word_counts.to_numpy(),
        pd.Index(hashes.to_numpy()),
        encoded_words,
        *totals
    )


def compute_rare_word_corrections(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each ``row``'s known-word count and score corrections from the exact counts of its ``rare_words``."""
    rare_word_counts = scored.select("row", explode("rare_words").alias("word")).join(
        counts, "word"
    )
    score_correction = F.sum(log10(col("count") / SMOOTHING + 1))
    return rare_word_counts.groupBy("row").agg(
        count("*").alias("more_known"), score_correction.alias("more_score")
    )
