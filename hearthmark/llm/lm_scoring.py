"""Train the attention model on all training documents, then score each text with it and with a unigram baseline.

Texts are tokenized once and their token ids materialized. Training texts are hash-partitioned into shards with roughly
equal token counts. Training runs in rounds over a growing number of shards: each shard trains a copy of the current
model on its own texts, and the results are averaged. Each training token is seen once, and the model depends only on
the data, not on the cluster.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from hearthmark.llm.attention import TokenMapping, AttentionModel, ModelConfig
from hearthmark.llm.ragged import Ragged
from hearthmark.llm.tasks import (
    Columns,
    map_batches,
    map_contents,
    map_shards,
    rebatch,
    slice_by_bytes,
    materialize_table,
    sanitize_text,
)
from hearthmark.llm.tokenization import Tokenizer, broadcast_tokenizer
from hearthmark.llm.unigrams import (
    count_words,
    get_frequent_words,
    compute_rare_word_corrections,
)
from hearthmark.session import run_concurrently

# Updates are quantized to integer multiples of this unit so that their sum does not depend on aggregation order.
_UPDATE_UNIT = 2.0**-44
_TEXTS_PER_BATCH = 16_384


@dataclass(frozen=True)
class TrainingConfig:
    shape: ModelConfig = ModelConfig()
    shard_tokens: int = 1_500_000
    # The shard count starts at one and grows by this factor each round.
    round_growth: int = 6
    learning_rate: float = 0.02
    broadcast_words: int = 1 << 20


def _sum_vectors(partial_sums: DataFrame, size: int) -> np.ndarray:
    """Sum fixed-size vectors given as rows of ``cell`` (index) and ``amount`` (value)."""
    indices, values = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    total = np.zeros(size, np.int64)
    total[indices.to_numpy()] = values.to_numpy()
    return total


def _count_cells(
    encoded: DataFrame,
    id_type: str,
    index_fn: Callable[[Ragged], np.ndarray],
    size: int,
) -> np.ndarray:
    """Count how often ``index_fn`` returns each of ``size`` indices over all texts, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(size, np.int64)
        for ids in (
            batch["ids"][rows]
            for batch in batches
            for rows in slice_by_bytes(batch["ids"])
        ):
            np.add.at(counts, index_fn(Ragged.from_bytes(ids, id_type)), 1)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    return _sum_vectors(
        map_batches(encoded.select("ids"), count_partition, "cell int, amount bigint"),
        size,
    )


def _train_round(
    model: AttentionModel,
    texts: DataFrame,
    id_type: str,
    config: TrainingConfig,
    num_shards: int,
) -> AttentionModel:
    """Train a copy of the model on each shard and average the updates, weighted by token count."""
    learning_rate = config.learning_rate
    expected_tokens = num_shards * config.shard_tokens
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (model.shape, model.alphabet, model.weights.flat)
    )

    def train_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch(batches, _TEXTS_PER_BATCH):
            local_model = AttentionModel(*model_broadcast.value)
            ids = Ragged.from_bytes(batch["ids"], id_type)
            local_model.learn(ids, learning_rate, seed=shard)
            update = np.append(
                local_model.weights.flat - model_broadcast.value[2], 1.0
            ) * ((len(ids.values) + len(ids)) / expected_tokens)
            yield [[np.rint(update / _UPDATE_UNIT).astype(np.int64)]]

    updates = map_shards(
        texts, ["doc_id", "ids"], train_shard, "change array<bigint>", num_shards
    )
    total = _sum_vectors(
        updates.selectExpr("posexplode(change) AS (cell, amount)"),
        len(model.weights.flat) + 1,
    )
    return AttentionModel(
        model.shape, model.alphabet, model.weights.flat + total[:-1] / max(total[-1], 1)
    )


def train_attention_model(
    encoded: DataFrame, tokenizer: Tokenizer, config: TrainingConfig = TrainingConfig()
) -> AttentionModel:
    """Train on all rows of a materialized DataFrame of ``doc_id`` and packed token ``ids``."""
    id_type = tokenizer.id_type
    boundary_id = tokenizer.size
    counts = _count_cells(
        encoded,
        id_type,
        lambda ids: np.append(ids.values, np.full(len(ids), boundary_id)),
        boundary_id + 1,
    )
    token_mapping = TokenMapping.from_counts(
        counts, tokenizer.spelling_order(), config.shape
    )
    num_shards = max(1, round(counts.sum() / config.shard_tokens))
    sharded_df = encoded.select(
        pmod(xxhash64("doc_id", "ids"), lit(num_shards)).alias("shard"), "doc_id", "ids"
    )

    def train_weights() -> np.ndarray:
        model = AttentionModel.untrained(config.shape, token_mapping)
        first_shard = 0
        round_size = 1
        while first_shard < num_shards:
            texts = sharded_df.where(
                col("shard").between(first_shard, first_shard + round_size - 1)
            )
            model = _train_round(
                model, texts, id_type, config, min(round_size, num_shards - first_shard)
            )
            first_shard = first_shard + round_size
            round_size = round_size * config.round_growth
        return model.weights.flat

    weights, pair_counts = run_concurrently(
        encoded.sparkSession,
        train_weights,
        lambda: _count_cells(
            encoded, id_type, token_mapping.pairs_in, token_mapping.row_count**2
        ),
    )
    return AttentionModel(config.shape, token_mapping.with_pairs(pair_counts), weights)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score the full ``text`` of every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus the end-of-text token), ``n_known`` (tokens seen in
    training), ``train_tokens``, and two base-10 log probabilities: ``base_score`` for the words under the smoothed
    unigram model, and ``score`` for the subword ids under the attention model.

    A null or empty text contains only the end-of-text token, and long texts are never truncated. Duplicate rows and
    rows with a null id are trained on and scored individually. With no training data, all tokens are equally likely.
    Other columns are ignored; empty input gives empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_text("text").alias("text"),
    )
    word_counts = count_words(texts.where("NOT held_out"))
    tokenizer = broadcast_tokenizer(spark, vocabulary)
    frequent_words = spark.sparkContext.broadcast(
        get_frequent_words(word_counts, tokenizer, config.broadcast_words)
    )
    id_type = tokenizer.value.id_type

    def encode_batch(batch: pa.Array) -> Columns:
        return frequent_words.value.read(batch, tokenizer.value)

    encoded_schema = "n_tokens bigint, n_known bigint, base_score double, rare_words array<string>, ids binary"
    encoded = materialize_table(
        map_contents(texts, encode_batch, encoded_schema).select(
            monotonically_increasing_id().alias("row"), "*"
        )
    )
    # Early training rounds use few cores, so run the rare-word join concurrently.
    model, corrections = run_concurrently(
        spark,
        lambda: train_attention_model(
            encoded.where("NOT held_out"), tokenizer.value, config
        ),
        lambda: materialize_table(compute_rare_word_corrections(encoded, word_counts)),
    )
    model_broadcast = spark.sparkContext.broadcast(
        (model.shape, model.alphabet, model.weights.flat)
    )

    def score_batch(ids: pa.Array) -> Columns:
        return [
            AttentionModel(*model_broadcast.value).log_probabilities(
                Ragged.from_bytes(ids, id_type)
            )
            / math.log(10)
        ]

    scored_df = map_contents(encoded.drop("rare_words"), score_batch, "score double")
    return scored_df.join(corrections, "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known + coalesce(more_known, 0) AS n_known",
        f"{frequent_words.value.tokens}L AS train_tokens",
        "base_score + coalesce(more_score, 0) AS base_score",
        "score",
    )
