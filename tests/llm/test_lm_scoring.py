"""Tests for the unigram baseline against a brute-force reference, and for attention model probability invariants."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hearthmark.llm import queries
from hearthmark.llm.attention import (
    TokenMapping,
    AttentionModel,
    ModelConfig,
    Weights,
    Windows,
)
from hearthmark.llm.lm_scoring import TrainingConfig, score_texts
from hearthmark.llm.ragged import Ragged
from tests.compare import close, read_pandas_table, rows
from tests.llm.made_up import documents, library_ids, split_words

TINY_SHAPE = ModelConfig(
    width=4,
    hidden=6,
    classes=3,
    embedded_tokens=3,
    stride=3,
    overlap=2,
    batch_windows=5,
)
BOUNDARY = 4


def to_ragged(*sequences: list[int]) -> Ragged:
    return Ragged.from_lengths(
        np.array(sum(sequences, []), int), list(map(len, sequences))
    )


@pytest.fixture(params=["tokens counted", "pairs counted"])
def model(request) -> AttentionModel:
    mapping = TokenMapping.from_counts(
        np.array([5, 0, 3, 9, 2]), np.arange(BOUNDARY), TINY_SHAPE
    )
    if request.param == "pairs counted":
        bigrams = mapping.pairs_in(to_ragged([0, 2, 0, 2, 3], [], [3, 3, 0]))
        mapping = mapping.with_pairs(
            np.bincount(bigrams, minlength=mapping.row_count**2)
        )
    return AttentionModel(
        TINY_SHAPE,
        mapping,
        np.random.default_rng(3).normal(0, 0.5, len(Weights(TINY_SHAPE).flat)),
    )


def test_overlapping_windows_score_each_token_and_eos_once():
    windows = Windows.over(to_ragged([], [0, 1, 2], [3, 2, 1, 0]), BOUNDARY, TINY_SHAPE)
    assert windows.targets[windows.scored].tolist() == [4, 0, 1, 2, 4, 3, 2, 1, 0, 4]
    assert windows.inputs[-2:].tolist() == [[4, 4, 4, 3, 2], [3, 2, 1, 0, 4]]


def test_frequent_bigram_increases_within_class_probability():
    mapping = TokenMapping.from_counts(
        np.array([3, 3, 3, 3, 1]), np.arange(BOUNDARY), ModelConfig(classes=3)
    )
    bigrams = mapping.pairs_in(to_ragged([2, 0, 2, 0, 2, 0, 2], [1]))
    mapping = mapping.with_pairs(np.bincount(bigrams, minlength=mapping.row_count**2))
    # Tokens 0 and 1 share a class. Their counts after token 2 are 3 and 0, smoothed by one evenly split pseudocount.
    # Token 3 has no observed successors.
    probabilities = np.exp(
        mapping.log_shares_after(mapping.rows[[2, 2, 3, 3]], np.array([0, 1, 0, 1]))
    )
    assert probabilities == pytest.approx([3.5 / 4, 0.5 / 4, 0.5, 0.5])


def test_attention_is_causal(model):
    exp_logits = model._forward(
        np.array([[1, 2, 3, 4, 5], [1, 2, 3, 4, 0], [0, 2, 3, 4, 5]])
    )[-1].reshape(3, 3, -1)
    assert np.allclose(exp_logits[0, :2], exp_logits[1, :2]) and not np.allclose(
        exp_logits[0, 2], exp_logits[1, 2]
    )
    assert not np.allclose(exp_logits[0, 0], exp_logits[2, 0])


def test_sequence_probabilities_sum_to_one(model):
    model.weights.output[0, -1] += 3
    all_sequences = [
        list(sequence)
        for length in range(7)
        for sequence in np.ndindex(*[BOUNDARY] * length)
    ]
    assert np.exp(
        model.log_probabilities(to_ragged(*all_sequences))
    ).sum() == pytest.approx(1, abs=1e-4)


def test_large_logits_do_not_overflow(model):
    model.weights.flat *= 30
    assert np.isfinite(model.log_probabilities(to_ragged([0, 1, 2, 3, 3], []))).all()


def test_gradients_match_finite_differences(model):
    sequences = to_ragged([0, 1, 2, 3, 3, 0, 2], [3])
    gradients = Weights(TINY_SHAPE)
    flat_weights = model.weights.flat
    windows = Windows.over(sequences, BOUNDARY, TINY_SHAPE)
    model.differentiate(windows.inputs, windows.targets, windows.scored, gradients)

    def compute_loss(delta: np.ndarray) -> float:
        return (
            -AttentionModel(TINY_SHAPE, model.alphabet, flat_weights + delta)
            .log_probabilities(sequences)
            .sum()
        )

    numerical_gradients = [
        (compute_loss(step) - compute_loss(-step)) / 2e-3
        for step in 1e-3 * np.eye(len(flat_weights))
    ]
    np.testing.assert_allclose(gradients.flat, numerical_gradients, atol=3e-3)


def assert_baseline_scores(scores_df, docs: list[tuple], held_out_ids: set) -> None:
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in docs]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id not in held_out_ids
        for token in tokens
    )
    total = counts.total()
    for (doc_id, tokens), row in zip(tokenized_docs, rows(scores_df), strict=True):
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        assert close(
            row[:6],
            (
                doc_id,
                doc_id in held_out_ids,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            ),
        )
        assert -math.inf < row[6] < 0


def test_model_beats_unigram_baselines_on_default_dataset(spark, usual):
    scores_df = queries.document_likelihoods(spark, usual)
    docs = read_pandas_table(usual, "documents").sort_values("doc_id")
    held_out = scores_df.where("held_out").toPandas()
    assert_baseline_scores(
        scores_df, list(zip(docs.doc_id, docs.text)), set(held_out.doc_id)
    )
    token_ids = docs.text.map(library_ids)
    is_held_out = docs.doc_id.isin(held_out.doc_id)
    counts = (
        np.bincount(np.concatenate(token_ids[~is_held_out].tolist()), minlength=49_408)
        + 0.1
    )
    assert (
        held_out.score.sum()
        > 0.9
        * np.log10(counts / counts.sum())[
            np.concatenate(token_ids[is_held_out].tolist())
        ].sum()
    )
    assert held_out.score.sum() > held_out.base_score.sum()


def test_scores_edge_cases_with_small_broadcast_vocabulary(odd_docs):
    scores_df = score_texts(
        odd_docs, col("doc_id").isin(5, 6), TrainingConfig(broadcast_words=9)
    )
    assert_baseline_scores(scores_df, rows(odd_docs.select("doc_id", "text")), {5, 6})


def test_handles_empty_training_set(odd_docs):
    assert_baseline_scores(
        score_texts(odd_docs, lit(True)),
        rows(odd_docs.select("doc_id", "text")),
        {None, *range(10)},
    )


def test_handles_empty_input(no_docs):
    assert rows(score_texts(no_docs, lit(False))) == []


def test_shard_averaging_learns_word_order_regardless_of_partitioning(spark):
    sentence = "the quick brown fox jumps over my lazy old dog today".split()
    texts = [
        sentence * 9,
        random.Random(0).sample(sentence * 9, 99),
        *[sentence * 30] * 300,
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    results = [
        rows(
            score_texts(
                docs_df.repartition(n),
                col("doc_id") < 2,
                TrainingConfig(shard_tokens=30_000),
            )
        )
        for n in (1, 5)
    ]
    ordered, shuffled = results[0][:2]
    assert (
        close(*results)
        and close(ordered[5], shuffled[5])
        and ordered[6] > shuffled[6] / 2
    )
