"""A small causal self-attention language model over subword ids, with backpropagation and Adam implemented in NumPy.

A single attention head with a learned relative position bias feeds one hidden layer. The softmax is class-factored:
the network predicts the *class* of the next token, and the token's probability within that class comes from corpus
bigram counts. This keeps the per-token cost low enough to train on and score a whole corpus on CPUs.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

from hearthmark.llm.ragged import Ragged, ranges

# ``exp2`` is twice as fast as ``exp``, so logits are converted to base 2 by scaling the smaller matmul operand.
_TO_BASE_2 = np.float32(1 / np.log(2))
# BLAS multiplies matrices of about this many rows in place; larger ones are first copied into panels.
_PANEL_ROWS = 192


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Each window scores ``stride`` new tokens after ``overlap`` tokens of preceding context.

    The embedding dimension, ``width``, must be even.
    """

    width: int = 16
    hidden: int = 32
    classes: int = 64
    embedded_tokens: int = 1984
    stride: int = 24
    overlap: int = 8
    batch_windows: int = 96


@dataclass(frozen=True)
class TokenMapping:
    """Maps each token id to its embedding row, its class, and its within-class log probability.

    The last id is the boundary token, used as both the start-of-text context and the end-of-text target.
    After ``with_pairs``, ``log_lifts[a, b]`` is added to the log probability of a token in row ``b`` after row ``a``.
    """

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    log_priors: np.ndarray
    log_lifts: np.ndarray | None = None

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, spelling_order: np.ndarray, config: ModelConfig
    ) -> Self:
        """Group tokens by spelling into classes of similar total frequency. Rare tokens use their class's embedding."""
        mass = counts + 0.1
        classes = np.full(len(mass), config.classes - 1, np.int32)
        remaining = spelling_order
        for class_id in range(config.classes - 1):
            cumulative = np.cumsum(mass[remaining])
            size = max(
                1,
                np.searchsorted(
                    cumulative,
                    cumulative[-1] / (config.classes - 1 - class_id),
                    "right",
                ),
            )
            classes[remaining[:size]], remaining = class_id, remaining[size:]
        rows = classes.copy()
        frequent = np.argsort(-counts, kind="stable")[: config.embedded_tokens]
        rows[frequent] = config.classes + np.arange(len(frequent))
        class_mass = np.bincount(classes, mass)
        return cls(
            rows,
            classes,
            np.log(mass / class_mass[classes]),
            np.log(class_mass / class_mass.sum()),
        )

    @property
    def row_count(self) -> int:
        return int(self.rows.max()) + 1

    def pairs_in(self, texts: Ragged) -> np.ndarray:
        """Return the flat ``log_lifts`` index of the bigram ending at each token, including end-of-text tokens."""
        rows = np.insert(self.rows.take(texts.values), texts.offsets, self.rows[-1])
        return rows[:-1] * self.row_count + rows[1:]

    def with_pairs(self, counts: np.ndarray) -> Self:
        """Condition within-class probabilities on the previous token, with Witten-Bell smoothing towards the unigrams.

        The more distinct rows of a class follow a given row, the more of that class's mass is reserved for unseen ones.
        """
        bigrams = counts.reshape(self.row_count, -1).astype(np.float32)
        membership = np.zeros((self.row_count, len(self.log_priors)), np.float32)
        membership[self.rows, self.classes] = 1
        row_classes = membership.argmax(axis=1)
        totals = bigrams @ membership
        distinct = np.maximum(np.sign(bigrams) @ membership, 1)
        unigram_probs = np.bincount(self.rows, np.exp(self.log_shares))
        bigrams /= np.where(unigram_probs > 0, unigram_probs, 1)
        return replace(
            self,
            log_lifts=np.log(
                (bigrams + distinct[:, row_classes])
                / (totals + distinct)[:, row_classes]
            ),
        )

    def log_shares_after(
        self, previous_rows: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        unigram = self.log_shares.take(tokens)
        return (
            unigram
            if self.log_lifts is None
            else unigram + self.log_lifts[previous_rows, self.rows.take(tokens)]
        )


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a batch of texts. The ``scored`` mask selects every token, and end-of-text, exactly once."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    by_text: Ragged

    @classmethod
    def over(cls, texts: Ragged, boundary_id: int, config: ModelConfig) -> Self:
        window_counts = texts.lengths // config.stride + 1
        padded = Ragged.from_lengths(
            np.empty(0), config.overlap + 1 + window_counts * config.stride
        )
        stream = np.full(padded.offsets[-1], boundary_id, np.int32)
        stream[ranges(padded.starts + config.overlap + 1, texts.lengths).values] = (
            texts.values
        )
        by_text = ranges(np.zeros_like(window_counts), window_counts)
        text_indices = by_text.owners()
        window_starts = by_text.values * config.stride
        spans = np.lib.stride_tricks.sliding_window_view(
            stream, config.overlap + config.stride + 1
        )
        tokens = spans[padded.starts[text_indices] + window_starts]
        loss_mask = (
            np.arange(config.stride)
            <= (texts.lengths[text_indices] - window_starts)[:, None]
        )
        return cls(tokens[:, :-1], tokens[:, config.overlap + 1 :], loss_mask, by_text)


class Weights:
    """Named views into one flat vector, so that all parameters can be updated or averaged in a single operation."""

    def __init__(self, config: ModelConfig, flat: np.ndarray | None = None) -> None:
        shapes = [
            (config.classes + config.embedded_tokens, config.width),
            (config.width, config.width),
            (config.overlap + config.stride,),
            (2 * config.width, config.hidden),
            (config.hidden, config.classes),
        ]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.flat = (
            np.zeros(ends[-1], np.float32) if flat is None else flat.astype(np.float32)
        )
        views = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, ends[:-1]), shapes, strict=True)
        ]
        # With one head, the query and key projections fuse into one matrix and ``mixing`` absorbs the value projection.
        self.embeddings, self.query_key, self.distance, self.mixing, self.output = views


class _Activations(NamedTuple):
    """Forward-pass activations by window and position.

    ``joined`` concatenates each token's embedding and attention context; ``powers / totals`` gives class probabilities.
    """

    seen: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    joined: np.ndarray
    hidden: np.ndarray
    totals: np.ndarray
    powers: np.ndarray


class AttentionModel:
    def __init__(
        self, config: ModelConfig, token_mapping: TokenMapping, flat_weights: np.ndarray
    ) -> None:
        self.shape = config
        self.alphabet = token_mapping
        self.weights = Weights(config, flat_weights)
        distances = (
            np.arange(config.stride)[:, None]
            + config.overlap
            - np.arange(config.overlap + config.stride)
        )
        self._visible = distances >= 0
        self._distances = np.maximum(distances, 0)
        self._pair_numbers = np.arange(self.weights.embeddings.size // 2).reshape(
            -1, config.width // 2
        )

    @classmethod
    def untrained(
        cls, config: ModelConfig, token_mapping: TokenMapping, seed: int = 0
    ) -> Self:
        """Initialise a model that predicts the corpus frequencies and attends mostly to the nearest tokens."""
        rng = np.random.default_rng(seed)
        weights = Weights(config)
        for matrix in (weights.embeddings, weights.mixing):
            matrix[:] = rng.normal(0, config.width**-0.5, matrix.shape)
        weights.distance[1:] = 2 - 2 * np.log(np.arange(1, len(weights.distance)))
        weights.output[0] = token_mapping.log_priors
        return cls(config, token_mapping, weights.flat)

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the natural log probability of each token sequence, including its end-of-text token."""
        windows = self._windows(texts)
        batch_size = self.shape.batch_windows
        totals = np.empty(len(windows.inputs))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(totals), batch_size)
        ):
            inputs = self.alphabet.rows.take(windows.inputs[batch])
            targets = windows.targets[batch]
            outputs = self._forward(inputs)
            class_log_probs = np.log(
                np.maximum(
                    outputs.powers.take(self._cells(targets)) / outputs.totals, 1e-37
                )
            )
            within_class_log_probs = self.alphabet.log_shares_after(
                inputs[:, self.shape.overlap :], targets
            )
            totals[batch] = (
                (class_log_probs + within_class_log_probs) * windows.scored[batch]
            ).sum(axis=1)
        return windows.by_text.sums(totals)

    def learn(self, texts: Ragged, learning_rate: float, seed: int) -> None:
        """Train for one epoch with Adam on shuffled windows, decaying the learning rate linearly towards zero."""
        windows = self._windows(texts)
        params = self.weights.flat
        order = np.random.default_rng(seed).permutation(len(windows.inputs))
        batches = np.split(
            order, range(self.shape.batch_windows, len(order), self.shape.batch_windows)
        )
        grads = Weights(self.shape)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step, batch in enumerate(batches, 1):
            self.differentiate(
                windows.inputs[batch],
                windows.targets[batch],
                windows.scored[batch],
                grads,
            )
            # The epsilon terms keep the moments of unused rows from decaying into slow subnormal floats.
            first_moment *= 0.9
            first_moment += grads.flat + 1e-20
            second_moment *= 0.99
            second_moment += np.square(grads.flat) + 1e-6
            update = np.divide(first_moment, np.sqrt(second_moment), out=grads.flat)
            update *= (
                learning_rate
                * (1 - (step - 1) / len(batches))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            params -= update

    def differentiate(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
        grads: Weights,
    ) -> None:
        """Write to ``grads`` the gradient of the negative log-likelihood, summed over the targets in ``loss_mask``."""
        weights = self.weights
        rows = self.alphabet.rows.take(inputs)
        width = self.shape.width
        embedded, keys, queries, attention, features, hidden, totals, d_logits = (
            self._forward(rows)
        )
        d_logits *= (loss_mask / totals)[..., None]
        d_logits.ravel()[self._cells(targets)] -= loss_mask
        grads.output[:] = _sum_outer_products(hidden, d_logits)

        d_hidden = _panel_matmul(d_logits, weights.output.T)
        d_hidden *= hidden > 0
        d_hidden[..., 0] = 0
        grads.mixing[:] = _sum_outer_products(features, d_hidden)
        d_context = _panel_matmul(d_hidden, weights.mixing[width:].T)

        d_scores = d_context @ keys
        d_scores -= _panel_matmul(
            d_context * features[..., width:],
            np.ones((width, rows.shape[1]), np.float32),
        )
        d_scores *= attention
        grads.distance[:] = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = d_scores @ embedded
        grads.query_key[:] = _sum_outer_products(features[..., :width], d_queries)

        d_current = _panel_matmul(d_hidden, weights.mixing[:width].T)
        d_current += _panel_matmul(d_queries, weights.query_key.T)
        d_embedded = attention.swapaxes(1, 2) @ d_context
        d_embedded += d_scores.swapaxes(1, 2) @ queries
        d_embedded[:, self.shape.overlap :] += d_current
        # Scatter-add cost is per element, so view each pair of floats as one complex number.
        grads.embeddings[:] = 0
        pair_indices = self._pair_numbers.take(rows.ravel(), axis=0).ravel()
        np.add.at(
            grads.embeddings.view(np.complex64).ravel(),
            pair_indices,
            d_embedded.view(np.complex64).ravel(),
        )

    def _forward(self, rows: np.ndarray) -> _Activations:
        weights, width = self.weights, self.shape.width
        embedded = weights.embeddings.take(rows, axis=0)
        keys = np.ascontiguousarray(embedded.swapaxes(1, 2))
        features = np.empty((len(rows), self.shape.stride, 2 * width), np.float32)
        features[..., :width] = embedded[:, self.shape.overlap :]
        queries = _panel_matmul(features[..., :width], weights.query_key)
        scores = (queries * _TO_BASE_2) @ keys
        attention, totals = _softmax_terms(
            scores, np.exp(weights.distance[self._distances]) * self._visible
        )
        attention *= (1 / totals)[..., None]
        np.matmul(attention, embedded, out=features[..., width:])
        hidden = _panel_matmul(features, weights.mixing)
        hidden.clip(0, np.inf, out=hidden)
        # Hidden unit 0 is fixed at 1 to provide the output layer's bias.
        hidden[..., 0] = 1
        exp_logits, totals = _softmax_terms(
            _panel_matmul(hidden, weights.output * _TO_BASE_2)
        )
        return _Activations(
            embedded, keys, queries, attention, features, hidden, totals, exp_logits
        )

    def _windows(self, texts: Ragged) -> Windows:
        return Windows.over(texts, len(self.alphabet.rows) - 1, self.shape)

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(
            0, targets.size * self.shape.classes, self.shape.classes
        )
        return row_offsets.reshape(targets.shape) + self.alphabet.classes.take(targets)


def _split_panels(tensor: np.ndarray) -> np.ndarray:
    return tensor.reshape(
        -1, math.gcd(tensor.size // tensor.shape[-1], _PANEL_ROWS), tensor.shape[-1]
    )


def _panel_matmul(tensor: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_split_panels(tensor) @ np.ascontiguousarray(matrix)).reshape(
        *tensor.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of ``left`` and ``right`` over all positions."""
    return (_split_panels(left).swapaxes(1, 2) @ _split_panels(right)).sum(axis=0)


def _softmax_terms(
    logits: np.ndarray, factors: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return base-2 softmax numerators and denominators, subtracting the max only if a sum leaves the safe range."""

    def exp_and_sum(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        exp_logits = np.exp2(values)
        if factors is not None:
            exp_logits *= factors
        return (
            exp_logits,
            _panel_matmul(exp_logits, np.ones(logits.shape[-1], np.float32))[..., 0],
        )

    with np.errstate(over="ignore", invalid="ignore"):
        exp_logits, totals = exp_and_sum(logits)
    if 1e-12 < totals.min() <= totals.max() < 1e30:
        return exp_logits, totals
    masked_logits = (
        logits if factors is None else np.where(factors > 0, logits, -np.inf)
    )
    return exp_and_sum(masked_logits - masked_logits.max(axis=-1, keepdims=True))
