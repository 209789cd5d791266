"""Language identification using averaged embeddings of hashed character n-grams and a linear softmax classifier.

The model is trained with stochastic gradient descent on a bounded sample. A fifth of that sample is held out to fit
the temperature that calibrates the probabilities, and the score threshold below which a prediction is rejected.
Inference is a single pass with no shuffle, using a fixed-size broadcast model.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hearthmark.llm.ragged import Ragged
from hearthmark.llm.sampling import sample_labelled_documents
from hearthmark.llm.tasks import Columns, map_contents, sanitize_text
from hearthmark.llm.words import GOLDEN_RATIO_64, Words, hash_strings, mix

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_SPACE = ord(" ")


@dataclass(frozen=True)
class TrainingConfig:
    """Training uses up to ``sample_documents`` rows, with ``sample_grams`` n-grams sampled from each full text."""

    sample_documents: int = 20_000
    sample_grams: int = 512
    dimensions: int = 16
    steps: int = 3000
    batch_documents: int = 32
    learning_rate: float = 0.5
    # Target precision: the least confident predictions are rejected until the remaining ones reach it.
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class Subwords:
    """The words in a batch of texts, with hash buckets for the 1- to 4-grams at each position of each distinct word.

    Words are lowercased and padded with a space on each side. N-grams are truncated at the trailing space.
    """

    words: Words
    buckets: np.ndarray
    places: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Subwords":
        words = Words.of(texts)
        has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
            zero_copy_only=False
        )
        padded_words = pc.binary_join_element_wise(
            "", pc.utf8_lower(words.distinct), " "
        )
        joined_text = (
            Ragged.from_bytes(padded_words).values.tobytes().decode()
            + " " * _MAX_NGRAM_LENGTH
        )
        characters = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        count = len(characters) - _MAX_NGRAM_LENGTH
        buckets = np.empty((_MAX_NGRAM_LENGTH, count), np.int32)
        hashes = np.zeros(count, np.uint64)
        in_word = True
        for length in range(_MAX_NGRAM_LENGTH):
            next_chars = characters[length : length + count]
            hashes = np.where(in_word, (hashes + next_chars) * GOLDEN_RATIO_64, hashes)
            buckets[length] = hashes >> (64 - _BUCKET_BITS)
            in_word = in_word & ((next_chars != _SPACE) | (length == 0))
        words_with_letters = Words(
            words.numbers.where(has_letter[words.numbers.values]), words.distinct
        )
        return cls(
            words_with_letters,
            buckets,
            Ragged.from_lengths(
                characters[:count], pc.utf8_length(padded_words).to_numpy()
            ),
        )

    def means(self, table: np.ndarray) -> np.ndarray:
        """Average the rows of ``table`` over all n-grams of each text."""
        word_ids = self.words.numbers
        ngram_counts = _MAX_NGRAM_LENGTH * word_ids.sums(
            self.places.lengths[word_ids.values]
        )
        word_sums = (
            self.places.sums(column.take(self.buckets).sum(axis=0))
            for column in np.ascontiguousarray(table.T)
        )
        totals = [
            word_ids.sums(column.astype(float).take(word_ids.values))
            for column in word_sums
        ]
        return np.column_stack(totals) / np.maximum(ngram_counts, 1)[:, None]

    def draw(self, count: int) -> list[bytes | None]:
        """Return the buckets of ``count`` randomly sampled n-grams per text, or None for a text with no letters."""
        seeds = hash_strings(self.words.distinct)
        sizes = self.places.lengths
        samples = []
        for word_ids in map(
            self.words.numbers.__getitem__, range(len(self.words.numbers))
        ):
            if not len(word_ids):
                samples.append(None)
                continue
            ends = np.cumsum(sizes[word_ids])
            random_ints = (
                mix(
                    seeds[word_ids].sum()
                    + np.arange(count, dtype=np.uint64) * GOLDEN_RATIO_64
                )
                >> 1
            ).astype(np.int64)
            pos, length = np.divmod(
                random_ints % (ends[-1] * _MAX_NGRAM_LENGTH), _MAX_NGRAM_LENGTH
            )
            word_idx = np.searchsorted(ends, pos, "right")
            samples.append(
                self.buckets[
                    length,
                    self.places.offsets[word_ids[word_idx] + 1]
                    - (ends[word_idx] - pos),
                ].tobytes()
            )
        return samples


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.5

    def logits(self, subwords: Subwords) -> np.ndarray:
        """Compute logits per text. The linear layer commutes with the mean, so average whichever table is narrower."""
        if len(self.languages) < len(self.weights):
            return subwords.means(self.embeddings @ self.weights)
        return subwords.means(self.embeddings) @ self.weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _run_gradient_descent(
    ngrams: np.ndarray, classes: np.ndarray, num_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights. Each step samples a few n-grams per document so the model also handles short texts."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, config.dimensions), np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, num_classes)
    ).astype(np.float32)
    dim_indices = np.arange(config.dimensions)
    for learning_rate in np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False, dtype=np.float32
    ):
        rows = rng.integers(len(ngrams), size=config.batch_documents)
        batch = ngrams[
            rows[:, None],
            rng.integers(ngrams.shape[1], size=(len(rows), 2 ** rng.integers(4, 8))),
        ]
        hidden = embeddings[batch].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(len(rows)), classes[rows]] -= 1
        update = np.repeat(
            errors @ weights.T * (learning_rate / batch.shape[1]),
            batch.shape[1],
            axis=0,
        )
        np.subtract.at(
            embeddings.ravel(),
            (batch.reshape(-1, 1) * len(dim_indices) + dim_indices).ravel(),
            update.ravel(),
        )
        weights -= learning_rate * hidden.T @ errors / len(rows)
    return embeddings, weights


def _calibrate(
    model: LanguageModel, logits: np.ndarray, classes: np.ndarray, precision: float
) -> LanguageModel:
    """Fit the temperature and rejection threshold on holdout logits.

    As in Platt scaling, targets are smoothed by one pseudo-example. Otherwise an error-free holdout set would make
    the model overconfident.
    """
    targets = (
        np.eye(logits.shape[1])[classes] * len(classes) + 1 / logits.shape[1]
    ) / (len(classes) + 1)
    candidates = np.geomspace(0.05, 20, 60)
    temperature = max(
        candidates,
        key=lambda t: (targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
    )
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    precision_at_k = np.cumsum(
        logits.argmax(axis=1)[order] == classes[order]
    ) / np.arange(1, len(order) + 1)
    num_accepted = np.flatnonzero(precision_at_k >= precision).max(initial=-1) + 1
    threshold = (
        np.nextafter(scores[order[num_accepted]], 2)
        if num_accepted < len(order)
        else 0.0
    )
    return replace(
        model,
        temperature=float(temperature),
        reject_below=max(float(threshold), model.reject_below),
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using rows that have a ``doc_id``, a language and at least one letter."""
    sample_df = sample_labelled_documents(
        docs, docs.select("doc_id", col("lang").alias("label")), config.sample_documents
    )
    ngrams_df = map_contents(
        sample_df,
        lambda texts: [Subwords.of(texts).draw(config.sample_grams)],
        "grams binary",
    )
    examples = (
        ngrams_df.dropna()
        .toArrow()
        .sort_by([("label", "ascending"), ("doc_id", "ascending")])
    )
    if not len(examples):
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)))
    labels = examples["label"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    classes = labels.indices.to_numpy()
    ngrams = Ragged.from_bytes(examples["grams"].combine_chunks(), "i4").values.reshape(
        len(classes), -1
    )
    is_holdout = (np.arange(len(classes)) - np.searchsorted(classes, classes)) % 5 == 4
    model = LanguageModel(
        languages,
        *_run_gradient_descent(
            ngrams[~is_holdout], classes[~is_holdout], len(languages), config
        ),
    )
    if not is_holdout.any():
        return model
    logits = (
        np.array(
            [model.embeddings[row].mean(axis=0) for row in ngrams[is_holdout]], float
        )
        @ model.weights
    )
    return _calibrate(model, logits, classes[is_holdout], config.precision)


def identify_language(
    docs: DataFrame, model: LanguageModel, *passthrough_cols: Column | str
) -> DataFrame:
    """Predict the language of each row from its full ``text``.

    Returns ``doc_id``, ``passthrough_cols``, ``lang_pred``, its calibrated ``score``, and ``rejected``, which flags
    low scores.

    Null texts and texts with no letters are labelled "und" with score 0 and rejected, as are all texts if the model
    has no languages. Ties go to the language that sorts first. Each input row produces one output row, including
    duplicates. Other columns are ignored; empty input gives empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        model = model_broadcast.value
        subwords = Subwords.of(texts)
        predictions = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if model.languages:
            has_letter = subwords.words.numbers.lengths > 0
            probs = _softmax(model.logits(subwords)[has_letter] / model.temperature)
            predictions[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return [
            pa.array([*model.languages, "und"]).take(predictions),
            scores,
            scores < model.reject_below,
        ]

    texts = docs.select("doc_id", *passthrough_cols, sanitize_text("text"))
    return map_contents(
        texts, predict, "lang_pred string, score double, rejected boolean"
    )
