"""Score text toxicity from the abusive clauses matched by ``toxicity_grammar``.

Training uses a bounded sample of labelled documents to extend the insult lexicon and to fit the weights that map clause
scores to a probability. Without labels, the built-in words and weights apply. Scoring is a single pass with no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    length,
    log,
    size,
    struct,
)

from hearthmark.llm.sampling import sample_labelled_documents
from hearthmark.llm.tasks import (
    Columns,
    map_batches,
    map_contents,
    prepare_workers,
    slice_by_bytes,
    sanitize_text,
)
from hearthmark.llm.toxicity_grammar import (
    WORDS,
    Lexicon,
    tokenize_clauses,
    score_clauses,
    expand_terms,
)
from hearthmark.llm.words import mix
from hearthmark.session import materialize

THRESHOLD = 0.7
# Prior weights for ``_build_features``, and the strength of the L2 regularization towards them.
_PRIOR_WEIGHTS = (-3.0, 3.0, 1.0, 0.2)
_PRIOR_STRENGTH = 0.5
# A toxic document with this many known insults is already covered, so it is not evidence that its other words are toxic.
_MIN_NEW_HITS = 2
# Maximum number of occurrences that a single document can contribute to a term's count.
_USES_PER_DOCUMENT = 4


@dataclass(frozen=True)
class TrainingConfig:
    """``sample_documents`` caps the training rows, and ``lexicon_terms`` caps the number of learned words and stems."""

    sample_documents: int = 20_000
    lexicon_terms: int = 1000
    # Minimum ratio of a learned term's frequency in toxic text to its frequency in clean text.
    enrichment: float = 15.0


def _build_features(clause_scores: np.ndarray) -> np.ndarray:
    abuse, hedged, word_counts = clause_scores.T
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            np.sqrt(abuse),
            np.sqrt(hedged),
            np.log1p(100 * abuse / (word_counts + 1)),
        ]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon = Lexicon()
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def score(self, texts: pa.Array) -> np.ndarray:
        return _logistic(
            (_build_features(score_clauses(texts, self.lexicon)) * self.weights).sum(
                axis=1
            )
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the occurrences of each word and stem in toxic and clean documents, per batch slice."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        words = tokenize_clauses(chunk["text"])
        is_toxic = chunk["label"].to_numpy(zero_copy_only=False)
        doc_indices = words.numbers.owners()
        for terms in expand_terms(words.distinct):
            encoded = terms.dictionary_encode(null_encoding="encode")
            pairs = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[words.numbers.values]
                * len(chunk)
                + doc_indices
            )
            lagged_pairs = np.concatenate([np.full(_USES_PER_DOCUMENT, -1), pairs])[
                : len(pairs)
            ]
            term_ids, term_doc_indices = np.divmod(
                pairs[pairs != lagged_pairs], len(chunk)
            )
            ids_by_label = (
                term_ids[is_toxic[term_doc_indices]],
                term_ids[~is_toxic[term_doc_indices]],
            )
            yield [
                encoded.dictionary,
                *(
                    np.bincount(ids, minlength=len(encoded.dictionary))
                    for ids in ids_by_label
                ),
            ]


def _find_occurrences(toxic_docs: DataFrame, terms: list[str]) -> DataFrame:
    """Return the distinct occurrences of ``terms``, each with a hash of its adjacent words as ``context``."""
    broadcast_terms = toxic_docs.sparkSession.sparkContext.broadcast(
        pa.array(terms, pa.string())
    )

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            words = tokenize_clauses(chunk["text"])
            doc_indices = words.numbers.owners()
            hashes = words.hashes().values
            has_next = np.diff(doc_indices, append=-1) == 0
            contexts = mix(np.roll(hashes * has_next, 1)) ^ (
                np.roll(hashes, -1) * has_next
            )
            for candidates in expand_terms(words.distinct):
                term_ids = (
                    pc.index_in(candidates, broadcast_terms.value)
                    .fill_null(-1)
                    .to_numpy()[words.numbers.values]
                )
                positions = np.flatnonzero(term_ids >= 0)
                yield [
                    broadcast_terms.value.take(term_ids[positions]),
                    chunk["doc_id"].take(doc_indices[positions]),
                    contexts[positions].view(np.int64),
                ]

    return map_batches(
        toxic_docs, match_terms, "term string, doc_id bigint, context bigint"
    ).distinct()


def _learn_insults(sample: DataFrame, config: TrainingConfig) -> dict[str, float]:
    """Map each term significantly enriched in toxic documents to the fraction of its occurrences that are toxic."""
    grouped_counts = (
        map_batches(sample, _count_terms, "term string, toxic bigint, clean bigint")
        .dropna()
        .groupBy("term")
    )
    counts = materialize(
        grouped_counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    # Exclude terms that are too rare to ever qualify from the multiple-testing correction.
    testable_count = count_if(col("toxic") + col("clean") > _USES_PER_DOCUMENT)
    num_tests, toxic_total, clean_total = counts.agg(
        testable_count, F.sum("toxic"), F.sum("clean")
    ).first()
    if not (num_tests and toxic_total and clean_total):
        return {}
    min_odds = config.enrichment * toxic_total / clean_total
    enriched = counts.where(
        (col("toxic") > _USES_PER_DOCUMENT) & (col("toxic") >= min_odds * col("clean"))
    )
    candidates = materialize(
        enriched.orderBy(desc("toxic"), "term").limit(50 * config.lexicon_terms)
    )

    known_insults = WORDS["insult"].split()
    occurrences = _find_occurrences(
        sample.where("label"),
        known_insults + [row.term for row in candidates.collect()],
    )
    row_number = F.row_number().over(
        Window.partitionBy("term", "doc_id").orderBy("context")
    )
    by_term = (
        occurrences.withColumn("turn", row_number)
        .where(col("turn") <= _USES_PER_DOCUMENT)
        .groupBy("term")
    )
    context_count = size(collect_set("context")).alias("contexts")
    term_hits = materialize(
        by_term.agg(
            context_count, collect_list(struct("doc_id", "context")).alias("hits")
        )
    )

    # Chernoff bound on the probability of this many toxic occurrences. Only distinct contexts count, so that duplicates
    # of one toxic text cannot make a benign word look significant.
    base_rate = toxic_total / (toxic_total + clean_total)
    toxic_rate = expr("toxic / (toxic + clean + 0.5D)")
    surprisal = col("contexts") * (
        log(toxic_rate / base_rate)
        + (1 - toxic_rate) / toxic_rate * log((1 - toxic_rate) / (1 - base_rate))
    )
    scored = term_hits.join(broadcast(candidates), "term").withColumns(
        {"share": toxic_rate, "surprise": surprisal}
    )
    significant = scored.where(
        (col("surprise") >= math.log(10 * num_tests)) & ~col("term").isin(known_insults)
    )
    top_terms = significant.orderBy(
        desc("surprise"), length("term").desc(), "term"
    ).limit(config.lexicon_terms)
    known_hits = (
        term_hits.where(col("term").isin(known_insults))
        .select(explode("hits"))
        .toArrow()
        .column(0)
    )
    return _select_covering_terms(
        top_terms.select("term", "share", "hits", min_odds * col("clean")).toArrow(),
        known_hits.to_pylist(),
    )


def _select_covering_terms(
    candidates: pa.Table, known_hits: list[dict]
) -> dict[str, float]:
    """Greedily select, in order, the terms that add new hits in toxic documents that are not yet covered.

    The last column is each term's minimum number of new hits, so a stem cannot qualify just by matching a known insult.
    """
    selected, covered_contexts = {}, defaultdict(set)

    def mark_covered(hits: list[dict]) -> None:
        for hit in hits:
            covered_contexts[hit["doc_id"]].add(hit["context"])

    mark_covered(known_hits)
    for term, toxic_rate, hits, required_hits in zip(*candidates.columns, strict=True):
        new_hit_doc_ids = [
            hit["doc_id"]
            for hit in hits.as_py()
            if hit["context"] not in covered_contexts[hit["doc_id"]]
        ]
        if (
            len(new_hit_doc_ids) >= required_hits.as_py()
            and sum(
                len(covered_contexts[doc_id]) < _MIN_NEW_HITS
                for doc_id in set(new_hit_doc_ids)
            )
            >= 2
        ):
            selected[term.as_py()] = toxic_rate.as_py()
            mark_covered(hits.as_py())
    return selected


def _fit_weights(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, regularized towards the prior weights, by Newton's method with a capped step size."""
    weights = np.array(_PRIOR_WEIGHTS)
    for _ in range(100):
        probs = _logistic(features @ weights)
        gradient = features.T @ (probs - is_toxic) + _PRIOR_STRENGTH * (
            weights - _PRIOR_WEIGHTS
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, 2 * np.abs(step).max())
    return tuple(weights.tolist())


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic``). Null labels are ignored, and conflicting labels resolve to toxic."""
    binary_labels = labels.select("doc_id", (col("toxic") > 0).alias("label"))
    sample = sample_labelled_documents(
        docs,
        binary_labels.join(docs.select("doc_id"), "doc_id", "semi"),
        config.sample_documents,
    )
    lexicon = Lexicon(_learn_insults(sample, config))
    scored = map_contents(
        sample,
        lambda text_batch: score_clauses(text_batch, lexicon).T,
        "abuse double, hedged double, n double",
    )
    scored_pdf = scored.toPandas().sort_values("doc_id")
    features = _build_features(scored_pdf[["abuse", "hedged", "n"]].to_numpy(float))
    return ToxicityModel(
        lexicon, _fit_weights(features, scored_pdf["label"].to_numpy(float))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= THRESHOLD``).

    The score depends only on the full ``text``. Null or empty text gets the same low score as any text with no match.
    Each input row produces one output row, including duplicates and rows with a null id. Other columns are ignored,
    and empty input returns an empty result.
    """
    texts = docs.select("doc_id", *passthrough_cols, sanitize_text("text"))
    scored = map_contents(
        texts, lambda text_batch: [model.score(text_batch)], "score double"
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, preserving all columns."""
    prepare_workers(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(
                        model.score(texts[row_slice])
                        for row_slice in slice_by_bytes(texts)
                    ),
                ]
            )
        )

    return docs.where(score(sanitize_text("text")) < THRESHOLD)
