"""Tests for language identification: held-out accuracy, calibration and rejection."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from hearthmark.llm import queries
from hearthmark.llm.language_id import (
    Subwords,
    TrainingConfig,
    identify_language,
    train_language_model,
)
from tests.compare import read_pandas_table, rows
from tests.llm.made_up import documents, prose

FAST_TRAINING = TrainingConfig(sample_documents=60, steps=300)


def test_held_out_accuracy_and_calibration(spark, usual):
    predictions = (
        queries.document_languages(spark, usual)
        .toPandas()
        .merge(read_pandas_table(usual, "documents"))
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert (
        accuracy >= 0.98
        and held_out.score.mean() == pytest.approx(accuracy, abs=0.02)
        and held_out.rejected.mean() < 0.05
    )


def test_predicts_from_full_text_and_rejects_unknown_script(spark, odd_docs):
    # Three synthetic languages that differ in their vowels. The last is a minority class.
    def generate_text(seed: int, num_words: int, vowels: str) -> str:
        return " ".join(prose(seed, num_words)).translate(
            str.maketrans("aeiou", vowels)
        )

    languages = ["aaaee"] * 200 + ["ooouu"] * 200 + ["ääüüy"] * 4
    docs_df = documents(
        spark,
        [(i, generate_text(i, 40, lang), lang) for i, lang in enumerate(languages)],
    ).union(odd_docs)
    model = train_language_model(docs_df, FAST_TRAINING)
    assert np.array_equal(
        model.weights,
        train_language_model(docs_df.repartition(3), FAST_TRAINING).weights,
    )
    texts = [
        generate_text(900, 3000, "aaaee") + generate_text(901, 20_000, "ooouu"),
        generate_text(902, 9, "ääüüy"),
        "это другой язык",
    ]
    actual = rows(
        identify_language(documents(spark, enumerate(texts)), model).select(
            "doc_id", "lang_pred", "rejected"
        )
    )
    assert actual[:2] == [(0, "ooouu", False), (1, "ääüüy", False)] and actual[2][2]
    undetermined_df = identify_language(odd_docs, model).where("lang_pred = 'und'")
    assert rows(undetermined_df) == [(doc_id, "und", 0, True) for doc_id in range(4)]


def test_handles_unlabeled_and_empty_input(odd_docs, no_docs):
    model = train_language_model(odd_docs, FAST_TRAINING)
    assert rows(identify_language(odd_docs, model).groupBy("lang_pred").count()) == [
        ("und", odd_docs.count())
    ]
    assert (
        rows(identify_language(no_docs, train_language_model(no_docs, FAST_TRAINING)))
        == []
    )


def test_ngram_sampling_is_unbiased_and_batch_independent():
    embeddings = np.random.default_rng(0).normal(size=(1 << 18, 2))
    single = Subwords.of(pa.array(["Über a 12 lengthy a"]))
    batched = Subwords.of(pa.array(["x y", "Über a 12 lengthy a"]))
    assert single.draw(50_000)[0] == batched.draw(50_000)[1]
    sample_mean = embeddings[np.frombuffer(single.draw(50_000)[0], np.int32)].mean(
        axis=0
    )
    np.testing.assert_allclose(sample_mean, batched.means(embeddings)[1], atol=0.02)
