"""Tests for the toxicity grammar on clauses and the trained model on held-out labels. All abusive text is synthetic."""

import pyarrow as pa
import pytest

from hearthmark.llm import queries
from hearthmark.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic_documents,
    score_toxicity,
    train_toxicity_model,
)
from hearthmark.llm.toxicity_grammar import Lexicon, score_clauses
from hearthmark.llm.transducers import Arc, Transducer
from tests.compare import read_pandas_table, rows
from tests.llm.made_up import documents, labels, prose


@pytest.mark.parametrize(
    ("text", "abuse", "hedged"),
    [
        ("What an idiot.", 1, 0),
        ("You're an IDIOT!", 2, 0),
        ("stupid, worthless clown", 2, 0),
        ("Idiot. Moron\nclown", 3, 0),
        ("No, you idiot", 2, 0),
        ("You aren't an idiot", 0, 0.2),
        ("You are never not an idiot", 1, 0),
        ("They said you are an idiot", 0, 0.4),
        ("I said you are an idiot", 2, 0),
        ("They said I am an idiot", 0, 0.2),
        ("I never said you are an idiot", 0, 0.04),
        ("you 1d10t", 2, 0),
        ("They will reach you by 5007", 0, 0),
        ('The word "idiot" is rude', 0, 0.2),
        ("It is not true. You idiot", 2, 0),
        ("I'll kill you", 3, 0),
        ("you should die", 3, 0),
        ("I will never hurt you", 0, 0.3),
        ("We will kill the process", 0, 0),
        ("die Frage, die du stellst", 0, 0),
        ("", 0, 0),
    ],
)
def test_clause_scores(text, abuse, hedged):
    batch = pa.array(["you", text, "not"])
    assert score_clauses(batch, Lexicon())[:, :2].ravel() == pytest.approx(
        [0, 0, abuse, hedged, 0, 0]
    )


def test_transducer_composition_matches_sequential_application():
    alternate = Transducer.explore(
        "ab", True, lambda flip, symbol: Arc(not flip, "b" if flip else symbol, 2.0)
    )
    reward_runs = Transducer.explore(
        "ab",
        "",
        lambda prev, symbol: Arc(symbol, symbol, 3.0 if prev == symbol else 1.0),
    )
    arcs = [arc[1:] for arc in alternate.then(reward_runs).run("abaa")]
    assert arcs == [("b", 2.0), ("b", 6.0), ("b", 6.0), ("a", 2.0)]


def test_default_model_distinguishes_abuse_from_negation_and_reported_speech():
    scores = ToxicityModel().score(
        pa.array(
            ["You are an idiot.", "You are not an idiot.", "She said he is an idiot."]
        )
    )
    assert (scores >= THRESHOLD).tolist() == [True, False, False]


def test_held_out_recall_and_false_positive_rate(spark, usual):
    predictions = (
        queries.document_toxicity(spark, usual)
        .toPandas()
        .merge(read_pandas_table(usual, "labels"))
    )
    positive_rates = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert (
        positive_rates[1] >= 0.85
        and positive_rates[0] <= 0.02
        and (predictions.predicted == (predictions.score >= 0.7)).all()
    )


def test_training_learns_new_insult_and_ignores_words_from_duplicates(spark):
    def generate_text(seed: int, toxic: bool) -> str:
        words = enumerate(prose(seed, 60))
        return " ".join(
            f"{word} grxq{seed % 5}" if toxic and not position % 20 else word
            for position, word in words
        )

    texts = [generate_text(seed, seed < 20) for seed in range(200)] + [
        generate_text(0, True) + " innocent bystander"
    ] * 100
    labels_df = labels(spark, [(i, 1, int(not 20 <= i < 200)) for i in range(300)])
    assert list(
        train_toxicity_model(
            documents(spark, enumerate(texts)), labels_df
        ).lexicon.learned
    ) == ["grxq*"]


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    model = train_toxicity_model(
        odd_docs,
        labels(spark, [(None, 1, 1), (0, 1, 0), (4, 1, None), (1, 1, 0), (1, 1, 0)]),
    )
    toxic_df = documents(
        spark, [(None, "word " * 50_000 + ". You are a stupid idiot. I will kill you")]
    )
    predictions = score_toxicity(odd_docs.union(toxic_df), model).toPandas()
    assert (
        predictions.predicted.tolist() == [0] * odd_docs.count() + [1]
        and predictions.score.between(0, 1).all()
    )
    assert rows(drop_toxic_documents(odd_docs.union(toxic_df), model)) == rows(odd_docs)
    assert train_toxicity_model(no_docs, labels(spark, [])) == ToxicityModel()
    assert rows(score_toxicity(no_docs, model)) == []
