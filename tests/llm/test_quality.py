"""Tests for quality metrics against a brute-force reference, and the risk bound against observed false rejections."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hearthmark.llm import queries
from hearthmark.llm.quality import (
    RiskConfig,
    assess_quality,
    binomial_cdf,
    fit_thresholds,
    judge,
    filter_by_quality,
    measure,
)
from tests.compare import read_pandas_table, rows
from tests.llm.made_up import labels, split_words


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    word_chars, n_symbols = len(b"".join(words).decode()), sum(
        map((text or "").count, "#*$%&|<>")
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_filters_low_quality_documents_in_default_dataset(spark, usual):
    assessed_df = queries.document_quality(spark, usual)
    docs = read_pandas_table(usual, "documents")
    assert rows(assessed_df.select(BASE_COLUMNS)) == sorted(
        (doc.doc_id, *compute_reference_counts(doc.text)) for doc in docs.itertuples()
    )
    keep_rates = (
        assessed_df.where("NOT base_failed")
        .toPandas()
        .merge(read_pandas_table(usual, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.4


def test_applies_only_base_rule_without_usable_labels(spark, odd_docs, no_docs):
    unusable_labels_df = labels(spark, [(None, 0), (4, None), (9, 0), (9, 1)])
    assessed_df = assess_quality(odd_docs, unusable_labels_df)
    expected = [
        (doc_id, *compute_reference_counts(text))
        for doc_id, text in rows(odd_docs.select("doc_id", "text"))
    ]
    assert (
        rows(assessed_df.where("kept != base_failed").select(BASE_COLUMNS)) == expected
    )
    assert rows(filter_by_quality(odd_docs, unusable_labels_df)) == rows(
        odd_docs.where("doc_id = 9")
    )
    assert rows(assess_quality(no_docs, labels(spark, []))) == []


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small, capsys):
    measure(queries.read_corpus_table(spark, small, "documents"), "doc_id").where(
        "NOT base_failed"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("array_remove") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(("successes", "trials"), [(0, 59), (3, 10), (900, 20_000)])
def test_binomial_cdf_matches_exact_value(spark, successes, trials):
    expected = (
        sum(math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1))
        / 20**trials
    )
    actual = (
        spark.range(1)
        .select(binomial_cdf(lit(successes), lit(trials), 0.05))
        .first()[0]
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_relaxes_thresholds_for_stratum_prone_to_false_rejections(spark):
    # Good documents have up to 10% symbols, or up to 50% for code. Bad documents have 30 to 90%.
    metrics_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 1000 = 1 THEN 'rare' WHEN id % 20 = 0 THEN 'code' ELSE 'prose' END AS stratum",
        "id % 7 > 1 AS good",
        "pmod(hash(id), 1000) / 1000 AS draw",
        "1000 * if(good, if(stratum = 'code', 0.5, 0.1) * draw, 0.3 + 0.6 * draw) AS n_symbols",
        "false AS base_failed",
        "1000 AS word_chars",
        *(f"200 AS {name}" for name in ("n_words", "n_distinct_words", "n_lines")),
        *(
            f"0 AS {name}"
            for name in ("n_dup_lines", "n_repeat_words", "n_capitals", "n_non_letters")
        ),
    )
    thresholds = fit_thresholds(
        metrics_df.where("doc_id < 12000"), RiskConfig(rejection_cost=1)
    )
    slack = dict(thresholds.strata.collect())
    assert (
        list(thresholds.cutoffs) == ["symbols"]
        and slack["prose"] == 0 < slack["code"] < thresholds.other_slack == 1
    )
    keep_rates = (
        judge(metrics_df.where("doc_id >= 12000"), thresholds)
        .toPandas()
        .groupby(["good", "stratum"])
        .kept.mean()
    )
    assert (
        np.all(keep_rates[True] >= 0.95)
        and keep_rates[False]["prose"] == 0
        and keep_rates[False]["code"] < 0.5
    )
