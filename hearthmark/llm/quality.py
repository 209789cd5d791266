"""Document quality rules with a guaranteed false rejection rate, implemented with DataFrame functions only.

Each rule is a ratio between 0 and 1 that is higher for low-quality text. A third of the labelled documents is used to
fit a cutoff per rule. The rest form a holdout on which the combined rules are tested at increasing *slack*, which
relaxes every cutoff towards 1. Each stratum gets the smallest slack at which an exact binomial test shows that its
false rejection rate is within the limit. The slack levels are nested, so testing them in sequence needs no
multiple-testing correction; across strata the test is Bonferroni-corrected.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    median,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hearthmark.llm.tasks import sanitize_text
from hearthmark.operators.skew import broadcast_if_small, join_lookup
from hearthmark.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "non_letters": "n_non_letters / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_passages": "n_repeat_words / greatest(n_words, 1)",
    # Vocabulary size grows as a power of text length (Heaps' law), so the log ratio suits both short and long texts.
    "few_distinct_words": "1 - ln(n_distinct_words + 2) / ln(n_words + 2)",
    "long_words": "word_chars / greatest(word_chars + 10 * n_words, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
}
_CUTOFF_STEPS = 200
_SLACK_STEPS = 50

# Repeated windows can overlap, so each word is counted only for the first one that covers it.
_REPEAT_WORDS = f"""
    aggregate(
        array_sort(filter(
            sorted_windows,
            (w, i) -> w.words <=> get(sorted_windows, i - 1).words OR w.words <=> get(sorted_windows, i + 1).words
        ).start),
        named_struct('covered', 0L, 'previous', -{REPEAT_WINDOW}),
        (so_far, start) -> named_struct(
            'covered', so_far.covered + least({REPEAT_WINDOW}, start - so_far.previous), 'previous', start
        )
    ).covered"""


@dataclass(frozen=True)
class RiskConfig:
    """Risk target: with probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``.

    The guarantee covers good documents that pass the base rule and assumes the labelled ones are representative.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    # Cost of rejecting a good document relative to accepting a bad one, used when fitting cutoffs.
    rejection_cost: float = 10.0


@dataclass(frozen=True)
class Thresholds:
    """Per-rule cutoffs, the ``slack`` of each ``stratum`` with enough labels, and a pooled slack for the rest."""

    cutoffs: dict[str, float]
    strata: DataFrame
    other_slack: float


def _with_columns_once(df: DataFrame, **values: str) -> DataFrame:
    """Add columns through a generator so they are evaluated once and never inlined into a lambda or a filter."""
    return df.select(
        "*",
        inline(
            array(struct(*(F.expr(expr).alias(name) for name, expr in values.items())))
        ),
    )


def measure(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols``, the counts the rules need (over the full ``text``), and ``base_failed``."""
    text_df = docs.select(*passthrough_cols, sanitize_text("text").alias("_text"))
    # Splitting on a single literal character and stripping an ASCII range are far cheaper than the general regexes.
    split_df = _with_columns_once(
        text_df,
        parts=r"split(regexp_replace(_text, '[\\t-\\r]', ' '), ' ')",
        lines=r"filter(split(_text, '\n'), line -> line RLIKE '[^ \\t-\\r]')",
        rest=r"regexp_replace(regexp_replace(_text, '[a-z ]+', ''), '[\\p{Ll}\\p{Lo}\\p{Lm}\\p{M}\\t-\\r]+', '')",
    )
    # Hash word windows by repeated doubling. Most texts have no duplicate hash and skip the exact word comparison.
    hashed_df = _with_columns_once(
        split_df, words="array_remove(parts, '')"
    ).withColumn("windows1", col("words"))
    length = 1
    while length < REPEAT_WINDOW:
        halves = f"windows{length}, slice(windows{length}, {length + 1}, size(words))"
        length *= 2
        hashed_df = _with_columns_once(
            hashed_df,
            **{f"windows{length}": f"zip_with({halves}, (a, b) -> xxhash64(a, b))"},
        )
    window_expr = f"named_struct('words', concat_ws(' ', slice(words, i, {REPEAT_WINDOW})), 'start', i)"
    windows_df = _with_columns_once(
        hashed_df,
        sorted_windows=f"""if(
            size(words) <= {REPEAT_WINDOW} OR size(array_distinct(windows{REPEAT_WINDOW})) = size(words),
            array(),
            sort_array(transform(sequence(1, size(words) - {REPEAT_WINDOW - 1}), i -> {window_expr})))""",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(_text) + 1 - size(parts)",
        "n_symbols": "length(regexp_replace(rest, '[^#*$%&|<>]+', ''))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _REPEAT_WORDS,
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_capitals": r"length(regexp_replace(rest, '\\P{L}+', ''))",
        "n_non_letters": r"length(regexp_replace(rest, '\\p{L}+', ''))",
    }
    counts_df = _with_columns_once(
        windows_df, **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return counts_df.select(
        *text_df.columns[:-1], *count_exprs, base_failed.alias("base_failed")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_total = greatest(log_term, acc["total"]) + log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_p0 = trials * math.log1p(-probability)
    counts = array_remove(sequence(lit(0), successes), 0)
    return exp(
        aggregate(
            counts, struct(log_p0.alias("term"), log_p0.alias("total")), add_term
        )["total"]
    )


def _find_best_cutoff(
    train_df: DataFrame, rules: list[str], rejection_cost: float
) -> Row | None:
    """Return the highest-gain ``rule`` with the median of its optimal cutoffs, breaking ties by widest margin."""
    step_exprs = ", ".join(
        f"('{rule}', ceil(({RULES[rule]}) * {_CUTOFF_STEPS}))" for rule in rules
    )
    grouped = train_df.selectExpr(
        "good", f"inline(array({step_exprs})) AS (rule, step)"
    ).groupBy("rule", "step")
    step_gains = grouped.agg(
        (count_if(~col("good")) - rejection_cost * count_if("good")).alias("gain")
    )
    exploded_df = step_gains.where("step > 0").selectExpr(
        "rule", "gain", "explode(sequence(0, step - 1)) AS cutoff"
    )
    cutoff_gains = (
        exploded_df.groupBy("rule", "cutoff")
        .agg(F.sum("gain").alias("gain"))
        .where("gain > 0")
    )
    median_cutoff = (median("cutoff") / _CUTOFF_STEPS).alias("cutoff")
    candidates_df = cutoff_gains.groupBy("rule", "gain").agg(
        median_cutoff, count("*").alias("margin")
    )
    return candidates_df.orderBy(desc("gain"), desc("margin"), "rule").first()


def _propose_cutoffs(train_df: DataFrame, rejection_cost: float) -> dict[str, float]:
    """Select rules greedily, each fitted on rows that pass earlier ones; redundant rules only add false rejections."""
    cutoffs: dict[str, float] = {}
    while unused_rules := [rule for rule in RULES if rule not in cutoffs]:
        best = _find_best_cutoff(
            train_df.where(_most_violated_rule(cutoffs)["excess"] <= 0),
            unused_rules,
            rejection_cost,
        )
        if best is None:
            break
        cutoffs[best.rule] = best.cutoff
    return cutoffs


def _most_violated_rule(cutoffs: dict[str, float]) -> Column:
    """Return a struct of a document's most violated ``rule`` and its ``excess``, the slack needed to pass."""
    excesses = {"": lit(0.0)} | {
        rule: (F.expr(RULES[rule]) - cutoff) / (1 - cutoff)
        for rule, cutoff in cutoffs.items()
    }
    violations = (
        struct(excess.alias("excess"), lit(rule).alias("rule"))
        for rule, excess in excesses.items()
    )
    return array_max(array(*violations))


def _calibrate_slack(good_df: DataFrame, risk: RiskConfig) -> DataFrame:
    """Return the smallest passing slack per ``stratum``. Strata too small to test separately are pooled under null."""
    required_steps = greatest(ceil(col("excess") * _SLACK_STEPS), lit(0))
    histogram_df = materialize(
        good_df.groupBy("stratum", required_steps.alias("needed")).count()
    )
    with_size_df = histogram_df.withColumn(
        "size", F.sum("count").over(Window.partitionBy("stratum"))
    )

    def min_sample_size(n_tests: int) -> float:
        return math.log((1 - risk.confidence) / n_tests) / math.log1p(
            -risk.false_rejection
        )

    n_tests = (
        1
        + with_size_df.where(col("size") >= min_sample_size(1))
        .agg(count_distinct("stratum"))
        .first()[0]
    )
    pooled_df = with_size_df.withColumn(
        "stratum", when(col("size") >= min_sample_size(n_tests), col("stratum"))
    )
    outcomes_df = (
        pooled_df.withColumn("step", explode(sequence(lit(0), lit(_SLACK_STEPS))))
        .groupBy("stratum", "step")
        .agg(
            F.expr("sum(if(needed > step, count, 0)) AS lost"),
            F.sum("count").alias("trials"),
        )
    )
    rejections = col("lost")
    trials = col("trials")
    p_value = when(
        rejections < risk.false_rejection * trials,
        binomial_cdf(rejections, trials, risk.false_rejection),
    )
    passed_df = outcomes_df.where(p_value <= (1 - risk.confidence) / n_tests)
    return materialize(
        passed_df.groupBy("stratum").agg((F.min("step") / _SLACK_STEPS).alias("slack"))
    )


def _binarize_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))


def fit_thresholds(
    labelled_df: DataFrame, risk: RiskConfig = RiskConfig()
) -> Thresholds:
    """Fit on ``measure`` output with ``doc_id``, ``stratum`` and ``good``. Rules are disabled where no test passes."""
    eligible_df = materialize(labelled_df.where("NOT base_failed"))
    is_train = pmod(xxhash64("doc_id"), lit(3)) == 0
    cutoffs = _propose_cutoffs(eligible_df.where(is_train), risk.rejection_cost)
    holdout = eligible_df.where(~is_train & col("good")).groupBy("doc_id", "stratum")
    slack_df = _calibrate_slack(
        holdout.agg(F.max(_most_violated_rule(cutoffs)["excess"]).alias("excess")), risk
    )
    pooled_row = slack_df.where("stratum IS NULL").first()
    return Thresholds(
        cutoffs,
        slack_df.where("stratum IS NOT NULL"),
        pooled_row.slack if pooled_row else 1.0,
    )


def judge(metrics_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` ("base", a rule name or null) to ``measure`` output that has a ``stratum``."""
    violation = _most_violated_rule(thresholds.cutoffs)
    exceeds_slack = violation["excess"] > coalesce("slack", lit(thresholds.other_slack))
    reason = when(col("base_failed"), "base").when(exceeds_slack, violation["rule"])
    with_slack_df = metrics_df.join(
        broadcast_if_small(thresholds.strata), "stratum", "left"
    )
    return with_slack_df.select(
        *metrics_df.columns, reason.isNull().alias("kept"), reason.alias("rejected_by")
    )


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return ``doc_id``, the ``measure`` counts, ``base_failed``, ``kept`` and ``rejected_by`` per row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; null labels are ignored, and conflicting labels resolve to good.
    Words are split on ASCII whitespace. Null and empty texts have no words and fail the base rule; long texts are
    never truncated. A null stratum is pooled with the small strata. A ratio equal to its cutoff passes.
    Duplicate rows are each assessed but count once in the holdout. Other columns are ignored, and empty input
    produces empty output.
    """
    metrics_df = materialize(measure(docs, "doc_id", col(stratum).alias("stratum")))
    thresholds = fit_thresholds(
        join_lookup(metrics_df, _binarize_labels(labels), ["doc_id"]), risk
    )
    return judge(metrics_df, thresholds).drop("stratum")


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with all their original columns."""
    stratum_col = col(stratum).alias("stratum")
    labelled_df = join_lookup(
        docs.select("doc_id", stratum_col, "text"), _binarize_labels(labels), ["doc_id"]
    )
    thresholds = fit_thresholds(measure(labelled_df, "doc_id", "stratum", "good"), risk)
    return (
        judge(measure(docs, stratum_col, struct("*").alias("row")), thresholds)
        .where("kept")
        .select("row.*")
    )
