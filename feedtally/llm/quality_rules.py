"""Rule-based quality filtering with a guaranteed bound on the false rejection rate, using only built-in functions.

Calibration follows "Learn then Test" (Angelopoulos et al., 2021). One split of the labelled documents is used to
propose a cutoff for each rule. The holdout split then determines, per stratum, how far those cutoffs must be relaxed
before an exact binomial test shows that the false rejection rate is within the limit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions.columns import let
from feedtally.llm.expressions import (
    WORD_PATTERN,
    document_fingerprint,
    null_to_empty,
    pack_rows,
    uniform,
    unpack_rows,
    split_words,
)
from feedtally.llm.tables import read_corpus
from feedtally.operators.skew import join_lookup
from feedtally.workspace import materialize, materialize_with_stats

# Settings for the base rules, which apply regardless of the labels.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Calibrated rules as (numerator, denominator) metrics. A document is rejected if the ratio is too high.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# Number of steps used to discretize cutoffs, and the slack between a cutoff and 1 (which rejects nothing).
GRID_STEPS = 1000

# A proposed cutoff rejects a good document only if doing so catches more than this many bad ones.
FALSE_REJECTION_COST = 50

# By Hoeffding's bound, less than 1e-30 of the binomial mass lies more than TAIL_WIDTH * sqrt(n) from the mean.
TAIL_WIDTH = 6


@dataclass(frozen=True)
class RiskConfig:
    """Guarantee for the calibrated rules, assuming that labelled documents are a random sample of their stratum.

    Attributes:
        false_rejection: maximum fraction of a stratum's good documents that the rules may jointly reject, among those
            that pass the base rules.
        confidence: probability that the bound holds in all strata simultaneously.
        holdout: fraction of the labelled texts used to test cutoffs. The rest is used to propose them.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    holdout: float = 0.75

    def __post_init__(self) -> None:
        if not all(
            0 < value < 1
            for value in (self.false_rejection, self.confidence, self.holdout)
        ):
            raise ValueError(
                "false_rejection, confidence and holdout must lie strictly between 0 and 1"
            )


def with_quality_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the quality metrics computed over the full text. All metrics are 0 for null text.

    ``word_chars`` counts code points in words, ``n_lines`` lines containing a word, ``n_dup_lines`` such lines that
    duplicate an earlier one, and ``n_repeat_words`` words covered by a 5-gram that occurs more than once in the text.
    """

    def concat_matches(text: Column | str, pattern: str) -> Column:
        return F.array_join(
            F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0), ""
        )

    temp_columns = {
        "words": split_words("text"),
        "lines": F.filter(
            F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
        "non_letters": concat_matches("text", r"[^\p{L}\p{M}\x20\x09-\x0D]+"),
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(concat_matches("non_letters", "[#*$%&|<>]+")),
        "n_capitals": F.length(concat_matches("text", r"\p{Lu}+")),
        "n_non_letters": F.length("non_letters"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    metrics = df.withColumns(temp_columns).withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return metrics.drop("text", *temp_columns)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Only n-grams with duplicate hashes are built and compared as strings."""

    def ngram_at(items: Column, start: Column) -> list[Column]:
        return [items[start + offset] for offset in range(WINDOW_WORDS)]

    def hash_ngrams(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        return F.transform(starts, lambda start: F.xxhash64(*ngram_at(hashes, start)))

    def count_repeats(ngram_hashes: Column) -> Column:
        candidate_starts = _find_duplicate_window_starts(
            F.transform(ngram_hashes, _window_struct)
        )
        ngrams = F.transform(
            candidate_starts,
            lambda start: _window_struct(
                F.concat_ws(" ", *ngram_at(words, start)), start
            ),
        )
        has_duplicate_hashes = F.size(F.array_distinct(ngram_hashes)) < F.size(
            ngram_hashes
        )
        return F.when(
            has_duplicate_hashes,
            let(_find_duplicate_window_starts(ngrams), _count_covered_words),
        ).otherwise(0)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(
        F.size(words) > WINDOW_WORDS, let(let(word_hashes, hash_ngrams), count_repeats)
    ).otherwise(0)


def _window_struct(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return the sorted start offsets of windows with a duplicate key. Sorting finds them in O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["key"].isin(
                F.get(sorted_windows, index - 1)["key"],
                F.get(sorted_windows, index + 1)["key"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    return let(F.sort_array(windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return ``doc_id``, the base metrics, ``base_failed``, ``kept`` and ``failed_rules`` for each document.

    A document fails the base rules if it has fewer than 10 words (including null and empty texts) or if over 20% of its
    words are repeated. ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). All labels are used except
    nulls and those with no matching document. Identical texts count as one example, which is good if any label is 1.

    Null is treated as its own stratum. If a stratum has too few good labels to certify any cutoff, or there are no
    labels at all, only the base rules apply. A ratio equal to its cutoff passes. Duplicate rows get the same result,
    texts are never truncated, and empty input gives empty output.
    """
    results = _apply_rules(docs, labels, stratum, risk)
    return results.select(
        "doc_id", *BASE_METRICS, "base_failed", "kept", "failed_rules"
    )


def filter_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged."""
    rejected = (
        _apply_rules(docs, labels, stratum, risk)
        .filter(~F.col("kept"))
        .select("identity", "stratum")
        .distinct()
    )
    keyed = pack_rows(
        docs, identity=document_fingerprint(), stratum=_stratum_key(stratum)
    )
    return unpack_rows(
        join_lookup(keyed, rejected, ["identity", "stratum"], "left_anti")
    )


def _apply_rules(
    docs: DataFrame, labels: DataFrame, stratum: str, risk: RiskConfig
) -> DataFrame:
    keys = {
        "identity": document_fingerprint(),
        "stratum": _stratum_key(stratum),
        "text_hash": F.xxhash64("text"),
    }
    counts = materialize(
        with_quality_metrics(docs.withColumns(keys).select("doc_id", "text", *keys))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    ratios = {
        rule: F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
        for rule, (numerator, denominator) in RULES.items()
    }
    metrics = counts.withColumns(
        {"base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive, **ratios}
    )

    examples = _build_labelled_examples(metrics.filter(~F.col("base_failed")), labels)
    is_held_out = uniform("text_hash") < risk.holdout
    cutoffs = propose_cutoffs(examples.filter(~is_held_out))
    slack_by_stratum = calibrate_slack(
        examples.filter(is_held_out & F.col("good")), cutoffs, risk
    )

    slack = F.coalesce("slack", F.lit(GRID_STEPS))
    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(_steps_above_cutoff(rule, cutoffs) > slack, F.lit(rule))
                for rule in RULES
            )
        )
    )
    results = join_lookup(metrics, slack_by_stratum, ["stratum"], "left").withColumn(
        "failed_rules", failed_rules
    )
    return results.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _stratum_key(stratum: str) -> Column:
    return F.to_json(F.array(stratum))


def _build_labelled_examples(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    labelled = join_lookup(
        metrics.select("doc_id", "stratum", "text_hash", *RULES).dropna(),
        doc_labels,
        ["doc_id"],
    )
    ratios = (F.first(rule).alias(rule) for rule in RULES)
    return materialize(
        labelled.groupBy("stratum", "text_hash").agg(
            (F.max("quality") == 1).alias("good"), *ratios
        )
    )


def propose_cutoffs(examples: DataFrame) -> dict[str, float]:
    """Return the cutoff per rule that maximizes gain: bad examples rejected minus the cost of false rejections.

    ``examples`` has ``good`` and one column per rule. Rules with no positive gain are omitted. Ties go to the most
    permissive cutoff, which is placed midway between the nearest examples on either side.
    """
    ratios = examples.unpivot("good", list(RULES), "rule", "share")
    step_gains = ratios.groupBy(
        "rule", F.ceil(F.col("share") * GRID_STEPS).alias("step")
    ).agg(
        F.sum(F.when(F.col("good"), -FALSE_REJECTION_COST).otherwise(1)).alias("gain")
    )
    rule_window = Window.partitionBy("rule").orderBy(F.desc("step"))
    midpoint = (F.col("step") - 1 + F.lead("step").over(rule_window)) / (2 * GRID_STEPS)
    candidates = step_gains.select(
        "rule", F.sum("gain").over(rule_window).alias("gain"), midpoint.alias("cutoff")
    ).dropna()
    best_cutoffs = (
        candidates.filter(F.col("gain") > 0)
        .groupBy("rule")
        .agg(F.max(F.struct("gain", "cutoff"))["cutoff"])
    )
    return dict(best_cutoffs.collect())


def _steps_above_cutoff(rule: str, cutoffs: dict[str, float]) -> Column:
    """Return the number of steps by which a ratio exceeds its cutoff, out of ``GRID_STEPS`` from the cutoff to 1."""
    if rule not in cutoffs:
        return F.lit(0)
    return F.ceil((F.col(rule) - cutoffs[rule]) / (1 - cutoffs[rule]) * GRID_STEPS)


def calibrate_slack(
    good_examples: DataFrame, cutoffs: dict[str, float], risk: RiskConfig
) -> DataFrame:
    """Return the smallest cutoff ``slack`` per ``stratum`` that passes the binomial test on the good holdout examples.

    Slack values are tested in descending order until one fails. Rejections increase monotonically, so this
    fixed-sequence test needs no multiple-testing correction. A Bonferroni correction is applied across strata.
    """
    required_slack = F.greatest(
        F.lit(0), *(_steps_above_cutoff(rule, cutoffs) for rule in RULES)
    )
    slack_counts = materialize(
        good_examples.groupBy("stratum", required_slack.alias("slack")).count()
    )
    strata = materialize_with_stats(
        slack_counts.groupBy("stratum").agg(F.sum("count").alias("trials"))
    )
    alpha = (1 - risk.confidence) / max(strata.rows, 1)
    rejection_limits = strata.frame.withColumn(
        "allowed", max_allowed_rejections(F.col("trials"), risk.false_rejection, alpha)
    )
    num_rejected = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(F.desc("slack"))
    ) - F.col("count")
    candidates = slack_counts.withColumn("rejected", num_rejected).join(
        rejection_limits, "stratum"
    )
    return (
        candidates.filter(F.col("rejected") <= F.col("allowed"))
        .groupBy("stratum")
        .agg(F.min("slack").alias("slack"))
    )


def max_allowed_rejections(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    With at most k rejections, the exact (Clopper-Pearson) upper bound on the rejection rate is at most ``rate``. Terms
    are computed by recurrence and summed in log space to avoid underflow. Only terms close enough to the mean to
    matter at double precision are evaluated, and a first pass computes the normalizing constant.
    """

    def make_state(log_pmf: Column, log_cdf: Column, allowed: Column) -> Column:
        return F.struct(
            log_pmf.alias("term"),
            log_cdf.alias("total"),
            allowed.cast("bigint").alias("allowed"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        log_pmf = (
            acc["term"] + F.log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        log_cdf = F.greatest(acc["total"], log_pmf) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_pmf))
        )
        return make_state(
            log_pmf,
            log_cdf,
            F.when(acc["total"] <= math.log(alpha), k).otherwise(acc["allowed"]),
        )

    mean = trials * rate
    half_width = TAIL_WIDTH * F.sqrt(trials)
    min_k = F.greatest(F.floor(mean - half_width), F.lit(0))
    max_k = F.least(F.ceil(mean + half_width), trials - 1)

    def accumulate_cdf(initial_log_pmf: Column) -> Column:
        return F.aggregate(
            F.sequence(min_k, max_k),
            make_state(initial_log_pmf, initial_log_pmf, min_k - 1),
            update_state,
        )

    return F.when(
        trials > 0, let(-accumulate_cdf(F.lit(0.0))["total"], accumulate_cdf)["allowed"]
    ).otherwise(-1)


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules calibrated for its language."""
    return evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
