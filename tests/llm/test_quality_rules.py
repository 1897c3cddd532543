import re
from collections import Counter
from itertools import accumulate
from math import comb, sqrt
from random import Random
from statistics import NormalDist

from pyspark.sql import functions as F

from feedtally.llm.quality_rules import (
    BASE_METRICS,
    GRID_STEPS,
    RiskConfig,
    max_allowed_rejections,
    calibrate_slack,
    filter_by_rules,
    evaluate_quality,
)
from tests.compare import (
    collect_column,
    evaluate_expression,
    get_query_plan,
    collect_rows,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    has_python_udf,
    make_typed_df,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
        not failed,
    )


def test_applies_only_base_rules_without_labels(spark):
    rng = Random(8)
    texts = [
        "".join(rng.choices(["a ", "a ", "b ", "#🙂\n", "a\r\n", " \n"], k=n))
        for n in range(120)
    ]
    texts += [
        f"1 2 3 4 5 1 2 3 4 5 {prose(rng, num_words)}" for num_words in (39, 40)
    ] + EDGE_CASE_TEXTS
    texts += [prose(rng, 9), prose(rng, 10)]
    result = evaluate_quality(
        make_documents_df(spark, texts), make_typed_df(spark, [], LABELS_SCHEMA)
    )
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert (
        collect_rows(result, "doc_id", *BASE_METRICS, "base_failed", "kept") == expected
    )
    assert not has_python_udf(get_query_plan(result))


def test_max_allowed_rejections_matches_exact_binomial_test(spark):
    def compute_critical_value(trials):
        terms = (comb(trials, k) * 19 ** (trials - k) for k in range(trials // 20 + 1))
        return sum(100 * total <= 20**trials for total in accumulate(terms)) - 1

    trials = [0, 1, 89, 90, 129, 130, 1_000, 16_000]
    assert evaluate_expression(
        spark, lambda n: max_allowed_rejections(n, 0.05, 0.01), trials
    ) == list(map(compute_critical_value, trials))


def test_max_allowed_rejections_approaches_normal_quantile_for_large_samples(spark):
    trials = 4 * 10**9
    (max_rejections,) = evaluate_expression(
        spark, lambda n: max_allowed_rejections(n, 0.05, 0.01), [trials]
    )
    assert (
        abs(
            max_rejections
            - NormalDist(0.05 * trials, sqrt(0.05 * 0.95 * trials)).inv_cdf(0.01)
        )
        < 2
    )


def test_calibration_bounds_false_rejection_rate_in_all_strata(spark):
    """Metric values are uniformly distributed, so each cutoff's true false rejection rate is known."""
    positives_df = spark.range(40 * 500).select(
        (F.col("id") % 40).alias("stratum"), F.rand(9).alias("symbols")
    )
    rejection_rates = [
        1 - slack / GRID_STEPS
        for slack in collect_column(
            calibrate_slack(positives_df, {"symbols": 0.0}, RiskConfig(0.1, 0.99)),
            "slack",
        )
    ]
    assert (
        len(rejection_rates) == 40
        and 0.02 < min(rejection_rates)
        and max(rejection_rates) <= 0.1
    )


def test_drops_low_quality_documents_only_in_strata_with_enough_labels(spark):
    rng = Random(10)
    doc_specs = [("en", prose)] * 500 + [(None, prose)] * 300 + [("rare", prose)] * 20
    doc_specs += [(lang, junk) for lang in ("en", None, "rare") for _ in range(40)]
    rows = [
        (doc_id, generate_text(rng, 30), lang, "web")
        for doc_id, (lang, generate_text) in enumerate(doc_specs)
    ]
    labels = [
        (doc_id, int(generate_text is prose))
        for doc_id, (_, generate_text) in enumerate(doc_specs)
        if doc_id % 4
    ]
    rows += [rows[0], rows[-50], (None, *rows[1][1:]), (None, *rows[-90][1:])]
    docs = with_conflicting_columns(
        make_typed_df(spark, rows, DOCUMENTS_SCHEMA), "kept", "identity"
    )
    filtered_df = filter_by_rules(
        docs,
        make_typed_df(
            spark, [*labels, labels[0], (0, None), (None, 0), (-1, 0)], LABELS_SCHEMA
        ),
    )
    assert filtered_df.columns == docs.columns
    assert Counter(collect_rows(filtered_df, "doc_id", "text")) == Counter(
        row[:2] for row in rows if row[2] == "rare" or row[1].replace(" ", "").isalpha()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_by_rules(
            make_documents_df(spark, []), make_typed_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
