from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedtally import statements
from feedtally.llm import set_links
from feedtally.llm.near_duplicates import (
    SimilarityConfig,
    document_copy_groups,
    drop_near_duplicates,
    group_near_duplicates,
)
from feedtally.llm.superminhash import build_shingle_sets, compute_signatures
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_typed_df,
    with_conflicting_columns,
    split_words,
)


def reference_shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_groups(texts, size):
    shingles, groups = [reference_shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            target_group, source_group = sorted((groups[a], groups[b]))
            groups = [
                target_group if group == source_group else group for group in groups
            ]
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_hashing_preserves_set_and_intersection_sizes(size):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "ONE",
        "a b",
        "b a",
        "ab",
        "a\0",
        "É é",
        "12345678a 12345678b a12345678",
    ]
    for (a, left), (b, right) in combinations(
        zip(texts, build_shingle_sets(pa.array(["x", *texts])[1:], size)), 2
    ):
        assert len(left) == len(reference_shingles(a, size))
        assert len(np.intersect1d(left, right)) == len(
            reference_shingles(a, size) & reference_shingles(b, size)
        )


def test_early_termination_matches_minimum_over_full_permutations():
    elements = np.random.default_rng(0).integers(2**64, size=400, dtype=np.uint64)
    singleton_signatures = compute_signatures(list(elements[:, None]), 32)
    assert (np.sort(singleton_signatures >> 32) == np.arange(32)).all()
    sizes = [2, 400, 9, 50]
    assert (
        compute_signatures([elements[:size] for size in sizes], 32)
        == [singleton_signatures[:size].min(axis=0) for size in sizes]
    ).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(2_000, 40), dtype=np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :30]), 128)
        == compute_signatures(list(unions[:, 10:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(2), SimilarityConfig(1, bands=12, band_slots=1)]
)
def test_grouping_near_similarity_threshold_matches_brute_force(
    spark, monkeypatch, likeness
):
    """With single-slot bands, variants of a document share LSH buckets, and most edges connect non-pivot members."""
    monkeypatch.setattr(set_links, "LIST_SLICE", 4)
    rng = Random(14)
    texts = ["a b c d e", "A b c d e f", "p q r s", "p q r s t", *EDGE_CASE_TEXTS]
    for _ in range(3):
        variants = [prose(rng, 50).split()]
        for _ in range(80):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(14 // likeness.shingle_words)):
                index = rng.randrange(len(words))
                words[index : index + rng.randrange(2)] = prose(
                    rng, rng.randrange(3)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    expected = reference_groups(texts, likeness.shingle_words)
    assert 30 < sum(is_representative for *_, is_representative in expected) < 200
    assert (
        collect_rows(group_near_duplicates(make_documents_df(spark, texts), likeness))
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, crowded):
    text_a, text_b, text_c = (prose(Random(seed), 80) for seed in range(3))
    duplicates = [(doc_id, text_a + " more" * (doc_id % 2)) for doc_id in range(5, 200)]
    expected = [
        (3, text_a),
        (None, text_b),
        (1, text_c),
        (3, "another text under a used id"),
        (200, None),
        (201, None),
    ]
    docs = with_conflicting_columns(
        make_typed_df(
            spark, [*duplicates, *expected, *expected, (None, text_c)], DOCUMENTS_SCHEMA
        ),
        "identity",
        "leads",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and Counter(
        collect_rows(deduplicated_df, "doc_id", "text")
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_document_groups_match_brute_force_sql(spark, sample_dir):
    statement = statements.load_all()["document_copy_groups"]
    assert_matches_sql(document_copy_groups(spark, sample_dir), sample_dir, statement)
