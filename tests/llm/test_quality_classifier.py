from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedtally.llm.convnet import CHUNK_BYTES, KERNEL_SIZE, TextChunks, train
from feedtally.llm.quality_classifier import (
    TrainingConfig,
    classify,
    document_quality_scores,
    filter_by_classifier,
    fit_classifier,
)
from tests.compare import collect_column, get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    make_typed_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def net():
    rng = Random(11)
    return train(
        [generate_text(rng, 40).encode() for generate_text in (junk, prose) * 30],
        [0, 1] * 30,
        0.5,
        steps=40,
        seed=0,
    )


@pytest.mark.parametrize("length", [CHUNK_BYTES, CHUNK_BYTES + 1, 248, 249, 1_000])
def test_chunks_cover_every_convolution_window(length):
    covered_offsets = {
        start + n
        for start in TextChunks([bytes(length)]).starts
        for n in range(CHUNK_BYTES - KERNEL_SIZE + 1)
    }
    assert covered_offsets == set(range(length - KERNEL_SIZE + 1))


def test_gradients_match_finite_differences():
    texts = [prose(Random(seed), 9).encode() for seed in range(4)]
    labels = np.array([0, 1, 1, 0])
    base_model = train(texts, labels, 0.5, steps=2, seed=0)
    model = base_model._replace(filters=base_model.filters.astype(np.float64))

    def compute_loss(name, delta):
        perturbed_model = model._replace(**{name: getattr(model, name) + delta})
        return -np.log(np.abs(1 - labels - perturbed_model.probabilities(texts))).mean()

    for name, gradient in (
        model.gradients(TextChunks(texts).take(slice(None)), labels)._asdict().items()
    ):
        delta = np.random.default_rng(0).normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=0.01, abs=1e-11)


def test_detects_low_quality_content_at_either_end_of_long_text(net):
    clean, low_quality = (
        generate_text(Random(12), num_words).encode()
        for generate_text, num_words in ((prose, 2_000), (junk, 20_000))
    )
    clean_score, clean_first_score, clean_last_score = net.probabilities(
        [clean, clean + low_quality, low_quality + clean]
    )
    assert clean_score > 0.9 and clean_first_score < 0.1 and clean_last_score < 0.1


def test_classifies_and_filters_edge_case_rows(spark, net):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, prose(Random(13), 50), junk(Random(13), 50)]
        ),
        "score",
    )
    scored = collect_rows(
        classify(docs.union(docs), net), "doc_id", "score", "predicted"
    )
    assert scored[::2] == scored[1::2] and scored[0][1:] == scored[2][1:]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored
    )
    assert (scored[-3][2], scored[-1][2]) == (1, 0)

    filtered_df = filter_by_classifier(docs, net)
    assert collect_rows(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id, _, predicted in scored[::2] if predicted
    ]
    assert (
        get_query_plan(filtered_df).count(") ArrowEvalPython") == 1
        and filter_by_classifier(docs.limit(0), net).collect() == []
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.75), ([(0, 0), (1, 0), (1, 0), (2, None), (9, 1), (None, 1)], 0.375)],
)
def test_falls_back_to_class_prior_without_both_classes(spark, labels, score):
    docs = make_documents_df(spark, [None, "a", "b"])
    model = fit_classifier(
        docs,
        make_typed_df(spark, labels, "doc_id bigint, quality int"),
        TrainingConfig(steps=1),
    )
    assert collect_column(classify(docs, model), "score") == pytest.approx([score] * 3)


def test_meets_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scores = document_quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in scores
    )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        held_out = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > min_recall
