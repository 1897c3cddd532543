"""Document quality scoring with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.columns import with_pushdown_barrier
from feedtally.llm.batches import map_text_batches
from feedtally.llm.convnet import ByteConvNet, train
from feedtally.llm.expressions import null_to_empty, pack_rows, uniform, unpack_rows
from feedtally.llm.tables import read_corpus
from feedtally.workspace import materialize

SLICE_BYTES = 2 << 20
DEFAULT_THRESHOLD = 0.7


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings and size limits for the training sample, the only data collected to the driver.

    Attributes:
        rows_per_label: maximum number of documents per label, sampled by a hash of ``doc_id``.
        bytes_per_label: byte budget per label. Full texts are added in hash order while they fit.
        steps: number of gradient steps.
        seed: seed for sampling, weight initialization and batching, so that runs are reproducible.
    """

    rows_per_label: int = 2000
    bytes_per_label: int = 12 << 20
    steps: int = 600
    seed: int = 0


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteConvNet:
    """Train a classifier to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from document text alone.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to 1 (good). If either
    class has no examples, every text is scored with the smoothed positive rate, which is 0.75 when there are no labels.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("label")
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    candidates = materialize(
        matched_labels.withColumn("draw", uniform("doc_id", seed=config.seed))
    )
    num_labels, num_positives = candidates.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    texts, sampled_labels = _collect_training_sample(docs, candidates, config)
    return train(
        texts,
        sampled_labels,
        (num_positives + 1.5) / (num_labels + 2),
        config.steps,
        config.seed,
    )


def _collect_training_sample(
    docs: DataFrame, candidates: DataFrame, config: TrainingConfig
) -> tuple[list[bytes], list[int]]:
    """Collect sampled texts and labels to the driver, fetching text sizes first to stay within the byte budget."""
    negatives, positives = (
        candidates.filter(F.col("label") == n)
        .orderBy("draw")
        .limit(config.rows_per_label)
        for n in (0, 1)
    )
    joined = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    text = F.make_valid_utf8(null_to_empty("text")).cast("binary")
    sampled = materialize(
        joined.groupBy("label", "draw").agg(F.min(text).alias("text"))
    )
    eligible = sampled.filter(F.length("text") <= config.bytes_per_label // 2)

    cumulative_bytes = [0, 0]
    draw_cutoffs = [0.0, 0.0]
    for draw, label, size in sorted(
        eligible.select("draw", "label", F.length("text")).collect()
    ):
        cumulative_bytes[label] += size
        if cumulative_bytes[label] <= config.bytes_per_label:
            draw_cutoffs[label] = draw
    examples = sorted(
        eligible.filter(F.col("draw") <= F.lit(draw_cutoffs)[F.col("label")]).collect()
    )
    return [bytes(row.text) for row in examples], [row.label for row in examples]


def quality_score(text: Column | str, model: ByteConvNet) -> Column:
    """Return the probability that the full text is good. Null is scored as an empty string, which is all padding."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts.cast(pa.binary()).to_pylist()))

    return map_text_batches(text, score_batch, "double", SLICE_BYTES)


def classify(
    docs: DataFrame, model: ByteConvNet, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns. ``predicted`` is 1 if the score is at least ``threshold``, else 0.

    Texts may be null, empty or of any length, and identical texts get the same score. All rows are preserved, and
    empty input gives empty output. No shuffle is required.
    """
    scored = docs.withColumn(
        "score", with_pushdown_barrier(quality_score("text", model))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_classifier(
    docs: DataFrame, model: ByteConvNet, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify` predicts to be good, unchanged."""
    return unpack_rows(
        classify(pack_rows(docs, text=F.col("text")), model, threshold).filter(
            F.col("predicted") == 1
        )
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set reserved for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_corpus_classifier(spark: SparkSession, data_dir: str) -> ByteConvNet:
    """Train a classifier on the corpus, excluding the holdout labels."""
    return fit_classifier(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels").filter(~is_held_out()),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score, prediction and holdout flag for each document."""
    scored = classify(
        read_corpus(spark, data_dir), fit_corpus_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
