"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.batches import build_list_array, map_text_batches
from feedtally.llm.expressions import document_fingerprint, pack_rows, unpack_rows
from feedtally.llm.set_links import cluster_similar_sets
from feedtally.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from feedtally.llm.tables import read_corpus
from feedtally.operators.skew import join_lookup
from feedtally.workspace import materialize, materialize_with_stats

SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH candidate generation settings for near-duplicate detection.

    Attributes:
        shingle_words: the number of words per shingle. Shingles are deduplicated, with ASCII letters lowercased.
        percent: the minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        bands: the number of LSH bands. Two texts are candidates if their signatures match in any band.
        band_slots: the number of signature values per band. With the defaults, the false negative rate is 3e-6 at
            similarity 0.8 and 2e-9 at 0.85. A lower threshold needs narrower bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_slots: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_slots) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingles and bands need positive sizes, and the percentage lies between 1 and 100"
            )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags the document with that
    id. A text shorter than one shingle is treated as a single shingle. A null or blank text has no shingles and matches
    nothing. Duplicate rows are all returned with the same result. A null ``doc_id`` is kept only if its group has no
    non-null id. Texts are never truncated, and empty input returns no rows.
    """
    component_id = F.col("leader.doc_id")
    is_representative = F.col("doc_id").eqNullSafe(component_id).alias("kept")
    return _with_representatives(docs, config).select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_representative
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per :func:`group_near_duplicates` group, even if that row is duplicated."""
    is_representative = (F.col("identity") == F.col("leader.identity")).alias("leads")
    counts = (
        _with_representatives(docs, config)
        .groupBy("identity", is_representative)
        .count()
    )
    duplicates = materialize_with_stats(
        counts.filter(~F.col("leads") | (F.col("count") > 1)).drop("count"),
        flag=F.col("leads"),
    )
    joined = join_lookup(
        pack_rows(docs, identity=document_fingerprint()),
        duplicates,
        ["identity"],
        "left",
    )
    deduplicated = joined.filter(F.col("leads").isNull())
    if duplicates.flagged:
        deduplicated = deduplicated.unionByName(
            joined.filter("leads").dropDuplicates(["identity"])
        )
    return unpack_rows(deduplicated)


def _with_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``identity`` and ``n_shingles``, with its group's representative in ``leader``."""
    texts = docs.select("doc_id", document_fingerprint().alias("identity"), "text")
    nested_sketches = texts.select(
        "doc_id", "identity", _compute_sketch(config).alias("sketch")
    )
    sketches = materialize(nested_sketches.select("doc_id", "identity", "sketch.*"))
    doc_key = F.struct(
        F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "identity"
    )

    # Collapse documents with identical shingle sets into one node first, so that they can't inflate the LSH buckets.
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min(doc_key).alias("first"),
        F.count("*").alias("rows"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    nodes_with_roots = nodes.join(
        _find_similar_components(nodes, texts, config), "node", "left"
    )
    duplicate_nodes = nodes_with_roots.filter(
        F.col("root").isNotNull() | (F.col("rows") > 1)
    )
    components = materialize_with_stats(
        duplicate_nodes.select(
            "digest", "first", F.coalesce("root", "node").alias("root")
        )
    )
    representatives = join_lookup(
        components,
        components.frame.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )
    joined = join_lookup(
        sketches.drop("buckets"),
        representatives.select("digest", "leader"),
        ["digest"],
        "left",
    )
    return joined.select(
        "doc_id",
        "identity",
        "n_shingles",
        F.coalesce("leader", doc_key).alias("leader"),
    )


def _find_similar_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each node that shares an LSH bucket with a similar node."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    bucket_members = materialize(join_lookup(node_buckets, bucket_sizes, ["bucket"]))

    # Recompute shingles for the candidates only, to avoid storing a shingle set for every document.
    candidates = nodes.join(bucket_members.select("node").distinct(), "node").select(
        "node", "first.identity"
    )
    candidate_texts = (
        join_lookup(texts, candidates, ["identity"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_sets = materialize(
        candidate_texts.select("node", _compute_shingles(config).alias("shingles"))
    )
    return cluster_similar_sets(bucket_members, shingle_sets, config.percent)


def _compute_sketch(config: SimilarityConfig) -> Column:
    """Compute the size and 128-bit digest of each text's shingle set, and its LSH bucket in each band."""
    shingle_words = config.shingle_words
    num_bands = config.bands
    num_slots = config.bands * config.band_slots

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, num_slots), num_bands
        )
        fields = {
            "n_shingles": pa.array(
                [len(shingles) for shingles in shingle_sets], pa.int64()
            ),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "buckets": build_list_array(
                np.arange(len(shingle_sets) + 1) * num_bands, band_keys.ravel()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return map_text_batches(
        "text",
        sketch_batch,
        "n_shingles bigint, digest binary, buckets array<bigint>",
        SLICE_BYTES,
    )


def _compute_shingles(config: SimilarityConfig) -> Column:
    shingle_words = config.shingle_words

    def serialize_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.tobytes()
                for shingles in build_shingle_sets(texts, shingle_words)
            ],
            pa.binary(),
        )

    return map_text_batches("text", serialize_shingles, "binary", SLICE_BYTES)


def document_copy_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words)
    )
