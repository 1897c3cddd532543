"""Clustering of similar sets from candidate buckets, without enumerating all pairs in a bucket.

The clusters are identical to those from an all-pairs comparison within each bucket. They are computed in two steps:

1. Compare each member with its bucket's pivot, the most central member. This resolves a cluster of near-duplicates in
   linear time.
2. For buckets that still span several clusters, prune most cross-cluster pairs with a prefix filter (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", 2008) and compare the rest.

Each node represents one distinct set. ``sets`` has ``node`` and ``shingles``, the set's sorted 64-bit hashes as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.operators.graphs import connected_components, group_by_shared_link
from feedtally.operators.skew import join_lookup, join_salted
from feedtally.workspace import materialize, materialize_with_stats

# A rare shingle's posting list is split into slices of about this many nodes, each compared in its own task.
LIST_SLICE = 256


def cluster_similar_sets(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the cluster ``root`` of each ``node`` linked to another by Jaccard similarity >= ``threshold_pct``.

    ``members`` has one row per ``node`` and ``bucket``, along with the bucket's ``size``, which is at least 2.
    """
    # The closer a text is to the original of its near-duplicates, the more buckets it is in and the larger they are.
    scored_members = materialize_with_stats(
        members.withColumn("pull", F.sum("size").over(Window.partitionBy("node")))
    )
    pivots = scored_members.frame.groupBy("bucket").agg(
        F.max(F.struct("pull", "node"))["node"].alias("other")
    )
    pivot_pairs = materialize_with_stats(
        join_lookup(scored_members, pivots, ["bucket"])
        .filter(F.col("node") != F.col("other"))
        .drop("pull")
    )
    links = materialize(_verify_candidate_pairs(pivot_pairs.frame, sets, threshold_pct))
    roots = materialize_with_stats(_find_component_roots(links))

    # Every member has been compared with the pivot, so a bucket is resolved if all non-pivot members share a cluster.
    with_roots = join_lookup(
        pivot_pairs.narrowed(lambda df: df.filter(F.col("size") > 2)),
        roots,
        ["node"],
        "left",
    )
    labelled = materialize_with_stats(
        with_roots.select("bucket", "node", F.coalesce("root", "node").alias("label"))
    )
    mixed_buckets = materialize_with_stats(
        labelled.frame.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    if not mixed_buckets.rows:
        return roots.frame
    unresolved = join_lookup(labelled, mixed_buckets, ["bucket"])
    pairs = materialize_with_stats(
        _find_cross_group_pairs(_build_prefix_index(unresolved, sets, threshold_pct))
    )
    return (
        _find_component_roots(
            links.union(_verify_candidate_pairs(pairs.frame, sets, threshold_pct))
        )
        if pairs.rows
        else roots.frame
    )


class UnionFind:
    """Disjoint-set structure over node IDs. Unseen nodes are treated as singletons."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            self.parents[node] = self.parents.get(parent, parent)
            node = parent
        return node

    def unite(self, node: int, other: int) -> None:
        min_root, max_root = sorted((self.find(node), self.find(other)))
        self.parents[max_root] = min_root


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Check each (``node``, ``other``) pair's exact similarity and return links that connect the similar pairs.

    Within a batch, union-find skips pairs that are already connected and links each node to its component's root.
    """

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        components = UnionFind()
        endpoints = batch["node"].to_pylist(), batch["other"].to_pylist()
        for node, other, *shingles in zip(
            *endpoints, batch["shingles"], batch["other_shingles"], strict=True
        ):
            if components.find(node) != components.find(other):
                merged = np.sort(
                    np.frombuffer(
                        b"".join(side.as_py() for side in shingles), np.uint64
                    ),
                    kind="stable",
                )
                intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
                if 100 * intersection_size >= threshold_pct * (
                    len(merged) - intersection_size
                ):
                    components.unite(node, other)
        nodes = list(components.parents)
        columns = nodes, [components.find(node) for node in nodes]
        return pa.record_batch(
            [pa.array(column, pa.int64()) for column in columns], ["node", "other"]
        )

    other_sets = sets.select(
        F.col("node").alias("other"), F.col("shingles").alias("other_shingles")
    )
    with_other_sets = join_salted(
        pairs.select("node", "other").distinct(), other_sets, ["other"]
    )
    return with_other_sets.join(sets, "node").mapInArrow(
        lambda batches: map(verify_batch, batches), "node bigint, other bigint"
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.withColumn("corpus", F.lit(0)), "corpus").select(
        "node", "root"
    )


def _build_prefix_index(
    unresolved: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Index enough of each node's rarest shingles that similar nodes in different clusters must share one.

    Frequencies are counted per connected component of overlapping buckets, and shingles found in only one cluster are
    dropped. Returns ``node``, ``label``, ``size``, ``shingle`` and ``reach``: the maximum size of a set that can be
    similar to the node's set if this is their rarest shared shingle.
    """
    components = group_by_shared_link(
        unresolved.withColumn("corpus", F.lit(0)), "corpus", ["bucket"]
    ).select("node", "root")
    nodes = (
        unresolved.select("node", "label")
        .distinct()
        .join(components, "node")
        .join(sets, "node")
    )

    def decode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_arrays = [
                np.frombuffer(shingles.as_py(), np.int64)
                for shingles in batch["shingles"]
            ]
            yield batch.drop_columns("shingles").append_column(
                "hashes", pa.array(hash_arrays, pa.list_(pa.int64()))
            )

    decoded = nodes.mapInArrow(
        decode_shingles, "node bigint, label bigint, root bigint, hashes array<bigint>"
    )
    exploded = decoded.withColumn("size", F.size("hashes")).withColumn(
        "hash", F.explode("hashes")
    )
    postings = materialize_with_stats(
        exploded.select(
            "node", "label", "size", F.xxhash64("root", "hash").alias("shingle")
        )
    )
    shingle_stats = postings.frame.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    shared_postings = join_salted(postings, shingle_stats.filter("mixed"), ["shingle"])
    frequency_rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle"))
        .cast("bigint")
    )
    max_match_size = F.floor(
        frequency_rank * (100 + threshold_pct) / threshold_pct
    ) - F.col("size")
    ranked = shared_postings.select(
        "node",
        "label",
        F.col("size").cast("bigint"),
        "shingle",
        max_match_size.alias("reach"),
    )
    return ranked.filter(100 * F.col("reach") >= threshold_pct * F.col("size"))


def _find_cross_group_pairs(prefix_index: DataFrame) -> DataFrame:
    """Return cross-cluster pairs that share a rare shingle, where neither ``size`` exceeds the other node's ``reach``.

    Only nodes outside a shingle's largest cluster probe the index, so pairs within that cluster are never generated.
    A probe node may have many matches, so it is returned as ``other``, the side whose hot keys are salted.
    """
    postings = materialize_with_stats(prefix_index)
    cluster_stats = postings.frame.groupBy("shingle", "label").agg(
        F.count("*").alias("nodes"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.max(F.struct("nodes", "label"))["label"].alias("largest"),
        F.ceil(F.sum("nodes") / LIST_SLICE).alias("slices"),
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
    )
    within_size_bounds = (F.col("size") <= F.col("farthest")) & (
        F.col("smallest") <= F.col("reach")
    )
    candidates = join_lookup(postings, shingle_stats, ["shingle"]).filter(
        within_size_bounds
    )
    is_probe = F.col("label") != F.col("largest")
    posting = F.struct("node", "label", "size", "reach", is_probe.alias("is_outsider"))
    sliced_postings = candidates.select(
        "shingle",
        F.pmod(F.xxhash64("node"), "slices").alias("slice"),
        posting.alias("a"),
    )
    all_slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    probes = candidates.filter(is_probe).select(
        "shingle", all_slices, posting.alias("b")
    )
    a, b = F.col("a"), F.col("b")
    is_cross_cluster = ~a["is_outsider"] | (a["label"] < b["label"])
    is_candidate_pair = (
        is_cross_cluster & (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])
    )
    pairs = sliced_postings.join(probes, ["shingle", "slice"]).filter(is_candidate_pair)
    return pairs.select("a.node", b["node"].alias("other")).distinct()
