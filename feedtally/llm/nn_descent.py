"""Build a k-nearest-neighbour graph by maximum inner product using NN-descent (Dong et al., 2011).

A node's *neighbourhood* (the ``circle`` column) consists of its neighbours and reverse neighbours. Any two members are
neighbours of neighbours, so each iteration joins neighbourhoods to their members' vectors, compares the members
pairwise, and keeps each node's top edges. An iteration shuffles each vector a bounded number of times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F

from feedtally.llm.batches import (
    build_list_array,
    lengths_to_local_indices,
    find_run_boundaries,
)
from feedtally.workspace import materialize

# Nodes are partitioned into blocks so that each task holds at most this many bytes of neighbourhood vectors.
BLOCK_BYTES = 96 << 20

# Initial edges come from assigning each node to two random groups of roughly this size.
SEED_GROUP_SIZE = 256

# Candidate edges generated per neighbourhood member, and the number of neighbourhoods compared per batch.
CANDIDATES_PER_MEMBER = 4
NEIGHBOURHOOD_BATCH_SIZE = 128

_EDGES_SCHEMA = (
    "node bigint, links array<struct<other bigint, score float, fresh boolean>>"
)


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for NN-descent graph construction.

    Attributes:
        degree: the number of neighbours kept per node. A neighbourhood contains at most twice as many.
        settled: the convergence threshold. Iteration stops once less than this fraction of the edges is replaced.
    """

    degree: int = 48
    settled: float = 0.2

    def blocks(self, num_nodes: int, dimensions: int, num_cores: int) -> int:
        return max(
            math.ceil(num_nodes * 2 * self.degree * dimensions * 4 / BLOCK_BYTES),
            min(2 * num_cores, 1 + num_nodes // 512),
        )


def build_knn_graph(
    nodes: DataFrame, num_nodes: int, num_blocks: int, config: NNDescentConfig
) -> DataFrame:
    """Return each node's neighbourhood as a ``links`` array, given rows of zero-based ``node`` and ``vector``."""
    encoded = materialize(_encode_float16(nodes))
    graph, _ = _merge_top_edges(
        _build_initial_edges(encoded, num_nodes, config.degree),
        num_blocks,
        config.degree,
    )
    update_rate = 1.0
    while update_rate >= config.settled:
        candidate_edges = _local_join(graph, encoded, num_blocks, config.degree)
        existing_edges = graph.withColumn(
            "links",
            F.transform("links", lambda edge: edge.withField("fresh", F.lit(False))),
        )
        graph, update_rate = _merge_top_edges(
            existing_edges.union(candidate_edges), num_blocks, config.degree
        )
    return materialize(
        _build_neighbourhoods(graph, config.degree).select(
            "node", F.array_distinct("circle.other").alias("links")
        )
    )


def block_id(node_col: str, num_blocks: int) -> Column:
    return (F.col(node_col) % num_blocks).cast("int").alias("block")


def to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _flatten_struct_fields(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into one NumPy array per field."""
    return [field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()]


def _group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    return df.repartitionById(num_blocks, "block").groupBy("block")


def _encode_float16(nodes: DataFrame) -> DataFrame:
    """Quantize vectors to a float16 ``code`` for shuffling, scaled to avoid overflow. The graph needn't be exact."""
    (max_abs,) = nodes.agg(
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    ).first()

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [
                code.tobytes()
                for code in (to_matrix(batch["vector"]) / max_abs).astype(np.float16)
            ]
            yield pa.record_batch(
                {"node": batch["node"], "code": pa.array(codes, pa.binary())}
            )

    return nodes.select("node", "vector").mapInArrow(
        quantize, "node bigint, code binary"
    )


def _decode_float16(table: pa.Table) -> np.ndarray:
    return (
        np.frombuffer(b"".join(table["code"].to_numpy()), np.float16)
        .astype(np.float32)
        .reshape(len(table), -1)
    )


def _build_initial_edges(encoded: DataFrame, num_nodes: int, degree: int) -> DataFrame:
    def build_group_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes = group["node"].to_numpy()
        vectors = _decode_float16(group)
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        nearest = np.argsort(-scores)[:, : min(degree, len(nodes) - 1)]
        src = np.arange(len(nodes)).repeat(nearest.shape[1])
        dst = nearest.ravel()
        return _select_top_edges(
            nodes[src], nodes[dst], scores[src, dst], np.ones(len(src), bool), degree
        )

    num_groups = math.ceil(num_nodes / SEED_GROUP_SIZE)
    group_ids = (
        F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(num_groups)) + seed * num_groups
        for seed in range(2)
    )
    return (
        encoded.withColumn("group", F.explode(F.array(*group_ids)))
        .groupBy("group")
        .applyInArrow(build_group_edges, _EDGES_SCHEMA)
    )


def _select_top_edges(
    src: np.ndarray,
    dst: np.ndarray,
    scores: np.ndarray,
    is_new: np.ndarray,
    degree: int,
) -> pa.Table:
    """Deduplicate edges and keep the top ``degree`` per node. A rediscovered edge isn't marked as new."""
    order = np.lexsort((is_new, dst, src))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(src[order]) != 0) | (np.diff(dst[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((-scores[order], src[order]))]
    order = order[
        lengths_to_local_indices(np.diff(find_run_boundaries(src[order]))) < degree
    ]
    offsets = find_run_boundaries(src[order])
    edges = pa.StructArray.from_arrays(
        [dst[order], scores[order], is_new[order]], ["other", "score", "fresh"]
    )
    return pa.table(
        {"node": src[order][offsets[:-1]], "links": build_list_array(offsets, edges)}
    )


def _merge_top_edges(
    adjacency_lists: DataFrame, num_blocks: int, degree: int
) -> tuple[DataFrame, float]:
    """Merge each node's adjacency lists, keeping its top edges. Return the graph and the fraction of new edges."""

    def merge_block(table: pa.Table) -> pa.Table:
        edges = table["links"].combine_chunks()
        nodes = table["node"].to_numpy().repeat(edges.value_lengths())
        return _select_top_edges(nodes, *_flatten_struct_fields(edges), degree)

    graph = _group_by_block(
        adjacency_lists.select("*", block_id("node", num_blocks)), num_blocks
    ).applyInArrow(merge_block, _EDGES_SCHEMA)
    num_new_edges = F.size(F.array_remove("links.fresh", False))
    observation = Observation()
    materialized = materialize(
        graph.observe(
            observation,
            F.try_divide(F.sum(num_new_edges), F.sum(F.size("links"))).alias("share"),
        )
    )
    return materialized, observation.get["share"] or 0.0


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Combine each node's neighbours with its top reverse neighbours. The rest are dropped before the shuffle."""
    reverse_edges = graph.select(F.col("node").alias("source"), F.inline("links")).toDF(
        "other", "node", "score", "fresh"
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("score"), "other")
    )
    top_reverse_edges = reverse_edges.withColumn("rank", rank).filter(
        F.col("rank") <= degree
    )
    reverse_neighbours = top_reverse_edges.groupBy("node").agg(
        F.collect_list(F.struct("other", "fresh")).alias("admirers")
    )
    forward_neighbours = F.transform("links", lambda edge: edge.dropFields("score"))
    min_score = F.coalesce(
        F.get("links", degree - 1)["score"], F.lit(-math.inf).cast("float")
    )
    neighbourhood = F.concat(forward_neighbours, F.coalesce("admirers", F.array()))
    return graph.join(reverse_neighbours, "node", "left").select(
        "node", neighbourhood.alias("circle"), min_score.alias("floor")
    )


def _local_join(
    graph: DataFrame, encoded: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Find edges within each neighbourhood that score above a member's ``floor``, its lowest current edge score."""

    def compare_members(block_neighbourhoods: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        member_lists = block_neighbourhoods["circle"].combine_chunks()
        nodes = members["node"].to_numpy()
        min_scores = members["floor"].to_numpy()
        vectors = _decode_float16(members)
        member_ids, new_flags = _flatten_struct_fields(member_lists)
        mask = (
            np.arange(max(2 * degree, CANDIDATES_PER_MEMBER))
            < member_lists.value_lengths().to_numpy()[:, None]
        )
        member_indices = np.full(mask.shape, -1)
        is_new = np.zeros(mask.shape, bool)
        member_indices[mask], is_new[mask] = (
            np.searchsorted(nodes, member_ids),
            new_flags,
        )
        batches = (
            slice(start, start + NEIGHBOURHOOD_BATCH_SIZE)
            for start in range(0, len(member_indices), NEIGHBOURHOOD_BATCH_SIZE)
        )
        candidate_edges = (
            _generate_candidate_edges(
                member_indices[batch], is_new[batch], vectors, min_scores
            )
            for batch in batches
        )
        src, dst, scores = map(np.concatenate, zip(*candidate_edges, strict=True))
        return _select_top_edges(
            nodes[src], nodes[dst], scores, np.ones(len(src), bool), degree
        )

    neighbourhoods = materialize(_build_neighbourhoods(graph, degree))
    changed = neighbourhoods.filter(F.array_contains("circle.fresh", True)).select(
        block_id("node", num_blocks), "circle"
    )
    # Send each member once to every block that needs it. AQE splits the skewed join partitions caused by hub nodes.
    required_nodes = changed.select(
        (F.col("block") + 0).alias("block"), F.explode("circle.other").alias("node")
    ).distinct()
    members = required_nodes.join(
        materialize(encoded.join(neighbourhoods.select("node", "floor"), "node")),
        "node",
    )
    return (
        _group_by_block(changed, num_blocks)
        .cogroup(_group_by_block(members, num_blocks))
        .applyInArrow(compare_members, _EDGES_SCHEMA)
    )


def _generate_candidate_edges(
    member_indices: np.ndarray,
    is_new: np.ndarray,
    vectors: np.ndarray,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each member's top candidate edges, skipping pairs of old members (already compared). Padding is -1."""
    member_vectors = vectors[member_indices]
    src = member_indices[:, :, None]
    dst = member_indices[:, None, :]
    is_new_pair = (
        (is_new[:, :, None] | is_new[:, None, :])
        & (src != dst)
        & (src >= 0)
        & (dst >= 0)
    )
    scores = np.where(
        is_new_pair, member_vectors @ member_vectors.transpose(0, 2, 1), -np.inf
    )
    thresholds = np.maximum(
        np.sort(scores)[:, :, -CANDIDATES_PER_MEMBER],
        np.nextafter(min_scores[member_indices], np.inf),
    )
    neighbourhood, row, column = np.unravel_index(
        np.flatnonzero(scores >= thresholds[:, :, None]), scores.shape
    )
    return (
        member_indices[neighbourhood, row],
        member_indices[neighbourhood, column],
        scores[neighbourhood, row, column],
    )
