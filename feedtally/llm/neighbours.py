"""Approximate nearest neighbours by inner product, using beam search over an NN-descent graph with measured recall.

Each query keeps a beam of the best nodes visited so far. Each iteration joins the beam's unexpanded nodes to their
edges and routes the query to the blocks containing those candidates, so the graph is never collected or broadcast.
Queries with identical vectors share one ``search``, identified by their smallest query id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_boundaries,
)
from feedtally.llm.nn_descent import (
    NNDescentConfig,
    block_id,
    build_knn_graph,
    to_matrix,
)
from feedtally.llm.tables import read_corpus
from feedtally.operators.skew import join_lookup, with_scans, sum_before
from feedtally.session import session_conf
from feedtally.workspace import materialize

# Each iteration is checkpointed, so its shuffle files can be deleted immediately. Always split skewed joins on hubs.
_ITERATION_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Initial beam width per requested result, and the top fraction of the beam that must be stable for a query to converge.
BEAM_WIDTH_PER_RESULT = 4
CONVERGENCE_BEAM_FRACTION = 1 / 3

# Beams grow by this factor when recall is too low. Extra nodes are retained past the current width to fill the gap.
BEAM_GROWTH_FACTOR = 1.5

# A query starts from the node matching its vector, if any, plus random nodes that fill this fraction of its beam.
RANDOM_ENTRY_FRACTION = 1 / 8

QUERY_BATCH_SIZE = 32

# Cost is the negative inner product, so an ascending sort puts the nearest node first and breaks ties by node id.
_BEAM_TYPE = "array<struct<cost double, node bigint, fresh boolean>>"
_BEAMS_SCHEMA = f"search bigint, beam {_BEAM_TYPE}"


@dataclass(frozen=True)
class NeighbourIndex:
    """A graph index over all distinct vectors, for finding up to ``k`` neighbours.

    ``nodes`` contains ``node`` (zero-based, in id order), ``vector`` and ``vec_ids``, the ids with this vector that can
    appear in a query's top ``k``. ``links`` contains each node's adjacency list in its ``links`` column.
    """

    nodes: DataFrame
    links: DataFrame
    size: int
    dimensions: int
    blocks: int
    k: int


def build_index(
    embeddings: DataFrame, k: int, descent: NNDescentConfig = NNDescentConfig()
) -> NeighbourIndex:
    """Build a nearest neighbour index from rows of ``vec_id`` and ``embedding``.

    A row is dropped if its id or vector is null, or if the vector is all zeros, has a null or non-finite component, or
    doesn't have the most common length. For duplicate ids, the smallest vector is used. Identical vectors share a
    node, so duplicates add no cost.
    """
    vectors = materialize(_clean_embeddings(embeddings))
    most_common = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimensions = most_common.length if most_common else 0
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    top_rows = (
        vectors.filter(F.size("vector") == dimensions)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k + 1)
    )
    distinct_vectors = materialize(
        top_rows.groupBy("vector").agg(F.collect_list("vec_id").alias("vec_ids"))
    )
    distinct_vectors = distinct_vectors.withColumn("least", F.array_min("vec_ids"))
    node_ids = with_scans(
        distinct_vectors.select("least", F.lit(0).alias("all")),
        ["all"],
        ["least"],
        node=sum_before(F.lit(1)),
    )
    nodes = materialize(
        distinct_vectors.join(node_ids.fillna(0), "least").select(
            "node", "vector", "vec_ids"
        )
    )

    num_nodes = nodes.count()
    blocks = descent.blocks(
        num_nodes, dimensions, nodes.sparkSession.sparkContext.defaultParallelism
    )
    with session_conf(nodes.sparkSession, _ITERATION_SPARK_CONF):
        return NeighbourIndex(
            nodes,
            build_knn_graph(nodes, num_nodes, blocks, descent),
            num_nodes,
            dimensions,
            blocks,
            k,
        )


def find_nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    target_recall: float = 0.95,
    audited_queries: int = 256,
) -> DataFrame:
    """Find up to ``index.k`` nearest neighbours for each row of ``vec_id`` and ``embedding``, excluding its own id.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id``, ``score`` (double-precision inner product) and ``recall``.
    Ties are broken by smallest id. Queries that fail the validation described in :func:`build_index` return no rows,
    as do all queries against an empty index. Duplicate queries are answered once.

    Recall is measured against brute-force search on a sample of up to ``audited_queries`` queries. While it is below
    ``target_recall``, all beams are widened and the search resumes from its current state.
    """
    valid_queries = _with_search_ids(
        _clean_embeddings(queries)
        .filter(F.size("vector") == index.dimensions)
        .toDF("query_id", "vector")
    )
    sampled_queries = valid_queries.orderBy(F.xxhash64("query_id")).limit(
        audited_queries
    )
    exact_beams = _brute_force_search(
        index, sampled_queries.dropDuplicates(["search"]).toArrow()
    )
    ground_truth = materialize(
        _rank_neighbours(index, sampled_queries, exact_beams).select(
            "query_id", "vec_id"
        )
    )
    width = BEAM_WIDTH_PER_RESULT * (index.k + 1)
    beams = valid_queries.filter("search = query_id").select(
        "search", "vector", F.array().cast(_BEAM_TYPE).alias("beam")
    )
    while True:
        with session_conf(valid_queries.sparkSession, _ITERATION_SPARK_CONF):
            beams = _beam_search(index, beams, width)
            neighbours = materialize(_rank_neighbours(index, valid_queries, beams))
        hit = F.col("rank").isNotNull().cast("double")
        (measured_recall,) = (
            ground_truth.join(neighbours, ground_truth.columns, "left")
            .agg(F.coalesce(F.avg(hit), F.lit(1.0)))
            .first()
        )
        if (
            measured_recall >= target_recall
            or width * RANDOM_ENTRY_FRACTION >= index.size
        ):
            return neighbours.withColumn("recall", F.lit(measured_recall))
        width = math.ceil(width * BEAM_GROWTH_FACTOR)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = embeddings.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def _with_search_ids(queries: DataFrame) -> DataFrame:
    queries = materialize(queries)
    by_vector = queries.groupBy("vector").agg(
        F.min("query_id").alias("search"), F.count("*").alias("copies")
    )
    joined = join_lookup(
        queries, by_vector.filter(F.col("copies") > 1), ["vector"], "left"
    )
    return materialize(
        joined.select(
            "query_id", "vector", F.coalesce("search", "query_id").alias("search")
        )
    )


def _beam_search(index: NeighbourIndex, beams: DataFrame, width: int) -> DataFrame:
    """Expand the ``fresh`` nodes in each beam's top ``width`` entries until every query's best nodes are stable."""

    def mark_expanded(entry: Column, position: Column) -> Column:
        return entry.withField(
            "fresh", entry["fresh"] & ~(F.col("moving") & (position < width))
        )

    beam_capacity = math.ceil(width * BEAM_GROWTH_FACTOR)
    frontier = F.explode(
        F.filter(F.slice("beam", 1, width), lambda entry: entry["fresh"])["node"]
    ).alias("node")
    top_entries = F.slice(
        F.sort_array(F.flatten(F.collect_list("beam"))), 1, beam_capacity
    )
    is_active = F.array_contains(
        F.slice("beam.fresh", 1, math.ceil(width * CONVERGENCE_BEAM_FRACTION)), True
    )

    beams, entry_points = beams.withColumn("moving", F.lit(True)), [
        _select_entry_points(index, beams, width)
    ]
    while True:
        frontier_edges = (
            beams.filter("moving")
            .select("search", frontier)
            .join(index.links, "node")
            .drop("node")
        )
        edges_by_search = reduce(DataFrame.union, entry_points, frontier_edges).groupBy(
            "search"
        )
        probes = beams.join(
            edges_by_search.agg(F.flatten(F.collect_list("links")).alias("candidates")),
            "search",
        )
        merged = (
            beams.withColumn("beam", F.transform("beam", mark_expanded))
            .unionByName(
                _score_candidates(index, probes, beam_capacity),
                allowMissingColumns=True,
            )
            .groupBy("search")
            .agg(
                F.first("vector", ignorenulls=True).alias("vector"),
                top_entries.alias("beam"),
            )
            .withColumn("moving", is_active)
        )
        observation = Observation()
        beams = materialize(
            merged.observe(observation, F.count_if("moving").alias("moving"))
        )
        entry_points = []
        if not observation.get["moving"]:
            return beams


def _select_entry_points(
    index: NeighbourIndex, queries: DataFrame, width: int
) -> DataFrame:
    """Return each query's graph entry points as ``links``. Random entry points vary by query to avoid hot keys."""
    exact_matches = index.nodes.join(index.links, "node").select(
        "vector", F.array_append("links", F.col("node")).alias("home")
    )
    offset = F.pmod(F.xxhash64("search"), F.lit(max(index.size, 1)))
    random_nodes = F.transform(
        F.sequence(offset, offset + math.ceil(width * RANDOM_ENTRY_FRACTION)),
        lambda n: n % index.size,
    )
    entry_points = F.concat(random_nodes, F.coalesce("home", F.array())).alias("links")
    return queries.join(exact_matches, "vector", "left").select("search", entry_points)


def _score_candidates(
    index: NeighbourIndex, probes: DataFrame, width: int
) -> DataFrame:
    """Score ``candidates`` per query and block, keeping those that could enter the query's beam."""
    max_cost = F.coalesce(F.get("beam", width - 1)["cost"], F.lit(math.inf)).alias(
        "bar"
    )
    new_candidates = probes.select(
        "search",
        "vector",
        max_cost,
        F.array_except("candidates", "beam.node").alias("candidates"),
    )
    query_columns = new_candidates.drop("candidates").schema.toDDL()
    routed = new_candidates.mapInArrow(
        partial(_route_queries_to_blocks, index.blocks),
        f"{query_columns}, block int, candidates array<bigint>",
    )
    vectors = index.nodes.select("node", "vector", block_id("node", index.blocks))
    colocated = vectors.unionByName(routed, allowMissingColumns=True).repartitionById(
        index.blocks, "block"
    )
    ordered = colocated.sortWithinPartitions(F.asc_nulls_last("node"))
    return ordered.mapInArrow(partial(_score_block, index.blocks, width), _BEAMS_SCHEMA)


def _route_queries_to_blocks(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each query into one row per block that contains any of its candidates."""
    for batch in batches:
        for start in range(0, len(batch), QUERY_BATCH_SIZE):
            queries = batch.slice(start, QUERY_BATCH_SIZE)
            nodes = queries["candidates"].flatten().to_numpy()
            routing_keys = (
                lengths_to_parent_indices(
                    queries["candidates"].value_lengths().to_numpy()
                )
                * blocks
                + nodes % blocks
            )
            order = np.argsort(routing_keys)
            offsets = find_run_boundaries(routing_keys[order])
            query_indices, block_ids = np.divmod(
                routing_keys[order][offsets[:-1]], blocks
            )
            routed = (
                queries.drop_columns("candidates")
                .take(query_indices)
                .append_column("block", pa.array(block_ids, pa.int32()))
            )
            yield routed.append_column(
                "candidates", build_list_array(offsets, nodes[order])
            )


def _score_block(
    blocks: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score one block per task. Expects its vectors first, sorted by node, then streams any number of queries."""
    block_vectors = None
    for batch in batches:
        if num_vectors := batch["search"].null_count:
            batch_vectors = to_matrix(batch["vector"][:num_vectors])
            block_vectors = (
                batch_vectors
                if block_vectors is None
                else np.concatenate([block_vectors, batch_vectors])
            )
        if len(queries := batch.slice(num_vectors)):
            candidates = queries["candidates"].to_numpy(zero_copy_only=False)
            beams = []
            for nodes, vector, max_cost in zip(
                candidates, to_matrix(queries["vector"]), queries["bar"].to_numpy()
            ):
                costs = _compute_costs(block_vectors[nodes // blocks], vector)
                beams.append(
                    _select_top_k(
                        costs[costs <= max_cost], nodes[costs <= max_cost], width
                    )
                )
            yield _beams_to_record_batch(queries["search"], beams)


def _brute_force_search(index: NeighbourIndex, queries: pa.Table) -> DataFrame:
    """Run an exact search for a small set of queries, returning the nearest nodes in each batch of vectors."""
    search_ids = queries["search"].combine_chunks()
    width = index.k + 1
    query_vectors = (
        to_matrix(queries["vector"].combine_chunks()) if len(queries) else []
    )

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        batch_vectors = to_matrix(batch["vector"])
        return _beams_to_record_batch(
            search_ids,
            [
                _select_top_k(_compute_costs(batch_vectors, vector), nodes, width)
                for vector in query_vectors
            ],
        )

    return index.nodes.select("node", "vector").mapInArrow(
        lambda batches: map(scan_batch, batches), _BEAMS_SCHEMA
    )


def _compute_costs(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute negative inner products. Unlike matmul, einsum's rounding doesn't depend on a vector's row position."""
    return -np.einsum("nd,d->n", vectors, query)


def _select_top_k(
    costs: np.ndarray, nodes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((nodes, costs))[:width]
    return costs[order], nodes[order]


def _beams_to_record_batch(
    search_ids: pa.Array, beams: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    costs = np.concatenate([np.zeros(0), *(costs for costs, _ in beams)])
    nodes = np.concatenate([np.zeros(0, np.int64), *(nodes for _, nodes in beams)])
    entries = pa.StructArray.from_arrays(
        [costs, nodes, np.ones(len(nodes), bool)], ["cost", "node", "fresh"]
    )
    return pa.record_batch(
        {
            "search": search_ids,
            "beam": build_list_array(
                lengths_to_offsets([len(b) for b, _ in beams]), entries
            ),
        }
    )


def _get_nearest_rows(index: NeighbourIndex, beams: DataFrame) -> DataFrame:
    """Return each search's sorted ``nearest`` rows. Keeps ``k + 1`` because one may be the query itself."""
    limit = index.k + 1
    rank = F.row_number().over(Window.partitionBy("search").orderBy("cost", "node"))
    entries = beams.select("search", F.inline(F.slice("beam", 1, limit)))
    nodes = entries.withColumn("rank", rank).filter(F.col("rank") <= limit)
    rows = nodes.join(index.nodes, "node").select(
        "search", "cost", F.explode("vec_ids").alias("vec_id")
    )
    nearest = F.slice(
        F.sort_array(F.collect_list(F.struct("cost", "vec_id"))), 1, limit
    )
    return rows.groupBy("search").agg(nearest.alias("nearest"))


def _rank_neighbours(
    index: NeighbourIndex, queries: DataFrame, beams: DataFrame
) -> DataFrame:
    joined = join_lookup(
        queries.select("query_id", "search"),
        _get_nearest_rows(index, beams),
        ["search"],
    )
    neighbours = F.slice(
        F.filter("nearest", lambda row: row["vec_id"] != F.col("query_id")), 1, index.k
    )
    exploded = joined.select("query_id", F.posexplode(neighbours).alias("place", "row"))
    rank = F.col("place") + 1
    score = 0.0 - F.col("row.cost")
    return exploded.select(
        "query_id", rank.alias("rank"), "row.vec_id", score.alias("score")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours among all embeddings for each one whose id is divisible by ``every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings, k), embeddings.filter(F.col("vec_id") % every == 0)
    )
