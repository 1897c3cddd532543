"""Connected components and chain resolution for graphs of any depth, in a logarithmic number of passes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.operators.skew import join_lookup
from feedtally.workspace import SizeLimits, MaterializedFrame, materialize_with_stats


def group_by_shared_link(
    memberships: DataFrame, scope: str, link_key: Sequence[str]
) -> DataFrame:
    """Group the ``node`` values that share a ``link_key``, directly or transitively.

    Returns ``scope``, ``node`` and ``root``, the component label. Nodes are never linked across ``scope`` values or
    by a key that contains a null. Nodes sharing a key are connected to the smallest of them, which produces one edge
    per node instead of one per pair.
    """
    members = materialize_with_stats(memberships.select(scope, *link_key, "node"))
    non_null = members.narrowed(lambda df: df.dropna(subset=list(link_key)))
    bounds = non_null.frame.groupBy(scope, *link_key).agg(
        F.min("node").alias("other"), F.max("node").alias("greatest")
    )
    hubs = bounds.filter(F.col("other") != F.col("greatest")).drop("greatest")
    roots = connected_components(
        join_lookup(non_null, hubs, [scope, *link_key]).select(scope, "node", "other"),
        scope,
    )
    nodes = members.frame.select(scope, "node").distinct()
    return nodes.join(roots, [scope, "node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def connected_components(edges: DataFrame, scope: str, depth: int = 0) -> DataFrame:
    """Return the component ``root`` of each node in the undirected edge list (``scope``, ``node``, ``other``).

    Each pass contracts every node into the neighbour with the lowest priority, which shrinks the graph by a constant
    factor regardless of topology (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Once
    every scope's edge count is within the per-task limit, each scope is solved in a single task.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    graph = materialize_with_stats(
        edges.filter(F.col("node") != F.col("other"))
        .select(scope, *endpoints)
        .distinct()
    )
    if _scopes_fit_tasks(graph, scope):
        return _find_components_locally(graph.frame, scope)

    leaders = materialize_with_stats(_choose_leaders(graph.frame, scope, depth))
    contracted = graph
    for _ in endpoints:
        # Replace one endpoint with its leader and swap the endpoints, so the second iteration replaces the other.
        contracted = join_lookup(contracted, leaders, [scope, "node"]).select(
            scope, F.col("other").alias("node"), F.col("leader").alias("other")
        )
    roots = connected_components(contracted, scope, depth + 1).withColumnRenamed(
        "node", "leader"
    )
    labelled = join_lookup(leaders, roots, [scope, "leader"], "left")
    return labelled.select(scope, "node", F.coalesce("root", "leader").alias("root"))


def resolve_chains(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Follow ``next`` (another row's ``node``, or null) to the end of each chain using pointer jumping.

    Replaces each row's ``last`` with that of its chain's terminal row, and adds ``hops``, the number of links followed.
    Nodes must be unique within ``keys``. Chains may merge but must be acyclic.

    Links between nodes that are close in sort order are first resolved locally in each task. When links point to greater
    nodes, this shortens every chain to at most one link per record batch and saves about a dozen passes.
    """
    has_next = F.col("next").isNotNull()
    ordered = links.repartitionByRange(*keys, "node").sortWithinPartitions(
        *keys, "node"
    )
    chains = materialize_with_stats(
        _resolve_chains_in_batches(
            ordered.withColumn("hops", has_next.cast("bigint")), keys
        ),
        flag=has_next,
    )
    while chains.flagged:
        targets = chains.narrowed(
            lambda df: df.select(
                *keys,
                F.col("node").alias("next"),
                F.struct("next", "last", "hops").alias("to"),
            )
        )
        unresolved = chains.narrowed(lambda df: df.filter(has_next))
        advanced = join_lookup(unresolved, targets, [*keys, "next"]).withColumns(
            {
                "next": F.col("to.next"),
                "last": F.col("to.last"),
                "hops": F.col("hops") + F.col("to.hops"),
            }
        )
        # A union keeps the partitions of both sides, so rebalance to stop the partition count growing with every pass.
        merged = (
            chains.frame.filter(~has_next)
            .unionByName(advanced.drop("to"))
            .hint("rebalance", *keys, "node")
        )
        chains = materialize_with_stats(merged, flag=has_next)
    return chains.frame.drop("next")


def _resolve_chains_in_batches(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    join_keys = [*keys, "next"]

    def resolve_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pointers = np.arange(len(batch))
        hops = np.zeros(len(batch), np.int64)
        indexed = pa.table(batch).append_column("row", pa.array(pointers.copy()))
        targets = indexed.select([*keys, "node", "row"]).rename_columns(
            [*join_keys, "target"]
        )
        local_links = indexed.select([*join_keys, "row"]).join(
            targets, join_keys, join_type="inner", use_threads=False
        )
        pointers[local_links["row"]], hops[local_links["row"]] = (
            local_links["target"],
            1,
        )
        while hops[pointers].any():
            pointers, hops = pointers[pointers], hops + hops[pointers]
        tails = batch.select(["next", "last", "hops"]).take(pointers)
        updates = {
            "next": tails["next"],
            "last": tails["last"],
            "hops": hops + tails["hops"].to_numpy(),
        }
        return pa.record_batch(
            [updates.get(name, batch[name]) for name in batch.schema.names],
            schema=batch.schema,
        )

    return links.mapInArrow(lambda batches: map(resolve_batch, batches), links.schema)


def _scopes_fit_tasks(graph: MaterializedFrame, scope: str) -> bool:
    limit = SizeLimits.of(graph.frame.sparkSession).task_edges
    return (
        graph.rows <= limit
        or graph.frame.groupBy(scope).count().filter(F.col("count") > limit).isEmpty()
    )


def _choose_leaders(edges: DataFrame, scope: str, depth: int) -> DataFrame:
    """Choose each node's leader from itself and its neighbours.

    The first pass picks the smallest node, which contracts every star at once. Later passes rehash the priorities.
    """

    def with_priority(endpoint: str) -> Column:
        priority = F.xxhash64(endpoint, F.lit(depth)) if depth else F.lit(0)
        return F.struct(priority.alias("priority"), F.col(endpoint).alias("leader"))

    best = F.least(with_priority("node"), with_priority("other"))
    candidates = edges.select(
        scope, best.alias("best"), F.explode(F.array("node", "other")).alias("node")
    )
    return candidates.groupBy(scope, "node").agg(
        F.min("best")["leader"].alias("leader")
    )


def _find_components_locally(edges: DataFrame, scope: str) -> DataFrame:
    def label_components(graph: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*graph["node"].chunks, *graph["other"].chunks]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        left, right = np.split(endpoints.indices.to_numpy(), 2)
        root = np.arange(len(nodes))
        while not np.array_equal(left, right):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            left, right = root[left], root[right]
        return pa.table(
            {
                scope: pa.repeat(graph[scope][0], len(nodes)),
                "node": nodes,
                "root": nodes.take(root),
            }
        )

    return edges.groupBy(scope).applyInArrow(
        label_components, edges.withColumnRenamed("other", "root").schema
    )
