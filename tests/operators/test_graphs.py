from collections import defaultdict
from random import Random

import pytest

from feedtally.operators.graphs import resolve_chains, group_by_shared_link
from feedtally.session import session_conf
from tests.builders import make_df
from tests.compare import collect_rows


def reference_components(memberships):
    components = []
    for scope, link, node in memberships:
        vertices = {(scope, "node", node)} | (
            {(scope, "link", link)} if link is not None else set()
        )
        components = [
            component for component in components if not component & vertices
        ] + [vertices.union(*(c for c in components if c & vertices))]
    return {
        frozenset((scope, value) for scope, kind, value in component if kind == "node")
        for component in components
    }


def test_connected_components_match_reference_for_chains_stars_and_isolated_nodes(
    spark, any_limits
):
    rng = Random(3)
    chain = rng.sample(range(1_000, 2_000), 120)
    memberships = [
        ("a", 500 + i, node) for i in range(119) for node in chain[i : i + 2]
    ]
    memberships += [("a", 0, node) for node in range(150)] * 2
    memberships += [("b", rng.randrange(60), rng.randrange(-40, 40)) for _ in range(70)]
    memberships += [("a", None, 7), ("a", None, 900), ("a", None, 901)]

    nodes_by_root = defaultdict(list)
    components_df = group_by_shared_link(
        make_df(spark, memberships, "scope", "link", "node"), "scope", ["link"]
    )
    for scope, node, root in collect_rows(components_df, "scope", "node", "root"):
        nodes_by_root[scope, root].append((scope, node))
    assert sorted(nodes_by_root.values()) == sorted(
        map(sorted, reference_components(memberships))
    )


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_chains_resolve_to_terminal_node_even_when_they_merge(
    spark, any_limits, batch_rows
):
    length = 40
    links = [
        ("t", node, node + 1 if node < length else None, f"key{node}")
        for node in range(length + 1)
    ]
    links += [("t", -node, length - 1, "side") for node in range(1, 100)] + [
        ("u", length, None, "alone")
    ]

    with session_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        resolved_df = resolve_chains(
            make_df(spark, links, "table", "node", "next", "last"), ["table"]
        )
    expected = [
        ("t", node, f"key{length}", length - node if node >= 0 else 2)
        for node in range(-99, length + 1)
    ]
    assert collect_rows(resolved_df, "table", "node", "last", "hops") == [
        *expected,
        ("u", length, "alone", 0),
    ]
