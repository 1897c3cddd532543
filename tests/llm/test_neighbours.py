import numpy as np
import pytest

from feedtally.llm.neighbours import build_index, find_nearest_neighbours
from feedtally.llm.nn_descent import NNDescentConfig
from tests.compare import collect_rows
from tests.llm.corpus import make_typed_df, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_nn_descent_and_search_meet_recall_targets(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(2_500, 12)) * rng.uniform(0.8, 1.2, (2_500, 1))).astype(
        np.float32
    )
    scores = vectors.astype(np.float64) @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact_neighbours = np.argsort(-scores)[:, :5]

    embeddings = make_typed_df(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    index = build_index(embeddings, k=5, descent=NNDescentConfig(degree=12))
    assert (
        np.mean(
            [
                np.isin(exact_neighbours[node], neighbours).mean()
                for node, neighbours in index.links.collect()
            ]
        )
        > 0.6
    )

    result = find_nearest_neighbours(
        index, embeddings.filter("vec_id % 10 = 0"), audited_queries=100
    ).collect()
    assert len(result) == 250 * 5 and result[0].recall >= 0.95
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in result]) >= 0.9
    )
    assert [row.score for row in result] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in result], abs=1e-12
    )


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (10, [0.0, 2.0**100]),
        (10, [0.0, 2.0**100]),
        (11, [-1.0, 0.5]),
    ]
    rows += [(vec_id, [1.0, 0.0]) for vec_id in range(20, 400)]
    embeddings = with_conflicting_columns(
        make_typed_df(spark, rows, EMBEDDINGS_SCHEMA), "vector", "rank"
    )
    result = find_nearest_neighbours(
        build_index(embeddings, k=3),
        embeddings.filter("vec_id <= 10 OR vec_id IN (21, 399)"),
    )
    assert collect_rows(result, "query_id", "rank", "vec_id", "score") == [
        *[(10, 1, 11, 2.0**99), (10, 2, 20, 0.0), (10, 3, 21, 0.0)],
        *[(21, 1, 20, 1.0), (21, 2, 22, 1.0), (21, 3, 23, 1.0)],
        *[(399, 1, 20, 1.0), (399, 2, 21, 1.0), (399, 3, 22, 1.0)],
    ]


def test_identical_query_vectors_share_search_and_exclude_self_matches(spark, crowded):
    rows = [(vec_id, [1.0, -0.0 if vec_id % 2 else 0.0]) for vec_id in range(200)] + [
        (200, [2.0, 1.0])
    ]
    embeddings = make_typed_df(spark, rows, EMBEDDINGS_SCHEMA)
    result = find_nearest_neighbours(build_index(embeddings, k=2), embeddings)
    expected = [
        row
        for query_id in range(200)
        for row in [(query_id, 1, 200, 2.0), (query_id, 2, int(query_id == 0), 1.0)]
    ]
    assert collect_rows(result, "query_id", "rank", "vec_id", "score") == [
        *expected,
        (200, 1, 0, 2.0),
        (200, 2, 1, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    embeddings = make_typed_df(spark, rows, EMBEDDINGS_SCHEMA)
    assert (
        find_nearest_neighbours(build_index(embeddings, k=3), embeddings).collect()
        == []
    )
