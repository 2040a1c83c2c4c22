import math

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import neighbours
from loadbay.llm.neighbours import build_index, recall, search_brute_force, search_index
from loadbay.llm.pruned_graph import Graph, GraphSettings, build_graph
from loadbay.llm.queries import search_neighbours
from loadbay.llm.tables import EMBEDDINGS
from tests.support import read_records


def embeddings(spark, pairs):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.table(list(zip(*pairs)) or [[], []], schema=schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "'own' AS shard", "'own' AS score"
    )


def brute_force_nearest_neighbours(vectors, query_ids, k):
    """Return the exact top-k neighbours, mapping (query_id, rank, vec_id) to cosine similarity."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.linalg.norm(matrix, axis=1)
    results = {}
    for query_id in query_ids:
        cosines = (
            (matrix * vectors[query_id]).sum(axis=1)
            / norms
            / math.hypot(*vectors[query_id])
        )
        ranked_indices = [i for i in np.lexsort((ids, -cosines)) if ids[i] != query_id]
        for rank, i in enumerate(ranked_indices[:k], 1):
            results[query_id, rank, ids[i]] = cosines[i]
    return results


def scores(result_df):
    return {tuple(row[:3]): row.score for row in result_df.collect()}


def test_pruning_drops_redundant_edges_and_relaxation_keeps_long_edges():
    angles = np.radians([0, 10, 20, -15, 100])
    points = np.stack((np.cos(angles), np.sin(angles)), axis=1)

    def get_retained_neighbours(relaxation):
        graph = Graph(points, np.full((5, 4), 5), np.array([0]))
        graph.prune(
            np.array([0]), np.array([[4, 3, 2, 1]]), GraphSettings(4, 8, relaxation)
        )
        return [node for node in graph.edges[0] if node != graph.nowhere]

    assert get_retained_neighbours(1.0) == [1, 3] and get_retained_neighbours(1.2) == [
        1,
        3,
        4,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 600])
def test_all_nodes_are_reachable_and_degree_is_bounded(size):
    points = np.random.default_rng(1).normal(size=(size, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_graph(points, GraphSettings(degree=12, beam=24))
    assert not len(graph.unreachable()) and len(graph.entries) < 30
    assert (graph.edges != graph.nowhere).sum(axis=1).max() <= 12
    assert np.mean(graph.search(points, 24)[:, 0] == np.arange(size)) > 0.98


def test_search_has_high_recall_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_records(data_dir, EMBEDDINGS)
    }
    exact = brute_force_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = scores(search_neighbours(spark, data_dir))
    assert len(actual) == len(exact) and len(
        actual.keys() & exact.keys()
    ) >= 0.95 * len(exact)
    assert all(
        abs(actual[key] - exact[key]) < 1e-14 for key in actual.keys() & exact.keys()
    )


def test_recall_holds_across_shards_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 64)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(4000, 32))
    matrix[::6] = matrix[0]
    matrix[1::6] = matrix[1] + rng.normal(size=matrix[1::6].shape) / 20
    vectors = embeddings(spark, list(enumerate(matrix.tolist())))
    index = build_index(vectors, shard_size=1400)
    queries = vectors.filter("vec_id % 25 = 0")
    assert index.selectExpr("count(DISTINCT shard)", "sum(size(vec_ids))").first() == (
        3,
        4000,
    )
    exact = search_brute_force(index, queries, 5)
    expected = brute_force_nearest_neighbours(
        dict(enumerate(matrix)), range(0, 4000, 25), 5
    )
    assert scores(exact) == pytest.approx(expected)
    assert recall(search_index(index, queries, 5), exact) >= 0.93


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {0: [1, 0], 9: [2, 0], 4: [1e200, 0], 5: [1, 0], 6: [-1, 1]}
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1], [1, 0, 0]]
    pairs = [*valid.items(), (5, [1, 0]), (None, [1, 0]), *enumerate(invalid, 10)]
    vectors = embeddings(spark, pairs)
    actual = scores(search_index(build_index(vectors), vectors, 5))
    assert actual == pytest.approx(
        brute_force_nearest_neighbours(valid | {4: [1, 0]}, valid, 5)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert search_index(build_index(empty_df), empty_df, 5).collect() == []
