"""Approximate nearest neighbour search by cosine similarity, using one pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicates and dense clusters
are spread across all shards. Each block of queries searches every shard, and the per-shard results
are merged with a top-k limit that is applied before the shuffle.

A row is dropped if its id is null, or if its vector is null, zero, or has a null or non-finite
component. Only vectors of the same dimension are compared. Rows are deduplicated by id. Columns
other than vec_id and embedding are ignored.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from loadbay.llm.arrays import list_array, lengths_to_indices
from loadbay.llm.pruned_graph import (
    SEARCHES_PER_BATCH,
    Graph,
    GraphSettings,
    build_graph,
)
from loadbay.operators.groups import top_n_per_group
from loadbay.operators.sizing import shuffle_partitions
from loadbay.scratch import materialize

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192

INDEX_SCHEMA = (
    "dimension int, shard int, node int, vec_ids array<bigint>, vector array<double>, "
    "edges array<int>, is_entry boolean"
)

# Takes a shard's nodes and unit vectors, and returns a function mapping queries to candidate nodes.
CandidateGenerator = Callable[
    [pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_size: int = SHARD_VECTORS,
) -> DataFrame:
    """Index ``vectors`` (vec_id, embedding) in shards of about ``shard_size`` rows.

    Returns:
        A materialized DataFrame with one row per graph node, which can be saved and searched
        later. Identical vectors within a shard share one node, which lists their ids.
    """
    num_shards = max(1, math.ceil(vectors.count() / shard_size))
    shard = pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        distinct, row_to_node, counts = np.unique(
            _to_scaled_matrix(rows), axis=0, return_inverse=True, return_counts=True
        )
        graph = build_graph(_l2_normalize(distinct), settings)
        nodes = np.arange(len(distinct))
        is_edge = graph.edges[:-1] != graph.nowhere
        ids = rows["vec_id"].to_numpy()[row_to_node.ravel().argsort(kind="stable")]
        return pa.table(
            {
                "dimension": rows["dimension"][: len(nodes)],
                "shard": rows["shard"][: len(nodes)],
                "node": nodes.astype(np.int32),
                "vec_ids": list_array(ids, counts),
                "vector": list_array(
                    distinct.ravel(), np.full(len(nodes), distinct.shape[1])
                ),
                "edges": list_array(
                    graph.edges[:-1][is_edge].astype(np.int32), is_edge.sum(axis=1)
                ),
                "is_entry": np.isin(nodes, graph.entries),
            }
        )

    # Shards are small but CPU-heavy, so assign them round-robin and avoid partition coalescing.
    num_partitions = min(num_shards, shuffle_partitions(vectors))
    sharded = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", shard)
        .repartitionById(num_partitions, "shard")
    )
    return materialize(
        sharded.groupBy("dimension", "shard").applyInArrow(index_shard, INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 96
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row in ``queries`` (vec_id, embedding).

    A query's own id is excluded. A wider ``beam`` improves recall. Scores are always exact.

    Returns:
        query_id, rank (1-based), vec_id and score (double-precision cosine similarity of the
        original vectors). Ties are broken by vec_id. If there are fewer than ``k`` candidates,
        all are returned.
    """

    def make_beam_search(
        nodes: pa.Table, points: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        adjacency = nodes["edges"].combine_chunks()
        degrees = adjacency.value_lengths().to_numpy()
        edges = np.full((len(nodes), max(1, degrees.max())), len(nodes))
        edges[lengths_to_indices(degrees)] = adjacency.flatten().to_numpy()
        graph = Graph(points, edges, np.flatnonzero(nodes["is_entry"].to_numpy()))
        return lambda query_vectors: graph.search(query_vectors, max(beam, k + 1))

    return _search_top_k(index, queries, k, make_beam_search)


def search_brute_force(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find exact nearest neighbours with a full scan, as ground truth for :func:`search_index`."""

    def make_full_scan(
        _: pa.Table, points: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        def find_candidates(query_vectors: np.ndarray) -> np.ndarray:
            distances = -(query_vectors @ points.T)
            kth = min(k, len(points) - 1)
            cutoff = np.partition(distances, kth, axis=1)[:, kth, None]
            # Keep all nodes tied within rounding error, so exact reranking decides between them.
            num_candidates = (distances <= cutoff + 1e-12).sum(axis=1).max()
            return np.argpartition(distances, num_candidates - 1, axis=1)[
                :, :num_candidates
            ]

        return find_candidates

    return _search_top_k(index, queries, k, make_full_scan)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.select(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _search_top_k(
    index: DataFrame, queries: DataFrame, k: int, generator: CandidateGenerator
) -> DataFrame:
    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        results = [schema.empty_table()]
        if len(nodes) and len(query_block):
            nodes = nodes.sort_by("node")
            vectors = _to_scaled_matrix(nodes)
            ids = nodes["vec_ids"].combine_chunks()
            find_candidates = generator(nodes, _l2_normalize(vectors))
            for start in range(0, len(query_block), SEARCHES_PER_BATCH):
                batch = query_block[start : start + SEARCHES_PER_BATCH]
                results.append(
                    _rerank_candidates(
                        batch,
                        find_candidates(_l2_normalize(_to_scaled_matrix(batch))),
                        vectors,
                        ids,
                        k,
                    )
                )
        return pa.concat_tables(results)

    queries = materialize(_filter_valid_vectors(queries))
    num_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    max_shard = index.select(F.max("shard")).first()[0] or 0
    query_blocks = queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    )
    query_blocks = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(max_shard)))
    )
    nodes = index.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    cogroup_keys = ["dimension", "shard", "block"]
    nodes, query_blocks = (
        df.repartition(shuffle_partitions(index), *cogroup_keys).groupBy(*cogroup_keys)
        for df in (nodes, query_blocks)
    )
    results = nodes.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _rerank_candidates(
    queries: pa.Table,
    candidates: np.ndarray,
    vectors: np.ndarray,
    ids: pa.ListArray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` candidate ids by exact cosine similarity, excluding its own."""
    flat_ids = ids.values.to_numpy()
    id_offsets = ids.offsets.to_numpy()
    capped_counts = np.minimum(np.diff(id_offsets), k + 1)
    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query, nodes in zip(
        queries["vec_id"].to_numpy(), _to_scaled_matrix(queries), candidates
    ):
        nodes = nodes[nodes < len(vectors)]
        cosines = (vectors[nodes] * query).sum(axis=1) / (
            _norm(vectors[nodes]) * _norm(query)
        )
        node_idx, id_idx = lengths_to_indices(capped_counts[nodes])
        candidate_ids = flat_ids[id_offsets[nodes[node_idx]] + id_idx]
        order = np.lexsort((candidate_ids, -cosines[node_idx]))
        order = order[candidate_ids[order] != query_id][:k]
        results["query_id"].append(np.full(len(order), query_id))
        results["vec_id"].append(candidate_ids[order])
        results["score"].append(cosines[node_idx[order]])
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("vector", lambda component: component != 0)
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
        size("embedding").alias("dimension"),
    )
    return top_n_per_group(
        rows.filter(isnotnull("vec_id") & is_finite & is_nonzero),
        ["vec_id"],
        ["vector"],
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two to avoid overflow in cosine similarity."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norm(vectors)[:, None]
