"""Connected components, each labelled by its minimum node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.graph import connected_components
from loadbay.operators.lookup import lookup
from loadbay.scratch import materialize

EDGE_SCHEMA = "node bigint, neighbour bigint"

# Number of edges that one task can process in about 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node in ``edges`` (node, neighbour) to the minimum node id in its component.

    Nodes that would map to themselves are omitted. The edges are counted first: graphs with up to
    ``edges_per_task`` edges are processed in a single task, and larger ones by distributed graph
    contraction. Both paths return the same rows.
    """
    edges = materialize(edges.filter("node != neighbour"))
    if edges.count() <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(_find_partition_components, EDGE_SCHEMA)
        )
    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("neighbour"))
    return (
        lookup(components, min_nodes, ["component"])
        .filter("node != neighbour")
        .drop("component")
    )


def find_local_components(nodes: np.ndarray, neighbours: np.ndarray) -> pa.Table:
    """Compute the same mapping as :func:`find_connected_components` for in-memory edges."""
    ids, endpoints = np.unique(np.concatenate((nodes, neighbours)), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(ids))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    is_non_root = ids != ids[parent]
    return pa.table({"node": ids[is_non_root], "neighbour": ids[parent][is_non_root]})


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield from find_local_components(
            edges["node"].to_numpy(), edges["neighbour"].to_numpy()
        ).to_batches()
