"""Graph traversal to any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and means that a lost
executor costs at most the current iteration. All joins are skew-safe, because many paths may end
at the same node.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from loadbay.operators.lookup import lookup
from loadbay.operators.sizing import materialize_if_large
from loadbay.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root in ``edges`` (node, target), with at most one outgoing edge per node.

    Uses pointer jumping: each iteration replaces a pointer with its target's pointer, doubling the
    distance covered. Every iteration resolves part of any unresolved finite chain, so the nodes
    left after an iteration without progress are in a cycle or lead into one.

    Returns:
        For each node with an outgoing edge: node, chain_end and hops. The last two are null if
        the chain never ends.
    """
    pointers = edges.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("ended")
    )
    unresolved_count = None
    while True:
        target_pointers = pointers.select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("ahead"),
        )
        updated_pointers = lookup(
            pointers.filter("NOT ended"), target_pointers, ["target"]
        ).select(
            "node",
            coalesce("ahead.target", "target").alias("target"),
            (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
            coalesce("ahead.ended", lit(True)).alias("ended"),
        )
        pointers = materialize(pointers.filter("ended").unionByName(updated_pointers))
        previous_count = unresolved_count
        unresolved_count = pointers.filter("NOT ended").count()
        if unresolved_count in (0, previous_count):
            break
    is_resolved = col("ended")
    return pointers.select(
        "node",
        when(is_resolved, col("target")).alias("chain_end"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of ``edges`` (node, target).

    A node must have at most one outgoing edge. Each iteration extends the longest paths so far
    with the paths that start at their end nodes.

    Returns:
        node, ancestor and distance, the minimum number of hops. No node is its own ancestor,
        even in a cycle.
    """
    paths = edges.filter("node != target").select(
        "node", col("target").alias("ancestor"), lit(1).alias("distance")
    )
    depth = 1
    while not (longest_paths := paths.filter(col("distance") == depth)).isEmpty():
        frontier = longest_paths.select("node", col("ancestor").alias("via"))
        extended_paths = (
            lookup(frontier, paths.withColumnRenamed("node", "via"), ["via"], "inner")
            .filter("node != ancestor")
            .select("node", "ancestor", (col("distance") + depth).alias("distance"))
        )
        paths = materialize(
            paths.unionByName(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        depth *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of undirected ``edges`` (node, neighbour) by randomised contraction.

    Each iteration merges every node into the one with the minimum hash among itself and its
    neighbours, which shrinks the graph by a constant factor regardless of its shape (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).

    Returns:
        For each node with a neighbour other than itself: node and component, which is a
        representative node of the component.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings = []
    for seed in count():
        mappings.append(materialize(_min_hash_neighbour(edges, seed)))
        contracted = _relabel(
            _relabel(edges, "node", mappings[-1]), "neighbour", mappings[-1], edges
        )
        edges = materialize(_deduplicate_edges(contracted))
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", materialize_if_large(components))
    return materialize(components)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    endpoints = ("node", "neighbour")
    return (
        edges.filter("node != neighbour")
        .select(
            least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def _min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id")
        )

    return (
        edges.select(
            least(sort_key("node"), sort_key("neighbour")).alias("winner"),
            explode(array("node", "neighbour")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("winner")["id"].alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, if it has one."""
    labels = mapping.select(col("node").alias(column), col("component").alias("_label"))
    relabelled = lookup(df, labels, [column], keys_like=keys_like)
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")
