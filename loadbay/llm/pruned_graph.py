"""Per-shard search graph over unit vectors (Subramanya et al., "DiskANN", 2019).

Nodes are inserted in batches of increasing size. A greedy search finds candidate neighbours for
each new node, and robust pruning drops those occluded by a closer neighbour. All searches in a
batch run in lockstep, so each step takes only a few vectorized operations.

Distance is 1 - cosine similarity, which is half the squared Euclidean distance.
"""

from dataclasses import dataclass

import numpy as np

ENTRY_NODES = 16
SEARCHES_PER_BATCH = 256

# Beam entries are bit-packed to sort by distance. High to low bits: distance, node, expanded flag.
_EXPANDED_FLAG = 1
_NODE_MASK = 0x7FFFFFFF


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Attributes:
        degree: The maximum out-degree of a node.
        beam: The beam width used to search for candidate neighbours.
        relaxation: An edge is pruned only if another neighbour is this many times closer to its
            target (DiskANN's alpha). Values above 1 keep longer edges, which shorten searches.
    """

    degree: int = 32
    beam: int = 64
    relaxation: float = 1.2


class Graph:
    """A graph of unit vectors with adjacency lists ``edges`` and search entry points ``entries``.

    Node lists are padded with ``nowhere``, a sentinel node after the last that has no edges.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray, entries: np.ndarray):
        self.nowhere = len(points)
        self.points = np.vstack((points, np.zeros_like(points[:1])), dtype=np.float32)
        self.edges = np.vstack((edges, np.full_like(edges[:1], self.nowhere)))
        self.entries = entries

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` nearest nodes found for each unit query vector, closest first."""
        return self._beam_search(queries.astype(np.float32), width)[0]

    def insert(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        """Connect new nodes to their neighbours and add the reverse edges."""
        _, candidates = self._beam_search(self.points[nodes], settings.beam)
        self.prune(nodes, candidates, settings)
        sources, slots = np.nonzero(self.edges[nodes] != self.nowhere)
        targets = self.edges[nodes[sources], slots]
        order = np.lexsort((slots, targets))
        neighbours, starts, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - starts[row]
        within_degree = rank < settings.degree
        reverse_edges = np.full((len(neighbours), settings.degree), self.nowhere)
        reverse_edges[row[within_degree], rank[within_degree]] = nodes[sources[order]][
            within_degree
        ]

        # Reverse edges fill spare slots. A node is pruned again only when its edge list overflows.
        capacity = self.edges.shape[1]
        merged = np.sort(np.hstack((self.edges[neighbours], reverse_edges)), axis=1)
        self.edges[neighbours] = merged[:, :capacity]
        overflows = merged[:, capacity] != self.nowhere
        self.prune(neighbours[overflows], merged[overflows], settings)

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Replace each node's edges with a diverse subset of its distinct ``candidates``."""
        self.edges[nodes] = self.nowhere
        for start in range(0, len(nodes), SEARCHES_PER_BATCH):
            batch = slice(start, start + SEARCHES_PER_BATCH)
            selected = self._diverse(nodes[batch], candidates[batch], settings)
            self.edges[nodes[batch], : settings.degree] = selected

    def unreachable(self) -> np.ndarray:
        """Return the nodes that are unreachable from the entry points."""
        visited = np.zeros(self.nowhere + 1, bool)
        frontier = self.entries
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        return np.flatnonzero(~visited[:-1])

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> np.ndarray:
        """Greedily select the nearest unoccluded candidates, relaxing the test when none remain."""
        distances = self._distances(self.points[nodes], candidates)
        distances[candidates == self.nowhere] = np.inf
        order = distances.argsort(axis=1, kind="stable")[
            :, : np.isfinite(distances).sum(1).max()
        ]
        candidates = np.take_along_axis(candidates, order, 1)
        distances = np.take_along_axis(distances, order, 1)
        vectors = self.points[candidates]
        pairwise = np.maximum(
            1 - vectors @ vectors.transpose(0, 2, 1).copy(), np.float32(1e-12)
        )
        occlusion = np.where(np.isinf(distances), distances, 0)
        rows = np.arange(len(nodes))
        selected = np.full((len(nodes), settings.degree), self.nowhere)
        for slot in range(settings.degree):
            strict = occlusion < 1
            relaxed = occlusion < settings.relaxation**2
            best = np.where(
                strict.any(axis=1), strict.argmax(axis=1), relaxed.argmax(axis=1)
            )
            selected[:, slot] = np.where(
                relaxed[rows, best], candidates[rows, best], self.nowhere
            )
            occlusion = np.maximum(occlusion, distances / pairwise[rows, best])
            occlusion[rows, best] = np.inf
        return selected

    def _beam_search(
        self, queries: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's final beam and the nodes expanded during its search."""
        padding = (
            _entries(np.full((1, 1), np.inf, np.float32), self.nowhere) | _EXPANDED_FLAG
        )
        beams = np.tile(padding, (len(queries), width))
        seen = np.zeros((len(queries), self.nowhere + 1), bool)
        seen[:, self.nowhere] = True
        active = np.arange(len(queries))
        frontier = np.tile(self.entries, (len(queries), 1))
        expanded = []
        while len(active):
            unseen = ~seen[active[:, None], frontier]
            seen[active[:, None], frontier] = True
            new_entries = np.where(
                unseen,
                _entries(self._distances(queries[active], frontier), frontier),
                padding,
            )
            beam = beams[active] = np.sort(
                np.hstack((beams[active], new_entries)), axis=1
            )[:, :width]
            unexpanded = beam & _EXPANDED_FLAG == 0
            has_unexpanded = unexpanded.any(axis=1)
            active = active[has_unexpanded]
            slot = unexpanded.argmax(axis=1)[has_unexpanded]
            beams[active, slot] |= _EXPANDED_FLAG
            expanded.append(np.full(len(queries), self.nowhere))
            expanded[-1][active] = beams[active, slot] >> 1 & _NODE_MASK
            frontier = self.edges[expanded[-1][active]]
        return beams >> 1 & _NODE_MASK, np.stack(expanded, axis=1)

    def _distances(self, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.points.take(nodes, axis=0) @ vectors[:, :, None])[:, :, 0]
        return np.maximum(1 - cosines, 0)


def build_graph(points: np.ndarray, settings: GraphSettings) -> Graph:
    """Build a deterministic search graph over unit vectors in which every node is reachable."""
    order = np.random.default_rng(0).permutation(len(points))
    capacity = settings.degree + settings.degree // 4
    graph = Graph(points, np.full((len(points), capacity), len(points)), order[:1])
    num_inserted = 1
    while num_inserted < len(points):
        batch = order[
            num_inserted : num_inserted + min(num_inserted, SEARCHES_PER_BATCH)
        ]
        graph.insert(batch, settings)
        num_inserted += len(batch)
        graph.entries = order[: min(num_inserted, ENTRY_NODES)]
    nodes_to_prune = np.flatnonzero(
        (graph.edges != graph.nowhere).sum(axis=1) > settings.degree
    )
    graph.prune(nodes_to_prune, graph.edges[nodes_to_prune], settings)
    graph.entries = np.concatenate((graph.entries, graph.unreachable()))
    return graph


def _entries(distances: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
