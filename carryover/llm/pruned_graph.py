"""Batched construction and search of a robust-pruned directed graph over unit vectors.

See Subramanya et al., "DiskANN", 2019. A graph is a matrix with one row of out-neighbours per node, where a
self-loop marks an unused slot. The last slot always points to the next node, so every node is reachable.
"""

from __future__ import annotations

import numpy as np

from carryover.llm.arrays import run_start_indices

_ENTRY_POINTS = 128
_POINTS_PER_BATCH = 256
_EXPANSIONS_PER_STEP = 8
_BUILD_PASSES = 2
# Squared distance as a fraction of the squared norm; roughly a cosine similarity of 0.95.
_NEAR_DUPLICATE_THRESHOLD = 0.1


class _Beams:
    """Beam search state for a batch of queries. ``nodes`` holds each query's best candidates so far."""

    def __init__(
        self, points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
    ) -> None:
        self._points = points
        self._graph = graph
        self._queries = queries
        self.nodes = np.zeros((len(queries), min(width, len(points))), np.int64)
        self._scores = np.full(self.nodes.shape, -np.inf, np.float32)
        self._seen = np.zeros((len(queries), len(points)), bool)
        self._expanded = np.zeros_like(self._seen)

    def advance(
        self, n_expansions: int = 1, avoiding: np.ndarray | None = None
    ) -> np.ndarray:
        """Search from the entry points, expanding each beam's top ``n_expansions`` nodes per step until none remain.

        Nodes in the ``avoiding`` mask are skipped, but a later call can still visit them.
        """
        if avoiding is not None:
            self._seen[:, avoiding] = True
        active = np.arange(len(self._queries))
        n_expansions = min(n_expansions, self.nodes.shape[1])
        candidates = np.tile(
            np.arange(min(_ENTRY_POINTS, len(self._points))), (1, len(active), 1)
        )
        while len(active):
            nodes, scores = self._admit(active, candidates)
            scores[self._expanded[active[:, None], nodes]] = -np.inf
            unfinished = np.flatnonzero(scores.max(1) > -np.inf)
            best = np.argpartition(scores[unfinished], -n_expansions)[:, -n_expansions:]
            # A beam with too few unexpanded nodes pads the selection by repeating its best one.
            best = np.where(
                scores[unfinished[:, None], best] > -np.inf,
                best,
                scores.argmax(1)[unfinished, None],
            )
            active = active[unfinished]
            selected = nodes[unfinished[:, None], best]
            self._expanded[active[:, None], selected] = True
            candidates = self._graph[selected.T]
        if avoiding is not None:
            self._seen[:, avoiding] = False
            self._expanded &= ~avoiding[self._graph].any(1)
        return self.nodes

    def _meet(self, active: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Score one row of nodes per active query and mark them visited. Previously visited nodes score -inf."""
        scores = (self._points.take(nodes, axis=0) @ self._queries[active, :, None])[
            :, :, 0
        ]
        flat_indices = nodes + active[:, None] * len(self._points)
        scores[self._seen.take(flat_indices)] = -np.inf
        self._seen.put(flat_indices, True)
        return scores

    def _admit(
        self, active: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge candidates into each active beam, keeping the top scorers; return the beams' nodes and scores."""
        nodes = np.hstack([self.nodes[active], *candidates])
        scores = np.hstack(
            [self._scores[active], *(self._meet(active, row) for row in candidates)]
        )
        width = self.nodes.shape[1]
        best = (
            np.argpartition(scores, -width)[:, -width:]
            + np.arange(len(active))[:, None] * nodes.shape[1]
        )
        self.nodes[active], self._scores[active] = beams = nodes.take(
            best
        ), scores.take(best)
        return beams


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the top ``width`` nodes by inner product that a best-first search finds for each query.

    A cluster of near-duplicates would fill the beam and end the search early, so the first pass excludes them.
    """
    nearest_distances = ((points - points[graph[:, 0]]) ** 2).sum(1)
    is_near_duplicate = (
        nearest_distances < _NEAR_DUPLICATE_THRESHOLD * (points**2).sum(1)
    ) & (graph[:, 0] != np.arange(len(points)))
    results = []
    for batch in _batch_indices(len(queries)):
        beams = _Beams(points, graph, queries[batch], width)
        beams.advance(_EXPANSIONS_PER_STEP, avoiding=is_near_duplicate)
        results.append(
            beams.advance(_EXPANSIONS_PER_STEP)
            if is_near_duplicate.any()
            else beams.nodes
        )
    return np.concatenate(results)


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build a graph from random edges, refining them in each pass with candidates from searching for each node."""
    nodes = np.arange(len(points))
    offsets = np.random.default_rng(0).permutation(len(points))[:degree]
    graph = _add_ring_edges((nodes[:, None] + offsets) % len(points))
    for _ in range(_BUILD_PASSES):
        candidates = np.concatenate(
            [
                _Beams(points, graph, points[batch], width).advance()
                for batch in _batch_indices(len(nodes))
            ]
        )
        out_edges = robust_prune(points, np.hstack([candidates, graph]), degree, alpha)
        graph = _add_ring_edges(
            robust_prune(
                points, np.hstack([out_edges, _reverse_edges(out_edges)]), degree, alpha
            )
        )
    return graph


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node, nearest first, skipping occluded candidates.

    A candidate is occluded if it is more than ``alpha`` times closer to a selected neighbour than to the node.
    Candidates that pass without this relaxation go first, so a dense cluster cannot use up its members' edges.
    """
    return np.concatenate(
        [
            _prune_batch(points, batch, candidates[batch], degree, alpha)
            for batch in _batch_indices(len(points))
        ]
    )


def _batch_indices(count: int) -> list[np.ndarray]:
    return np.array_split(np.arange(count), -(-count // _POINTS_PER_BATCH))


def _prune_batch(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    candidates = np.sort(candidates)
    rows = np.arange(len(nodes))
    deltas = points[candidates] - points[nodes, None]
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    distances = np.einsum("nii->ni", dot_products)
    # All distances are squared. Occlusion = distance to the node / distance to the closest selected neighbour.
    occlusion = np.where(
        (candidates == nodes[:, None]) | (np.diff(candidates, prepend=-1) == 0),
        np.inf,
        0.0,
    )
    neighbours = np.repeat(nodes[:, None], degree, axis=1)
    for slot in range(degree):
        is_eligible = occlusion <= alpha**2
        selected = np.where(
            is_eligible, distances + 8.0 * (occlusion > 1), np.inf
        ).argmin(1)
        neighbours[:, slot] = np.where(
            is_eligible[rows, selected], candidates[rows, selected], nodes
        )
        distances_to_selected = (
            distances
            + distances[rows, selected, None]
            - 2 * dot_products[rows, selected]
        )
        occlusion = np.maximum(
            occlusion, distances / np.maximum(distances_to_selected, 1e-30)
        )
        occlusion[rows, selected] = np.inf
    return neighbours


def _reverse_edges(graph: np.ndarray) -> np.ndarray:
    """Return each node's in-neighbours, capped at the graph's degree and preferring those that ranked it highest."""
    n_nodes, degree = graph.shape
    order = np.argsort(graph.T.ravel(), kind="stable")
    targets = graph.T.ravel()[order]
    slots = np.arange(len(order)) - run_start_indices(targets)
    in_bounds = slots < degree
    sources = np.repeat(np.arange(n_nodes)[:, None], degree, axis=1)
    sources[targets[in_bounds], slots[in_bounds]] = order[in_bounds] % n_nodes
    return sources


def _add_ring_edges(graph: np.ndarray) -> np.ndarray:
    nodes = np.arange(len(graph))[:, None]
    successors = (nodes + 1) % len(graph)
    return np.hstack([np.where(graph == successors, nodes, graph), successors])
