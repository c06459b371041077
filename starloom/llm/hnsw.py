"""Hierarchical navigable small-world (HNSW) graph for inner-product search over one shard's vectors.

Nodes are numbered from the top layer down, so each layer is a prefix of the nodes. Links are stored in one flat array
with a fixed number of slots per node and layer. Searches and insertions run in vectorized batches.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

_INSERT_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


class HnswGraph:
    """HNSW index with ``degree`` link slots per node in upper layers and twice as many in the base layer.

    Empty slots in ``links`` are -1. Input order determines layer assignment, so vectors should be in random order.
    """

    def __init__(
        self, vectors: np.ndarray, degree: int, links: np.ndarray | None = None
    ):
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self._degree = degree
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= 2 * degree:
            shapes.append((shapes[-1][0] // degree, degree))
        offsets = lengths_to_offsets(np.prod(shapes, axis=1))
        self.links = np.full(offsets[-1], -1, np.int32) if links is None else links
        self.layers = [
            slots.reshape(shape)
            for slots, shape in zip(np.split(self.links, offsets[1:-1]), shapes)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph, selecting each vector's neighbours from the ``beam`` nearest candidates found."""
        graph, n_inserted = cls(vectors, degree), 1
        for level in reversed(range(len(graph.layers))):
            while n_inserted < len(graph.layers[level]):
                batch = np.arange(
                    n_inserted,
                    min(
                        n_inserted + min(n_inserted, _INSERT_BATCH_SIZE),
                        len(graph.layers[level]),
                    ),
                )
                graph._insert(batch, level, beam)
                n_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, padded with -1, or all nodes if they fit the beam."""
        if len(self._vectors) <= beam:
            return np.tile(np.arange(len(self._vectors)), (len(queries), 1))
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        candidates = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers):
            candidates = self._explore(
                layer,
                queries,
                candidates,
                beam if layer is self.layers[0] else self._degree,
            )[0]
        return candidates

    def _insert(self, batch: np.ndarray, level: int, beam: int) -> None:
        queries = self._vectors[batch]
        candidates = np.zeros((len(batch), 1), np.int32)
        # Nodes in the same batch are not yet reachable through the graph, so score them against each other directly.
        peers = np.tile(batch, (len(batch), 1))
        peer_scores = queries @ queries.T
        np.fill_diagonal(peer_scores, -np.inf)
        for layer_index, layer in reversed(list(enumerate(self.layers))):
            candidates, scores = self._explore(
                layer,
                queries,
                candidates,
                beam if layer_index <= level else self._degree // 2,
            )
            if layer_index <= level:
                nearest = _top_k(
                    np.c_[candidates, peers], np.c_[scores, peer_scores], beam
                )
                layer[batch, : self._degree] = self._diverse(*nearest, self._degree)
                self._link_back(layer, batch)

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search on one layer until the top ``beam`` visited nodes have all been expanded."""
        all_rows = np.arange(len(queries))[:, None]
        # The extra column handles the empty-slot sentinel, -1.
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[all_rows, entry_points] = visited[:, -1] = expanded[:, -1] = True
        nodes, scores = _top_k(
            entry_points, self._scores(queries, entry_points, entry_points >= 0), beam
        )
        while len(
            rows := np.flatnonzero((frontier := ~expanded[all_rows, nodes]).any(axis=1))
        ):
            frontier = frontier[rows]
            neighbours = []
            is_new = []
            for _ in range(_EXPANSIONS_PER_STEP):
                position = frontier.argmax(axis=1)
                node = nodes[rows, position]
                frontier[np.arange(len(rows)), position], expanded[rows, node] = (
                    False,
                    True,
                )
                neighbours.append(layer[node])
                is_new.append(~visited[rows[:, None], neighbours[-1]])
                visited[rows[:, None], neighbours[-1]] = True
            neighbours = np.hstack(neighbours)
            new_scores = self._scores(queries[rows], neighbours, np.hstack(is_new))
            nodes[rows], scores[rows] = _top_k(
                np.c_[nodes[rows], neighbours], np.c_[scores[rows], new_scores], beam
            )
        return nodes, scores

    def _scores(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        products = (self._vectors.take(nodes * mask, axis=0) @ queries[:, :, None])[
            :, :, 0
        ]
        return np.where(mask, products, -np.inf)

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours, nearest first, deprioritizing any closer to a selected node than to the query."""
        vectors = self._vectors[nodes]
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = nodes < 0
        for i in range(nodes.shape[1] - 1):
            pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            nodes, np.argsort(pruned, axis=1, kind="stable")[:, :k], axis=1
        )

    def _link_back(self, layer: np.ndarray, batch: np.ndarray) -> None:
        """Add reverse links to the new nodes, reselecting the neighbours of any node that exceeds its maximum degree."""
        max_degree = layer.shape[1]
        rows, slots = np.nonzero(layer[batch] >= 0)
        sources = batch[rows]
        targets = layer[batch[rows], slots]
        order = np.lexsort(
            (-(self._vectors[sources] * self._vectors[targets]).sum(axis=1), targets)
        )
        order = order[(layer[targets] != sources[:, None]).all(axis=1)[order]]
        sources, targets = sources[order], targets[order]
        run_starts = find_run_starts(targets)
        counts = np.minimum(np.diff(run_starts, append=len(targets)), self._degree)
        targets = targets[run_starts]
        degrees = (layer[targets] >= 0).sum(axis=1)
        candidates = np.pad(
            layer[targets], ((0, 0), (0, self._degree)), constant_values=-1
        )
        candidates[
            np.repeat(np.arange(len(targets)), counts), concat_ranges(degrees, counts)
        ] = sources[concat_ranges(run_starts, counts)]
        overflow = degrees + counts > max_degree
        scores = self._scores(
            self._vectors[targets[overflow]],
            candidates[overflow],
            candidates[overflow] >= 0,
        )
        candidates[overflow, :max_degree] = self._diverse(
            *_top_k(candidates[overflow], scores, candidates.shape[1]), max_degree
        )
        layer[targets] = candidates[:, :max_degree]


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` nodes and scores in descending score order, padded with -1 and -inf."""
    if nodes.shape[1] < k:
        padding = ((0, 0), (0, k - nodes.shape[1]))
        nodes = np.pad(nodes, padding)
        scores = np.pad(scores, padding, constant_values=-np.inf)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    scores = np.take_along_axis(scores, order, axis=1)
    return (
        np.where(scores > -np.inf, np.take_along_axis(nodes, order, axis=1), -1),
        scores,
    )
