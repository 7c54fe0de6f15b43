"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2020).

Nodes are numbered by descending level, so each layer holds a prefix of the nodes and all links fit
in one flat array. Searches run in lockstep and nodes are inserted in batches (Manohar et al.,
2024), so both operations can be vectorized.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NO_LINK = -1
_INSERT_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4


@dataclass(frozen=True, eq=False)
class SmallWorldGraph:
    """HNSW index of unit vectors. Layers are stored bottom-up, with one adjacency row per node."""

    units: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, unit_vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build a graph from shuffled vectors. Each layer shrinks by a factor of ``degree``."""
        sizes = [len(unit_vectors)]
        while sizes[-1] >= degree:
            sizes.append(sizes[-1] // degree)
        n_links = degree * (sum(sizes) + len(unit_vectors))
        graph = cls.from_flat(unit_vectors, sizes, np.full(n_links, _NO_LINK, np.int32))
        n_inserted = 1
        while n_inserted < len(unit_vectors):
            batch = np.arange(
                n_inserted,
                min(2 * n_inserted, n_inserted + _INSERT_BATCH_SIZE, len(unit_vectors)),
            )
            graph._insert(batch, degree, beam)
            n_inserted += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls, unit_vectors: np.ndarray, layer_sizes: list[int], neighbours: np.ndarray
    ) -> Self:
        """Create per-layer views of a flat link array. Bottom-layer rows are twice as wide."""
        degree = len(neighbours) // (sum(layer_sizes) + len(unit_vectors))
        ends = degree * (np.cumsum(layer_sizes) + len(unit_vectors))
        parts = np.split(neighbours, ends[:-1])
        return cls(
            unit_vectors,
            [part.reshape(size, -1) for part, size in zip(parts, layer_sizes)],
        )

    @property
    def neighbours(self) -> np.ndarray:
        """All links as a flat array, ordered by layer and then node, with -1 in unused slots."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate neighbours per unit vector, nearest first, padded with -1."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nearest = self._walk(
                self.layers[level], queries, nearest, 1 if level else beam
            )
        return nearest

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        """Insert a batch of nodes.

        Nodes in the same batch cannot find each other through the graph, so they are added as
        candidates directly.
        """
        queries = self.units[batch]
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nearest = self._walk(layer, queries, nearest, beam if len(new_nodes) else 1)
            if len(new_nodes):
                scores = self.units[new_nodes] @ self.units[new_nodes].T
                np.fill_diagonal(scores, -np.inf)
                batch_neighbours = new_nodes[
                    np.argsort(-scores, axis=1)[:, : min(degree, len(new_nodes) - 1)]
                ]
                selected = self._diverse(
                    new_nodes,
                    np.hstack([nearest[: len(new_nodes)], batch_neighbours]),
                    degree,
                )
                layer[new_nodes, : selected.shape[1]] = selected
                self._link_back(layer, new_nodes, selected)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Search a layer best-first until each query has expanded its ``beam`` best nodes."""
        rows = np.arange(len(queries))[:, None]
        # The extra last column is a sentinel that missing links (-1) index into.
        visited = np.zeros((len(queries), len(layer) + 1), np.int16)
        visited[:, _NO_LINK] = 1
        best = np.full((len(queries), beam), _NO_LINK, np.int32)
        scores = np.full(best.shape, -np.inf, np.float32)
        pending, candidates = np.zeros(best.shape, bool), entry_points
        result = best.copy()
        while len(rows):
            # Deduplicate candidates by keeping the occurrence whose marker was written last.
            markers = np.arange(1, candidates.shape[1] + 1, dtype=np.int16)
            flat_indices = rows * visited.shape[1] + candidates % visited.shape[1]
            unvisited = visited.take(flat_indices) == 0
            visited.put(flat_indices, markers)
            candidates = np.where(
                unvisited & (visited.take(flat_indices) == markers),
                candidates,
                _NO_LINK,
            )

            merged = np.hstack([scores, self._cosines(queries, candidates)])
            order = np.argsort(-merged, axis=1)[:, :beam]
            order += merged.shape[1] * np.arange(len(rows))[:, None]
            scores, best = merged.take(order), np.hstack([best, candidates]).take(order)
            pending = np.hstack([pending, candidates != _NO_LINK]).take(order)
            result[rows[:, 0]] = best

            active = pending.any(axis=1)
            rows, queries, best, scores, pending = (
                array[active] for array in (rows, queries, best, scores, pending)
            )
            pending_rank = np.cumsum(pending, axis=1)
            to_expand = pending & (pending_rank <= _EXPANSION_BATCH_SIZE)
            links = np.full(
                (len(rows), _EXPANSION_BATCH_SIZE, layer.shape[1]), _NO_LINK, np.int32
            )
            links[to_expand.nonzero()[0], pending_rank[to_expand] - 1] = layer[
                best[to_expand]
            ]
            candidates, pending = (
                np.hstack(links.swapaxes(0, 1)[:beam]),
                pending & ~to_expand,
            )
        return result

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_links: int
    ) -> np.ndarray:
        """Select neighbours, nearest first, using the HNSW diversity heuristic.

        A candidate closer to a selected neighbour than to the node only fills leftover slots.
        This preserves links in every direction, so searches can escape tight clusters.
        """
        scores = self._cosines(self.units[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        scores, candidates = (
            np.take_along_axis(x, order, 1) for x in (scores, candidates)
        )
        vectors = self.units.take(candidates, axis=0)
        dominates = np.triu(
            vectors @ vectors.swapaxes(1, 2).copy() > scores[:, None, :], 1
        )
        pruned = candidates == _NO_LINK
        for i in range(candidates.shape[1]):
            pruned |= dominates[:, i] & ~pruned[:, i, None]
        preferred = np.argsort(pruned, axis=1, kind="stable")[:, :n_links]
        return np.take_along_axis(candidates, preferred, 1)

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse links, pruning rows that overflow to leave capacity for later inserts."""
        sources = np.repeat(sources, selected.shape[1])
        targets = selected.ravel()
        new_links = np.flatnonzero(
            (targets != _NO_LINK) & (layer[targets] != sources[:, None]).all(1)
        )
        new_links = new_links[np.argsort(targets[new_links], kind="stable")]
        nodes, starts, counts = np.unique(
            targets[new_links], return_index=True, return_counts=True
        )
        width = layer.shape[1]
        degrees = (layer[nodes] != _NO_LINK).sum(axis=1)
        pad_width = (0, 0), (0, counts.max(initial=0))
        padded = np.pad(layer[nodes], pad_width, constant_values=_NO_LINK)
        slots = np.arange(len(new_links)) + np.repeat(degrees - starts, counts)
        padded[np.repeat(np.arange(len(nodes)), counts), slots] = sources[new_links]
        if (overflow := degrees + counts > width).any():
            retained_links = self._diverse(
                nodes[overflow], padded[overflow], 3 * width // 4
            )
            padded[overflow] = _NO_LINK
            padded[overflow, : retained_links.shape[1]] = retained_links
        layer[nodes] = padded[:, :width]

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.units.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_LINK, -np.inf, dot_products)
