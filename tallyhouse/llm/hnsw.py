"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's unit vectors.

Queries and insertions are batched so that they can be vectorized with NumPy.
Nodes must be in random order, which lets each layer hold a prefix of the nodes in the layer below.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
UPPER_BEAM = 8
INSERT_BATCH = 512
WORK_BYTES = 16 << 20

# A beam entry packs a 32-bit distance, the node id and an "expanded" flag into one sortable integer.
_NO_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW index. `layers` holds the adjacency lists of each layer, top layer first, padded with `NO_NODE`."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Graph:
        """Build the graph, linking each new node to `degree` of `beam` candidates. Reverse links may double that."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            links, num_inserted = np.full((size, 2 * degree), NO_NODE, np.int32), 1
            while num_inserted < size:
                new_nodes = np.arange(
                    num_inserted,
                    min(
                        num_inserted + min(num_inserted // 4 + degree, INSERT_BATCH),
                        size,
                    ),
                )
                upper_layers = [
                    layer for layer in graph.layers if len(layer) <= num_inserted
                ]
                candidates = cls(vectors, [*upper_layers, links[:num_inserted]]).search(
                    vectors[new_nodes], beam
                )[0]
                graph._insert(links, new_nodes, candidates, degree)
                num_inserted += len(new_nodes)
            graph.layers.append(links)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam` approximate nearest neighbours, nearest first, and their cosine similarities."""
        batch_size = max(
            WORK_BYTES // (len(self.layers[-1]) + 8 * self.vectors[0].nbytes), 1
        )
        results = []
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            entries = _entries(batch @ self.vectors[0], 0)[:, None]
            for links in self.layers:
                entries = self._walk(
                    links,
                    batch,
                    entries,
                    beam if links is self.layers[-1] else min(beam, UPPER_BEAM),
                )
            results.append(entries)
        entries = np.concatenate(results)
        cosines = 2 - (entries >> 32).astype(np.int32).view(np.float32)
        return _decode_node_ids(entries), np.where(
            entries == _NO_ENTRY, -np.inf, cosines
        )

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search on one layer until each query has expanded its `beam_width` best nodes."""
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        beams[:, : entries.shape[1]] = np.where(
            entries == _NO_ENTRY, entries, entries & ~1
        )
        active = np.arange(len(queries))
        # The extra last column is a sentinel, indexed by `NO_NODE` (-1).
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = visited[active[:, None], _decode_node_ids(entries)] = True
        while len(active):
            beam, rows = beams[active], np.arange(len(active))
            best = (beam & 1).argmin(axis=1)
            beam[rows, best] |= 1
            neighbours = links[_decode_node_ids(beam[rows, best])]
            row, column = np.nonzero(~visited[active[:, None], neighbours])
            query, node = active[row], neighbours[row, column]
            visited[query, node] = True
            new_entries = np.full(neighbours.shape, _NO_ENTRY)
            new_entries[row, column] = _entries(
                np.vecdot(queries.take(query, 0), self.vectors.take(node, 0)), node
            )
            beams[active] = beam = np.sort(np.hstack([beam, new_entries]), axis=1)[
                :, :beam_width
            ]
            active = active[(beam & 1).min(axis=1) == 0]
        return beams

    def _insert(
        self,
        links: np.ndarray,
        new_nodes: np.ndarray,
        candidates: np.ndarray,
        degree: int,
    ) -> None:
        """Link `new_nodes` to neighbours selected from `candidates` and from each other, then add reverse links."""
        batch_cosines = self.vectors[new_nodes] @ self.vectors[new_nodes].T
        np.fill_diagonal(batch_cosines, -np.inf)
        batch_neighbours = new_nodes[
            np.argsort(-batch_cosines, axis=1)[:, : min(degree, len(new_nodes) - 1)]
        ]
        links[new_nodes, :degree] = selected = self._diverse(
            new_nodes, np.hstack([candidates, batch_neighbours]), degree
        )

        source = np.repeat(new_nodes, degree)
        target = selected.ravel()
        needs_reverse_link = (target != NO_NODE) & (
            links[target] != source[:, None]
        ).all(axis=1)
        source = source[needs_reverse_link]
        target = target[needs_reverse_link]
        order = np.lexsort(
            (-np.vecdot(self.vectors[source], self.vectors[target]), target)
        )
        targets, first_index, row = np.unique(
            target[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - first_index[row]
        reverse_links = np.full((len(targets), degree), NO_NODE)
        reverse_links[row[rank < degree], rank[rank < degree]] = source[order][
            rank < degree
        ]
        merged_links = np.sort(np.hstack([links[targets], reverse_links]), axis=1)[
            :, ::-1
        ]
        needs_pruning = merged_links[:, 2 * degree] != NO_NODE
        links[targets] = merged_links[:, : 2 * degree]
        links[targets[needs_pruning]] = self._diverse(
            targets[needs_pruning], merged_links[needs_pruning], 2 * degree
        )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select each node's `k` nearest candidates, ranking last any closer to a selected one than to the node."""
        selected = np.empty((len(nodes), k), np.int32)
        batch_size = max(
            WORK_BYTES
            // (
                candidates.shape[1] * (self.vectors[0].nbytes + 4 * candidates.shape[1])
            ),
            1,
        )
        for start in range(0, len(nodes), batch_size):
            batch = candidates[start : start + batch_size]
            node_vectors = self.vectors[nodes[start : start + batch_size], None]
            cosines = np.where(
                batch == NO_NODE, -np.inf, np.vecdot(self.vectors[batch], node_vectors)
            )
            order = np.argsort(-cosines, axis=1)
            batch = np.take_along_axis(batch, order, 1)
            cosines = np.take_along_axis(cosines, order, 1)
            vectors = self.vectors[batch]
            occludes = np.triu(vectors @ vectors.mT.copy() > cosines[:, None, :], 1)
            is_occluded = batch == NO_NODE
            for i in range(batch.shape[1]):
                is_occluded |= occludes[:, i] & ~is_occluded[:, i, None]
            top_k = np.argsort(is_occluded, axis=1, kind="stable")[:, :k]
            selected[start : start + batch_size] = np.take_along_axis(batch, top_k, 1)
        return selected


def _entries(cosines: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    return (2 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _NO_ENTRY, NO_NODE, (entries & 0xFFFFFFFF) >> 1)
