"""A hierarchical navigable small-world (HNSW) graph over unit vectors, stored in one flat neighbour array.

Follows Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2016). Searches and insertions are batched, so each
step takes only a few vectorized array operations.
"""

import numpy as np

from starledger.llm.batches import lengths_to_offsets, ranges, run_starts

NO_NODE = -1
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 8
_ELEMENTS_PER_GATHER = 2**16


class Graph:
    """An HNSW graph with nodes numbered by descending level, so node 0 is the entry point.

    The adjacency list of node ``i`` is ``neighbours[offsets[i]:offsets[i + 1]]``: ``2 * degree``
    slots for the bottom layer, then ``degree`` for each higher layer up to the node's level.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        levels: np.ndarray,
        degree: int,
        neighbours: np.ndarray | None = None,
    ):
        self._vectors = vectors
        self._levels = levels
        self._degree = degree
        self.offsets = lengths_to_offsets((levels + 2) * degree)
        self.neighbours = (
            np.full(self.offsets[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, degree: int, beam_width: int
    ) -> "Graph":
        """Build the graph by inserting nodes in order, in same-level batches that at most double its size."""
        graph = cls(vectors, levels, degree)
        n_inserted = 1
        while n_inserted < len(vectors):
            count = np.count_nonzero(
                levels[n_inserted : n_inserted + min(n_inserted, _BATCH_SIZE)]
                == levels[n_inserted]
            )
            graph._insert(np.arange(n_inserted, n_inserted + count), beam_width)
            n_inserted += count
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found per unit query vector, nearest first, padded with NO_NODE."""
        results = []
        for batch in np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE)):
            nearest = np.zeros((len(batch), 1), np.int64)
            for layer in range(self._levels[0], -1, -1):
                nearest, _ = self._search_layer(
                    batch, nearest, layer, 1 if layer else beam_width
                )
            results.append(nearest)
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        vectors = self._vectors[nodes]
        level = self._levels[nodes[0]]
        # Nodes in this batch are not yet reachable in the graph, so add each node's predecessors as candidates.
        is_earlier = np.tri(len(nodes), k=-1, dtype=bool)
        batch_nodes = np.where(is_earlier, nodes, NO_NODE)
        batch_scores = np.where(is_earlier, vectors @ vectors.T, -np.inf)
        nearest = np.zeros((len(nodes), 1), np.int64)
        for layer in range(self._levels[0], -1, -1):
            nearest, scores = self._search_layer(
                vectors, nearest, layer, beam_width if layer <= level else 1
            )
            if layer <= level:
                _, candidates = _top_k(
                    beam_width,
                    np.hstack([scores, batch_scores]),
                    np.hstack([nearest, batch_nodes]),
                )
                self._link(nodes, self._diverse(nodes, candidates, self._degree), layer)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the nearest open nodes until the whole beam has been expanded."""
        nearest = np.pad(
            entry_points,
            [(0, 0), (0, beam_width - entry_points.shape[1])],
            constant_values=NO_NODE,
        )
        scores = self._nearness(queries, nearest)
        is_open = nearest != NO_NODE
        # The extra column is a sentinel slot for NO_NODE (index -1).
        visited = np.zeros((len(queries), len(self._vectors) + 1), bool)
        np.put_along_axis(visited, nearest, True, axis=1)
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            candidates = []
            for beam_idx in np.argsort(~is_open[active], axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ].T:
                expanded = np.where(
                    is_open[active, beam_idx],
                    nearest[active, beam_idx],
                    nearest[active, 0],
                )
                is_open[active, beam_idx] = False
                neighbours = self.neighbours[self._slots(expanded, layer)]
                candidates.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
            candidates = np.hstack(candidates)
            scores[active], nearest[active], is_open[active] = _top_k(
                beam_width,
                np.hstack(
                    [scores[active], self._nearness(queries[active], candidates)]
                ),
                np.hstack([nearest[active], candidates]),
                np.hstack([is_open[active], candidates != NO_NODE]),
            )
        return nearest, scores

    def _link(self, nodes: np.ndarray, selected: np.ndarray, layer: int) -> None:
        """Add bidirectional edges from new nodes to their selected neighbours, pruning lists that overflow."""
        self.neighbours[self._slots(nodes, layer)[:, : selected.shape[1]]] = selected
        row, column = np.nonzero(selected != NO_NODE)
        by_target = np.argsort(selected[row, column], kind="stable")
        sources = nodes[row][by_target]
        targets = selected[row, column][by_target]
        target_starts = run_starts(targets)
        incoming_counts = np.diff(target_starts, append=len(targets))
        for count in np.unique(incoming_counts):
            starts = target_starts[incoming_counts == count]
            for batch in np.split(starts, range(_BATCH_SIZE, len(starts), _BATCH_SIZE)):
                slots = self._slots(targets[batch], layer)
                new_neighbours = sources[
                    ranges(batch, np.full(len(batch), count))
                ].reshape(-1, count)
                candidates = -np.sort(
                    -np.hstack([self.neighbours[slots], new_neighbours]), axis=1
                )
                capacity = slots.shape[1]
                if (overflow := candidates[:, capacity] != NO_NODE).any():
                    candidates[overflow, :capacity] = self._diverse(
                        targets[batch][overflow], candidates[overflow], capacity
                    )
                self.neighbours[slots] = candidates[:, :capacity]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours per node using the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any already selected, then backfill with pruned ones.
        """
        scores, candidates = _top_k(
            candidates.shape[1],
            self._nearness(self._vectors[nodes], candidates),
            candidates,
        )
        vectors = self._vectors[candidates]
        pairwise_scores = vectors @ vectors.transpose(0, 2, 1)
        is_pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            remaining = slice(i + 1, None)
            is_pruned[:, remaining] |= ~is_pruned[:, i, None] & (
                pairwise_scores[:, i, remaining] > scores[:, remaining]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], axis=1
        )

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between each query and every node in its row."""
        scores = np.full(nodes.size, -np.inf)
        flat_nodes = nodes.ravel()
        valid_idx = np.flatnonzero(flat_nodes != NO_NODE)
        batch_size = max(1, _ELEMENTS_PER_GATHER // queries.shape[1])
        for batch in np.split(valid_idx, range(batch_size, len(valid_idx), batch_size)):
            pairs = queries.take(batch // nodes.shape[1], axis=0), self._vectors.take(
                flat_nodes[batch], axis=0
            )
            scores[batch] = np.einsum("ij,ij->i", *pairs)
        return scores.reshape(nodes.shape)

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        start = (layer + 1) * self._degree if layer else 0
        return self.offsets[nodes, None] + np.arange(start, (layer + 2) * self._degree)


def _top_k(k: int, scores: np.ndarray, *aligned_arrays: np.ndarray) -> list[np.ndarray]:
    """Return the top ``k`` scores per row in descending order, and the matching elements of ``aligned_arrays``."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [
        np.take_along_axis(values, order, axis=1)
        for values in (scores, *aligned_arrays)
    ]
