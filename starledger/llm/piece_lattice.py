"""Build a lattice of all subword segmentations of a text and sample from it.

A segmentation's probability is proportional to the product of its piece weights. The forward pass
sums that product over all paths to each byte. The backward pass then samples each piece in
proportion to its contribution to that sum, giving an exact sample from the distribution (Kudo,
"Subword Regularization", 2018).

Adjacent bytes that never occur as a pair in any piece force a token boundary. The lattice splits there
into independent chunks of about one word each, and the forward pass runs once per distinct chunk.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from starledger.llm.batches import binary_array, lengths_to_offsets, ranges, utf8_buffer
from starledger.llm.succinct import RankBitVector
from starledger.llm.words import GOLDEN_GAMMA, combine_hashes, mix64

# Quantize probabilities to multiples of 2**-24 so that a sample does not depend on the rest of its batch.
_PROBABILITY_SCALE = 2**24
_START = -1


class _Edges(NamedTuple):
    """Edges into node ``i`` start at ``first[i]``; edge ``j`` covers cumulative weights ``shares[j]`` to ``shares[j + 1]``."""

    first: np.ndarray
    piece: np.ndarray
    source: np.ndarray
    shares: np.ndarray


class PieceLattice:
    """Subword lattice over ``pieces``, byte strings indexed by id; ``log_weights`` defines which can be sampled.

    ``byte_ids`` are the 256 byte fallback ids, used for characters that have no piece of their own.
    """

    def __init__(
        self,
        pieces: Sequence[bytes],
        log_weights: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        self._lengths = np.array([len(piece) for piece in pieces])
        self._starts = lengths_to_offsets(self._lengths)
        self._spellings = np.frombuffer(b"".join(pieces), np.uint8)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._log_weights = np.full(len(pieces), min(log_weights.values()))
        self._log_weights[list(log_weights)] = list(log_weights.values())
        self._is_character = np.array(
            [len(piece.decode(errors="replace")) == 1 for piece in pieces]
        )

        piece_to_id = {pieces[piece_id]: piece_id for piece_id in log_weights}
        self._joinable = np.zeros(2**16, bool)
        self._joinable[
            [
                left << 8 | right
                for piece in piece_to_id
                for left, right in zip(piece, piece[1:])
            ]
        ] = True

        # Number the trie nodes in breadth-first order so that the n-th edge leads to node n.
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)}
        )
        prefix_to_node = {
            prefix: node for node, prefix in enumerate(sorted(prefixes, key=len))
        }
        has_child = np.zeros(256 * len(prefix_to_node), bool)
        has_child[
            [
                256 * prefix_to_node[prefix[:-1]] + prefix[-1]
                for prefix in prefix_to_node
                if prefix
            ]
        ] = True
        self._trie = RankBitVector(has_child)
        self._piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefix_to_node], np.int32
        )

    def __len__(self) -> int:
        return len(self._lengths)

    def spell(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the id sequences delimited by ``offsets`` into a byte buffer and byte offsets."""
        lengths = self._lengths[ids]
        return (
            self._spellings[ranges(self._starts[ids], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each byte sequence delimited by ``offsets``, using only its own seed."""
        if not len(data):
            return np.empty(0, np.int32), offsets
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).dictionary_encode()
        edges, last_nodes = self._filter_forward(*utf8_buffer(chunks.dictionary))

        chunks_per_text = np.diff(np.searchsorted(boundaries, offsets))
        positions = boundaries[1:] - 1
        nodes = last_nodes[chunks.indices.to_numpy()]
        rng_states = combine_hashes(
            np.repeat(seeds, chunks_per_text),
            (positions - np.repeat(offsets[:-1], chunks_per_text)).view(np.uint64),
        )
        piece_ending_at = np.full(len(data), -1, np.int32)
        while len(nodes):
            edge_ids = _sample_edges(edges, nodes, mix64(rng_states))
            piece_ending_at[positions] = piece_ids = edges.piece[edge_ids]
            nodes = edges.source[edge_ids]
            active = np.flatnonzero(nodes != _START)
            positions = (positions - self._lengths[piece_ids])[active]
            nodes = nodes[active]
            rng_states = rng_states[active] + GOLDEN_GAMMA
        ends = np.flatnonzero(piece_ending_at >= 0)
        return piece_ending_at[ends], np.searchsorted(ends, offsets)

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[_Edges, np.ndarray]:
        """Run the forward pass and return each chunk's edges and last node. A node is the position after a byte."""
        chunk_lengths = np.diff(offsets)
        depth = ranges(np.zeros_like(chunk_lengths), chunk_lengths)
        # Number the nodes by depth so that each forward step processes a contiguous slice of edges.
        node_after = np.empty(len(data), np.int64)
        node_after[
            np.argsort(
                depth.astype(np.min_scalar_type(chunk_lengths.max())), kind="stable"
            )
        ] = np.arange(len(data))
        node_before = np.where(depth > 0, np.roll(node_after, 1), _START)

        matches = [
            (node_before[starts], node_after[starts + length - 1], piece_ids)
            for starts, length, piece_ids in self._matches(
                data, np.repeat(chunk_lengths, chunk_lengths) - depth
            )
        ]
        in_degree = np.bincount(np.concatenate([targets for _, targets, _ in matches]))
        edge_offsets = lengths_to_offsets(in_degree)
        edge_sources = np.empty(edge_offsets[-1], np.int64)
        edge_pieces = np.empty(edge_offsets[-1], np.int32)
        write_offsets = edge_offsets[1:].copy()
        for sources, targets, piece_ids in matches:
            write_offsets[targets] = slots = write_offsets[targets] - 1
            edge_sources[slots], edge_pieces[slots] = sources, piece_ids

        path_log_weights = self._log_weights[edge_pieces]
        log_alpha = np.zeros(len(data) + 1)
        depth_offsets = lengths_to_offsets(np.bincount(depth))
        for low, high in zip(depth_offsets, depth_offsets[1:]):
            incoming_edges = slice(edge_offsets[low], edge_offsets[high])
            path_log_weights[incoming_edges] += log_alpha[edge_sources[incoming_edges]]
            reachable_nodes = low + np.flatnonzero(
                in_degree[low:high]
            )  # No edge ends inside an in-vocabulary character.
            log_alpha[reachable_nodes] = np.logaddexp.reduceat(
                path_log_weights[incoming_edges],
                edge_offsets[reachable_nodes] - edge_offsets[low],
            )
        quantized_probs = np.rint(
            np.exp(path_log_weights - np.repeat(log_alpha[:-1], in_degree))
            * _PROBABILITY_SCALE
        ).astype(np.int64)
        return (
            _Edges(
                edge_offsets,
                edge_pieces,
                edge_sources,
                lengths_to_offsets(quantized_probs),
            ),
            node_after[offsets[1:] - 1],
        )

    def _matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (start positions, length, piece ids) for each match length, followed by the byte fallbacks."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        needs_fallback = np.ones(len(data), bool)
        while len(starts):
            transitions = 256 * nodes + data.take(starts + length, mode="clip")
            length += 1
            active = np.flatnonzero(
                self._trie.get(transitions) & (remaining_bytes[starts] >= length)
            )
            starts = starts[active]
            nodes = self._trie.rank(transitions[active]) + 1
            piece_ids = self._piece_at[nodes]
            match_indices = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[match_indices]
            piece_ids = piece_ids[match_indices]
            needs_fallback[
                match_starts[self._is_character[piece_ids], None] + np.arange(length)
            ] = False
            yield match_starts, length, piece_ids
        yield np.flatnonzero(needs_fallback), 1, self._byte_ids[data[needs_fallback]]


def _sample_edges(
    edges: _Edges, nodes: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    """Sample one incoming edge per node, weighted by edge probability."""
    edge_ids = edges.first[nodes]
    low = edges.shares[edge_ids]
    high = edges.shares[edges.first[1:][nodes]]
    thresholds = low + ((random_bits >> 32).view(np.int64) * (high - low) >> 32)
    upper_bounds = edges.shares[1:]
    pending = np.flatnonzero(upper_bounds[edge_ids] <= thresholds)
    while len(pending):
        edge_ids[pending] = next_edge_ids = edge_ids[pending] + 1
        pending = pending.compress(upper_bounds[next_edge_ids] <= thresholds[pending])
    return edge_ids
