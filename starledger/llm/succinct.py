"""Succinct data structures with vectorized rank queries."""

import numpy as np

from starledger.llm.batches import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A bit vector packed into 64-bit words, with a cumulative popcount per word."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return self._words.nbytes + self._ones_before.nbytes

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A wavelet tree over a sequence that must contain every symbol from 0 to n, with n >= 1.

    Each node splits its symbol range at the frequency-weighted median and stores one bit per
    occurrence. Frequent symbols get shorter paths, so space usage is close to the sequence's entropy.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        levels, num_nodes = [], 0
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            split = np.clip(
                np.searchsorted(self.smaller, self.smaller[low] + sizes // 2),
                low + 1,
                high - 1,
            )
            is_right = sequence >= np.repeat(split, sizes)
            num_nodes += len(low)
            # The next level lists all left children followed by all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children = (
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            levels.append((split, sizes, children, is_right))
            sequence = np.concatenate(
                [sequence.compress(~is_right), sequence.compress(is_right)]
            )
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]
        self._split, sizes, self._children, bits = map(np.concatenate, zip(*levels))
        self.bits = RankBitVector(bits)
        self._start = lengths_to_offsets(sizes)
        self._ones_at_start = self.bits.rank(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            is_right = symbols >= self._split[nodes]
            ones = (
                self.bits.rank(self._start[nodes] + positions)
                - self._ones_at_start[nodes]
            )
            positions = np.where(is_right, ones, positions - ones)
            nodes = self._children[2 * nodes + is_right]
            if len(finished := np.flatnonzero(nodes < 0)):
                ranks[:, query_ids[finished]] = positions.take(finished, axis=1)
                active = np.flatnonzero(nodes >= 0)
                query_ids = query_ids[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return ranks
