"""Tokenize batches of text into words and compute 64-bit n-gram hashes, using flat arrays.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. In UTF-8 those six are single bytes that never occur inside another character.
"""

import numpy as np
import pyarrow as pa

from starledger.llm.batches import binary_array, lengths_to_offsets, ranges, utf8_buffer

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(left * GOLDEN_GAMMA + right)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each given span of values. Spans must be non-empty."""
    positions = ranges(np.ones_like(starts), lengths).view(np.uint64)
    return np.add.reduceat(
        combine_hashes(positions, hashes[ranges(starts, lengths)]),
        lengths_to_offsets(lengths)[:-1],
    )


class TokenizedBatch:
    """Tokenized texts with batch-wide word indices; text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = utf8_buffer(texts)
        # Insert a separator space before each text, and pad the end so 8-byte reads stay in bounds.
        self._data = np.insert(data, np.append(byte_offsets, [len(data)] * 8), 0x20)
        is_whitespace = (self._data == 0x20) | (
            self._data - np.uint8(0x09) <= 0x0D - 0x09
        )
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self._starts = word_boundaries[::2].copy()
        self._lengths = word_boundaries[1::2] - self._starts
        self._separators = byte_offsets + np.arange(len(byte_offsets))
        self.offsets = np.searchsorted(self._starts, self._separators)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed from its length and its content in 8-byte chunks."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        head_chunks = (
            uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(self._lengths, 8)]
        )
        hashes = combine_hashes(mix64(head_chunks), self._lengths.view(np.uint64))
        long_word_indices = np.flatnonzero(self._lengths > 8)
        tail_counts = (self._lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_counts)
        chunk_offsets = 8 * ranges(np.ones_like(long_word_indices), tail_counts)
        tail_chunks = (
            uint64_view[self._starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(self._lengths[word_indices] - chunk_offsets, 8)
            ]
        )
        hashes[long_word_indices] += np.add.reduceat(
            combine_hashes(chunk_offsets.view(np.uint64), mix64(tail_chunks)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words; two words share an integer ID if and only if they are equal."""
        word_bytes = self._data[ranges(self._starts, self._lengths)]
        return (
            binary_array(word_bytes, lengths_to_offsets(self._lengths))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join words with single spaces, one text per slice of ``word_indices`` delimited by ``offsets``."""
        is_text_boundary = np.zeros(len(word_indices) + 1, bool)
        is_text_boundary[offsets] = True
        needs_space = ~is_text_boundary[1:]
        output_lengths = self._lengths[word_indices] + needs_space
        output_bytes = self._data[ranges(self._starts[word_indices], output_lengths)]
        byte_offsets = lengths_to_offsets(output_lengths)
        output_bytes[byte_offsets[1:][needs_space] - 1] = 0x20
        return _view_as_strings(output_bytes, byte_offsets[offsets])

    def without(self, words_to_remove: np.ndarray) -> pa.Array:
        """Return the texts without the given words and the single whitespace character after each."""
        keep_mask = np.ones(self._separators[-1] + 1, bool)
        keep_mask[
            ranges(self._starts[words_to_remove], self._lengths[words_to_remove] + 1)
        ] = False
        keep_mask[self._separators] = False
        offsets = self._separators - np.searchsorted(
            np.flatnonzero(~keep_mask), self._separators
        )
        return _view_as_strings(self._data[: len(keep_mask)][keep_mask], offsets)


def _view_as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View bytes as strings instead of casting, since Spark strings may contain invalid UTF-8."""
    return binary_array(data, offsets).cast(pa.binary()).view(pa.string())
