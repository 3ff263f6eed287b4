"""Split documents into passages so that identical word windows can be grouped.

A window's anchor is its minimizer: the smallest hash among its word shingles. Identical windows
therefore have the same anchor regardless of position. Adjacent windows usually share an anchor and
are merged into one passage. Every window of a document belongs to exactly one passage.
"""

from typing import NamedTuple

import numpy as np

from starledger.llm.batches import ranges, run_starts
from starledger.llm.words import TokenizedBatch, combine_hashes, rolling_hashes


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, anchor, content hash, and start and length in words."""

    text: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    start: np.ndarray
    length: np.ndarray


def extract_anchored_passages(words: TokenizedBatch, window_size: int) -> Passages:
    """Split each text into passages of at most ``window_size`` windows, even if the text is periodic."""
    shingle_size = max(1, window_size // 3)
    shingle_hashes = rolling_hashes(words.hashes(), shingle_size)
    window_counts = np.maximum(words.counts - window_size + 1, 0)
    window_starts = ranges(words.offsets[:-1], window_counts)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    anchors = _sliding_minimum(shingle_hashes, window_size - shingle_size + 1)[
        window_starts
    ]

    first_windows = run_starts(text_indices, anchors)
    passages_per_run = -(-np.diff(first_windows, append=len(anchors)) // window_size)
    first_windows = np.repeat(first_windows, passages_per_run) + window_size * ranges(
        np.zeros_like(first_windows), passages_per_run
    )
    starts = window_starts[first_windows]
    lengths = np.diff(first_windows, append=len(anchors)) + window_size - 1

    digests = lengths.view(np.uint64)
    for offset in range(0, 2 * window_size, shingle_size):
        digests = combine_hashes(
            digests, shingle_hashes[starts + np.minimum(offset, lengths - shingle_size)]
        )
    text_indices = text_indices[first_windows]
    return Passages(
        text_indices,
        anchors[first_windows].view(np.int64),
        digests.view(np.int64),
        starts - words.offsets[text_indices],
        lengths,
    )


def split_into_windows(
    words: TokenizedBatch,
    window_size: int,
    text_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Passages:
    """Expand the given passages into one passage per window, using the full window hash as the anchor."""
    window_counts = lengths - window_size + 1
    text_indices = np.repeat(text_indices, window_counts)
    starts = ranges(starts, window_counts)
    hashes = rolling_hashes(words.hashes(), window_size)[
        words.offsets[text_indices] + starts
    ].view(np.int64)
    return Passages(
        text_indices, hashes, hashes, starts, np.full(len(starts), window_size)
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
