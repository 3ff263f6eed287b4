"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starledger.llm.batches import list_array, lengths_to_offsets, run_starts
from starledger.llm.words import TokenizedBatch, rolling_hashes, span_hashes


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words produces a single shingle of all its words.
    Null texts and texts with no words produce an empty set.
    """
    words = TokenizedBatch(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = np.zeros_like(hashes)
    full_shingles = rolling_hashes(hashes, shingle_size)
    shingles[: len(full_shingles)] = full_shingles
    starts = words.offsets[:-1]
    counts = np.maximum(words.counts - shingle_size + 1, 0)
    is_short = (counts == 0) & (words.counts > 0)
    shingles[starts[is_short]] = span_hashes(
        hashes, starts[is_short], words.counts[is_short]
    )
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts, counts + is_short)
    )
    return [values[run_starts(values)] for values in sorted_shingles]


def sets_to_arrow(sets: list[np.ndarray]) -> pa.Array:
    """Convert shingle sets to an Arrow column of type ``array<long>``."""
    return list_array(
        np.concatenate(sets).view(np.int64),
        lengths_to_offsets([len(values) for values in sets]),
    )
