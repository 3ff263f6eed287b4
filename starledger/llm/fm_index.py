"""An FM-index over passages of symbols that computes matching statistics by backward search.

The algorithm follows Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact
Matches on Compressed Full-Text Indexes" (2010): extend the match by one symbol to the left, and
on a mismatch, shorten it on the right by moving to the parent LCP (longest common prefix) interval.
"""

import numpy as np

from starledger.llm.succinct import WaveletTree

_ABSENT_SYMBOL = 0


class FMIndex:
    """An index for matches of up to ``max_depth`` symbols within passages tagged with an owner id.

    Stores only the Burrows-Wheeler transform in a wavelet tree, the LCP interval hierarchy, and one
    owner per interval at maximum depth. The passages and their suffix array are not retained.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        max_depth: int,
    ):
        self._depth = max_depth
        is_present = np.bincount(symbols, minlength=symbols.max() + 2) > 0
        self._codes = np.where(
            is_present, np.cumsum(is_present), _ABSENT_SYMBOL
        ).astype(np.int32)
        # Terminate each passage with the absent-symbol code, a sentinel that is never searched for.
        text = np.insert(self._codes[symbols], offsets[1:], _ABSENT_SYMBOL)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._common = np.minimum(lcp, max_depth).astype(np.min_scalar_type(max_depth))
        self._enclosing = np.stack(
            [_previous_smaller(self._common), _next_smaller(self._common)]
        )
        self._full_bounds = np.flatnonzero(self._common < max_depth).astype(np.int32)
        suffix_owners = np.repeat(owners, np.diff(offsets) + 1)[suffix_array]
        self._least_owner = np.minimum.reduceat(suffix_owners, self._full_bounds[:-1])

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search from the last symbol to the first, vectorized across passages.

        Returns the length of the longest match starting at each position, capped at the maximum depth,
        and, for matches that reach the cap, the smallest owner id of an indexed passage containing them.
        """
        codes = self._codes.take(symbols, mode="clip")
        lengths, owners = np.zeros((2, len(symbols)), np.int64)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        sizes = np.diff(offsets)[longest_first]
        ends = offsets[1:][longest_first]
        intervals = np.repeat(self._enclosing[:, :1], len(sizes), axis=1).astype(
            np.int64
        )
        match_lengths = np.zeros(len(sizes), np.int64)
        for step in range(1, sizes.max(initial=0) + 1):
            positions = ends[sizes >= step] - step
            intervals = intervals[:, : len(positions)]
            match_lengths = match_lengths[: len(positions)]
            self._prepend(codes[positions], intervals, match_lengths)
            capped = np.flatnonzero(match_lengths >= self._depth)
            interval_idx = (
                np.searchsorted(
                    self._full_bounds, intervals[0, capped].astype(np.int32), "right"
                )
                - 1
            )
            intervals[:, capped] = (
                self._full_bounds[interval_idx],
                self._full_bounds[interval_idx + 1],
            )
            match_lengths[capped] = self._depth
            lengths[positions], owners[positions[capped]] = (
                match_lengths,
                self._least_owner[interval_idx],
            )
        return lengths, owners

    def _prepend(
        self, codes: np.ndarray, intervals: np.ndarray, match_lengths: np.ndarray
    ) -> None:
        """Extend each match left by one symbol in place, first shortening it on the right as needed."""
        is_absent = codes == _ABSENT_SYMBOL
        intervals[:, is_absent], match_lengths[is_absent] = self._enclosing[:, :1], 0
        pending = np.flatnonzero(~is_absent)
        while len(pending):
            code = codes[pending]
            narrowed = self.transform.smaller[code] + self.transform.rank(
                code, intervals.take(pending, axis=1)
            )
            found = narrowed[0] < narrowed[1]
            intervals[:, pending[found]] = narrowed[:, found]
            match_lengths[pending[found]] += 1
            pending = pending[~found]
            low, high = intervals[:, pending]
            max_lcp_idx = np.where(self._common[low] >= self._common[high], low, high)
            intervals[:, pending], match_lengths[pending] = (
                self._enclosing[:, max_lcp_idx],
                self._common[max_lcp_idx],
            )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array, zero-padded at both ends.

    Each passage terminator is treated as a distinct symbol, so no common prefix crosses passages.
    """
    is_terminator = text == _ABSENT_SYMBOL
    keys = np.where(
        is_terminator, np.cumsum(is_terminator), len(text) + text.astype(np.int64)
    )
    suffix_array = np.argsort(keys)
    level_ranks = []
    rank = np.empty(len(text), np.int32)
    tied = np.arange(len(text))
    keys = keys[suffix_array]
    while len(tied):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        unsorted = suffix_array[tied]
        keys = (
            rank[unsorted].astype(np.int64) * len(text)
            + rank[unsorted + 2 ** len(level_ranks)]
        )
        order = np.argsort(keys)
        suffix_array[tied], keys = unsorted[order], keys[order]
        level_ranks.append(rank.copy())
    lcp = np.zeros(len(text) - 1, np.int64)
    for level in reversed(range(len(level_ranks) - 1)):
        lcp += (
            level_ranks[level][suffix_array[:-1] + lcp]
            == level_ranks[level][suffix_array[1:] + lcp]
        ) << level
    return suffix_array, np.pad(lcp, 1)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value. ``values[0]`` must be 0; zeros map to index 0."""
    pointers = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values > 0)
    while len(pending := pending[values[pointers[pending]] >= values[pending]]):
        pointers[pending] = pointers[pointers[pending]]
    return pointers


def _next_smaller(values: np.ndarray) -> np.ndarray:
    return len(values) - 1 - _previous_smaller(values[::-1].copy())[::-1]
