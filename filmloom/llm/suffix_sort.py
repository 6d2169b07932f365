"""Suffix sorting by prefix hash comparison.

Prefixes are compared by polynomial hash, so a binary search finds the longest common prefix (LCP)
of two suffixes, and the next symbol determines their order. A bottom-up mergesort vectorizes these
comparisons. The result is then verified symbol by symbol, so a hash collision can cause a retry
but never an incorrect result.
"""

from itertools import count

import numpy as np

from filmloom.llm import arrays

MODULUS = 2**31 - 1


def sort_suffixes(
    suffixes: np.ndarray, bucket_sizes: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for each bucket of consecutive rows.

    Each row of ``suffixes`` holds positive symbols followed by at least one 0. Entry ``i`` of the
    LCP array is the common prefix length of the suffix at sorted position ``i`` and its
    predecessor, or -1 for the first suffix in a bucket.
    """
    bucket_starts = arrays.sizes_to_offsets(bucket_sizes)[:-1]
    non_start_positions = np.setdiff1d(np.arange(len(suffixes)), bucket_starts)
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        hashed = _HashedSuffixes(suffixes, base, modulus)
        order = _mergesort(hashed, bucket_sizes)
        previous = order[non_start_positions - 1]
        current = order[non_start_positions]
        lcp_lengths = hashed.common_extension(previous, current)
        if _is_valid_suffix_order(suffixes[previous], suffixes[current], lcp_lengths):
            lcp_array = np.full(len(order), -1)
            lcp_array[non_start_positions] = lcp_lengths
            return order, lcp_array


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int, modulus: int):
        self.symbols = suffixes
        self.lengths = np.count_nonzero(suffixes, axis=1)
        powers = np.array(
            [pow(base, exponent, modulus) for exponent in range(suffixes.shape[1] - 1)]
        )
        self.prefix_hashes = np.zeros(suffixes.shape, np.uint32)
        self.prefix_hashes[:, 1:] = (
            np.cumsum(suffixes[:, :-1] * powers, axis=1) % modulus
        )

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low = np.zeros(len(a), int)
        high = np.minimum(self.lengths[a], self.lengths[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_equal = self.prefix_hashes[a, middle] == self.prefix_hashes[b, middle]
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle - 1)
        return low

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp_lengths = self.common_extension(a, b)
        next_a = self.symbols[a, lcp_lengths]
        next_b = self.symbols[b, lcp_lengths]
        return (next_a < next_b) | ((next_a == next_b) & (a < b))


def _mergesort(suffixes: _HashedSuffixes, bucket_sizes: np.ndarray) -> np.ndarray:
    """Sort all buckets, merging each right run into the adjacent left run by binary search."""
    positions = np.arange(bucket_sizes.sum())
    index_in_bucket = arrays.spans(np.zeros_like(bucket_sizes), bucket_sizes)
    order, run_length = positions, 1
    while run_length < bucket_sizes.max(initial=0):
        right_positions = np.flatnonzero(index_in_bucket // run_length % 2)
        high = right_positions - index_in_bucket[right_positions] % run_length
        low = high - run_length
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_after = suffixes.precedes(order[middle], order[right_positions[active]])
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
        sort_keys = 2 * positions + 1
        sort_keys[right_positions] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
        run_length = 2 * run_length
    return order


def _is_valid_suffix_order(
    previous: np.ndarray, current: np.ndarray, lcp_lengths: np.ndarray
) -> bool:
    """Return whether adjacent suffixes have the given LCP lengths and are in sorted order."""
    actual_lengths = ((previous != current) | (previous == 0)).argmax(axis=1)
    pair_indices = np.arange(len(lcp_lengths))
    return bool(
        np.all(
            (actual_lengths == lcp_lengths)
            & (
                previous[pair_indices, actual_lengths]
                <= current[pair_indices, actual_lengths]
            )
        )
    )
