"""Vectorized range sums over overlapping array slices, with runtime independent of slice length."""

import numpy as np


def slice_sums(weights: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Return `weights[start[i]:stop[i]].sum()` for every i."""
    prefix_sums = _prefix_sums(weights)
    return prefix_sums[stop] - prefix_sums[start]


def slice_sums_at_least(
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    values: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Like `slice_sums`, but slice i only includes elements whose value is at least `thresholds[i]`.

    Traverses a wavelet matrix (Claude and Navarro, 2012) over the value ranks, most significant bit first. At each
    bit, a slice narrows to the elements still tied with its threshold and adds the weights of those exceeding it.
    """
    distinct, ranks = np.unique(values, return_inverse=True)
    threshold_ranks = np.searchsorted(distinct, thresholds)
    total = np.zeros(len(thresholds), dtype=np.int64)
    for bit in reversed(range(len(distinct).bit_length())):
        rank_bit, threshold_bit = (ranks >> bit) & 1 == 1, (
            threshold_ranks >> bit
        ) & 1 == 1
        total += np.where(threshold_bit, 0, slice_sums(weights * rank_bit, start, stop))

        ones_before = _prefix_sums(rank_bit)
        n_zeros = len(ranks) - ones_before[-1]
        start, stop = (
            np.where(threshold_bit, n_zeros + ones_before[i], i - ones_before[i])
            for i in (start, stop)
        )
        sort_order = np.argsort(rank_bit, kind="stable")
        ranks = ranks[sort_order]
        weights = weights[sort_order]
    return total + slice_sums(weights, start, stop)


def _prefix_sums(weights: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
