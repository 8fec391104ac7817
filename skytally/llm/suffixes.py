"""Per-task suffix operations: group suffixes by minimizer and compute their longest previous factors."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skytally.llm.arrays import GOLDEN_GAMMA, uint64_windows, is_run_start

# Windows are scanned in blocks so that a position within the block fits in the low bits of a hash.
_POSITION_BITS = 16
_BLOCK_WINDOWS = 1 << _POSITION_BITS - 1
MIN_WINDOW, MAX_WINDOW = 8, 4096


class Runs(NamedTuple):
    """Runs of consecutive windows within a text that share the same minimizer."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    minimizers: np.ndarray
    # Byte offset of the minimizer from the start of its run.
    leads: np.ndarray


def minimizer_runs(data: bytes, offsets: np.ndarray, window_size: int) -> Runs:
    """Group the sliding windows of concatenated texts into minimizer runs. Windows never cross text boundaries.

    A window's minimizer is its leftmost k-gram with the minimum hash. It depends only on the window's bytes, so
    identical windows have the same minimizer at the same offset.
    """
    n_chunks = max(1, window_size // 25)
    blocks = [(np.empty(0, np.int64),) * 3]
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_WINDOWS):
        min_hashes = _sliding_min_hashes(
            data[block_start : block_start + _BLOCK_WINDOWS + window_size - 1],
            window_size,
            n_chunks,
        )
        change_points = np.flatnonzero(is_run_start(min_hashes))
        hashes, positions = np.divmod(min_hashes[change_points], 1 << _POSITION_BITS)
        blocks.append((block_start + change_points, block_start + positions, hashes))
    change_points, positions, hashes = map(np.concatenate, zip(*blocks))

    boundaries = np.concatenate(
        [
            change_points[is_run_start(positions)],
            offsets,
            np.maximum(offsets[1:] - window_size + 1, offsets[:-1]),
        ]
    )
    boundaries.sort()
    boundaries = boundaries[is_run_start(boundaries)]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + window_size <= offsets[rows + 1]
    starts = boundaries[:-1][in_bounds]
    last_change = np.searchsorted(change_points, starts, "right") - 1
    return Runs(
        rows[in_bounds],
        starts,
        np.diff(boundaries)[in_bounds],
        hashes[last_change],
        positions[last_change] - starts,
    )


def _sliding_min_hashes(block: bytes, window_size: int, n_chunks: int) -> np.ndarray:
    chunk_hashes = uint64_windows(block) * GOLDEN_GAMMA
    chunk_hashes ^= chunk_hashes >> 32
    count = len(block) - 8 * n_chunks + 1
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, 8 * n_chunks, 8):
        hashes += chunk_hashes[offset : offset + count]
        hashes *= GOLDEN_GAMMA
    min_hashes = (hashes >> _POSITION_BITS + 1 << _POSITION_BITS).view(
        np.int64
    ) | np.arange(count)
    span = 1
    n_candidates = window_size - 8 * n_chunks + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def substrings(data: bytes, width: int) -> np.ndarray:
    """Return a view whose row `i` holds the `width` bytes starting at position `i`, zero-padded past the end."""
    return sliding_window_view(np.frombuffer(data + bytes(width), np.uint8), width)


def longest_previous_factors(
    suffixes: np.ndarray, lengths: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the byte length of each suffix's longest common prefix (LCP) with any suffix at an earlier position.

    `suffixes` has one zero-padded row of bytes per suffix. The LCP never grows with distance in the suffix array,
    so the best earlier match is the previous or next entry with a smaller position
    (Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications").
    """
    count, width = suffixes.shape
    suffix_array = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    positions_by_rank = positions[suffix_array]
    previous_smaller = nearest_smaller_before(positions_by_rank)
    next_smaller = count - 1 - nearest_smaller_before(positions_by_rank[::-1])[::-1]

    factors = np.zeros(count, np.int64)
    for neighbours in (previous_smaller, next_smaller):
        has_neighbour = (neighbours >= 0) & (neighbours < count)
        later = suffix_array[has_neighbour]
        earlier = suffix_array[neighbours[has_neighbour]]
        is_mismatch = suffixes[later] != suffixes[earlier]
        first_mismatch = is_mismatch.argmax(axis=1)
        lcp = np.where(
            is_mismatch[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            width,
        )
        factors[later] = np.maximum(
            factors[later], np.minimum.reduce([lcp, lengths[later], lengths[earlier]])
        )
    return factors


def nearest_smaller_before(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest preceding smaller value, or -1. Values must be non-negative."""
    # Sparse table: minima[level][i] is the minimum of the 2^level values ending at i. A sentinel ends every search.
    minima = [np.concatenate([[-1], values], dtype=values.dtype)]
    while (step := 1 << len(minima) - 1) < len(values):
        minima.append(
            np.concatenate(
                [minima[-1][:step], np.minimum(minima[-1][step:], minima[-1][:-step])]
            )
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(minima))):
        indices -= (minima[level].take(indices) >= values) * (1 << level)
    return indices - 1
