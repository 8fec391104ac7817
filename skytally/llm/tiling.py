"""Greedy string tiling of two token sequences with running Karp-Rabin fingerprints (after Wise, 1993)."""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skytally.llm.arrays import GOLDEN_GAMMA, counts_to_offsets


class Tile(NamedTuple):
    """A contiguous run of tokens shared by an item and a document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """Token hashes with a mask of marked tokens and prefix sums for constant-time window fingerprints."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.marked = np.zeros(len(values), bool)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), GOLDEN_GAMMA, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            len(values), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64
        ).cumprod()

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and fingerprints of windows with no marked tokens."""
        marked_counts = counts_to_offsets(self.marked)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Check whether a window is unmarked. Earlier tiles are at least as long, so checking endpoints suffices."""
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_tiles(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens until none has at least `min_match` tokens.

    Ties are broken by earliest position in the item, then in the document. Tiles never overlap and may appear in
    any order in the document.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles: list[Tile] = []
    length = min(len(item_tokens), len(doc_tokens))
    while length >= min_match:
        for tile in _find_matches(item, doc, length):
            item.marked[tile.item_start : tile.item_start + length] = True
            doc.marked[tile.doc_start : tile.doc_start + length] = True
            tiles.append(tile)
        candidate_lengths = range(
            min_match, min(length, np.count_nonzero(~item.marked) + 1)
        )
        length = (
            min_match
            - 1
            + bisect_left(
                candidate_lengths,
                True,
                key=lambda size: not any(_find_matches(item, doc, size)),
            )
        )
    return tiles


def _find_matches(
    item: _TokenSequence, doc: _TokenSequence, length: int
) -> Iterator[Tile]:
    """Lazily yield matches of `length` tokens that are still unmarked, verifying each one token by token."""
    (item_starts, item_fingerprints), (doc_starts, doc_fingerprints) = (
        item.free_windows(length),
        doc.free_windows(length),
    )
    order = np.argsort(doc_fingerprints, kind="stable")
    lower_bounds, upper_bounds = (
        np.searchsorted(doc_fingerprints, item_fingerprints, side, order)
        for side in ("left", "right")
    )
    for index in np.flatnonzero(lower_bounds < upper_bounds):
        item_start = int(item_starts[index])
        if not item.is_free(item_start, length):
            continue
        for doc_start in map(
            int, doc_starts[order[lower_bounds[index] : upper_bounds[index]]]
        ):
            if (
                doc.is_free(doc_start, length)
                and (
                    item.values[item_start:][:length] == doc.values[doc_start:][:length]
                ).all()
            ):
                yield Tile(item_start, doc_start, length)
                break
