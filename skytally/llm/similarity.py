"""Near-duplicate similarity settings and exact Jaccard verification of a block of candidates."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import expand_runs, counts_to_offsets
from skytally.llm.tokens import Hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their shingle sets have a Jaccard similarity of at least `min_percent`. With the
    default bands, a pair at exactly 80% has a false negative probability of about 1 in 20 million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_size: int = 4

    def is_reached(self, intersection, union):
        """Check whether the set sizes meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection >= self.min_percent * union

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the text's shingles as unhashed word tuples."""
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def cluster_similar_rows(
    sets: Hashes, texts: pa.Array, config: SimilarityConfig
) -> Iterator[list[int]]:
    """Yield the connected components of two or more similar rows in a block, using breadth-first search.

    Candidate edges are found on hashed shingles and verified on the words. Only one edge to each row is followed.
    """
    sizes = sets.counts
    distance_index = _SetDistanceIndex(sets)
    get_shingles = lru_cache(maxsize=2)(lambda row: config.shingles(texts[row].as_py()))

    def is_similar(row: int, other: int) -> bool:
        intersection = len(get_shingles(row) & get_shingles(other))
        return config.is_reached(
            intersection,
            len(get_shingles(row)) + len(get_shingles(other)) - intersection,
        )

    is_pending = (sizes > 0) & config.is_reached(distance_index.n_shared, sizes)
    for root in np.flatnonzero(is_pending).tolist():
        if not is_pending[root]:
            continue
        component, is_pending[root] = [root], False
        for row in component:
            if not is_pending.any():
                break
            size_sums = sizes + sizes[row]
            distances = distance_index.of(row)
            candidates = np.flatnonzero(
                is_pending
                & config.is_reached(size_sums - distances, size_sums + distances)
            ).tolist()
            matches = [other for other in candidates if is_similar(row, other)]
            is_pending[matches] = False
            component += matches
        if len(component) > 1:
            yield component


class _SetDistanceIndex:
    """Inverted index for computing symmetric difference sizes between sets.

    Each set is indexed by its difference from the majority set (the shingles present in most sets). This preserves
    all pairwise distances and reduces a near duplicate to its few edits.
    """

    def __init__(self, sets: Hashes) -> None:
        n_sets, rows = len(sets.counts), sets.rows
        _, shingles, frequencies = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self.n_shared = np.bincount(rows[frequencies[shingles] > 1], minlength=n_sets)

        majority = np.flatnonzero(2 * frequencies > n_sets)
        in_majority = 2 * frequencies[shingles] > n_sets
        is_missing = np.ones((n_sets, len(majority)), bool)
        is_missing[
            rows[in_majority], np.searchsorted(majority, shingles[in_majority])
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        rows = np.append(rows[~in_majority], missing_rows)
        shingles = np.append(shingles[~in_majority], majority[missing_cols])

        self._n_edits = np.bincount(rows, minlength=n_sets)
        self._edits = Hashes(
            shingles[np.argsort(rows)], counts_to_offsets(self._n_edits)
        )
        self._editors = rows[np.argsort(shingles)]
        self._offsets = counts_to_offsets(np.bincount(shingles))

    def of(self, row: int) -> np.ndarray:
        """Return the symmetric difference size between the set at `row` and every set."""
        edits = self._edits.of(row)
        runs, positions = expand_runs(self._offsets[edits + 1] - self._offsets[edits])
        n_shared_edits = np.bincount(
            self._editors[self._offsets[edits][runs] + positions],
            minlength=len(self._n_edits),
        )
        return self._n_edits + len(edits) - 2 * n_shared_edits
