"""Fast similarity sketches of shingle sets (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching")."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, is_run_start
from skytally.llm.tokens import WHITESPACE_DELIMITED, Hashes, hash_tokens, hash_windows

_EMPTY_BIN = np.iinfo(np.uint64).max
# Each coordinate packs its pass number into the high bits and a hash into the remaining bits.
_PASS_BITS = 12


def shingle_sets(texts: pa.Array, shingle_words: int) -> Hashes:
    """Return the sorted, deduplicated shingle hashes of each text."""
    shingles = hash_windows(
        hash_tokens(pc.ascii_lower(texts), WHITESPACE_DELIMITED),
        shingle_words,
        keep_short=True,
    )
    for row in range(len(texts)):
        shingles.of(row).sort()
    is_first_occurrence = is_run_start(shingles.rows, shingles.values)
    return Hashes(
        shingles.values[is_first_occurrence],
        counts_to_offsets(is_first_occurrence)[shingles.offsets],
    )


def similarity_sketches(sets: Hashes, size: int) -> np.ndarray:
    """Compute a sketch of `size` coordinates for each set, one per row.

    Two sketches match in a coordinate with probability equal to the sets' Jaccard similarity. Each pass hashes
    every element to a bin and a value, and a bin keeps the minimum value from the earliest pass that hit it. After
    `size` passes, each of the next `size` assigns all elements to a single bin, so no bin stays empty. The fraction
    of matching coordinates satisfies the Chernoff bounds of independent MinHash, but a set of n elements needs
    O(n + size log size) hashes instead of n * size.
    """
    if 2 * size >= 1 << _PASS_BITS:
        raise ValueError(
            f"a sketch must have fewer than {1 << _PASS_BITS - 1} coordinates"
        )
    sketches = np.full((len(sets.counts), size), _EMPTY_BIN, np.uint64)
    elements = sets.values
    rows = sets.rows
    next_pass = 0
    while len(elements):
        # Later passes never overwrite a value, so batching passes does not change the result.
        passes = np.arange(
            next_pass, min(next_pass + next_pass // 2 + 1, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (passes + 1) * GOLDEN_GAMMA)
        bins = np.where(
            passes < size, (hashes & 0xFFFFFFFF) * size >> 32, passes - size
        ).view(np.int64)
        values = passes << 64 - _PASS_BITS | hashes >> _PASS_BITS
        np.minimum.at(sketches.ravel(), (rows * size + bins).ravel(), values.ravel())
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[rows]
        elements = elements[has_empty_bins]
        rows = rows[has_empty_bins]
        next_pass = next_pass + len(passes)
    return sketches


def band_buckets(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH bucket per sketch and band. Sketches that match across a whole band share its bucket."""
    buckets = np.arange(n_bands, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        buckets = mix64(buckets * GOLDEN_GAMMA + coordinates)
    return buckets.view(np.int64)
