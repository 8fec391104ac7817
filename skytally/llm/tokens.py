"""Vectorized tokenization and 64-bit token hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import (
    GOLDEN_GAMMA,
    concat_texts,
    expand_runs,
    mix64,
    uint64_windows,
    counts_to_offsets,
)

_ASCII = [bytes([code]) for code in range(128)]

# Each lookup table maps bytes to classes. A token is a run of bytes of the same class; class 0 marks delimiters.
WHITESPACE_DELIMITED = bytes(not byte.isspace() for byte in _ASCII).ljust(256, b"\1")
ALPHANUMERIC = bytes(byte.isalnum() for byte in _ASCII).ljust(256, b"\1")
WORDS_AND_SYMBOLS = bytes(
    1 if byte.isalnum() else 3 if byte == b"\n" else 0 if byte.isspace() else 2
    for byte in _ASCII
).ljust(256, b"\1")

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """Ragged array of hashes, where those of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def of(self, row: int) -> np.ndarray:
        """Return a view of the hashes for the text at `row`."""
        return self.values[self.offsets[row] : self.offsets[row + 1]]


def count_tokens(texts: pa.Array, byte_classes: bytes) -> np.ndarray:
    """Count the tokens in each text, returning 0 for nulls."""
    data, offsets = concat_texts(texts)
    starts, _ = _find_tokens(data, offsets, byte_classes)
    return np.diff(np.searchsorted(starts, offsets))


def hash_tokens(texts: pa.Array, byte_classes: bytes) -> Hashes:
    """Hash each text's tokens in order. Tokens are hashed in full, regardless of length."""
    data, offsets = concat_texts(texts)
    starts, lengths = _find_tokens(data, offsets, byte_classes)
    chunks = uint64_windows(data)

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[positions] & _PREFIX_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64) * GOLDEN_GAMMA
        )

    values = hash_chunks(starts, lengths)
    long_tokens = np.flatnonzero(lengths > 8)
    runs, chunk_indices = expand_runs((lengths[long_tokens] - 1) // 8)
    tokens = long_tokens[runs]
    byte_offsets = 8 * (chunk_indices + 1)
    np.add.at(
        values,
        tokens,
        hash_chunks(starts[tokens] + byte_offsets, lengths[tokens] - byte_offsets),
    )
    return Hashes(values, np.searchsorted(starts, offsets))


def hash_windows(tokens: Hashes, width: int, keep_short: bool = False) -> Hashes:
    """Hash each sliding window of `width` tokens. With `keep_short`, a shorter non-empty text forms one window."""
    counts = tokens.counts
    n_windows = np.maximum(counts - width + 1, (counts > 0) & keep_short)
    padded = np.concatenate([tokens.values, np.zeros(width, np.uint64)])
    window_hashes = tokens.values.copy()
    for step in range(1, width):
        short_text_starts = tokens.offsets[:-1][(counts > 0) & (counts <= step)]
        short_text_hashes = window_hashes[short_text_starts]
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[step : step + len(window_hashes)]
        window_hashes[short_text_starts] = short_text_hashes
    offsets = counts_to_offsets(n_windows)
    starts = np.arange(offsets[-1]) + np.repeat(
        (tokens.offsets - offsets)[:-1], n_windows
    )
    return Hashes(mix64(window_hashes[starts]), offsets)


def _find_tokens(
    data: bytes, offsets: np.ndarray, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and byte length of each token."""
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    tokens = np.flatnonzero(class_ids.take(boundaries[:-1]) != 0)
    starts = boundaries.take(tokens)
    return starts, boundaries[1:].take(tokens) - starts
