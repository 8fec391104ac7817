"""NumPy views of Arrow batches, for the work that tasks do on many texts at once."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds a task's memory and suits the processor's caches.
SLICE_BYTES = 1 << 19

# 2^64 divided by the golden ratio; odd, so that multiplying by it loses nothing.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one (the SplitMix64 finaliser)."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive runs of these lengths, each element's run and its place within that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - counts_to_offsets(counts)[runs]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts, a null being empty, and the offsets at which they begin and end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def uint64_windows(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one integer, with zeros past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of whole texts, each of about `SLICE_BYTES` unless a single text is longer."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(is_run_start(starts // SLICE_BYTES)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are not empty and hold one slice of the column `text` each."""
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of the values as Arrow lists."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as Arrow lists."""
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches of rows that are sorted by `key`, cut anew so that no key is split between two."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = int(np.flatnonzero(is_run_start(batch[key].to_numpy()))[-1])
        if last_start or (held and held[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_start]])
            held = []
        held.append(batch[last_start:])
    if held:
        yield pa.concat_batches(held)
