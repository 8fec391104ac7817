"""Learn word vectors with random indexing (Kanerva et al., 2000) and pool them into document features.

Each token has a fixed, sparse, random index vector, and its word vector sums the index vectors of its neighbors
across the corpus. Tokens are hashed into a configurable number of slots, so the vector table does not grow with the
corpus. Tokens that hash to the same slot share a vector.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from skytally.llm.arrays import GOLDEN_GAMMA, mix64, split_batches, text_slices
from skytally.llm.tokens import WORDS_AND_SYMBOLS, Hashes, hash_tokens

SLOT_BITS = 15
DIMENSIONS = 64
N_FEATURES = 3 * DIMENSIONS

_SIGNS = (1, -1, 1, -1)
# Number of independent slot blocks used to merge the per-task partial sums.
_N_BLOCKS = 1024
# Number of neutral pseudo-tokens used for smoothing, so very short texts do not produce extreme features.
_PRIOR_TOKENS = 16
_TOKENS_PER_CHUNK = 2048


def learn_word_vectors(docs: DataFrame, slot_bits: int = SLOT_BITS) -> np.ndarray:
    """Learn one vector per slot from `text`: its centered context vector plus its index vector, each L2-normalized.

    There are `2 ** slot_bits` slots. Each uses 256 bytes in the result and 512 bytes in every running task.
    """
    if not 4 <= slot_bits <= 31:
        raise ValueError(f"slot_bits must be from 4 to 31, not {slot_bits}")
    n_slots = 1 << slot_bits
    schema = "block int, sums binary"
    partial_sums = docs.select("text").mapInArrow(
        partial(_sum_contexts, slot_bits), schema
    )
    context_vectors = np.zeros(
        (_N_BLOCKS, n_slots * DIMENSIONS // _N_BLOCKS), np.float32
    )
    for block, compressed_sums in (
        partial_sums.repartition("block").mapInArrow(_merge_blocks, schema).collect()
    ):
        context_vectors[block] = _unpack(compressed_sums)
    context_vectors = _l2_normalize(context_vectors.reshape(n_slots, DIMENSIONS))
    has_context = context_vectors.any(axis=1)
    context_vectors[has_context] -= context_vectors.sum(axis=0) / max(
        1, has_context.sum()
    )

    index_vectors = np.zeros_like(context_vectors)
    for sign, dimensions in zip(_SIGNS, _index_dimensions(n_slots)):
        index_vectors[np.arange(n_slots), dimensions] += sign
    return _l2_normalize(context_vectors) + _l2_normalize(index_vectors)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean-pool each text's token vectors, their squares and the element-wise products of adjacent vectors.

    Only the products depend on word order, and they increase when words repeat. Null and empty texts get the
    neutral prior.
    """
    sums = np.zeros((len(texts), 3, DIMENSIONS), np.float32)
    token_counts = np.zeros(len(texts), np.float32)
    for row_slice in text_slices(texts):
        slots = _hash_to_slots(texts[row_slice], len(vectors).bit_length() - 1)
        token_counts[row_slice] = slots.counts
        for row, (vector_sum, square_sum, product_sum) in enumerate(sums[row_slice]):
            tokens = slots.of(row)
            for start in range(0, len(tokens), _TOKENS_PER_CHUNK):
                chunk_with_overlap = vectors.take(
                    tokens[start : start + _TOKENS_PER_CHUNK + 1], axis=0
                )
                chunk = chunk_with_overlap[:_TOKENS_PER_CHUNK]
                vector_sum += np.einsum("ij->j", chunk)
                square_sum += np.einsum("ij,ij->j", chunk, chunk)
                product_sum += np.einsum(
                    "ij,ij->j", chunk_with_overlap[:-1], chunk_with_overlap[1:]
                )
    # Each word vector is the sum of two unit vectors, so a squared component is typically 2 / DIMENSIONS.
    sums[:, 1] += _PRIOR_TOKENS * 2 / DIMENSIONS
    return sums.reshape(-1, N_FEATURES) / (token_counts + _PRIOR_TOKENS)[:, None]


def _hash_to_slots(texts: pa.Array, slot_bits: int) -> Hashes:
    token_hashes = hash_tokens(texts, WORDS_AND_SYMBOLS)
    return Hashes(
        (token_hashes.values >> 64 - slot_bits).astype(np.int32), token_hashes.offsets
    )


def _index_dimensions(n_slots: int) -> np.ndarray:
    """Return the dimension assigned to each entry of `_SIGNS` in each slot's index vector."""
    hashes = mix64(
        np.arange(1, len(_SIGNS) * n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (hashes % DIMENSIONS).astype(np.uint8).reshape(len(_SIGNS), n_slots)


def _sum_contexts(
    slot_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Rotate the following token's index vector to distinguish right context from left context.
    preceding_dims = _index_dimensions(1 << slot_bits)
    following_dims = (preceding_dims + 1) % DIMENSIONS
    sums = np.zeros(DIMENSIONS << slot_bits, np.int64)
    for batch in split_batches(batches):
        slots = _hash_to_slots(batch["text"], slot_bits)
        is_same_doc = np.diff(slots.rows) == 0
        left, right = (
            side[is_same_doc].astype(np.int64)
            for side in (slots.values[:-1], slots.values[1:])
        )
        for sign, left_dims, right_dims in zip(_SIGNS, preceding_dims, following_dims):
            np.add.at(sums, right * DIMENSIONS + left_dims[left], sign)
            np.add.at(sums, left * DIMENSIONS + right_dims[right], sign)
    yield _pack(
        {
            block: values
            for block, values in enumerate(sums.reshape(_N_BLOCKS, -1))
            if values.any()
        }
    )


def _merge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for block, compressed_sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block] += _unpack(compressed_sums.as_py())
    yield _pack(totals)


def _pack(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed_sums = [
        zstandard.compress(values.tobytes(), 1) for values in blocks.values()
    ]
    return pa.record_batch(
        {
            "block": pa.array(list(blocks), pa.int32()),
            "sums": pa.array(compressed_sums, pa.binary()),
        }
    )


def _unpack(compressed_sums: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed_sums), np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
