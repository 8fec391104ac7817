"""Tests that token and window hashes map one-to-one to the tokens and windows of a pure Python baseline."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.arrays import SLICE_BYTES, text_slices
from skytally.llm.tokens import (
    WHITESPACE_DELIMITED,
    count_tokens,
    hash_tokens,
    hash_windows,
)

PARTS = st.sampled_from(
    ["a", "b", "é", "\0", " ", "\n", "\x0b", "\x1c", " ", "12345678"]
)
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=25).map("".join), max_size=8)


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 5), st.booleans())
def test_window_hashes_are_consistent_and_collision_free(texts, width, keep_short):
    array = pa.array(["cut off", *texts], pa.string())[1:]
    window_hashes = hash_windows(
        hash_tokens(array, WHITESPACE_DELIMITED), width, keep_short
    )
    pairs = set()
    for row, text in enumerate(texts):
        words = (text or "").encode().split()
        assert count_tokens(array, WHITESPACE_DELIMITED)[row] == len(words)
        starts = range(max(len(words) - width + 1, bool(keep_short and words)))
        pairs.update(
            zip(
                (tuple(words[start : start + width]) for start in starts),
                window_hashes.of(row),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({window for window, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["a", None, "b" * (3 * SLICE_BYTES), "", "c"])
    assert list(text_slices(texts)) == [slice(0, 3), slice(3, 5)]
    assert list(text_slices(texts[:0])) == []
