"""Tests for substring deduplication against a brute-force baseline that tracks every window seen."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import repeats
from skytally.llm.queries import repeated_text_removal
from skytally.llm.repeats import deduplicate_substrings
from skytally.llm.suffixes import (
    longest_previous_factors,
    minimizer_runs,
    nearest_smaller_before,
    substrings,
)
from tests.comparing import rows
from tests.llm.corpus import make_documents_df, prose, read_table_rows

HYPOTHESIS_SETTINGS = settings(
    derandomize=True, database=None, deadline=None, max_examples=200
)


def brute_force_repeats(texts, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts, key=lambda pair: pair[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 9), max_size=40))
def test_nearest_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert nearest_smaller_before(np.array(values, np.int32)).tolist() == expected


@HYPOTHESIS_SETTINGS
@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_on_full_text(text):
    n = len(text)
    expected = [
        max(
            (len(os.path.commonprefix([text[i:], text[j:]])) for j in range(i)),
            default=0,
        )
        for i in range(n)
    ]
    suffixes = substrings(text.encode(), n)[np.arange(n)]
    assert (
        longest_previous_factors(suffixes, n - np.arange(n), np.arange(n)).tolist()
        == expected
    )


def test_minimizer_runs_cover_each_window_once_and_are_offset_invariant():
    text = prose(1, 12_000).encode()
    runs = minimizer_runs(
        b"short" + text + text,
        np.array([0, 5, 5, 5 + len(text), 5 + 2 * len(text)]),
        100,
    )
    first, second = (np.stack(runs[2:])[:, runs.rows == row] for row in (2, 3))
    assert set(runs.rows) == {2, 3}
    assert first[0].sum() == len(text) - 99 > 25 * first.shape[1]
    assert (first == second).all()


@pytest.mark.parametrize(
    ("window", "max_bucket_pieces"), [(100, 100_000), (100, 3), (8, 20)]
)
def test_edge_case_texts_match_brute_force(spark, configure, window, max_bucket_pieces):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    passage = prose(1, 60)
    long_text = prose(2, 30_000)
    rng = random.Random(3)
    texts = [
        *(
            None,
            "",
            "tiny",
            "tiny",
            passage.encode()[:99].decode(errors="ignore"),
            passage,
            passage,
        ),
        *(f"{prose(10 + i, 20)} {passage[i:]} {prose(50 + i, 20)}" for i in range(25)),
        *(
            long_text,
            f"{long_text[:70_000]}!{long_text[70_000:]}",
            "a" * 70_000,
            "ab" * 200,
            "\0" * 150,
            "\0" * 120,
        ),
        *(prose(4, 40)[:150], prose(4, 40)[150:], prose(4, 40)[90:210]),
        *(
            "".join(rng.choices(["x" * 17, "\0" * 23, "é" * 9], k=40))
            for _ in range(20)
        ),
    ]
    docs = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    result_df = deduplicate_substrings(
        make_documents_df(spark, docs), window, max_bucket_pieces
    )
    assert rows(result_df) == brute_force_repeats(docs, window)


def test_treats_duplicate_rows_as_one_document_and_drops_null_ids(spark):
    text = prose(1, 50).replace("é", "e")
    result_df = deduplicate_substrings(
        make_documents_df(
            spark, [(None, text), (1, text), (1, text), (2, text), (2, text)]
        )
    )
    assert (
        rows(result_df, "doc_id", "kept") == [(1, text.encode())] * 2 + [(2, b"")] * 2
    )


def test_rebatching_deduplicates_segments_within_bucket():
    count = repeats._SEGMENTS_PER_BATCH
    ones = np.ones(count, np.int64)
    input_batch = repeats._build_segment_batch(
        ones, ones, ones, ones, ones, [b"same bytes"] * (count - 1) + [b"other ones"]
    )
    (output_batch,) = repeats._rebatch_by_bucket([input_batch] * 4)
    assert output_batch["bytes"].to_pylist() == [b"same bytes", b"other ones"]


def test_empty_input_returns_no_rows(spark):
    assert rows(deduplicate_substrings(make_documents_df(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_repeats(
            read_table_rows(sample_dir, "documents", "doc_id", "text"), 100
        )
    ]
    assert rows(repeated_text_removal(spark, sample_dir)) == expected
