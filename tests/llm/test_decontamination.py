"""Test greedy string tiling against a brute-force reference, and contamination detection on synthetic documents."""

import itertools
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from skytally.llm.queries import benchmark_contamination
from skytally.llm.tiling import greedy_tiles
from skytally.plans.lineage import materialize
from tests.comparing import rows
from tests.llm.corpus import make_documents_df, prose, read_table_rows

TOKENS = st.lists(st.integers(0, 2), max_size=25)


def brute_force_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = [*item, "end of item"], [*doc, "end of document"], []
    while True:
        offsets = itertools.product(range(len(item)), range(len(doc)))
        matches = (
            (i, j, next(k for k in itertools.count() if item[i + k] != doc[j + k]))
            for i, j in offsets
        )
        i, j, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["marked here"] * length, [
            "marked there"
        ] * length
        tiles.append((i, j, length))


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    actual = greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert actual == brute_force_tiles(item, doc, min_match)


def test_flags_reordered_partial_and_reformatted_items_but_not_clean_documents(spark):
    words = prose(1, 40).split()
    item = " ".join(words)
    texts = {
        1: f"{prose(2, 60_000)} {item}",
        2: " filler ".join(
            " ".join(words[start : start + 5]) for start in range(35, -1, -5)
        ),
        3: "“" + "”,\n— ".join(words).upper(),
        4: " ".join(words[:20]),
        5: " ".join(words[:19] * 3),
        6: " ".join(reversed(words)),
        7: "too short",
        8: "",
        9: None,
        10: " ".join([*words[:10], "filler", *words[10:20]]),
        11: " ".join([*words[:10], "filler", *words[10:19]] * 3),
        None: item,
    }
    docs = make_documents_df(spark, [*texts.items(), (4, texts[4])])
    benchmark = make_benchmark_df(
        spark,
        [(12, item), (11, item), (11, item), (13, "too short"), (14, None), (None, "")],
    )
    overlaps = materialize(find_benchmark_overlaps(docs, benchmark))
    expected = [
        (1, 11, 1),
        (2, 11, 1),
        (3, 11, 1),
        *[(4, 11, 0.5)] * 2,
        (5, 11, 0.475),
        (10, 11, 0.5),
    ]
    assert rows(overlaps, "doc_id", "item_id", "coverage") == expected
    assert rows(overlaps.filter("doc_id = 1"), "tiles") == [([(0, 60_000, 40)],)]
    assert rows(drop_contaminated(docs, overlaps), "doc_id") == [
        (None,),
        (6,),
        (7,),
        (8,),
        (9,),
        (11,),
    ]
    assert (
        rows(flag_contamination(docs, overlaps), "contaminated", "n_items")
        == [(False, 0)] * 6 + [(True, 1)] * 7
    )


def test_long_match_is_flagged_regardless_of_coverage(spark):
    words = prose(1, 59).split()
    instruction = prose(2, 10)
    items = [
        " ".join(words),
        *(f"{instruction} {prose(10 + i, 40)}" for i in range(20)),
    ]
    passages = [" ".join(words[20 : 20 + length]) for length in (29, 13, 12)]
    passages += [f"{instruction} {prose(10, length)}" for length in (3, 2)]
    docs = make_documents_df(
        spark,
        enumerate(f"{prose(3, 30)} {passage} {prose(4, 30)}" for passage in passages),
    )
    overlaps = find_benchmark_overlaps(docs, make_benchmark_df(spark, enumerate(items)))
    assert rows(overlaps, "doc_id", "item_id", "coverage") == [
        (0, 0, 29 / 59),
        (1, 0, 13 / 59),
        (3, 1, 13 / 50),
    ]


def test_shared_instruction_counts_toward_coverage_but_is_not_flagged_below_threshold(
    spark,
):
    short_prefix = prose(1, 8)
    long_prefix = prose(2, 12)
    items = [f"{short_prefix} {prose(10 + i, 12)}" for i in range(20)]
    items += [f"{long_prefix} {prose(50 + i, 8)}" for i in range(20)]
    docs = make_documents_df(
        spark,
        enumerate(
            [
                short_prefix,
                prose(10, 4),
                f"{prose(10, 4)} then {short_prefix}",
                long_prefix,
            ]
        ),
    )
    overlaps = find_benchmark_overlaps(docs, make_benchmark_df(spark, enumerate(items)))
    assert rows(overlaps, "doc_id", "item_id", "coverage") == [(2, 0, 0.6)] + [
        (3, item_id, 0.6) for item_id in range(20, 40)
    ]


def test_empty_benchmark_returns_no_overlaps(spark):
    assert (
        rows(
            find_benchmark_overlaps(
                make_documents_df(spark, [(1, prose(1, 9))]),
                make_benchmark_df(spark, []),
            )
        )
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        rows(benchmark_contamination(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
