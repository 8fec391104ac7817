"""Tests for near-duplicate clustering against a brute-force baseline, and for similarity sketch guarantees."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import near_duplicates
from skytally.llm.components import connected_components
from skytally.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from skytally.llm.queries import near_duplicate_documents
from skytally.llm.sketches import shingle_sets, similarity_sketches
from skytally.llm.sql import NEAR_DUPLICATE_DOCUMENTS
from skytally.sources.tables import literal_table
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import make_documents_df, prose, run_sql


def brute_force_near_duplicates(texts: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 100 * (n_shared := len(shingles[a] & shingles[b])) >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    )


def make_edge_case_texts() -> list[tuple]:
    words = prose(1, 400).split()
    passage = prose(2, 104)
    long_text = prose(3, 60_000)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \n",
            " \n",
            "One two",
            "one\ttwo ",
            "one two three",
            "É",
            "é",
            "a b",
            "a b",
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 8)),
        *(prose(4, length) for length in (84, 104)),
        *(prose(5, length) for length in (83, 104)),
        *(f"{passage} {prose(100 + i, 5 + i)}" for i in range(50)),
        *(long_text, f"{long_text} more", long_text[: len(long_text) // 2]),
        *[prose(6, 30)] * 40,
    ]
    return list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("n_shared", "n_own"), [(1, 0), (4, 1), (40, 5), (400, 50), (300, 300)]
)
def test_sketches_are_dense_and_estimate_jaccard_similarity(n_shared, n_own):
    texts = [
        " ".join(
            f"{pair}-{word}-{side * (word >= n_shared)}"
            for word in range(n_shared + n_own)
        )
        for pair in range(100)
        for side in (1, 2)
    ]
    sketches = similarity_sketches(shingle_sets(pa.array(texts), 1), 128)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    jaccard = n_shared / (n_shared + 2 * n_own)
    assert (sketches != np.iinfo(np.uint64).max).all()
    assert estimates.mean() == pytest.approx(jaccard, abs=0.015)
    assert estimates.var() <= 1.3 * jaccard * (1 - jaccard) / 128
    assert (
        similarity_sketches(shingle_sets(pa.array(texts[7:8]), 1), 128) == sketches[7]
    ).all()


@pytest.mark.parametrize("block_shingles", [1_000_000, 2_000])
def test_edge_case_texts_match_brute_force(spark, block_shingles):
    texts = [
        (doc_id, text)
        for doc_id, text in make_edge_case_texts()
        if len(text or "") < 10 * block_shingles
    ]
    assert rows(
        cluster_near_duplicates(
            make_documents_df(spark, texts), block_shingles=block_shingles
        )
    ) == brute_force_near_duplicates(texts)


def test_finds_edges_missed_by_first_pass_blocks(spark, monkeypatch):
    original_first_blocks = near_duplicates._first_blocks
    monkeypatch.setattr(
        near_duplicates,
        "_first_blocks",
        lambda *args: original_first_blocks(*args).limit(0),
    )
    texts = [(i, f"{prose(2, 104)} {prose(100 + i, 5 + i)}") for i in range(50)]
    assert rows(
        cluster_near_duplicates(make_documents_df(spark, texts), block_shingles=400)
    ) == brute_force_near_duplicates(texts)


def test_large_clusters_and_shared_passages_skip_pairwise_block_comparison(
    spark, monkeypatch
):
    block_row_counts = []
    original_links = near_duplicates._links

    def spy_links(blocks, *args):
        block_row_counts.append(blocks.count())
        return original_links(blocks, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    duplicates = [f"{prose(1, 100)} {i}" for i in range(1000)]
    non_duplicates = [f"{prose(2, 100)} {prose(10 + i, 20)}" for i in range(1000)]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(duplicates + non_duplicates)),
        block_shingles=10_000,
    )
    assert rows(clusters_df, "component_id") == [(0,)] * 1000 + [
        (doc_id,) for doc_id in range(1000, 2000)
    ]
    assert block_row_counts[0] < 10_000 and block_row_counts[1] == 0


def test_deduplicates_identical_rows_within_block(spark, monkeypatch):
    def list_block_members(_similarity, batches):
        yield from (
            pa.record_batch({"node": batch["block"], "root": batch["doc_id"]})
            for batch in batches
        )

    monkeypatch.setattr(near_duplicates, "_verify_blocks", list_block_members)
    texts_df = make_documents_df(
        spark, [(1, "a b c")] * 500 + [(1, "other"), (2, "a b c")]
    ).select("doc_id", "text")
    blocks_df = literal_table(
        spark, [(7, 1), (7, 2)], {"block": "bigint", "doc_id": "bigint"}
    )
    assert rows(near_duplicates._links(blocks_df, texts_df, None)) == [
        (7, 1),
        (7, 1),
        (7, 2),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other_text = prose(1, 50), prose(2, 50)
    docs_df = make_documents_df(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, f"{text} more"),
            (3, other_text),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "unrelated") for doc_id in (None, 1, 3, 4)
    ]


def test_finds_connected_components_across_tasks(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*itertools.pairwise(chain), *((100, leaf) for leaf in range(90, 120))]
    components_df = connected_components(
        literal_table(spark, edges, {"a": "bigint", "b": "bigint"}), links_per_task=20
    )
    assert rows(components_df) == [(node, 0) for node in range(1, 40)] + [
        (node, 90) for node in range(91, 120)
    ]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(NEAR_DUPLICATE_DOCUMENTS, sample_dir, "documents")
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)
