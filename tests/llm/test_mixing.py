"""Tests for source mixing: hand-computed targets and dependent rounding guarantees."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from skytally.llm.mixing import (
    apply_mix,
    cyclic_weights,
    document_sizes,
    pivotal_rounding,
    plan_mix,
    source_targets,
)
from skytally.llm.queries import source_mix
from skytally.plans.lineage import materialize
from skytally.sources.tables import literal_table
from tests.comparing import rows
from tests.llm.corpus import read_table_rows, with_conflicting_columns

DOCUMENT_COLUMNS = {"doc_id": "bigint", "source": "string", "text": "string"}


def assert_near_targets(plan_rows) -> None:
    docs_by_source = defaultdict(list)
    for row in plan_rows:
        rate = row.target / row.source_size if row.size else 0
        assert (
            math.floor(rate) <= row.copies <= min(math.ceil(rate), 3)
            and row.taken == row.copies * row.size
        )
        docs_by_source[row.source].append(row)
    for docs in docs_by_source.values():
        assert (
            abs(sum(doc.taken for doc in docs) - docs[0].target)
            <= max(doc.size for doc in docs) / 2 + 1e-6
        )


def test_pivotal_rounding_preserves_expected_values_and_weighted_sum():
    values = np.array([0.1, 0.5, 2.9, 1.0, 0.35, 1.7, 0.0])
    sizes = np.array([100, 7, 30, 5, 1, 12, 0])
    rng = np.random.default_rng(1)
    samples = np.array([pivotal_rounding(values, sizes, rng) for _ in range(8000)])
    assert samples.mean(axis=0) == pytest.approx(values, abs=0.02)
    assert samples @ sizes == pytest.approx(values @ sizes)
    assert (samples % 1 > 0).sum(axis=1).max() == 1


def test_redistributes_excess_from_capped_sources_and_applies_plan(spark):
    texts = [
        (1, "B", "one\ttwo\x0bthree\r\nfour more "),
        (2, "a", "word " * 30),
        (2, "a", "word " * 30),
        (None, "b", "word " * 136),
        *((3, "é", None), (4, "é", ""), (5, "é", " ")),
        *((10 + i, None, "word " * 8) for i in range(100)),
    ]
    docs_df = with_conflicting_columns(literal_table(spark, texts, DOCUMENT_COLUMNS))
    sizes_df = document_sizes(docs_df)
    targets_df = source_targets(sizes_df, cyclic_weights(sizes_df))
    expected = {"B": 12, "a": 180, "b": 808 / 3, "é": 0, None: 1616 / 3}
    assert dict(rows(targets_df, "source", "target")) == pytest.approx(expected)

    plan_df = materialize(plan_mix(sizes_df, targets_df))
    assert_near_targets(plan_rows := plan_df.collect())
    mixed_df = apply_mix(docs_df, plan_df)
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    copies = Counter(
        (row.doc_id, copy + 1) for row in plan_rows for copy in range(row.copies)
    )
    assert Counter(rows(mixed_df, "doc_id", "copy")) == copies + Counter(
        [(2, 1), (2, 2), (2, 3)]
    )


def test_deep_reduction_tree_meets_targets_regardless_of_partitioning(spark):
    sizes_df = spark.range(600).selectExpr(
        "id AS doc_id", "if(id % 5 = 0, 'a', 'hot') AS source", "1 + id % 37 AS size"
    )
    targets_df = source_targets(
        sizes_df, cyclic_weights(sizes_df, [1.0, 1.5]), share=0.7
    )
    first, second = (
        sorted(plan_mix(df, targets_df, fan_in=8).collect())
        for df in (sizes_df, sizes_df.repartition(5))
    )
    assert first == second and len(first) == 600
    assert_near_targets(first)


def test_unbiased_plan_samples_dominant_documents_at_target_rate(spark):
    sizes_df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id div 3) AS source", "if(id % 3 = 0, 900, 5) AS size"
    )
    targets_df = source_targets(sizes_df, cyclic_weights(sizes_df, [1.0]), share=0.3)
    plan_rows = plan_mix(sizes_df, targets_df, unbiased=True).collect()
    assert {row.copies for row in plan_rows} == {0, 1}
    for size in (900, 5):
        assert np.mean(
            [row.copies for row in plan_rows if row.size == size]
        ) == pytest.approx(0.3, abs=0.05)


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "source", "text")
    sizes = {doc_id: len(text.encode().split()) for doc_id, _, text in docs}
    totals = Counter()
    for doc_id, source, _ in docs:
        totals[source] += sizes[doc_id]
    weights, low, high = dict(zip(sorted(totals), cycle([5, 2, 1]))), 0, totals.total()
    for _ in range(80):
        targets = {
            source: min(weight * (low + high) / 2, 3 * totals[source])
            for source, weight in weights.items()
        }
        low, high = (
            ((low + high) / 2, high)
            if sum(targets.values()) < totals.total()
            else (low, (low + high) / 2)
        )

    plan_rows = source_mix(spark, sample_dir).collect()
    expected = [(doc_id, sizes[doc_id], totals[source]) for doc_id, source, _ in docs]
    assert sorted(row[:3] for row in plan_rows) == sorted(expected)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert_near_targets(plan_rows)
