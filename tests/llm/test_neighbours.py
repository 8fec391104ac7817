"""Tests for top-k inner product search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import neighbours
from skytally.llm.neighbours import quantize, top_inner_products
from skytally.llm.queries import nearest_embeddings
from skytally.llm.sql import NEAREST_EMBEDDINGS
from skytally.sources.tables import literal_table
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import run_sql, with_conflicting_columns


def make_vectors_df(spark, records):
    return with_conflicting_columns(
        literal_table(spark, records, {"vec_id": "bigint", "vector": "array<bigint>"})
    )


def brute_force_knn(queries, data, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


def test_clusters_ties_and_edge_case_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.integers(-200, 200, (8, 4))[rng.integers(8, size=400)]
        + rng.integers(-4, 5, (400, 4))
    ).tolist()
    data = list(
        enumerate(
            [*points, *[points[0]] * 200, [0, 0, 0, 0], [], [7], [1, 2, 3, 4, 900]],
            start=-3,
        )
    )
    queries = [*data[::9], *data[-4:], (9000, [1, 1, 1, 1, 1, 1])]
    invalid_records = [
        (None, [999] * 4),
        (7000, None),
        (7001, [999, None, 999, 999]),
        (7002, [2**40] * 4),
    ]
    input_dfs = (
        make_vectors_df(spark, records + invalid_records)
        for records in (queries + queries[:2], data + data[5:9])
    )
    result_df = top_inner_products(
        *input_dfs, k=3, queries_per_group=8, rows_per_shard=64
    )
    assert rows(result_df) == brute_force_knn(
        dict(queries).items(), data + data[5:9], 3
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [[2**30 + 1, 1], [2**30 + 1, 2], [-(2**30), 3]]],
    ids=["none", "few and huge"],
)
def test_returns_all_rows_with_exact_scores_when_fewer_than_k(spark, vectors):
    data = list(enumerate(vectors))
    assert rows(
        top_inner_products(
            make_vectors_df(spark, data), make_vectors_df(spark, data), 5
        )
    ) == brute_force_knn(data, data, 5)


def test_duplicate_rows_do_not_skew_shards(spark, monkeypatch):
    max_block_sizes = {}
    original_in_blocks = neighbours._in_blocks

    def spy_in_blocks(df, n_cells, block_rows, block_col):
        assigned_df = original_in_blocks(df, n_cells, block_rows, block_col)
        max_block_sizes[block_col] = max(
            count for _, count in assigned_df.groupBy(block_col).count().collect()
        )
        return assigned_df

    monkeypatch.setattr(neighbours, "_in_blocks", spy_in_blocks)
    queries = [(i, [i, 1]) for i in range(-5, 5)]
    data = queries + [(77, [3, 3])] * 1000
    result_df = top_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, data),
        3,
        rows_per_shard=50,
    )
    assert rows(result_df) == brute_force_knn(queries, data, 3)
    assert max_block_sizes["shard"] < 100


def test_prunes_rows_that_cannot_reach_group_score_lower_bound():
    pivots = np.array([[100.0, 0], [90, 40], [-100, 0]])
    radii = np.array([5.0, 20, 50])
    cells = neighbours._CellStats(
        pivots,
        radii,
        near_cells=np.array([0, 0, 1, 2]),
        near_distances=np.array([0.0, 2, 0, 0]),
    )
    bounds = neighbours._compute_pruning_bounds(
        pa.table({"group": [0], "vector": [[3, 0]]}), cells, k=1
    ).to_pydict()
    assert dict(zip(bounds["cell"], bounds["least_distance"])) == pytest.approx(
        {0: 0, 1: 8}
    )


def test_quantize_rounds_down_and_maps_invalid_values_to_null(spark):
    vector = [0.5, -0.001, None, float("nan"), float("-inf"), 3e38]
    df = literal_table(spark, [[vector]], {"vector": "array<double>"})
    assert rows(df.select(quantize("vector", 256))) == [
        ([128, -1, None, None, None, None],)
    ]


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        nearest_embeddings(spark, sample_dir),
        run_sql(NEAREST_EMBEDDINGS, sample_dir, "embeddings"),
    )
