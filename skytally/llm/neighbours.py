"""Exact top-k inner product search using a Voronoi kNN join (based on Lu, Shen, Chen and Ooi, 2012).

Queries and data rows are assigned to the cell of their nearest pivot. For a row x at distance d from its pivot p, the
score of a query q lies within q.p +- |q| d. The rows nearest each pivot therefore give a lower bound on every query's
k-th best score, and a row is replicated only to the query groups where it could reach that bound.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import expand_runs, counts_to_offsets
from skytally.plans.joins import broadcast_if_small
from skytally.plans.lineage import materialize

MAX_PIVOTS = 2048
QUERIES_PER_GROUP = 1024
ROWS_PER_SHARD = 4096

# Squared norms below this limit guarantee that every inner product fits in a long.
_MAX_SQUARED_LENGTH = 2.0**62
# Relative tolerance that widens the bounds, so floating-point error never prunes a true neighbour.
_SLACK = 1e-9


class _CellStats(NamedTuple):
    """Per-cell statistics of the data rows. The size is bounded by the number of pivots."""

    pivots: np.ndarray
    # Maximum distance from the pivot to a row in its cell; -inf for an empty cell.
    radii: np.ndarray
    # Cell ids and distances of the k + 1 rows nearest to each pivot.
    near_cells: np.ndarray
    near_distances: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if it is null, non-finite or would overflow a long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    queries_per_group: int = QUERIES_PER_GROUP,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return up to `k` top-scoring rows of `data` per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. A query never matches its own id,
    and ties go to the smaller id. Short vectors are zero-padded. Rows are dropped if their id, their vector or any
    component is null, or if their scores could overflow. Duplicate data rows are ranked separately, and queries
    with the same id share one ranking. Each task scores about `queries_per_group` by `rows_per_shard` pairs at a time.
    """
    data = _filter_valid_vectors(data)
    n_rows, n_dims = data.select(F.count("*"), F.max(F.size("vector"))).first()
    pivots = _choose_pivots(data, min(math.isqrt(n_rows) + 1, MAX_PIVOTS), n_dims or 1)
    sc = data.sparkSession.sparkContext
    assign_cells = partial(_assign_cells, sc.broadcast(pivots))
    schema = "vec_id long, vector array<long>, cell int, distance double"
    dfs = (
        df.mapInArrow(assign_cells, schema)
        for df in (data, _filter_valid_vectors(queries).distinct())
    )
    # Salt each row separately so even a cell of duplicates can be split. Materializing keeps the salts stable.
    data, queries = (
        materialize(df.withColumn("draw", F.xxhash64(F.monotonically_increasing_id())))
        for df in dfs
    )

    # Broadcast a plain tuple so it can be unpickled where this package is not installed.
    cell_stats = sc.broadcast(tuple(_compute_cell_stats(data, pivots, k)))
    queries = _in_blocks(queries, len(pivots), queries_per_group, "group")
    data = _in_blocks(data, len(pivots), rows_per_shard, "shard")

    def compute_group_bounds(group: pa.Table) -> pa.Table:
        return _compute_pruning_bounds(group, _CellStats(*cell_stats.value), k)

    def score_block(group: pa.Table, shard: pa.Table) -> pa.Table:
        return _top_k_in_shard(group, shard, k, n_dims or 1)

    bounds = queries.groupBy("group").applyInArrow(
        compute_group_bounds, "group long, cell int, least_distance double"
    )
    shard_radii = data.groupBy("cell", "shard").agg(F.max("distance").alias("radius"))
    routes = materialize(
        bounds.join(shard_radii, "cell").filter("radius >= least_distance")
    )
    data_replicas = data.join(broadcast_if_small(routes), ["cell", "shard"]).filter(
        "distance >= least_distance"
    )
    query_replicas = queries.join(routes.select("group", "shard").distinct(), "group")
    dfs = (
        df.select("group", "shard", "vec_id", "vector")
        for df in (query_replicas, data_replicas)
    )
    query_replicas, data_replicas = (
        df.toDF(*df.columns).groupBy("group", "shard") for df in dfs
    )
    shard_top_k = query_replicas.cogroup(data_replicas).applyInArrow(
        score_block, "query_id long, vec_id long, score long"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH))


def _choose_pivots(data: DataFrame, sample_size: int, n_dims: int) -> np.ndarray:
    """Sample distinct vectors and order them by a greedy nearest-neighbour tour, so consecutive cells are close."""
    sample = data.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    points = (
        np.unique(_to_matrix(sample["vector"], n_dims), axis=0).astype(float)
        if len(sample)
        else np.zeros((1, n_dims))
    )
    distances = _relative_distances(points, points)
    tour = [0]
    while len(tour) < len(points):
        distances[:, tour[-1]] = np.inf
        tour.append(distances[tour[-1]].argmin())
    return points[tour]


def _assign_cells(
    pivots: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch.slice(offset, 2048)
        for input_batch in batches
        for offset in range(0, len(input_batch), 2048)
    ):
        points = _to_matrix(batch["vector"], pivots.value.shape[1]).astype(float)
        cells = _relative_distances(points, pivots.value).argmin(axis=1)
        distances = np.linalg.norm(points - pivots.value[cells], axis=1)
        yield batch.append_column("cell", pa.array(cells, pa.int32())).append_column(
            "distance", pa.array(distances)
        )


def _compute_cell_stats(data: DataFrame, pivots: np.ndarray, k: int) -> _CellStats:
    radii = np.full(len(pivots), -np.inf)
    for cell, radius in data.groupBy("cell").agg(F.max("distance")).collect():
        radii[cell] = radius
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        data.select("cell", "distance", rank.alias("place"))
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )
    return _CellStats(
        pivots, radii, nearest["cell"].to_numpy(), nearest["distance"].to_numpy()
    )


def _in_blocks(
    df: DataFrame, n_cells: int, rows_per_block: int, name: str
) -> DataFrame:
    """Partition rows into evenly sized blocks in cell order, merging small cells and splitting large ones."""
    counts = np.zeros(n_cells, np.int64)
    for cell, count in df.groupBy("cell").count().collect():
        counts[cell] = count
    cell_ranges = pa.table(
        {
            "cell": np.arange(n_cells, dtype=np.int32),
            "first": counts_to_offsets(counts)[:-1],
            "size": counts,
        }
    )
    position = F.col("first") + F.pmod("draw", F.greatest("size", F.lit(1)))
    joined = df.join(F.broadcast(df.sparkSession.createDataFrame(cell_ranges)), "cell")
    return joined.select(*df.columns, F.floor(position / rows_per_block).alias(name))


def _compute_pruning_bounds(
    group: pa.Table, cell_stats: _CellStats, k: int
) -> pa.Table:
    """Return the cells a query group must search, each with the minimum pivot distance of a candidate row."""
    queries = _to_matrix(group["vector"], cell_stats.pivots.shape[1]).astype(float)
    norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
    projections = queries @ cell_stats.pivots.T / norms
    lower_bounds = np.full((len(queries), 1), -np.inf)
    if len(cell_stats.near_cells) > k:
        # Use the top k + 1, since one of them may be the query's own row.
        for row, scores in enumerate(projections):
            lower_bounds[row] = np.partition(
                scores[cell_stats.near_cells] - cell_stats.near_distances, -k - 1
            )[-k - 1]
    tolerance = _SLACK * (
        1
        + np.linalg.norm(cell_stats.pivots, axis=1).max()
        + max(cell_stats.radii.max(), 0)
    )
    min_distances = np.maximum((lower_bounds - projections).min(axis=0) - tolerance, 0)
    candidate_cells = np.flatnonzero(min_distances <= cell_stats.radii).astype(np.int32)
    group_ids = pa.repeat(group["group"][0], len(candidate_cells))
    return pa.table(
        {
            "group": group_ids,
            "cell": candidate_cells,
            "least_distance": min_distances[candidate_cells],
        }
    )


def _top_k_in_shard(group: pa.Table, shard: pa.Table, k: int, n_dims: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = group["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    scores = _exact_inner_products(
        _to_matrix(group["vector"], n_dims), _to_matrix(shard["vector"], n_dims)
    )
    sentinel = np.iinfo(np.int64).min
    scores[query_ids[:, None] == vec_ids] = sentinel

    rows = np.arange(len(query_ids))
    top_ids, top_scores = np.full((2, min(k, len(vec_ids)), len(rows)), sentinel)
    for rank_ids, rank_scores in zip(top_ids, top_scores):
        columns = scores.argmax(axis=1)
        rank_ids[:], rank_scores[:] = vec_ids[columns], scores[rows, columns]
        scores[rows, columns] = sentinel
    is_valid = top_scores != sentinel
    return pa.table(
        {
            "query_id": query_ids[is_valid.nonzero()[1]],
            "vec_id": top_ids[is_valid],
            "score": top_scores[is_valid],
        }
    )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Doubles are much faster than longs, and exact if no sum can reach 2^53."""
    sum_upper_bound = float(np.abs(left).max(initial=0)) * float(
        np.abs(right).sum(axis=1).max(initial=0)
    )
    return (
        left.astype(float) @ right.astype(float).T
        if sum_upper_bound < 2.0**53
        else left @ right.T
    )


def _relative_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the pivot ranking."""
    return (pivots * pivots).sum(axis=1) - 2 * points @ pivots.T


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to `n_dims` columns.

    Truncation is safe because query components beyond the longest data vector would only be multiplied by zero.
    """
    rows, columns = expand_runs(np.asarray(pc.list_value_length(vectors)))
    matrix = np.zeros((len(vectors), max(n_dims, columns.max(initial=0) + 1)), np.int64)
    matrix[rows, columns] = pc.list_flatten(vectors)
    return matrix[:, :n_dims]
