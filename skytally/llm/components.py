"""Distributed connected components over an edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.plans.lineage import LoopState

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` in an edge list to its `root`, the smallest ID in its connected component.

    Two steps alternate until the graph is a set of disjoint stars (Kiveris et al., "Connected Components in MapReduce
    and Beyond"): each task contracts its partition to stars, then every edge is repointed to its root's parent.
    Edges are partitioned round-robin at first and then by their larger endpoint, so a giant component is never
    shuffled into a single task.
    """
    state = LoopState(edges.sparkSession)
    endpoint_cols = edges.columns
    edges = state.advance(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
    )
    partition_cols = []
    n_tasks = edges.count() // links_per_task + 1
    while True:
        stars = state.advance(
            edges.repartition(n_tasks, *partition_cols).mapInArrow(
                _contract_edges, "node long, root long"
            )
        )
        if _are_disjoint(stars):
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        edges = stars.join(parents, "root", "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )
        partition_cols = ["node"]


def _are_disjoint(stars: DataFrame) -> bool:
    """Return whether the stars are disjoint, meaning that every leaf has degree 1."""
    endpoints = stars.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").count() == 0


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    node_ids, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    is_leaf = roots != np.arange(len(node_ids))
    yield pa.record_batch({"node": node_ids[is_leaf], "root": node_ids[roots[is_leaf]]})
