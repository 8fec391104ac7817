"""k-means on standardized features, with many restarts for the price of one.

A single run often ends in a poor local optimum, and every restart in MLlib costs dozens of jobs. Here each pass over
the points serves all restarts at once, both while they are seeded by k-means++ and during Lloyd's steps.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.plans.lineage import checkpoint

RESTARTS = 30

_MAX_STEPS = 1000
# The fit ends when the best restart's centres rest and no other restart still gains this share of its cost.
_RESTING_DISTANCE = 1e-4
_NEGLIGIBLE_GAIN = 1e-3


def assign_clusters(
    rows: DataFrame, row_id: str, features: Mapping[str, Column], k: int, seed: int = 0
) -> DataFrame:
    """Add `cluster_id`, from 0 to k - 1. No cluster is empty; there are fewer only with fewer distinct points.

    Every restart sees every point. A fit that does not converge raises an `ArithmeticError`.
    """
    axes = list(features)
    points, n_points = _standardize(checkpoint(rows.withColumns(dict(features))), axes)
    if not n_points:
        return rows.withColumn("cluster_id", F.lit(0))
    centres = _fit_best_centroids(
        points.select(axes),
        _init_centroids(points.select(row_id, F.array(*axes)), k, seed),
    )
    return points.select(
        *rows.columns, _nearest_centroid(axes, centres).alias("cluster_id")
    )


def _standardize(points: DataFrame, axes: list[str]) -> tuple[DataFrame, int]:
    """The points with every axis at mean 0 and variance 1, or at 0 if it is constant, and their number."""
    statistics = (
        F.struct(F.avg(axis), F.stddev_pop(axis), F.min(axis) < F.max(axis))
        for axis in axes
    )
    n_points, *of_axes = points.agg(F.count("*"), *statistics).first()
    scaled = {
        axis: (F.col(axis) - mean) / deviation if varies else F.lit(0.0)
        for axis, (mean, deviation, varies) in zip(axes, of_axes)
    }
    return points.withColumns(scaled), n_points


def _init_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Each restart's first centres. The next one is drawn in proportion to the squared distance from those before.

    A draw is a race of exponential waiting times, which takes one aggregation and no running total.
    """

    def squared_distance(centre: Column) -> Column:
        return F.aggregate(
            F.zip_with("point", centre, lambda x, at: (x - at) ** 2),
            F.lit(0.0),
            lambda a, b: a + b,
        )

    seeds: list[list[list[float]]] = [[] for _ in range(RESTARTS)]
    for number in range(k):
        chosen = F.from_json(F.lit(str(seeds)), "array<array<array<double>>>")
        entrants = points.toDF("id", "point").select(
            "*", F.posexplode(chosen).alias("restart", "centres")
        )
        pull = F.coalesce(
            F.array_min(F.transform("centres", squared_distance)), F.lit(1.0)
        )
        lot = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.lit(number), "restart", "id"), 12
            )
            + 1
        ) / 2.0**52
        winners = (
            entrants.filter(pull > 0)
            .groupBy("restart")
            .agg(F.min_by("point", -F.ln(lot) / pull))
        )
        for restart, point in winners.collect():
            seeds[restart].append(point)
    return np.array(seeds)


def _fit_best_centroids(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Lloyd's steps for all restarts, then the centres of the cheapest one without an empty cluster."""
    earlier_costs = np.full(len(centres), np.inf)
    for _ in range(_MAX_STEPS):
        partial_sums = points.mapInArrow(
            partial(_compute_cluster_sums, centres), "place bigint, total double"
        )
        totals = np.array(sorted(partial_sums.groupBy("place").sum("total").collect()))[
            :, 1
        ]
        sizes, squares, sums = np.split(
            totals.reshape(*centres.shape[:2], -1), [1, 2], axis=2
        )
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        costs = squares.sum(axis=(1, 2))
        best = np.where(sizes.all(axis=(1, 2)), costs, np.inf).argmin()
        rests = (
            sizes[best].all()
            and np.abs(means[best] - centres[best]).max() <= _RESTING_DISTANCE
        )
        if rests and (earlier_costs - costs <= _NEGLIGIBLE_GAIN * costs).all():
            return centres[best]
        centres, earlier_costs = means, costs
    raise ArithmeticError(f"the clusters did not converge in {_MAX_STEPS} steps")


def _compute_cluster_sums(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per restart and cluster, flattened: a task's number of points, their squared distances and their sum."""
    totals = np.zeros((*centres.shape[:2], 2 + centres.shape[2]))
    for batch in batches:
        points = np.column_stack(batch.columns)
        for own_centres, own_totals in zip(centres, totals):
            distances = ((points[:, None] - own_centres) ** 2).sum(axis=2)
            terms = np.column_stack(
                [np.ones(len(points)), distances.min(axis=1), points]
            )
            np.add.at(own_totals, distances.argmin(axis=1), terms)
    yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})


def _nearest_centroid(axes: list[str], centres: np.ndarray) -> Column:
    to_centres = (
        sum((F.col(axis) - at) ** 2 for axis, at in zip(axes, centre))
        for centre in centres.tolist()
    )
    distances = F.array(*to_centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
