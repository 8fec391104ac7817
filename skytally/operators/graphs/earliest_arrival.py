"""Earliest-arrival search on a temporal graph, where an edge is usable only if reached before its departure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.plans.lineage import LoopState, materialize


def earliest_arrival(
    edges: DataFrame, keys: Sequence[str], start: int | None, change_time: int
) -> DataFrame:
    """Return (*keys, node, arrival) for each node reachable from `start`, given edges (*keys, src, dst, leaves, lands).

    A trip may begin at any time. Each subsequent edge must depart at least `change_time` after the previous arrival.
    The timetable grows with traffic, so it stays distributed and is joined with the nodes improved in each iteration.
    """
    edges = materialize(edges.filter(F.col("dst") != start))
    join_keys = [*keys, "node"]

    def min_arrival_by_node(usable_edges: DataFrame) -> DataFrame:
        return usable_edges.groupBy(*keys, F.col("dst").alias("node")).agg(
            F.min("lands").alias("offer")
        )

    direct = min_arrival_by_node(edges.filter(F.col("src") == start))
    state = LoopState(edges.sparkSession)
    best = state.advance(
        direct.select(
            *join_keys, F.col("offer").alias("arrival"), F.lit(True).alias("improved")
        )
    )
    while not (frontier := best.filter("improved")).isEmpty():
        outgoing_edges = edges.withColumnRenamed("src", "node").join(
            frontier, join_keys
        )
        candidates = min_arrival_by_node(
            outgoing_edges.filter(F.col("arrival") + change_time <= F.col("leaves"))
        )
        arrival = F.least("arrival", "offer")
        improved = ~arrival.eqNullSafe(F.col("arrival"))
        best = state.advance(
            best.join(candidates, join_keys, "full").select(
                *join_keys, arrival.alias("arrival"), improved.alias("improved")
            )
        )
    return best.drop("improved")
