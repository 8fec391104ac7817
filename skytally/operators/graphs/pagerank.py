"""Weighted PageRank by power iteration, with one join and one aggregation per iteration.

Teleportation goes through a relay: a virtual node (null) with edges to and from every node. This avoids a global sum
in each iteration, so several iterations can be chained into a linear plan and run as a single job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.plans.joins import broadcast_if_small, join_null_safe
from skytally.plans.lineage import LoopState, staged, materialize

_STEPS_PER_JOB = 8
_MAX_JOBS = 250
# The relay redistributes only this fraction of its score, to prevent oscillation between it and dangling nodes.
_RELAY_FRACTION = 0.5


def pagerank(
    edges: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return (*keys, node, out_weight, score), given edges (*keys, src, dst, weight bigint).

    Each graph's scores sum to 1. A dangling node (one with no outgoing edges) distributes its score over the whole
    graph. Iteration stops when no score changes by more than `tolerance` / 3 times the per-node teleport
    contribution, which bounds the relative error by `tolerance`.
    """
    with staged(edges) as edges:
        endpoints = edges.select(*keys, F.col("src").alias("node"), "weight").union(
            edges.select(*keys, "dst", F.lit(0))
        )
        nodes = endpoints.groupBy(*keys, "node").agg(
            F.sum("weight").alias("out_weight")
        )
        nodes = materialize(
            nodes.join(nodes.groupBy(*keys).agg(F.count("*").alias("n")), list(keys))
        )
        transitions = broadcast_if_small(
            materialize(_build_transitions(edges, nodes, keys, damping))
        )

    is_relay = F.col("node").isNull()
    state = LoopState(edges.sparkSession)
    new_score = F.sum(F.col("score") * F.col("share")).alias("score")
    previous_score = F.sum(
        F.when(F.col("is_memory"), F.col("score")).otherwise(0)
    ).alias("previous")
    teleport = (
        _RELAY_FRACTION * F.sum(F.when(is_relay, F.col("previous"))) / F.count("node")
    )
    not_converged = (
        F.max(F.when(~is_relay, F.abs(F.col("score") - F.col("previous"))))
        > tolerance / 3 * teleport
    )

    scores = nodes.withColumn("score", 1 / F.col("n"))
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            contributions = join_null_safe(
                scores.select(*keys, "node", "score"), transitions, [*keys, "node"]
            )
            scores = contributions.groupBy(*keys, F.col("dst").alias("node")).agg(
                new_score, previous_score
            )
        scores = state.advance(scores)
        if (
            scores.groupBy(*keys)
            .agg(not_converged.alias("is_moving"))
            .filter("is_moving")
            .isEmpty()
        ):
            totals = (
                scores.filter(~is_relay)
                .groupBy(*keys)
                .agg(F.sum("score").alias("total"))
            )
            scored = nodes.join(scores, [*keys, "node"]).join(totals, list(keys))
            return scored.select(
                *keys,
                "node",
                "out_weight",
                (F.col("score") / F.col("total")).alias("score"),
            )
    raise ArithmeticError(
        f"the scores did not converge in {_MAX_JOBS * _STEPS_PER_JOB} steps"
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, keys: Sequence[str], damping: float
) -> DataFrame:
    """Build transition probabilities from `node` to `dst`. One self-loop per node carries its previous score."""

    def transition(node, dst, probability, is_memory: bool = False):
        fields = {
            "node": node,
            "dst": dst,
            "share": probability,
            "is_memory": is_memory,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    node = F.col("node")
    relay = F.lit(None).cast("bigint")
    out_weight = F.col("out_weight")
    edge_transition = transition(
        node, F.col("dst"), damping * F.col("weight") / out_weight
    )
    node_transitions = F.array(
        transition(node, relay, F.when(out_weight > 0, 1 - damping).otherwise(1.0)),
        transition(relay, node, _RELAY_FRACTION / F.col("n")),
        transition(node, node, 0.0, is_memory=True),
    )
    relay_self_loop = transition(relay, relay, 1 - _RELAY_FRACTION, is_memory=True)
    return (
        edges.withColumnRenamed("src", "node")
        .join(nodes, [*keys, "node"])
        .select(*keys, F.inline(F.array(edge_transition)))
        .union(nodes.select(*keys, F.inline(node_transitions)))
        .union(
            nodes.select(*keys)
            .distinct()
            .select(*keys, F.inline(F.array(relay_self_loop)))
        )
    )
