"""Breadth-first search from every node."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.graphs.grouped import Arrays, Graph, apply_per_graph

SOURCE_BLOCKS = 16


def fewest_hops(
    edges: DataFrame, keys: Sequence[str], n_blocks: int = SOURCE_BLOCKS
) -> DataFrame:
    """Return (*keys, source, node, hops, distance) for all reachable pairs, given edges (*keys, src, dst, length).

    `distance` is the minimum total length among the paths with the fewest hops. Edges are directed and must contain
    no duplicates or self-loops. Each graph's source nodes are searched in `n_blocks` independent blocks, with the
    edges replicated to every block.
    """
    output_schema = {
        "source": "bigint",
        "node": "bigint",
        "hops": "int",
        "distance": "double",
    }
    replicated = edges.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return apply_per_graph(
        replicated, [*keys, "block"], partial(_search_block, n_blocks), output_schema
    ).drop("block")


def _search_block(n_blocks: int, graph: Graph) -> Iterator[Arrays]:
    n_nodes = len(graph.nodes)
    lengths = graph.edges["length"].to_numpy()
    for source in np.unique(graph.src)[graph.edges["block"][0].as_py() :: n_blocks]:
        hops = np.full(n_nodes, -1, dtype=np.int32)
        distance = np.full(n_nodes, np.inf)
        hops[source], distance[source], level = 0, 0, 0
        remaining_edges = np.flatnonzero(graph.dst != source)
        while len(
            frontier := remaining_edges[hops[graph.src[remaining_edges]] == level]
        ):
            level += 1
            hops[graph.dst[frontier]] = level
            np.minimum.at(
                distance,
                graph.dst[frontier],
                distance[graph.src[frontier]] + lengths[frontier],
            )
            remaining_edges = remaining_edges[hops[graph.dst[remaining_edges]] < 0]
        reached = hops > 0
        yield {
            "source": np.full(reached.sum(), graph.nodes[source]),
            "node": graph.nodes[reached],
            "hops": hops[reached],
            "distance": distance[reached],
        }
