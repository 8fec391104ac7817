"""Connected components by hooking and pointer jumping, which converges in few iterations even on long paths.

Each iteration hooks every component onto its smallest-labelled neighbour, then compresses paths so that every node
points to its root. This repeats until no edge connects two different components.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from skytally.operators.graphs.grouped import Arrays, Graph, apply_per_graph


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (*keys, node, component, size) for undirected edges (*keys, src, dst), labelling by smallest node ID."""
    return apply_per_graph(
        edges,
        keys,
        _label_components,
        {"node": "bigint", "component": "bigint", "size": "bigint"},
    )


def _label_components(graph: Graph) -> Iterator[Arrays]:
    parent = np.arange(len(graph.nodes))
    while not np.array_equal(
        src_root := parent[graph.src], dst_root := parent[graph.dst]
    ):
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    yield {
        "node": graph.nodes,
        "component": graph.nodes[parent],
        "size": np.bincount(parent)[parent],
    }
