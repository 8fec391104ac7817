"""Process many small graphs in parallel, with each task handling one graph at a time.

Intended for graphs whose size is bounded regardless of data volume, such as distinct airport pairs.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.schema import to_ddl

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Graph:
    """An in-memory graph. Edge i goes from `nodes[src[i]]` to `nodes[dst[i]]`; `nodes` is sorted."""

    nodes: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    edges: pa.Table


def apply_per_graph(
    edges: DataFrame,
    keys: Sequence[str],
    algorithm: Callable[[Graph], Iterator[Arrays]],
    schema: Mapping[str, str],
) -> DataFrame:
    """Apply `algorithm` to each graph in edges (*keys, src, dst, ...). It must yield batches matching `schema`."""

    def process_graph(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        endpoints = np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        for result in algorithm(Graph(nodes, *np.split(node_indices, 2), table)):
            n_rows = len(next(iter(result.values())))
            yield pa.record_batch(
                {name: pa.repeat(value, n_rows) for name, value in zip(keys, key)}
                | result
            )

    # Set the partition count explicitly, because even a small edge list can be expensive to process.
    partitioned = edges.repartition(
        edges.sparkSession.sparkContext.defaultParallelism, *keys
    )
    return partitioned.groupBy(*keys).applyInArrow(
        process_graph, to_ddl({**dict(edges.select(*keys).dtypes), **schema})
    )
