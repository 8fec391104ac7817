"""Random forests stored as a flat node table and traversed by a small SQL expression, to score array elements."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

N_TREES = 25
MAX_DEPTH = 10

_MIN_SAMPLES_LEAF = 3
_MAX_FEATURES_FRACTION = 0.4


class Node(NamedTuple):
    """A decision tree node. Its left child (feature <= threshold) is the next node; its right child is at `above`.

    A leaf points to itself. `share` is the fraction of positive labels among the node's training samples.
    """

    feature: int
    threshold: float
    above: int
    share: float


class Forest(NamedTuple):
    """The nodes of all trees in depth-first order, and the index of each tree's root."""

    nodes: list[Node]
    roots: list[int]

    def score(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""
        split_features, thresholds, right_children, probabilities = map(
            _array_literal, zip(*self.nodes), (np.int32, float, np.int32, float)
        )

        def descend(node: Column, _depth: Column) -> Column:
            return F.when(
                features[split_features[node]] <= thresholds[node], node + 1
            ).otherwise(right_children[node])

        def add_tree_score(total: Column, root: Column) -> Column:
            return (
                total
                + probabilities[
                    F.aggregate(F.sequence(F.lit(1), F.lit(MAX_DEPTH)), root, descend)
                ]
            )

        return F.aggregate(
            _array_literal(self.roots, np.int32), F.lit(0.0), add_tree_score
        ) / len(self.roots)


def train_forest(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Forest:
    """Train each tree on a bootstrap sample of the rows. With no training data, the forest always scores 1."""
    if not len(labels):
        return Forest([Node(0, -np.inf, 0, 1.0)], [0])
    rng = np.random.default_rng(seed)
    forest = Forest([], [])

    def build_subtree(rows: np.ndarray, depth: int) -> None:
        node_index = len(forest.nodes)
        probability = round(labels[rows].mean(), 3)
        forest.nodes.append(Node(0, -np.inf, node_index, probability))
        if (
            depth < MAX_DEPTH
            and np.ptp(labels[rows])
            and (split := _find_best_split(features[rows], labels[rows], rng))
        ):
            left_mask = features[rows, split[0]] <= split[1]
            build_subtree(rows[left_mask], depth + 1)
            forest.nodes[node_index] = Node(*split, len(forest.nodes), probability)
            build_subtree(rows[~left_mask], depth + 1)

    for _ in range(N_TREES):
        forest.roots.append(len(forest.nodes))
        build_subtree(rng.integers(len(labels), size=len(labels)), 0)
    return forest


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[int, float] | None:
    """Find the feature and threshold with the lowest Gini impurity in a random subset of non-constant features."""
    n_left = np.arange(1, len(labels))
    n_right, splits = len(labels) - n_left, []
    candidate_features = rng.permutation(np.flatnonzero(np.ptp(features, axis=0)))
    for feature in candidate_features[
        : int(np.ceil(_MAX_FEATURES_FRACTION * features.shape[1]))
    ]:
        order = np.argsort(features[:, feature])
        values = features[order, feature]
        positives_left = np.cumsum(labels[order])[:-1]
        purity = (
            positives_left**2 / n_left + (labels.sum() - positives_left) ** 2 / n_right
        )
        purity[
            (values[:-1] == values[1:])
            | (np.minimum(n_left, n_right) < _MIN_SAMPLES_LEAF)
        ] = 0
        if purity[best_index := purity.argmax()]:
            splits.append(
                (
                    purity[best_index],
                    feature,
                    values[best_index : best_index + 2].mean(),
                )
            )
    return max(splits)[1:] if splits else None


def _array_literal(values, kind: type) -> Column:
    """Build a single array literal. Given a Python list, Spark would create one expression per value."""
    return F.lit(np.array(values, kind))
