"""Text quality classifier: a small calibrated neural network over pooled random-indexing word vectors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import matrix_to_list_array, split_batches
from skytally.llm.network import Network, fit_network
from skytally.llm.random_indexing import (
    N_FEATURES,
    SLOT_BITS,
    learn_word_vectors,
    pool_word_vectors,
)
from skytally.plans.partitions import repartition_if_small

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Broadcast word vectors (8 MB by default) and the network trained on their pooled features."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null text is scored as an empty string."""

        def score_texts(texts: pa.Array) -> pa.Array:
            # Round off floating-point noise in the matrix product, which varies with how rows are batched.
            return pa.array(
                self.network.probabilities(
                    pool_word_vectors(texts, self.vectors.value)
                ).round(9)
            )

        return F.arrow_udf(score_texts, "double")(text)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
    slot_bits: int = SLOT_BITS,
) -> QualityModel:
    """Learn word vectors from all texts, then train the network on at most `max_training_rows` labelled texts.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). The id is only used for joining and sampling; scores
    depend on the text alone. Other label values, null ids and labels with no matching document are ignored, and an
    id with conflicting labels is treated as bad. If either class is missing, all texts get the same score.
    Words are hashed into `2 ** slot_bits` vectors; each extra bit halves collisions and doubles memory use.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"), ["doc_id"])
    vectors = docs.sparkSession.sparkContext.broadcast(
        learn_word_vectors(texts, slot_bits)
    )

    label = F.min("quality").cast("int").alias("label")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(label)
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = (
        valid_labels.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_training_rows)
    )
    examples = texts.join(F.broadcast(sample), "doc_id").mapInArrow(
        partial(_embed_examples, vectors), "draw long, label int, features array<float>"
    )
    features, train_labels = _collect_training_data(
        examples.groupBy("draw", "label").agg(F.min("features").alias("features"))
    )
    pa.default_memory_pool().release_unused()
    return QualityModel(vectors, fit_network(features, train_labels, seed))


def _collect_training_data(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels to the driver, sorted by `draw`. The data is copied only to reorder it."""
    table = examples.toArrow()
    order = np.argsort(table["draw"].to_numpy())
    features = np.empty((len(table), N_FEATURES), np.float32)
    for position, row in zip(np.argsort(order), table["features"]):
        features[position] = row.values
    return features, table["label"].to_numpy()[order]


def _embed_examples(
    vectors: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.select(["draw", "label"]).append_column(
            "features",
            matrix_to_list_array(pool_word_vectors(batch["text"], vectors.value)),
        )
