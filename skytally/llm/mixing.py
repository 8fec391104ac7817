"""Resample sources to target weights with integer document copy counts, using pivotal dependent rounding.

All documents in a source have the same expected copy count. The fractional parts are rounded pairwise (Deville and
Tillé, 1998): word mass is shifted between two documents until one count is an integer, which preserves both
expectations and the source total. Each group leaves at most one fractional count, which is passed up a reduction tree.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import text_slices
from skytally.llm.tokens import WHITESPACE_DELIMITED, count_tokens
from skytally.operators.numbering import with_row_number
from skytally.plans.joins import broadcast_if_small, join_null_safe
from skytally.plans.lineage import materialize

MAX_REPEATS = 3
WEIGHT_CYCLE = (5, 2, 1)
FAN_IN = 1024

# The root's last fractional count cannot be paired. Resample while its rounding error exceeds this fraction of the target.
_ROOT_TOLERANCE = 0.001
_MAX_ROOT_ATTEMPTS = 32


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size`, the count of words split on ASCII whitespace (0 for null text).

    Rows with the same id and source, including nulls, are treated as one document and their counts are summed.
    """
    word_counts = docs.select(
        "doc_id", "source", F.arrow_udf(_count_words, "long")("text").alias("size")
    )
    return materialize(
        word_counts.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )


def cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Return `source` and `weight`, assigning weights round-robin to sources sorted by code point, nulls last."""
    ranked = with_row_number(
        sizes.select("source").distinct(),
        [],
        [F.col("source").asc_nulls_last()],
        "rank",
    )
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


def source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Return each source's `n_docs`, `source_size` and `target`, its weighted allocation of `share` times all words.

    Targets are capped at `max_repeats` times the source size, and the excess is redistributed by weight. Null is
    treated as a regular source. Sources without a positive weight get a zero target, and duplicate weights are summed.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_null_safe(totals, weights, ["source"], "left").fillna({"weight": 0.0})
    )

    max_target = (max_repeats * F.col("source_size")).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > max_target
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_words_per_weight = sources.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_target)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def plan_mix(
    sizes: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    fan_in: int = FAN_IN,
    unbiased: bool = False,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` (sampled words), `source` and `copies` per document.

    `copies` is target / source_size, rounded down or up, and 0 for a document with no words. A source's sampled word
    count is within half a document of its target. The result depends only on the rows and the seed, not on row
    order or partitioning. Each tree node holds about `fan_in` documents, regardless of source size.

    To stay that close to the target, each source's root keeps the best of several samples, which can bias the count
    of a document that makes up much of its source. With `unbiased`, the root samples once and rounds the last fraction
    stochastically: expected copy counts are then exact, but a source may miss its target by up to a whole document.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    n_leaves = F.ceil(F.col("n_docs") / fan_in)
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    doc_hash = F.xxhash64("doc_id", "source", F.lit(seed))
    docs = join_null_safe(sizes, broadcast_if_small(targets), ["source"])
    docs = docs.withColumns(
        {"copies": sampling_rate, "draw": doc_hash, "node": F.pmod(doc_hash, n_leaves)}
    ).drop("n_docs")

    # Reserve one leaf for the root, so its short documents can absorb the rounding residuals of long ones.
    reserved_leaf = docs.filter("node = 0")
    pending = docs.filter("node > 0")
    rounded_dfs = []
    level_width = targets.select(F.max(n_leaves)).first()[0] or 1
    while level_width > 1:
        level = materialize(
            pending.groupBy("source", "node").applyInArrow(_round_node, docs.schema)
        )
        rounded_dfs.append(level.filter("copies = floor(copies)"))
        pending = level.filter("copies != floor(copies)").withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        level_width = -(-level_width // fan_in)
    round_root = _round_root_unbiased if unbiased else _round_root
    rounded_dfs.append(
        pending.unionByName(reserved_leaf)
        .groupBy("source")
        .applyInArrow(round_root, docs.schema)
    )

    plan = reduce(DataFrame.unionByName, rounded_dfs).withColumn(
        "copies", F.col("copies").cast("long")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its planned copy count, adding or replacing a 1-based `copy` column."""
    copy_counts = materialize(
        plan.filter("copies > 0").select(
            "doc_id", "source", F.col("copies").alias("copy")
        )
    )
    # The plan grows with the corpus, so never broadcast it.
    joined = join_null_safe(
        docs.drop("copy"), copy_counts.hint("merge"), ["doc_id", "source"]
    )
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))


def pivotal_rounding(
    values: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one value, preserving each value's expectation and the size-weighted sum."""
    integer_parts = np.floor(values)
    masses, sizes = ((values - integer_parts) * sizes).tolist(), np.maximum(
        sizes, 1
    ).tolist()
    pivot = None
    for current, uniform_sample in zip(
        np.flatnonzero(masses).tolist(), rng.random(len(masses)).tolist()
    ):
        if pivot is None:
            pivot = current
            continue
        total = masses[pivot] + masses[current]
        pivot_max = min(total, sizes[pivot])
        current_max = min(total, sizes[current])
        gain = pivot_max - masses[pivot]
        loss = current_max - masses[current]
        if uniform_sample * (gain + loss) < loss:
            masses[pivot], masses[current] = pivot_max, total - pivot_max
        else:
            masses[pivot], masses[current] = total - current_max, current_max
        pivot = next(
            (index for index in (pivot, current) if 0 < masses[index] < sizes[index]),
            None,
        )
    return integer_parts + np.clip(np.divide(masses, sizes), 0, 1)


def _round_node(node: pa.Table) -> pa.Table:
    node, rng = _prepare_node(node)
    return _with_copies(node, _sample_copies(node, rng))


def _round_root_unbiased(node: pa.Table) -> pa.Table:
    node, rng = _prepare_node(node)
    integer_parts, fractional_parts = np.divmod(_sample_copies(node, rng), 1)
    return _with_copies(node, integer_parts + (rng.random() < fractional_parts))


def _round_root(node: pa.Table) -> pa.Table:
    node, rng = _prepare_node(node)
    attempts = []
    for _ in range(_MAX_ROOT_ATTEMPTS):
        copies = _sample_copies(node, rng)
        attempts.append(
            (abs((copies.round() - copies) @ node["size"].to_numpy()), copies.round())
        )
        if attempts[-1][0] <= _ROOT_TOLERANCE * node["target"][0].as_py():
            break
    return _with_copies(node, min(attempts, key=lambda attempt: attempt[0])[1])


def _prepare_node(node: pa.Table) -> tuple[pa.Table, np.random.Generator]:
    """Return the node sorted by descending document size, and an RNG seeded from its document hashes."""
    node = node.sort_by([("size", "descending"), ("draw", "ascending")])
    return node, np.random.default_rng(node["draw"].to_numpy().view(np.uint64).sum())


def _sample_copies(node: pa.Table, rng: np.random.Generator) -> np.ndarray:
    return pivotal_rounding(node["copies"].to_numpy(), node["size"].to_numpy(), rng)


def _with_copies(node: pa.Table, copies: np.ndarray) -> pa.Table:
    return node.set_column(
        node.schema.get_field_index("copies"), "copies", pa.array(copies)
    )


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for row_slice in text_slices(texts):
        counts[row_slice] = count_tokens(texts[row_slice], WHITESPACE_DELIMITED)
    return pa.array(counts)
