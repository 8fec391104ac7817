"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

Buckets are never expanded into pairs. Buckets with the same minimum id form a candidate group, whose texts are sent
once to a single task for verification. Groups too large for one task are hash-partitioned into blocks in two passes,
which connects large sets of duplicates in linear time. Among the documents still disconnected, an exact bound prunes
those that only share boilerplate, and the rest are compared with every block of their groups, so no match within a
bucket is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import list_array, split_batches, is_run_start, rebatch_by_key
from skytally.llm.components import connected_components
from skytally.llm.similarity import SimilarityConfig, cluster_similar_rows
from skytally.llm.sketches import band_buckets, shingle_sets, similarity_sketches
from skytally.llm.tables import select_texts_with_id, find_exact_duplicates, text_digest
from skytally.llm.tokens import Hashes
from skytally.plans.joins import (
    broadcast_if_few,
    broadcast_if_small,
    prepare_for_skew_join,
)
from skytally.plans.lineage import staged, materialize

BLOCK_SHINGLES = 1_000_000

# Per-document overhead added to the shingle count, which limits the number of very short documents in a block.
_DOCUMENT_WEIGHT = 100


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Text is split on ASCII whitespace and A-Z is lowercased. `component_id` is the minimum id in the connected
    component, and the document with that id is `kept`. A text shorter than a shingle counts as one shingle; a null
    text or one with no words has none and matches nothing. Rows with a null id are dropped, rows with the same id
    share a cluster, and other columns are ignored. `block_shingles` limits task size and never affects the result.
    """
    texts = select_texts_with_id(docs)
    schema = "doc_id long, digest binary, n_shingles long, buckets array<long>"
    sketches = materialize(
        texts.withColumn("digest", text_digest()).mapInArrow(
            partial(_sketch_documents, similarity), schema
        )
    )
    exact_duplicates = broadcast_if_small(
        materialize(find_exact_duplicates(sketches.filter("n_shingles > 0")))
    )

    with staged(
        _find_candidate_groups(sketches.join(exact_duplicates, "doc_id", "left_anti"))
    ) as members:
        oversized_groups = materialize(
            members.groupBy("group")
            .agg(_n_blocks(block_shingles).alias("n_blocks"))
            .filter("n_blocks > 1")
        )
        roots = connected_components(
            _links(
                _first_blocks(members, oversized_groups, block_shingles),
                texts,
                similarity,
            )
        )
        if not oversized_groups.isEmpty():
            candidates = _find_cross_component_candidates(
                members.join(oversized_groups, "group", "left_semi"),
                roots,
                texts,
                similarity,
            )
            roots = connected_components(
                roots.union(
                    _links(
                        _build_comparison_blocks(candidates, block_shingles),
                        texts,
                        similarity,
                    )
                )
            )

    doc_nodes = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
        "node", F.coalesce("first_id", "doc_id")
    )
    component = F.coalesce("root", "node")
    return doc_nodes.join(broadcast_if_small(roots), "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the minimum id per cluster. All rows with a null id are kept."""
    clusters = cluster_near_duplicates(docs, similarity)
    id_stats = clusters.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(id_stats.filter("NOT kept OR n_rows > 1"))
    deduplicated = docs.join(broadcast_if_few(duplicate_ids), "doc_id", "left_anti")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        repeated_rows = docs.join(repeated_ids, "doc_id", "left_semi")
        canonical_rows = repeated_rows.groupBy("doc_id").agg(
            F.min_by(F.struct("*"), F.struct("text")).alias("row")
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row.*"))
    return deduplicated.select(docs.columns)


def _sketch_documents(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
        has_words = doc_shingles.counts > 0
        sketches = similarity_sketches(
            doc_shingles, similarity.n_bands * similarity.band_size
        )[has_words]
        buckets = list_array(
            band_buckets(sketches, similarity.n_bands).ravel(),
            has_words * similarity.n_bands,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "n_shingles": doc_shingles.counts,
                "buckets": buckets,
            }
        )


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    members = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("group"), F.count("*").alias("size")
    )
    candidates = members.join(
        prepare_for_skew_join(buckets.filter("size > 1")), "bucket"
    )
    return candidates.select("group", "doc_id", "n_shingles").distinct()


def _n_blocks(block_shingles: int, condition: Column | bool = True) -> Column:
    return F.ceil(
        F.sum(F.when(F.lit(condition), F.col("n_shingles") + _DOCUMENT_WEIGHT))
        / block_shingles
    )


def _first_blocks(
    members: DataFrame, oversized_groups: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign one block per small group, and hash-partition oversized groups twice so each block overlaps many others.

    A large set of duplicates creates an oversized group in nearly every band. Each pass assigns a document to only
    one of those groups, chosen by hash.
    """
    members = members.join(broadcast_if_small(oversized_groups), "group", "left")
    small_group_blocks = members.filter("n_blocks IS NULL").select(
        F.xxhash64("group").alias("block"), "doc_id"
    )
    assignments = members.filter("n_blocks IS NOT NULL").withColumn(
        "deal", F.explode(F.lit([0, 1]))
    )
    sampled_group = F.min_by("group", F.xxhash64("doc_id", "deal", "group")).alias(
        "group"
    )
    assignments = assignments.groupBy("doc_id", "n_shingles", "deal").agg(sampled_group)
    block_counts = assignments.groupBy("group", "deal").agg(
        _n_blocks(block_shingles).alias("n_blocks")
    )
    assignments = assignments.join(
        prepare_for_skew_join(block_counts), ["group", "deal"]
    )
    salt = F.pmod(F.xxhash64("group", "deal", "doc_id"), "n_blocks")
    return small_group_blocks.union(
        assignments.select(F.xxhash64("group", "deal", salt), "doc_id")
    )


def _find_cross_component_candidates(
    members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that could still match another component, with `seeks` marking the probe side.

    A shingle exclusive to one component adds to the union of a cross-component pair but never to its intersection.
    Every cross-component edge has an endpoint outside the group's largest component, so only those members are probes.
    """
    labeled = members.join(
        broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left"
    )
    labeled = labeled.withColumn("component", F.coalesce("root", "doc_id"))
    member_docs = materialize(labeled.select("doc_id", "component").distinct())
    member_docs = texts.join(broadcast_if_small(member_docs), "doc_id").distinct()
    labeled = labeled.join(
        _count_exclusive_shingles(member_docs, similarity.shingle_words),
        "doc_id",
        "left",
    )
    n_shared = F.col("n_shingles") - F.col("n_private")
    labeled = materialize(
        labeled.fillna({"n_private": 0}).filter(
            similarity.is_reached(n_shared, F.col("n_shingles"))
        )
    )

    component_stats = labeled.groupBy("group", "component").agg(
        F.count("*").alias("size"), F.min("n_private").alias("least")
    )
    largest_component = F.max(F.struct("size", "component"))["component"]
    group_stats = component_stats.groupBy("group").agg(
        largest_component.alias("largest"), F.min("least").alias("least")
    )
    can_reach_threshold = similarity.is_reached(
        n_shared, F.col("n_shingles") + F.col("least")
    )
    candidates = labeled.join(prepare_for_skew_join(group_stats), "group").filter(
        can_reach_threshold
    )
    return materialize(
        candidates.selectExpr(
            "group", "doc_id", "n_shingles", "component != largest AS seeks"
        )
    )


def _build_comparison_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Build a grid of blocks per group, pairing every partition of the probes with every partition of all candidates."""
    grid_dims = _n_blocks(block_shingles, F.col("seeks")).alias("n_rows"), _n_blocks(
        block_shingles
    ).alias("n_columns")
    grid_df = candidates.join(
        prepare_for_skew_join(
            candidates.groupBy("group").agg(*grid_dims).filter("n_rows > 0")
        ),
        "group",
    )

    def assign_blocks(
        members: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        members = members.withColumn(
            hash_axis, F.pmod(F.xxhash64("doc_id"), f"n_{hash_axis}s")
        )
        members = members.withColumn(
            replication_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replication_axis}s") - 1)),
        )
        return members.select(
            F.xxhash64("group", "row", "column").alias("block"), "doc_id"
        )

    return (
        assign_blocks(grid_df.filter("seeks"), "row", "column")
        .union(assign_blocks(grid_df, "column", "row"))
        .distinct()
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return `n_private`, the number of each document's shingles that are exclusive to its component.

    Counts the shingles that are exclusive within a batch, then subtracts those another component has in other batches.
    """
    schema = "shingle long, lowest long, highest long, doc_ids array<long>"
    postings = materialize(
        texts.mapInArrow(partial(_build_shingle_postings, shingle_words), schema)
    )
    shingles = postings.groupBy("shingle").agg(
        (F.min("lowest") < F.max("highest")).alias("is_shared")
    )
    batch_exclusive = postings.filter("lowest = highest")
    false_positives = batch_exclusive.join(
        shingles.filter("is_shared"), "shingle", "left_semi"
    )
    deltas = batch_exclusive.withColumn("vote", F.lit(1)).unionByName(
        false_positives.withColumn("vote", F.lit(-1))
    )
    deltas = deltas.select(F.explode("doc_ids").alias("doc_id"), "vote")
    return deltas.groupBy("doc_id").agg(F.sum("vote").alias("n_private"))


def _build_shingle_postings(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per shingle and batch, with its min and max component ids and, if those are equal, its document ids."""
    for batch in split_batches(batches):
        doc_shingles = shingle_sets(batch["text"], shingle_words)
        order = np.argsort(doc_shingles.values)
        shingles = doc_shingles.values[order].view(np.int64)
        rows = doc_shingles.rows[order]
        starts = np.flatnonzero(is_run_start(shingles))
        components = batch["component"].to_numpy()[rows]
        min_component = np.minimum.reduceat(components, starts)
        max_component = np.maximum.reduceat(components, starts)
        counts = np.diff(starts, append=len(rows))
        is_exclusive = min_component == max_component
        doc_ids = list_array(
            batch["doc_id"].take(rows[np.repeat(is_exclusive, counts)]),
            counts * is_exclusive,
        )
        yield pa.record_batch(
            {
                "shingle": shingles[starts],
                "lowest": min_component,
                "highest": max_component,
                "doc_ids": doc_ids,
            }
        )


def _links(
    blocks: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each block and return edges from cluster members to their cluster's minimum id.

    Block sizes count each id once, so duplicate rows are removed before the shuffle.
    """
    block_texts = texts.join(broadcast_if_small(materialize(blocks)), "doc_id")
    block_texts = block_texts.groupBy("block").agg(
        F.collect_set(F.struct("doc_id", "text")).alias("members")
    )
    block_texts = block_texts.select("block", F.inline("members"))
    return block_texts.mapInArrow(
        partial(_verify_blocks, similarity), "node long, root long"
    )


def _verify_blocks(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(split_batches(batches), "block"):
        doc_ids, (values, offsets) = batch["doc_id"].to_numpy(), shingle_sets(
            batch["text"], similarity.shingle_words
        )
        roots = doc_ids.copy()
        for start, end in pairwise(
            [
                *np.flatnonzero(is_run_start(batch["block"].to_numpy())).tolist(),
                len(batch),
            ]
        ):
            doc_shingles = Hashes(
                values[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            for cluster_rows in cluster_similar_rows(
                doc_shingles, batch["text"][start:end], similarity
            ):
                roots[start:end][cluster_rows] = doc_ids[start:end][cluster_rows].min()
        yield pa.record_batch({"node": doc_ids, "root": roots}).filter(roots < doc_ids)
