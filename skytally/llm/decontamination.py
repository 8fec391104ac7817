"""Detect benchmark contamination, including fragmented or reordered items, using greedy string tiling.

Every tile starts with a seed: an n-gram of `min_match` tokens shared by both texts. Documents and items are joined on
their seeds, and only pairs whose seeds could meet the coverage threshold, or that share a long match, are tiled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import expand_runs, split_batches
from skytally.llm.tables import select_texts_with_id
from skytally.llm.tiling import Tile, greedy_tiles
from skytally.llm.tokens import ALPHANUMERIC, Hashes, hash_tokens, hash_windows
from skytally.plans.joins import (
    broadcast_if_few,
    broadcast_if_small,
    prepare_for_skew_join,
)
from skytally.plans.lineage import staged, materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
# A match of this many consecutive tokens counts as contamination regardless of coverage.
LONG_MATCH = 13

# The Bloom filter applied before the join has 2^21 64-bit words (16 MB), regardless of benchmark size.
_FILTER_INDEX_BITS = 21
# Seeds that occur more often than this in the benchmark are treated as boilerplate, such as a common instruction.
_COMMON_SEED_COUNT = 16
_TILE_TYPE = pa.struct([(name, pa.int32()) for name in Tile._fields])
_SEED_SCHEMA = "item long, n_tokens long, width long, position long, seed long"
_OVERLAP_SCHEMA = "doc_id long, item_id long, coverage double, tiles array<struct<item_start: int, doc_start: int, length: int>>"


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    long_match: int = LONG_MATCH,
) -> DataFrame:
    """Return document-item pairs whose tiles cover `min_coverage` of the item or include a `long_match`-token match.

    The output columns are `doc_id`, `item_id`, `coverage` and `tiles`, with zero-based token offsets. Tokens are
    lowercased alphanumeric runs. Null texts and texts with fewer than `min_match` tokens never match. Items are
    deduplicated by text, keeping the smallest ID. Documents with a null ID are dropped, duplicate document rows
    produce duplicate results, and other columns are ignored.
    """
    texts = select_texts_with_id(docs)
    items = benchmark.groupBy("text").agg(
        F.min(F.col("item_id").cast("long")).alias("item_id")
    )
    items = materialize(items.withColumn("item", F.xxhash64("text")))
    long_match = max(long_match, min_match)
    ngram_sizes = {min_match, long_match}
    item_seeds = items.mapInArrow(
        partial(_extract_item_seeds, ngram_sizes), _SEED_SCHEMA
    )
    with staged(item_seeds) as item_seeds:
        doc_seeds = texts.mapInArrow(
            partial(
                _extract_document_seeds, ngram_sizes, _build_bloom_filter(item_seeds)
            ),
            "doc_id long, seed long",
        )
        candidates = materialize(
            _find_candidate_pairs(
                doc_seeds, item_seeds, min_match, min_coverage, long_match
            )
        )
    item_texts = broadcast_if_small(items.withColumnRenamed("text", "item_text"))
    candidate_texts = texts.join(broadcast_if_few(candidates), "doc_id").join(
        item_texts, "item"
    )
    is_contaminated = (F.col("coverage") >= min_coverage) | (
        F.array_max("tiles.length") >= long_match
    )
    return candidate_texts.mapInArrow(
        partial(_tile_pairs, min_match), _OVERLAP_SCHEMA
    ).filter(is_contaminated)


def flag_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match's item ID, coverage and tiles per row of `docs`.

    The best match is the item with the highest coverage, with ties broken by the smallest item ID. Uncontaminated
    documents have a null item ID, null tiles and a coverage of 0.
    """
    best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "tiles"))
    doc_matches = overlaps.groupBy("doc_id").agg(
        F.size(F.collect_set("item_id")).alias("n_items"), best_match.alias("best")
    )
    flagged = docs.select("doc_id").join(doc_matches, "doc_id", "left")
    columns = ["n_items", "best.item_id", "best.coverage", "best.tiles"]
    flagged = flagged.select(
        "doc_id", F.col("best").isNotNull().alias("contaminated"), *columns
    )
    return flagged.fillna({"n_items": 0, "coverage": 0.0})


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no benchmark overlap."""
    contaminated_ids = broadcast_if_few(materialize(overlaps.select("doc_id")))
    return docs.join(contaminated_ids, "doc_id", "left_anti").select(docs.columns)


def _find_candidate_pairs(
    doc_seeds: DataFrame,
    item_seeds: DataFrame,
    min_match: int,
    min_coverage: float,
    long_match: int,
) -> DataFrame:
    """Return the pairs that share a long seed or whose short seeds cover at least `min_coverage` of the item.

    Seed coverage is an upper bound on tile coverage. Boilerplate seeds would cause a many-to-many join explosion, so
    short ones are excluded from the join and assumed to match, unless they alone can reach the item's threshold.
    """

    def count_covered_tokens(position: Column) -> Column:
        token_ranges = F.transform(
            F.collect_set(position),
            lambda start: F.sequence(start, start + min_match - 1),
        )
        return F.size(F.array_distinct(F.flatten(token_ranges)))

    def meets_min_coverage(n_covered: Column) -> Column:
        return n_covered / F.col("n_tokens") >= min_coverage

    is_common = F.col("count") > _COMMON_SEED_COUNT
    is_short = F.col("width") == min_match
    is_long = F.col("width") == long_match
    short_seeds = item_seeds.filter(is_short)
    counted_seeds = short_seeds.join(
        prepare_for_skew_join(short_seeds.groupBy("seed").count()), "seed"
    )
    boilerplate = counted_seeds.groupBy("item").agg(
        count_covered_tokens(F.when(is_common, F.col("position"))).alias("n_common")
    )
    keep_common = meets_min_coverage(F.col("n_common"))
    join_seeds = counted_seeds.join(boilerplate, "item").filter(
        keep_common | ~is_common
    )
    join_seeds = join_seeds.select(
        *item_seeds.columns,
        F.when(keep_common, 0).otherwise(F.col("n_common")).alias("n_granted")
    )
    join_seeds = materialize(
        join_seeds.unionByName(
            item_seeds.filter(~is_short).withColumn("n_granted", F.lit(0))
        )
    )

    pairs = doc_seeds.join(broadcast_if_small(join_seeds), "seed").groupBy(
        "doc_id", "item", "n_tokens"
    )
    n_covered = count_covered_tokens(F.when(is_short, F.col("position"))) + F.max(
        "n_granted"
    )
    pairs = pairs.agg(
        n_covered.alias("n_covered"), F.bool_or(is_long).alias("has_long")
    )
    return pairs.filter(
        meets_min_coverage(F.col("n_covered")) | F.col("has_long")
    ).select("doc_id", "item")


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a blocked Bloom filter as the indices and values of its non-zero words, using two bits per seed."""
    index = F.shiftrightunsigned("seed", 64 - _FILTER_INDEX_BITS).alias("index")
    bits = F.expr(
        "bit_or(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63)))"
    )
    nonzero_words = seeds.groupBy(index).agg(bits).toArrow()
    return seeds.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in nonzero_words.columns]
    )


def _tokenize(texts: pa.Array) -> Hashes:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return hash_tokens(normalized, ALPHANUMERIC)


def _extract_item_seeds(
    ngram_sizes: set[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        for ngram_size in ngram_sizes:
            seeds = hash_windows(tokens, ngram_size)
            rows, positions = expand_runs(seeds.counts)
            item_columns = batch["item"].take(rows), tokens.counts[rows]
            columns = [
                *item_columns,
                np.full(len(rows), ngram_size),
                positions,
                seeds.values.view(np.int64),
            ]
            yield pa.record_batch(
                columns, names=["item", "n_tokens", "width", "position", "seed"]
            )


def _extract_document_seeds(
    ngram_sizes: set[int], bloom_filter: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    word_indices, nonzero_words = bloom_filter.value
    bitset = np.zeros(1 << _FILTER_INDEX_BITS, np.int64)
    bitset[word_indices] = nonzero_words
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        for ngram_size in ngram_sizes:
            ngrams = hash_windows(tokens, ngram_size)
            seeds = ngrams.values.view(np.int64)
            probed_words = bitset[
                (ngrams.values >> 64 - _FILTER_INDEX_BITS).view(np.int64)
            ]
            hit_indices = np.flatnonzero(
                probed_words >> (seeds & 63) & probed_words >> (seeds >> 6 & 63) & 1
            )
            hits = pa.table(
                {
                    "doc_id": batch["doc_id"].take(ngrams.rows[hit_indices]),
                    "seed": seeds[hit_indices],
                }
            )
            yield from hits.group_by(hits.column_names, use_threads=False).aggregate(
                []
            ).to_batches()


def _tile_pairs(
    min_match: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        item_tokens, doc_tokens = _tokenize(batch["item_text"]), _tokenize(
            batch["text"]
        )
        tilings = [
            greedy_tiles(item_tokens.of(row), doc_tokens.of(row), min_match)
            for row in range(len(batch))
        ]
        coverage = (
            np.array([sum(tile.length for tile in tiles) for tiles in tilings])
            / item_tokens.counts
        )
        columns = [
            batch["doc_id"],
            batch["item_id"],
            coverage,
            pa.array(tilings, pa.list_(_TILE_TYPE)),
        ]
        yield pa.record_batch(columns, names=["doc_id", "item_id", "coverage", "tiles"])
