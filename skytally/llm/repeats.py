"""Deduplicate substrings across a corpus using longest previous factor (LPF) arrays.

A byte is removed if it falls in a `min_bytes` window whose suffix has a previous factor at least that long. A global
suffix array would be many times the size of the corpus, so it is built in independent partitions and only for
suffixes that could match:

1. Suffixes that share a full window have the same minimizer, so those with a unique minimizer cannot match.
2. The remaining suffixes are bucketed by minimizer, with adjacent suffixes grouped into one text segment. If a
   minimizer is too frequent for one task, its suffixes are bucketed individually by a hash of the full window.
3. Each task sorts its suffixes and derives their previous factors from the sort order. Hashes are only used for
   partitioning; these matches compare the actual bytes.

Only the first of a set of identical documents goes through these steps, as each copy is a single previous factor.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    concat_texts,
    expand_runs,
    mix64,
    uint64_windows,
    split_batches,
    is_run_start,
)
from skytally.llm.suffixes import (
    MAX_WINDOW,
    MIN_WINDOW,
    longest_previous_factors,
    minimizer_runs,
    substrings,
)
from skytally.llm.tables import select_texts_with_id, find_exact_duplicates, text_digest
from skytally.plans.joins import broadcast_if_small, prepare_for_skew_join
from skytally.plans.lineage import materialize

MIN_BYTES = 100
MAX_BUCKET_SEGMENTS = 100_000

_SEGMENTS_PER_BATCH = 30_000
# `bytes` is null once a segment is resolved, meaning all of its windows are known duplicates.
_SEGMENT_SCHEMA = (
    "bucket long, doc_id long, start int, n_windows int, lead int, bytes binary"
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove substrings that already occur earlier in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (maximal spans) and `kept` (the remaining bytes).

    Texts are processed as UTF-8 bytes, with nulls treated as empty. A byte is removed if it falls in a substring of
    length `min_bytes` that also starts earlier, either in a document with a smaller ID or in the same document.
    Matches may overlap, never cross document boundaries and are evaluated against the original input. Spans are
    0-based, end-exclusive byte ranges and may split a multi-byte character.

    Rows with a null ID are dropped, rows with the same ID are treated as one document and share their spans, and
    other columns are ignored. `max_bucket_segments` bounds per-task memory and does not affect the result.
    """
    if not MIN_WINDOW <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be between {MIN_WINDOW} and {MAX_WINDOW}")
    texts = select_texts_with_id(docs)
    eligible_texts = texts.filter(F.octet_length("text") >= min_bytes)
    duplicate_ids = materialize(
        find_exact_duplicates(
            eligible_texts.select("doc_id", text_digest().alias("digest"))
        ).select("doc_id")
    )

    deduplicated_texts = texts.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    minimizers = deduplicated_texts.mapInArrow(
        partial(_list_minimizers, min_bytes), "doc_id long, minimizer long, n_runs long"
    )
    counts = minimizers.groupBy("minimizer").agg(F.sum("n_runs").alias("count"))
    repeated_minimizers = minimizers.join(
        prepare_for_skew_join(counts.filter("count > 1")), "minimizer"
    )
    minimizers_by_doc = repeated_minimizers.groupBy("doc_id").agg(
        F.collect_set("minimizer").alias("repeated"),
        F.collect_set(
            F.when(F.col("count") > max_bucket_segments, F.col("minimizer"))
        ).alias("frequent"),
    )
    segments = texts.join(minimizers_by_doc, "doc_id").mapInArrow(
        partial(_extract_and_combine_segments, min_bytes), _SEGMENT_SCHEMA
    )
    bucketed_segments = segments.repartition("bucket").sortWithinPartitions("bucket")
    matches = bucketed_segments.mapInArrow(
        partial(_match_buckets, min_bytes), "doc_id long, start long, end long"
    )

    full_doc_spans = duplicate_ids.select(
        "doc_id", F.lit(0).alias("start"), F.lit(np.iinfo(np.int64).max).alias("end")
    )
    spans = (
        matches.union(full_doc_spans)
        .groupBy("doc_id")
        .agg(F.collect_list(F.array("start", "end")).alias("spans"))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, schema)


def _list_minimizers(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        runs = minimizer_runs(*concat_texts(batch["text"]), window)
        # Collapse consecutive runs, since periodic text starts a new run with the same minimizer every few windows.
        group_starts = np.flatnonzero(is_run_start(runs.rows, runs.minimizers))
        doc_ids = batch["doc_id"].take(runs.rows[group_starts])
        n_runs = np.diff(group_starts, append=len(runs.rows))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "minimizer": runs.minimizers[group_starts],
                "n_runs": n_runs,
            }
        )


def _extract_and_combine_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract segments and resolve duplicates map-side to avoid repeatedly shuffling the bytes of a common passage."""
    for segments in _rebatch_by_bucket(_extract_segments(window, batches)):
        segments = _resolve_fully_matched_segments(segments)
        is_frequent = pc.and_(segments["is_frequent"], segments["bytes"].is_valid())
        segments = segments.drop_columns("is_frequent")
        yield segments.filter(pc.invert(is_frequent))
        frequent_segments = segments.filter(is_frequent)
        batch_size = max(1, 4 * _SEGMENTS_PER_BATCH // window)
        for batch_start in range(0, len(frequent_segments), batch_size):
            yield _resolve_fully_matched_segments(
                _split_into_windows(
                    frequent_segments.slice(batch_start, batch_size), window
                )
            )


def _extract_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = concat_texts(batch["text"])
        runs = minimizer_runs(data, offsets, window)
        candidate_indices = np.flatnonzero(
            pc.is_in(runs.minimizers, batch["repeated"].flatten())
        )
        for batch_start in range(0, len(candidate_indices), _SEGMENTS_PER_BATCH):
            batch_indices = candidate_indices[
                batch_start : batch_start + _SEGMENTS_PER_BATCH
            ]
            rows, starts, n_windows, minimizers, minimizer_offsets = (
                column[batch_indices] for column in runs
            )
            content = _slice_bytes(data, starts, starts + n_windows + window - 1)
            segments = _build_segment_batch(
                minimizers,
                batch["doc_id"].take(rows),
                starts - offsets[rows],
                n_windows,
                minimizer_offsets,
                content,
            )
            yield segments.append_column(
                "is_frequent", pc.is_in(minimizers, batch["frequent"].flatten())
            )


def _split_into_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = concat_texts(segments["bytes"])
    rows, window_offsets = expand_runs(segments["n_windows"].to_numpy())
    window_starts = offsets[rows] + window_offsets
    uint64_view = uint64_windows(data)
    buckets = np.zeros(len(rows), np.uint64)
    for byte_offset in (*range(0, window - 8, 8), window - 8):
        buckets = mix64(buckets + uint64_view[window_starts + byte_offset])
    doc_ids = segments["doc_id"].take(rows)
    starts = segments["start"].to_numpy()[rows] + window_offsets
    content = _slice_bytes(data, window_starts, window_starts + window)
    return _build_segment_batch(
        buckets.view(np.int64),
        doc_ids,
        starts,
        np.ones_like(rows),
        np.zeros_like(rows),
        content,
    )


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _build_segment_batch(
    buckets, doc_ids, starts, n_windows, minimizer_offsets, content
) -> pa.RecordBatch:
    position_columns = (
        pa.array(column, pa.int32())
        for column in (starts, n_windows, minimizer_offsets)
    )
    names = ["bucket", "doc_id", "start", "n_windows", "lead", "bytes"]
    return pa.record_batch([buckets, doc_ids, *position_columns, content], names=names)


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments into batches of about `_SEGMENTS_PER_BATCH` rows, splitting only at bucket boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= _SEGMENTS_PER_BATCH:
            segments = pa.concat_batches(buffered)
            if last_bucket_start := int(
                np.flatnonzero(is_run_start(segments["bucket"].to_numpy()))[-1]
            ):
                yield segments[:last_bucket_start]
            buffered = [_resolve_fully_matched_segments(segments[last_bucket_start:])]
    if buffered:
        yield pa.concat_batches(buffered)


def _rank_by_corpus_order(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return dense ranks ordered by document ID and start offset."""
    order = np.lexsort((starts, doc_ids))
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_run_start(doc_ids[order], starts[order]))
    return ranks


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the distinct segments and their ranks in corpus order.

    Segments from duplicate input rows share a rank, so they never resolve each other and would otherwise accumulate.
    """
    ranks = _rank_by_corpus_order(
        segments["doc_id"].to_numpy(), segments["start"].to_numpy()
    )
    if ranks.max() == len(segments):
        return segments, ranks
    indexed = pa.table(segments).append_column(
        "row", pa.array(np.arange(len(segments)))
    )
    first_indices = np.sort(
        indexed.group_by(segments.schema.names, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
    )
    return segments.take(first_indices), ranks[first_indices]


def _resolve_fully_matched_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Set `bytes` to null for segments fully covered by their first suffix's previous factor, and return them first.

    The factor shrinks by at most one byte per position, so every window in such a segment is matched. The earlier
    segment replaces them as a match source, and they are reassigned to separate buckets to reduce skew.
    """
    is_resolved = segments["bytes"].is_null()
    resolved = segments.filter(is_resolved)
    segments = segments.filter(pc.invert(is_resolved))
    if not len(segments):
        return resolved
    segments, ranks = _deduplicate_segments(segments)
    data, offsets = concat_texts(segments["bytes"])
    lengths = np.diff(offsets)
    suffixes = substrings(data, lengths.max())[offsets[:-1]]
    suffixes *= np.arange(lengths.max()) < lengths[:, None]
    is_matched = longest_previous_factors(suffixes, lengths, ranks) == lengths

    matched = segments.set_column(
        0,
        "bucket",
        pa.array(segments["doc_id"].to_numpy() + segments["start"].to_numpy()),
    )
    matched = matched.set_column(
        segments.schema.get_field_index("bytes"),
        "bytes",
        pa.nulls(len(segments), pa.binary()),
    )
    return pa.concat_batches(
        [
            resolved,
            matched.filter(is_matched).cast(segments.schema),
            segments.filter(~is_matched),
        ]
    )


def _match_buckets(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in map(_resolve_fully_matched_segments, _rebatch_by_bucket(batches)):
        n_resolved = segments["bytes"].null_count
        resolved = segments[:n_resolved]
        segments = segments[n_resolved:]
        yield _build_span_batch(resolved, 0, resolved["n_windows"].to_numpy(), window)
        _, bucket_indices, bucket_sizes = np.unique(
            segments["bucket"], return_inverse=True, return_counts=True
        )
        if len(candidates := segments.filter(bucket_sizes[bucket_indices] > 1)):
            yield _match_windows(candidates, window)


def _match_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Match individual windows and return their spans.

    Only windows at the same distance from their minimizer need to be sorted together.
    """
    data, offsets = concat_texts(segments["bytes"])
    windows = substrings(data, window)
    minimizer_offsets = segments["lead"].to_numpy()
    n_windows = segments["n_windows"].to_numpy()
    ranks = _rank_by_corpus_order(
        segments["doc_id"].to_numpy(), segments["start"].to_numpy() + minimizer_offsets
    )
    is_matched = np.zeros((len(segments), n_windows.max() + 2), bool)
    for distance in range(minimizer_offsets.max() + 1):
        rows = np.flatnonzero(
            (minimizer_offsets >= distance) & (minimizer_offsets - distance < n_windows)
        )
        window_offsets = minimizer_offsets[rows] - distance
        match_lengths = longest_previous_factors(
            windows[offsets[rows] + window_offsets],
            np.full(len(rows), window),
            ranks[rows],
        )
        is_matched[rows, window_offsets + 1] = match_lengths == window
    rows, boundaries = np.nonzero(np.diff(is_matched, axis=1))
    return _build_span_batch(
        segments.take(rows[::2]), boundaries[::2], boundaries[1::2], window
    )


def _build_span_batch(
    segments: pa.RecordBatch, start_window, end_window, window: int
) -> pa.RecordBatch:
    starts = segments["start"].to_numpy().astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"],
            "start": starts + start_window,
            "end": starts + end_window + window - 1,
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        removed_spans, remaining_bytes = zip(
            *map(_remove_spans_from_text, texts.to_pylist(), batch["spans"].to_pylist())
        )
        columns = [
            batch["doc_id"],
            pc.binary_length(texts),
            pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
            pa.array(remaining_bytes),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])


def _remove_spans_from_text(
    text: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    boundaries: list[int] = []
    for start, end in sorted(spans or []):
        if boundaries and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], min(end, len(text)))
        elif start < len(text):
            boundaries += [start, min(end, len(text))]
    gaps = zip([0, *boundaries[1::2]], [*boundaries[::2], len(text)])
    return list(zip(boundaries[::2], boundaries[1::2])), b"".join(
        text[start:end] for start, end in gaps
    )
