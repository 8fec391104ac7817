"""Pairwise Pearson correlation of many daily series, computed over each pair's overlapping days.

A self-join on day would emit every pair once per day. Instead, the correlation matrix is partitioned into tiles.
Each task receives the two blocks of series for its tile and computes all their pairs by matrix multiplication.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.plans.lineage import checkpoint

SERIES_PER_BLOCK = 256

# Below this fraction of the sum of squares, catastrophic cancellation makes a variance computed from sums unreliable.
_CANCELLATION_THRESHOLD = 1e-5


def pairwise_correlation(
    daily: DataFrame, min_days: int, series_per_block: int = SERIES_PER_BLOCK
) -> DataFrame:
    """Compute (id_a, id_b, n_days, correlation) for id_a < id_b from daily (id bigint, day date, value double) rows.

    Pairs need at least `min_days` overlapping days. The correlation is null if either series is constant on those days.
    """
    # With one point per day, the size of each collected list is bounded by the date range.
    points = F.collect_list(F.struct(F.unix_date("day").alias("day"), "value")).alias(
        "points"
    )
    series = checkpoint(
        daily.groupBy("id").agg(points).where(F.size("points") >= min_days)
    )
    n_blocks = max(1, math.ceil(series.count() / series_per_block))

    replicated = series.select(
        "*",
        F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner"),
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    correlate = partial(_correlate_tile, min_days)
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: correlate(tile),
        "id_a bigint, id_b bigint, n_days bigint, correlation double",
    )


def _correlate_tile(min_days: int, tile: pa.Table) -> pa.Table:
    ids = tile["id"].to_numpy()
    values = _to_matrix(tile["points"])
    is_left, is_right = (
        pc.equal(tile["block"], tile[side]).to_numpy() for side in ("low", "high")
    )
    left, right = values[is_left], values[is_right]
    left_ids, right_ids = ids[is_left], ids[is_right]

    n_days, correlation, is_unstable = _correlate_by_sums(left, right)
    pair_mask = n_days >= min_days
    if tile["low"][0] == tile["high"][0]:
        pair_mask &= left_ids[:, None] < right_ids
    for row in np.flatnonzero((pair_mask & is_unstable).any(axis=1)):
        recompute_mask = pair_mask[row] & is_unstable[row]
        correlation[row, recompute_mask] = _correlate_by_deviations(
            left[row], right[recompute_mask]
        )

    rows, columns = np.nonzero(pair_mask)
    return pa.table(
        {
            "id_a": np.minimum(left_ids[rows], right_ids[columns]),
            "id_b": np.maximum(left_ids[rows], right_ids[columns]),
            "n_days": n_days[pair_mask].astype(np.int64),
            "correlation": pa.array(
                np.clip(correlation[pair_mask], -1, 1), from_pandas=True
            ),
        }
    )


def _to_matrix(points: pa.ChunkedArray) -> np.ndarray:
    """Pivot the points into a matrix with one row per series and one column per observed day, with NaN for gaps."""
    flattened = pc.list_flatten(points)
    days, column_indices = np.unique(
        pc.struct_field(flattened, "day").to_numpy(), return_inverse=True
    )
    matrix = np.full((len(points), len(days)), np.nan)
    matrix[pc.list_parent_indices(points).to_numpy(), column_indices] = pc.struct_field(
        flattened, "value"
    ).to_numpy()
    return matrix


def _correlate_by_sums(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the overlapping day count, the correlation and a numerical instability flag for every pair."""
    has_x, has_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ y.T**2
    with np.errstate(all="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / n
        sum_sq_dev_y = sum_sq_y - sum_y**2 / n
        correlation = (x @ y.T - sum_x * sum_y / n) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    return (
        n,
        correlation,
        (sum_sq_dev_x <= _CANCELLATION_THRESHOLD * sum_sq_x)
        | (sum_sq_dev_y <= _CANCELLATION_THRESHOLD * sum_sq_y),
    )


def _correlate_by_deviations(
    series: np.ndarray, other_series: np.ndarray
) -> np.ndarray:
    """Correlate one series with several, centring each pair on its overlapping days. NaN where either is constant."""
    overlap_mask = np.isfinite(series) & np.isfinite(other_series)
    x, y = np.where(overlap_mask, series, np.nan), np.where(
        overlap_mask, other_series, np.nan
    )
    has_variance = (np.nanmax(x, axis=1) > np.nanmin(x, axis=1)) & (
        np.nanmax(y, axis=1) > np.nanmin(y, axis=1)
    )
    x, y = (side - np.nanmean(side, axis=1, keepdims=True) for side in (x, y))
    denominator = np.sqrt(np.nansum(x**2, axis=1) * np.nansum(y**2, axis=1))
    return np.nansum(x * y, axis=1) / np.where(has_variance, denominator, np.nan)
