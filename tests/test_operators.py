"""Tests that operator results are independent of block, tile and batch boundaries."""

import datetime
import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.operators.correlation import pairwise_correlation
from skytally.operators.sequences import with_bounded_lag, with_distance_to_next_match
from skytally.operators.slice_sums import slice_sums_at_least
from skytally.reports.connections import count_connections
from skytally.reports.queries import missed_connections
from skytally.reports.sql import MISSED_CONNECTIONS
from skytally.sources.tables import literal_table
from tests.building import parse_date, flight, make_flights_df
from tests.comparing import assert_same_rows, rows, run_sql

LEVELS = st.sampled_from([-np.inf, *range(9), np.inf])


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.tuples(LEVELS, st.integers(1, 10**9)), max_size=12))
def test_slice_sums_match_brute_force(elements):
    values = np.array([value for value, _ in elements])
    weights = np.array([weight for _, weight in elements], dtype=int)
    slices = itertools.combinations_with_replacement(range(len(elements) + 1), 2)
    queries = [
        (*bounds, threshold)
        for bounds in slices
        for threshold in (-np.inf, 0, 2.5, 4, 8, np.inf)
    ]
    start, stop, thresholds = map(np.array, zip(*queries))
    expected = [
        weights[a:b][values[a:b] >= threshold].sum() for a, b, threshold in queries
    ]
    assert (
        slice_sums_at_least(weights, start, stop, values, thresholds).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("reach", "span"), [(1, 1), (4, 1), (4, 10), (40, 10), (1000, 1), (1000, 1000)]
)
def test_bounded_lag_finds_previous_row_across_blocks(spark, reach, span):
    times = {"a": [-3, 0, 1, 5, 9, 10, 47, 90, 91], "b": [5], "c": [2, 95]}
    events_df = literal_table(
        spark,
        [(key, t) for key in times for t in times[key]],
        {"key": "string", "t": "bigint"},
    )
    pairs = [
        (key, t, prev_t)
        for key in times
        for t, prev_t in zip(times[key], [-np.inf, *times[key]])
    ]
    expected = [
        (key, t, prev_t if t - prev_t <= reach else None) for key, t, prev_t in pairs
    ]
    lagged_df = with_bounded_lag(events_df, ["key"], "t", ["t"], reach, span)
    assert rows(lagged_df.selectExpr("key", "t", "previous.t AS before")) == expected


@pytest.mark.parametrize(
    ("reach", "span"), [(1, 1), (5, 1), (5, 10), (80, 10), (1000, 1000)]
)
def test_distance_to_next_match_is_computed_across_blocks(spark, reach, span):
    times = {"a": [-3, 0, 1, 5, 9, 10, 47, 90, 91], "b": [5], "c": [2, 95]}
    events_df = literal_table(
        spark,
        [(key, t) for key in times for t in times[key]],
        {"key": "string", "t": "bigint"},
    )
    expected = [
        (
            key,
            t,
            min(
                (
                    next_t - t
                    for next_t in times[key]
                    if next_t % 5 == 0 and 0 < next_t - t <= reach
                ),
                default=None,
            ),
        )
        for key in times
        for t in times[key]
    ]
    assert (
        rows(
            with_distance_to_next_match(
                events_df, ["key"], "t", events_df.t % 5 == 0, reach, span
            )
        )
        == expected
    )


@pytest.mark.parametrize("series_per_block", [2, 100])
def test_correlation_matches_numpy_across_tiles_and_is_null_for_constant_series(
    spark, series_per_block
):
    rng = np.random.default_rng(5)
    series = {
        series_id: dict(zip(rng.choice(30, 20, replace=False).tolist(), rng.random(20)))
        for series_id in range(5)
    }
    series[5] = dict.fromkeys(range(30), 0.1)
    series[6] = dict.fromkeys(range(30), 1 / 3) | {40: 9.0}
    series[7] = {offset: 1e-4 * (offset % 3) for offset in range(30)} | {41: 1e6}
    series[8] = {50: 1.0, 51: 2.0}
    start = parse_date("2024-01-01")
    points = [
        (key, start + datetime.timedelta(offset), v)
        for key in series
        for offset, v in series[key].items()
    ]

    expected = {}
    for a, b in itertools.combinations(series, 2):
        overlap = np.array(
            [
                (value, series[b][offset])
                for offset, value in series[a].items()
                if offset in series[b]
            ]
        )
        if len(overlap) >= 12:
            expected[a, b, len(overlap)] = (
                np.corrcoef(overlap.T)[0, 1] if np.ptp(overlap, axis=0).all() else None
            )
    daily_df = literal_table(
        spark, points, {"id": "bigint", "day": "date", "value": "double"}
    )
    result = rows(
        pairwise_correlation(daily_df, min_days=12, series_per_block=series_per_block)
    )
    assert len(result) == len(expected)
    assert {row[:3]: row[3] for row in result} == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_connections_are_counted_across_batches(
    spark, cramped_dir, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert_same_rows(
        missed_connections(spark, cramped_dir), run_sql(MISSED_CONNECTIONS, cramped_dir)
    )


def test_counts_ten_billion_connections_at_one_hub_without_materializing_pairs(spark):
    inbound = flight(
        OriginAirportID=5, DestAirportID=1, CRSDepTime=900, ArrDelayMinutes=10
    )
    outbound = [
        flight(OriginAirportID=1, DestAirportID=6, CRSDepTime=time, DepDelayMinutes=0)
        for time in (1039, 1040)
    ]
    replicated_df = make_flights_df(spark, inbound, inbound, *outbound).selectExpr(
        "*", "explode(sequence(1, 50000))"
    )
    assert rows(count_connections(replicated_df)) == [
        ("AA", 1, parse_date("2024-01-01"), 10**10, 10**10 // 2)
    ]
