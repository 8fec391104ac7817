"""Tests comparing approximate aggregations and samples with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.estimates import queries
from skytally.estimates.summaries import sample_by_airline
from skytally.operators.sampling import stratified_sample
from skytally.sources.tables import read_flights
from tests.comparing import rows, fetch_sql_rows


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT "Year", Reporting_Airline, list(ArrDelayMinutes) AS delays FROM flights
        WHERE ArrDelayMinutes IS NOT NULL GROUP BY ALL"""
    delays = {row[:2]: np.array(row[2]) for row in fetch_sql_rows(sql, data_dir)}
    result = rows(queries.approx_delay_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        group: len(values) for group, values in delays.items()
    }
    for year, airline, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays[year, airline]
            assert (delays[year, airline] < estimate).sum() <= (
                quantile + 0.001
            ) * n + 1
            assert (delays[year, airline] <= estimate).sum() >= (
                quantile - 0.001
            ) * n - 1


def test_approx_distinct_aircraft_deduplicates_across_months_and_years(spark, data_dir):
    sql = """SELECT OriginAirportID, file_year, count(*) AS n, count(DISTINCT Tail_Number) AS tails FROM flights
        WHERE OriginAirportID IS NOT NULL AND Tail_Number IS NOT NULL GROUP BY OriginAirportID, ROLLUP (file_year)"""
    expected = fetch_sql_rows(sql, data_dir)
    result = rows(queries.approx_distinct_aircraft(spark, data_dir))
    assert {row[:3]: row[3] for row in result} == pytest.approx(
        {row[:3]: row[3] for row in expected}, rel=0.03
    )


def test_approx_busiest_routes_match_exact_counts(spark, data_dir):
    sql = """SELECT file_year, OriginAirportID, DestAirportID,
            (sum(count(*)) OVER (PARTITION BY file_year))::BIGINT AS in_year, count(*) AS n
        FROM flights WHERE OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY n * 500 >= in_year"""
    assert rows(queries.approx_busiest_routes(spark, data_dir)) == sorted(
        fetch_sql_rows(sql, data_dir)
    )


def test_sample_covers_each_stratum_uniformly(spark, data_dir):
    sql = "SELECT file_year, Reporting_Airline, list(record_id) AS ids FROM flights GROUP BY ALL"
    sample = rows(queries.sample_flights_by_airline(spark, data_dir))
    for year, airline, ids in fetch_sql_rows(sql, data_dir):
        weights_by_id = {
            row[0]: row[-1] for row in sample if row[1:3] == (year, airline)
        }
        assert len(weights_by_id) == min(len(ids), 200) and set(weights_by_id) <= set(
            ids
        )
        assert sum(weights_by_id.values()) == pytest.approx(len(ids))
        if len(ids) >= 400:
            assert 0.35 < np.mean(np.array(list(weights_by_id)) < np.median(ids)) < 0.65
    assert len({row[0] for row in sample}) == len(sample)


def test_sample_depends_on_seed_not_partitioning(spark, cramped_dir):
    flights_df = read_flights(spark, cramped_dir)
    sample = rows(sample_by_airline(flights_df, seed=1))
    assert sample == rows(sample_by_airline(flights_df.repartition(5), seed=1))
    assert sample != rows(sample_by_airline(flights_df, seed=2))


def test_stratified_sample_selects_rows_with_equal_probability(spark):
    population_df = spark.range(40_000).withColumn("group", F.floor(F.col("id") / 10))
    position_counts_df = (
        stratified_sample(population_df, ["group"], "id", size=3, seed=0)
        .groupBy(F.col("id") % 10)
        .count()
    )
    assert [count for _, count in position_counts_df.collect()] == pytest.approx(
        [1200] * 10, rel=0.1
    )
