"""Tests that results are deterministic under task retries, simulating executor loss after each task does its work."""

import pytest
from pyspark import TaskContext

from skytally.estimates.summaries import sample_by_airline
from skytally.sources.lookups import read_lookups
from skytally.sources.raw_zone import RawZone
from skytally.sources.tables import read_flights
from tests.building import make_flight_csv, write_files
from tests.comparing import rows, run_sql


@pytest.fixture
def dying_once(tmp_path):
    """Yield a function that wraps a DataFrame so each task's first attempt fails after emitting all its rows."""
    failure_marker = tmp_path / "a task died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("a made-up loss of the executor")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_record_ids_are_stable_across_task_retries(spark, tmp_path, dying_once):
    files = {
        f"raw/flights/2024/{month}.csv": make_flight_csv("2024-01-02", "2024-01-01")
        for month in ("01", "02")
    }
    numbered_df = RawZone(spark, write_files(tmp_path / "lake", files)).read_history(
        numbered=True
    )
    assert rows(dying_once(numbered_df)) == rows(numbered_df)


def test_sample_is_stable_across_task_retries(spark, cramped_dir, dying_once):
    flights_df = read_flights(spark, cramped_dir)
    assert rows(sample_by_airline(dying_once(flights_df))) == rows(
        sample_by_airline(flights_df)
    )
