"""Tests that stored tables stay consistent across reruns, failures, late-arriving data and reissued files."""

import itertools
from unittest.mock import DEFAULT, Mock

import pytest
from skytally.loads import newest_flights
from skytally.loads.newest_flights import (
    NEWEST_FLIGHTS,
    UNKEYED_FLIGHTS,
    upsert_flights,
)
from skytally.operators.changes import newest_per_key
from tests.building import (
    CommitFailingDataset,
    Outage,
    flight,
    make_flights_df,
    make_lookups,
    snapshot_mtimes,
)
from tests.comparing import get_physical_plan, rows


@pytest.fixture
def lookups(spark):
    return make_lookups(spark)


@pytest.fixture
def history(spark):
    return make_flights_df(spark, flight("2022-05-05"), flight("2023-12-31"))


@pytest.fixture
def january(spark):
    return make_flights_df(
        spark, flight("2024-01-10"), flight("2023-12-31", file=(2024, 1))
    )


EXPECTED_COUNTS_AFTER_BOTH_LOADS = {"2022-05-05": 1, "2023-12-31": 2, "2024-01-10": 1}


@pytest.mark.parametrize("order", ["abc", "cbab"])
def test_upserts_are_idempotent_and_order_independent(spark, dataset, order):
    same_file_duplicates = [
        flight(Tail_Number="early"),
        flight(Tail_Number="later line"),
    ]
    deliveries = {
        "a": ([*same_file_duplicates, flight("2023-03-03"), flight(None)], False),
        "b": (
            [flight(Tail_Number=None), flight("2024-01-11", Tail_Number="reissued")],
            True,
        ),
        "c": ([flight("2024-01-11", (2024, 2), Tail_Number="later file")], False),
    }
    for delivery_id in order:
        records, reissued = deliveries[delivery_id]
        upsert_flights(dataset, make_flights_df(spark, *records), delivery_id, reissued)
    latest_rows = rows(
        dataset.read(NEWEST_FLIGHTS), "FlightDate", "Tail_Number", "reissued"
    )
    assert [row[1:] for row in latest_rows] == [
        ("Z-1", False),
        (None, True),
        ("later file", False),
    ]
    assert rows(dataset.read(UNKEYED_FLIGHTS), "delivery", "record_id") == [("a", 4)]


def test_upsert_retry_after_commit_failure_preserves_existing_flights(spark, dataset):
    upsert_flights(
        dataset, make_flights_df(spark, flight(), flight("2024-01-11")), "first"
    )
    updates_df = make_flights_df(spark, flight(file=(2024, 2), Tail_Number="revised"))
    with pytest.raises(Outage):
        upsert_flights(CommitFailingDataset(spark, dataset.root), updates_df, "second")
    assert dataset.read(NEWEST_FLIGHTS).isEmpty()
    upsert_flights(dataset, updates_df, "second")
    assert rows(dataset.read(NEWEST_FLIGHTS), "Tail_Number") == [("Z-1",), ("revised",)]


@pytest.mark.parametrize(
    ("number", "rewritten"),
    [(999, set()), (1, {"period=20240108"})],
    ids=["new", "revised"],
)
def test_late_arriving_record_does_not_shuffle_or_rewrite_whole_month(
    spark, dataset, monkeypatch, number, rewritten
):
    january_records = [
        flight(f"2024-01-{1 + n % 31:02d}", Flight_Number_Reporting_Airline=n // 31)
        for n in range(3100)
    ]
    upsert_flights(dataset, make_flights_df(spark, *january_records), "january")
    mtimes_before = snapshot_mtimes(dataset.location(NEWEST_FLIGHTS))
    original_rewrite = dataset.rewrite_partitions
    ranked_row_counts = []

    def record_ranked_row_count(df, *_args):
        ranked_row_counts.append(df.count())
        return DEFAULT

    def assert_no_shuffle_and_rewrite(table, df):
        assert not table.rebalance and "hashpartitioning" not in get_physical_plan(df)
        original_rewrite(table, df)

    monkeypatch.setattr(
        newest_flights,
        "newest_per_key",
        Mock(wraps=newest_per_key, side_effect=record_ranked_row_count),
    )
    monkeypatch.setattr(dataset, "rewrite_partitions", assert_no_shuffle_and_rewrite)
    upsert_flights(
        dataset,
        make_flights_df(
            spark, flight(file=(2024, 3), Flight_Number_Reporting_Airline=number)
        ),
        "march",
    )
    assert ranked_row_counts == [1 + len(rewritten)]
    replaced_files = (
        mtimes_before.items()
        - snapshot_mtimes(dataset.location(NEWEST_FLIGHTS)).items()
    )
    assert {path.split("/")[0] for path, _ in replaced_files} == rewritten
    assert dataset.read(NEWEST_FLIGHTS).count() == 3101 - len(rewritten)
