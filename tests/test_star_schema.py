"""Tests for the slowly changing (SCD Type 2) dimensions and the fact table that references them."""

import pytest

from skytally.loads.queries import load_star_schema
from skytally.loads.sql import DIMENSION_VERSIONS_WITH_LINKS
from skytally.loads.star_schema import (
    AIRLINE_VERSIONS,
    update_dimensions,
    count_fact_references,
    load_facts,
)
from tests.building import (
    parse_date,
    flight,
    make_flights_df,
    make_lookups,
    snapshot_mtimes,
)
from tests.comparing import assert_same_rows, rows, run_sql

NEW_YEAR = parse_date("2024-01-01")


def test_dimension_versions_and_fact_references_match_sql(spark, data_dir):
    versions_df = load_star_schema(spark, data_dir)
    assert_same_rows(
        versions_df.drop("version_id"), run_sql(DIMENSION_VERSIONS_WITH_LINKS, data_dir)
    )
    surrogate_keys = rows(versions_df, "dimension", "version_id")
    assert len(set(surrogate_keys)) == len(surrogate_keys)


def test_name_change_preserves_historical_facts_and_surrogate_keys(spark, dataset):
    update_dimensions(
        dataset,
        make_lookups(spark, airlines=[("AA", "Alpha"), ("GG", "Gone"), ("NN", None)]),
        None,
    )
    initial_versions = set(
        rows(dataset.read(AIRLINE_VERSIONS), "code", "name", "version_id")
    )
    updated_lookups = make_lookups(
        spark,
        airlines=[
            ("AA", "Omega"),
            ("AA", "Zeta"),
            ("BB", "New"),
            ("NN", None),
            (None, "None"),
        ],
    )
    update_dimensions(dataset, updated_lookups, NEW_YEAR)
    assert initial_versions < set(
        rows(dataset.read(AIRLINE_VERSIONS), "code", "name", "version_id")
    )

    mtimes_after_update = snapshot_mtimes(dataset.root)
    update_dimensions(dataset, updated_lookups, NEW_YEAR)
    with pytest.raises(ValueError, match="already holds"):
        update_dimensions(dataset, updated_lookups, parse_date("2023-06-01"))
    assert snapshot_mtimes(dataset.root) == mtimes_after_update

    reports = [
        *map(flight, ["2023-12-31", "2024-01-01", "2024-01-01", None]),
        flight(Reporting_Airline="GG"),
    ]
    load_facts(dataset, make_flights_df(spark, *reports))
    assert rows(
        count_fact_references(dataset)
        .filter("dimension = 'airline'")
        .drop("dimension", "version_id")
    ) == [
        (None, None, None, None, 2),
        ("AA", None, NEW_YEAR, "Alpha", 1),
        ("AA", NEW_YEAR, None, "Omega", 2),
        ("BB", NEW_YEAR, None, "New", 0),
        ("GG", None, NEW_YEAR, "Gone", 0),
        ("NN", None, None, None, 0),
    ]
