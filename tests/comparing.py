"""Helpers to inspect results and query plans, and to compare results with DuckDB SQL run on the same tables."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.sources.tables import TABLE_COLUMNS


def run_sql(query: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir`, optionally overriding some with in-memory tables."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            elif path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'").fetchall()
        return pa.table(connection.sql(query))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual = actual_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a SQL query and return its rows as tuples, preserving their order."""
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def flights_by_day(stacked_df: DataFrame) -> dict[str, int]:
    """Return the flight count per date, asserting that the three daily tables agree."""
    counts = {"airline": Counter(), "origin": Counter(), "dest": Counter()}
    for series, date, n_flights in rows(
        stacked_df, "series", "FlightDate", "n_flights"
    ):
        counts[series][str(date)] += n_flights
    assert counts["airline"] == counts["origin"] == counts["dest"]
    return dict(counts["airline"])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
