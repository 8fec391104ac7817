"""Check that every query expressible in SQL matches its reference SQL on realistic, dense and empty datasets."""

import re

import pytest

from skytally.audits import sql as audits_sql
from skytally.loads import sql as loads_sql
from skytally.network import sql as network_sql
from skytally.registry import get_queries_by_name
from skytally.reports import sql as reports_sql
from skytally.series import sql as series_sql
from tests.comparing import assert_same_rows, get_physical_plan, run_sql

SQL_QUERY_CASES = [
    pytest.param(query, getattr(module, name.upper()), id=name)
    for module in (series_sql, loads_sql, audits_sql, reports_sql, network_sql)
    for name, query in get_queries_by_name().items()
    if hasattr(module, name.upper())
]


@pytest.mark.parametrize(("query", "statement"), SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


# Queries whose plans depend on the estimated size of their input.
SIZE_DEPENDENT_QUERIES = {
    "series_origin",
    "series_unique_lookups",
    "enriched_flights",
    "monthly_file_gate",
    "quarantine_bad_lines",
    "infer_file_schemas",
    "region_delay_flows",
}


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in SQL_QUERY_CASES if case.id in SIZE_DEPENDENT_QUERIES],
)
def test_query_matches_reference_sql_with_inflated_size_estimates(
    spark, cramped_dir, configure, query, statement
):
    configure("spark.sql.sources.fileCompressionFactor", 10**9)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result_df = query(spark, cramped_dir)
    assert not re.search("Broadcast|Coalesce", get_physical_plan(result_df))
    assert_same_rows(result_df, run_sql(statement, cramped_dir))
