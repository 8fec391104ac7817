"""Registry of queries that run on a data folder: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally.audits import queries as audits
from skytally.estimates import queries as estimates
from skytally.landing import queries as landing
from skytally.loads import queries as loads
from skytally.models import queries as models
from skytally.network import queries as network
from skytally.reports import queries as reports
from skytally.series import queries as series

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            series,
            landing,
            loads,
            audits,
            reports,
            network,
            estimates,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
