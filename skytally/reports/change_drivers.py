"""Decomposition of the year-over-year change in each airline's mean arrival delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.predicates import all_present
from skytally.schema import ROUTE_KEY

_MINUTES_EPSILON = 1e-8


def decompose_delay_change(flights: DataFrame) -> DataFrame:
    """Return the current and prior year's mean delay per airline code, with four effects that explain the change.

    `performance_effect` comes from delay changes on continuing routes, and `mix_effect` from traffic shifting
    among them. The other two come from new and dropped routes, measured against the prior year's mean.
    A year is included only if the airline also has flights in the prior year.
    """
    airline_col = "Reporting_Airline"
    year = F.col("Year").cast("bigint")
    routes = flights.filter(
        all_present(airline_col, "Year", *ROUTE_KEY, "ArrDelayMinutes")
    ).groupBy(airline_col, "Year", *ROUTE_KEY)
    routes = routes.agg(F.count("*").alias("n"), F.sum("ArrDelayMinutes").alias("mins"))

    # Explode each route-year into two comparisons, as the current and as the prior year, to avoid an outer join.
    is_current_year = F.col("later_year") == year
    year_pairs = routes.withColumn(
        "later_year", F.explode(F.array(year, year + 1))
    ).groupBy(airline_col, "later_year", *ROUTE_KEY)
    year_pairs = year_pairs.agg(
        *(_sum_if(is_current_year, F.col(name)).alias(name) for name in ("n", "mins")),
        *(
            _sum_if(~is_current_year, F.col(name)).alias(f"prior_{name}")
            for name in ("n", "mins")
        ),
    )

    n, mins, prior_n, prior_mins = map(F.col, ("n", "mins", "prior_n", "prior_mins"))
    is_new, is_dropped = prior_n == 0, n == 0
    is_continuing = ~(is_new | is_dropped)
    expected_mins = n * F.try_divide(prior_mins, prior_n)
    mean = F.try_divide(F.sum(mins), F.sum(n))
    prior_mean = F.try_divide(F.sum(prior_mins), F.sum(prior_n))

    def excess_delay(route_filter: Column, minutes: Column, count: Column) -> Column:
        """Return the matching routes' contribution to a year's mean delay in excess of the prior year's mean."""
        return F.try_divide(
            _sum_if(route_filter, minutes) - prior_mean * _sum_if(route_filter, count),
            F.sum(count),
        )

    effects = {
        "performance_effect": F.try_divide(
            _sum_if(is_continuing, mins - expected_mins), F.sum(n)
        ),
        "mix_effect": excess_delay(is_continuing, expected_mins, n)
        - excess_delay(is_continuing, prior_mins, prior_n),
        "new_routes_effect": excess_delay(is_new, mins, n),
        "dropped_routes_effect": -excess_delay(is_dropped, prior_mins, prior_n),
    }
    decomposition = year_pairs.groupBy(
        airline_col, F.col("later_year").try_cast("int").alias("Year")
    ).agg(
        mean.alias("mean_delay"),
        prior_mean.alias("prior_mean_delay"),
        *(
            F.when(F.abs(effect) >= _MINUTES_EPSILON, effect).otherwise(0.0).alias(name)
            for name, effect in effects.items()
        ),
    )
    return decomposition.filter(all_present("mean_delay", "prior_mean_delay"))


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
