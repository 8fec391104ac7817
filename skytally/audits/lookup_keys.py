"""Referential integrity checks between flights and lookups, and the effect of duplicate codes on published totals."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.predicates import all_present
from skytally.plans.joins import join_null_safe
from skytally.schema import ALL_SERIES, MEASURES
from skytally.series.totals import flight_measures, summed_measures
from skytally.sources.lookups import Lookups


def audit_codes(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the flight count, lookup row count and first failed check for each role and code used by flights."""
    name_window = Window.partitionBy("role", "name")
    lookup_stats = (
        _lookup_rows(lookups)
        .withColumn(
            "shares_name",
            F.min("code").over(name_window) != F.max("code").over(name_window),
        )
        .groupBy("role", "code")
        .agg(
            F.count("*").alias("n_listed"),
            (F.count_if(F.col("name") != "") > 0).alias("is_named"),
            F.bool_or("shares_name").alias("shares_name"),
        )
    )
    status = (
        F.when(F.col("code").isNull(), "null_code")
        .when(F.col("n_listed").isNull(), "unmatched")
        .when(F.col("n_listed") > 1, "repeated")
        .when(~F.col("is_named"), "no_name")
        .when(F.col("shares_name"), "shared_name")
        .otherwise("ok")
    )
    used_codes = _used_codes(flights).join(lookup_stats, ["role", "code"], "left")
    n_lookup_rows = F.zeroifnull("n_listed").alias("n_lookup_rows")
    return used_codes.select(
        "role", "code", "n_flights", n_lookup_rows, status.alias("status")
    )


def suggest_airline_codes(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Suggest a lookup code for each unmatched airline code, ignoring case and leading or trailing spaces.

    The suggestion is null unless exactly one lookup code matches.
    """
    used_codes = (
        flights.filter(all_present("Reporting_Airline"))
        .groupBy(F.col("Reporting_Airline").alias("code"))
        .count()
    )
    normalized_code = F.upper(F.trim("code")).alias("spelling")
    unmatched = used_codes.join(lookups.airlines, "code", "left_anti").select(
        "*", normalized_code
    )
    suggestions = (
        lookups.airlines.groupBy(normalized_code)
        .agg(
            F.min("code").alias("suggested_code"),
            F.max("code").alias("rival"),
            F.min("name").alias("suggested_name"),
        )
        .filter("suggested_code = rival")
    )
    return unmatched.join(suggestions, "spelling", "left").select(
        F.col("code").alias("Reporting_Airline"),
        F.col("count").alias("n_flights"),
        "suggested_code",
        "suggested_name",
    )


def compare_lookups(flights: DataFrame, old: Lookups, new: Lookups) -> DataFrame:
    """Return the codes in use that differ between the old and new lookups, per role.

    Each row includes the flight count and the lexicographically first old and new names. The change is 'added',
    'dropped', 'renamed' or 'recounted' (same names, different row counts).
    """
    combined = (
        _lookup_rows(old)
        .withColumn("is_new", F.lit(False))
        .union(_lookup_rows(new).select("*", F.lit(True)))
    )
    by_name = combined.groupBy("role", "code", "name").agg(
        F.count_if(~F.col("is_new")).alias("n_old"), F.count_if("is_new").alias("n_new")
    )
    in_old = F.col("n_old") > 0
    in_new = F.col("n_new") > 0
    change_type = (
        F.when(~F.bool_or(in_old), "added")
        .when(~F.bool_or(in_new), "dropped")
        .when(F.bool_or(in_old != in_new), "renamed")
        .when(F.bool_or(F.col("n_old") != F.col("n_new")), "recounted")
    )
    by_code = by_name.groupBy("role", "code").agg(
        change_type.alias("change"),
        F.min(F.when(in_old, F.col("name"))).alias("old_name"),
        F.min(F.when(in_new, F.col("name"))).alias("new_name"),
    )
    return by_code.filter(all_present("change")).join(
        _used_codes(flights), ["role", "code"]
    )


def reconcile_totals(stacked_series: DataFrame, flights: DataFrame) -> DataFrame:
    """Reconcile stored totals with raw flights per series and month. Only duplicate lookup codes cause a mismatch."""
    period_columns = ["Year", "Month"]
    stored_totals = stacked_series.groupBy("series", *period_columns).agg(
        *summed_measures()
    )
    raw_totals = (
        flights.groupBy(period_columns)
        .agg(*flight_measures())
        .withColumnsRenamed({name: f"raw_{name}" for name in MEASURES})
    )
    extra_flights, extra_arr, extra_dep = (
        F.zeroifnull(name) - F.zeroifnull(f"raw_{name}") for name in MEASURES
    )
    return join_null_safe(stored_totals, raw_totals, period_columns, "left").select(
        "series",
        *period_columns,
        F.zeroifnull("raw_n_flights").alias("raw_flights"),
        F.col("n_flights").alias("series_flights"),
        extra_arr.alias("extra_mins_arr"),
        extra_dep.alias("extra_mins_dep"),
        ((extra_flights == 0) & (extra_arr == 0) & (extra_dep == 0)).alias("balanced"),
    )


def _used_codes(flights: DataFrame) -> DataFrame:
    """Return (role, code as string, n_flights) rows, computed in a single scan of the flights."""
    code_columns = [role.code_column for role in ALL_SERIES]
    role = F.coalesce(
        *(F.when(F.grouping(role.code_column) == 0, role.label) for role in ALL_SERIES)
    ).alias("role")
    code_counts = flights.groupingSets(
        [[column] for column in code_columns], *code_columns
    ).agg(role, F.count("*").alias("n_flights"))
    code = F.coalesce(*(F.col(column).cast("string") for column in code_columns)).alias(
        "code"
    )
    return code_counts.select("role", code, "n_flights")


def _lookup_rows(lookups: Lookups) -> DataFrame:
    """Return (role, code as string, name) for each lookup row with a non-null code. Airports appear in both roles."""
    code = F.col("code").cast("string")
    role_lookups = (
        lookups.of_series(role).select(F.lit(role.label).alias("role"), code, "name")
        for role in ALL_SERIES
    )
    return reduce(DataFrame.union, role_lookups).filter(all_present("code"))
