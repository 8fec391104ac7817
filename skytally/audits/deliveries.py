"""Checks on monthly file deliveries: duplicates, inconsistent dates, reporting gaps, column drift and reissues."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import file_month_start, file_year_month
from skytally.functions.predicates import all_present, is_one_of
from skytally.operators.changes import newest_per_key
from skytally.operators.combining import count_within_partitions
from skytally.plans.partitions import collect_partition_values, repartition_by_keys
from skytally.schema import CORE_COLUMNS, FILE_COLUMNS, FLIGHT_KEY, REVISABLE_COLUMNS


def repeated_reports(flights: DataFrame) -> DataFrame:
    """Find duplicate flights, with their file and version counts and the overcounted arrival delay minutes.

    Uses one scan and one shuffle, with duplicates pre-aggregated within each partition. Files and versions are
    collected only for duplicated flights. The window sorts by the key's hash first, so nearly every comparison is
    resolved on a single number.
    """
    keyed = flights.filter(all_present(*FLIGHT_KEY))
    records = keyed.select(
        *FLIGHT_KEY, *REVISABLE_COLUMNS, file_year_month().alias("file"), "record_id"
    )
    arr_delay = F.coalesce("ArrDelayMinutes", F.lit(0.0))
    return (
        repartition_by_keys(
            count_within_partitions(records, "n", greatest=["record_id"]), FLIGHT_KEY
        )
        .withColumn("key_hash", F.xxhash64(*FLIGHT_KEY))
        .withColumn(
            "is_repeated",
            F.sum("n").over(Window.partitionBy("key_hash", *FLIGHT_KEY)) > 1,
        )
        .filter("is_repeated")
        .groupBy("key_hash", *FLIGHT_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            F.size(F.collect_set("file")).cast("bigint").alias("n_files"),
            F.size(F.collect_set(F.struct(*REVISABLE_COLUMNS)))
            .cast("bigint")
            .alias("n_versions"),
            F.max("record_id").alias("newest_record_id"),
            (F.sum(arr_delay * F.col("n")) - F.max_by(arr_delay, "record_id")).alias(
                "surplus_mins_delay_arr"
            ),
        )
        .drop("key_hash")
    )


def check_date_consistency(flights: DataFrame) -> DataFrame:
    """Count each file's rows that are dated outside its month or whose Year, Quarter or Month mismatch FlightDate."""
    date_parts = {"Year": F.year, "Quarter": F.quarter, "Month": F.month}
    parts_match = reduce(
        operator.and_,
        (
            F.col(name).eqNullSafe(extract("FlightDate"))
            for name, extract in date_parts.items()
        ),
    )
    by_flight_month = flights.groupBy(
        *FILE_COLUMNS, F.trunc("FlightDate", "month").alias("flight_month")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(~parts_match).alias("n_contradicting"),
        F.min("FlightDate").alias("first_date"),
    )
    month = F.col("flight_month")
    is_late = month < file_month_start()
    is_early = month > file_month_start()

    def sum_if(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return by_flight_month.groupBy(*FILE_COLUMNS).agg(
        F.sum("n").alias("n_rows"),
        sum_if(month.isNull()).alias("n_undated"),
        sum_if(is_late).alias("n_late"),
        sum_if(is_early).alias("n_early"),
        sum_if(month.isNotNull(), "n_contradicting").alias("n_contradicting"),
        F.count_if(is_late | is_early).alias("n_other_months"),
        F.max(F.when(is_late, F.datediff(file_month_start(), "first_date"))).alias(
            "max_days_late"
        ),
    )


def find_reporting_gaps(flights: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` between consecutive flight dates for each airline and origin airport."""
    station_key = ["Reporting_Airline", "OriginAirportID"]
    daily_counts = (
        flights.filter(all_present(*station_key, "FlightDate"))
        .groupBy(*station_key, "FlightDate")
        .count()
    )
    station_window = Window.partitionBy(station_key).orderBy("FlightDate")
    with_next_date = daily_counts.withColumn(
        "next_date", F.lead("FlightDate").over(station_window)
    )
    return with_next_date.select(
        *station_key,
        F.date_add("FlightDate", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "FlightDate") - 1).alias("n_days"),
        F.col("count").alias("n_flights_before"),
    ).filter(F.col("n_days") >= min_days)


def profile_columns(flights: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per file and core column, along with the previous file's null share."""
    column_name = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in CORE_COLUMNS)
    )
    value_counts = flights.groupingSets(
        [[*FILE_COLUMNS, column] for column in CORE_COLUMNS],
        *FILE_COLUMNS,
        *CORE_COLUMNS,
    ).agg(column_name.alias("column_name"), F.count("*").alias("n"))

    # Each grouping set nulls out the other core columns, so a row represents a null value if all of them are null.
    is_null = reduce(operator.and_, (F.col(column).isNull() for column in CORE_COLUMNS))
    profile = value_counts.groupBy(*FILE_COLUMNS, "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_null"),
        F.count_if(~is_null).alias("n_distinct"),
    )
    column_window = Window.partitionBy("column_name").orderBy(*FILE_COLUMNS)
    with_null_share = profile.withColumn(
        "null_share", F.col("n_null") / F.col("n_rows")
    )
    return with_null_share.withColumn(
        "previous_null_share", F.lag("null_share").over(column_window)
    )


def diff_file_versions(flights: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the flights 'added', 'removed' or 'corrected' in each reissued file relative to its original version."""
    key_columns = [*FILE_COLUMNS, *FLIGHT_KEY]

    def get_latest_records(df: DataFrame, side: str) -> DataFrame:
        return newest_per_key(
            df.filter(all_present(*FLIGHT_KEY)), key_columns, ["record_id"]
        ).select(
            *key_columns,
            F.col("record_id").alias(f"{side}_record_id"),
            F.struct(*REVISABLE_COLUMNS).alias(side),
        )

    original = flights.filter(
        is_one_of(FILE_COLUMNS, collect_partition_values(reissued, FILE_COLUMNS))
    )
    joined = get_latest_records(original, "old").join(
        get_latest_records(reissued, "new"), key_columns, "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("corrected")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *key_columns,
        change_type.alias("change"),
        "old_record_id",
        "new_record_id",
        F.col("old.ArrDelayMinutes").alias("old_arr_delay"),
        F.col("new.ArrDelayMinutes").alias("new_arr_delay"),
    )
