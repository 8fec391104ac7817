"""Plausibility checks for flight records whose values parse correctly but violate domain rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import (
    MINUTES_PER_DAY,
    has_valid_departure_time,
    is_cancelled,
)
from skytally.schema import CAUSE_COLUMNS, FILE_COLUMNS


def violation_conditions() -> dict[str, Column]:
    """Return each rule's violation condition by name. Nulls are not violations; the column profile reports them."""
    cause_columns = CAUSE_COLUMNS.values()
    attributed_delay = F.when(
        F.coalesce(*cause_columns).isNotNull(), sum(map(F.zeroifnull, cause_columns))
    )
    return {
        "impossible_time": ~has_valid_departure_time(),
        "same_airport": F.col("OriginAirportID") == F.col("DestAirportID"),
        "no_duration": F.col("CRSElapsedTime") <= 0,
        "no_distance": F.col("Distance") <= 0,
        "delay_over_a_day": F.greatest("DepDelayMinutes", "ArrDelayMinutes")
        > MINUTES_PER_DAY,
        "cancelled_but_arrived": is_cancelled() & F.col("ArrDelayMinutes").isNotNull(),
        "causes_do_not_add_up": attributed_delay != F.col("ArrDelayMinutes"),
    }


def count_violations(flights: DataFrame) -> DataFrame:
    """Return the count, share and lowest `record_id` of failing records for each file and violated rule."""
    rule_stats = (
        F.struct(
            F.lit(rule).alias("fault"),
            F.count_if(is_violated).alias("n_faulty"),
            F.min(F.when(is_violated, F.col("record_id"))).alias("first_record_id"),
        )
        for rule, is_violated in violation_conditions().items()
    )
    by_file = flights.groupBy(*FILE_COLUMNS).agg(
        F.count("*").alias("n_rows"), F.array(*rule_stats).alias("findings")
    )
    violations = by_file.select(*FILE_COLUMNS, "n_rows", F.inline("findings")).filter(
        "n_faulty > 0"
    )
    return violations.withColumn(
        "faulty_share", F.col("n_faulty") / F.col("n_rows")
    ).drop("n_rows")
