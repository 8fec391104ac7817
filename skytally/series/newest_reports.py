"""Apply corrections and deduplicate flight reports so that the series count each flight once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.predicates import all_present, is_one_of
from skytally.operators.changes import newest_per_key
from skytally.plans.partitions import collect_partition_values
from skytally.schema import FILE_COLUMNS, FLIGHT_KEY


def get_latest_reports(flights: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the latest report for each flight, using the latest version of each source file.

    A reissued file fully replaces the original. Reports with a null in the flight key cannot be identified as
    duplicates, so they are all kept.
    """
    is_superseded = is_one_of(
        FILE_COLUMNS, collect_partition_values(reissued, FILE_COLUMNS)
    )
    current = flights.filter(~is_superseded).unionByName(reissued)
    order_columns = [*FILE_COLUMNS, "record_id"]
    fallback_key = F.when(~all_present(*FLIGHT_KEY), F.concat_ws("-", *order_columns))
    latest = newest_per_key(
        current.withColumn("stands_alone", fallback_key),
        [*FLIGHT_KEY, "stands_alone"],
        order_columns,
    )
    return latest.drop("stands_alone")
