"""Track how late-arriving reports revise the daily series after initial publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import file_year_month
from skytally.schema import DAY_COLUMNS, FILE_COLUMNS, MEASURES
from skytally.series.totals import STACKED_KEY, stacked_totals, summed_measures
from skytally.sources.lookups import Lookups


def find_revised_rows(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the series rows sourced from multiple monthly files, with their first-file and final totals.

    These keys also appear more than once in append-only tables, so consumers must sum their rows.
    """
    totals_by_file = stacked_totals(flights, lookups, by=[*FILE_COLUMNS, *DAY_COLUMNS])
    return (
        totals_by_file.groupBy(*STACKED_KEY)
        .agg(
            F.count("*").alias("n_files"),
            F.min(file_year_month()).alias("first_file"),
            F.max(file_year_month()).alias("last_file"),
            *(
                F.min_by(measure, file_year_month()).alias(f"first_{measure}")
                for measure in MEASURES
            ),
            *summed_measures(),
        )
        .filter("n_files > 1")
    )
