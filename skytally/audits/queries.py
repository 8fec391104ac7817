"""Entry points that run the audits against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.audits.completeness import count_reports_by_lag, find_low_volume_days
from skytally.audits.deliveries import (
    check_date_consistency,
    diff_file_versions,
    find_reporting_gaps,
    profile_columns,
    repeated_reports,
)
from skytally.audits.gate import check_file_quality
from skytally.audits.lookup_keys import (
    audit_codes,
    compare_lookups,
    reconcile_totals,
    suggest_airline_codes,
)
from skytally.audits.plausibility import count_violations
from skytally.audits.raw_files import (
    check_headers,
    count_unreadable,
    infer_column_types,
    split_lines,
)
from skytally.sinks.datasets import create_scratch_dataset
from skytally.sources.lookup_files import parse_lookups
from skytally.sources.lookups import read_lookups
from skytally.sources.raw_text import read_raw_text
from skytally.sources.tables import read_flights, read_table


def validate_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that lack a core column or whose columns would be misaligned if read by position."""
    return check_headers(read_raw_text(spark, data_dir))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type from its values, per file and across all files."""
    return infer_column_types(read_raw_text(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid raw lines as typed flights, and return the quarantined lines with their rejection reasons."""
    _, quarantine = split_lines(
        read_raw_text(spark, data_dir), create_scratch_dataset(spark)
    )
    return quarantine


def unreadable_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that cannot be cast to their column's type and are therefore loaded as null."""
    return count_unreadable(read_raw_text(spark, data_dir))


def monthly_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monthly file should be loaded or held, and which quality checks it fails."""
    return check_file_quality(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which codes are missing from the lookups, are duplicated, have no name or share one with another code."""
    return audit_codes(read_flights(spark, data_dir), read_lookups(spark, data_dir))


def airline_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a lookup code for each airline code that is unmatched only because of case or surrounding spaces."""
    return suggest_airline_codes(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which codes the newly downloaded lookups change and how many flights are affected, before restating."""
    new_lookups = parse_lookups(read_table(spark, data_dir, "lookup_files"))
    return compare_lookups(
        read_flights(spark, data_dir), read_lookups(spark, data_dir), new_lookups
    )


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights reported more than once, distinguishing exact duplicates from revisions."""
    return repeated_reports(read_flights(spark, data_dir))


def calendar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows with null, late, early or inconsistent dates."""
    return check_date_consistency(read_flights(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more between an airline's reported departures from an airport."""
    return find_reporting_gaps(read_flights(spark, data_dir))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many monthly files it takes for all of a month's flight records to arrive."""
    return count_reports_by_lag(read_flights(spark, data_dir))


def thin_reporting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with far fewer records than the same weekday in the surrounding weeks."""
    return find_low_volume_days(read_flights(spark, data_dir))


def implausible_flight_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's implausible records, such as a departure at 9:75 or a cancelled flight with an arrival."""
    return count_violations(read_flights(spark, data_dir))


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the core columns per file to detect drift between consecutive deliveries."""
    return profile_columns(read_flights(spark, data_dir))


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights that each reissued file adds, removes or corrects, before it replaces the original version."""
    return diff_file_versions(
        read_flights(spark, data_dir), read_table(spark, data_dir, "reissued_flights")
    )
