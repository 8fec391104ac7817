"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.audits.gate import BASELINE_FILE_COUNT, check_file_quality
from skytally.audits.raw_files import check_headers, infer_column_types, split_lines
from skytally.functions.predicates import is_one_of
from skytally.landing import land as landing
from skytally.loads import jobs, newest_flights
from skytally.loads.conversion import convert_flights, convert_lookups
from skytally.loads.loaders import LOADERS
from skytally.models import late_arrival
from skytally.months import FileMonth
from skytally.registry import get_queries_by_name
from skytally.schema import ALL_SERIES, FILE_COLUMNS
from skytally.series.preview import PREVIEW_ROWS, get_latest_rows
from skytally.sinks.datasets import Dataset, FolderDataset, Table, open_dataset
from skytally.sources.archives import read_archives
from skytally.sources.lookup_files import read_lookup_files
from skytally.sources.raw_text import read_raw_text_from_zone
from skytally.sources.raw_zone import RawZone
from skytally.sources.tables import read_flights
from skytally.streaming import flight_streams
from skytally.streaming.raw_zone_stream import watch_raw_zone
from skytally.streaming.target import StreamTarget, await_all

_STREAMS_WITH_LOOKUPS = {
    "enriched": flight_streams.follow_enriched,
    "airline-series": flight_streams.follow_airline_series,
}
STREAMS = _STREAMS_WITH_LOOKUPS | {
    "origin-totals": flight_streams.follow_origin_totals,
    "distinct-reports": flight_streams.follow_distinct_reports,
    "delay-alerts": flight_streams.follow_delay_alerts,
    "aircraft": flight_streams.follow_aircraft,
}


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Land the historical data and the lookups, then rebuild the daily tables."""
    downloads = read_archives(spark, args.downloads), read_lookup_files(
        spark, args.downloads
    )
    _preview(
        jobs.backfill(
            *downloads,
            *_resolve_locations(spark, args),
            LOADERS[args.layout],
            args.strict,
        ),
        args,
    )


def monthly_run(spark: SparkSession, args: Namespace) -> None:
    """Land one month, then load it into the daily tables."""
    archives = read_archives(spark, args.downloads)
    loader = LOADERS[args.layout]
    _preview(
        jobs.monthly_run(
            archives,
            args.year,
            args.month,
            *_resolve_locations(spark, args),
            loader,
            args.strict,
        ),
        args,
    )


def sync(spark: SparkSession, args: Namespace) -> None:
    """Land and reload months with a new or repaired archive volume ('tracked' layout only)."""
    actions = jobs.sync_downloads(
        read_archives(spark, args.downloads), *_resolve_locations(spark, args)
    )
    print("\n".join(f"{month}: {action}" for month, action in sorted(actions.items())))


def land(spark: SparkSession, args: Namespace) -> None:
    """Extract downloads into the raw zone."""
    zone = RawZone(spark, args.raw_root)
    archives = read_archives(spark, args.downloads)
    lookup_files = (
        None if args.mode == "month" else read_lookup_files(spark, args.downloads)
    )
    result = landing.land(
        zone, archives, lookup_files, args.mode, args.year, args.month, args.strict
    )
    print(
        f"months landed: {len(result.landed)}, kept: {len(result.kept)}, missing: {len(result.missing)}"
    )
    if not (result.landed or result.kept):
        raise SystemExit(f"there is no usable archive to land in {args.downloads}")


def check_month(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on a landed month and fail if it should not be loaded."""
    zone = RawZone(spark, args.raw_root)
    month = FileMonth.of(args.year, args.month)
    baseline_months = [
        landed_month for landed_month in zone.months() if landed_month < month
    ][-BASELINE_FILE_COUNT:]
    quality_results = check_file_quality(
        zone.read_months([*baseline_months, month]), zone.read_lookups()
    )
    month_result = quality_results.filter(is_one_of(FILE_COLUMNS, [month])).first()
    if month_result is None:
        raise SystemExit("hold: the file has no flights")
    print(
        "\n".join(f"{name}: {value}" for name, value in month_result.asDict().items())
    )
    if month_result.failed_checks:
        raise SystemExit(f"hold: the file fails {month_result.failed_checks}")


def refresh_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three daily tables from the whole raw zone."""
    _preview(
        jobs.refresh_history(*_resolve_locations(spark, args), LOADERS[args.layout]),
        args,
    )


def load_month(spark: SparkSession, args: Namespace) -> None:
    """Load one landed month into the three daily tables."""
    _preview(
        jobs.load_month(
            args.year,
            args.month,
            *_resolve_locations(spark, args),
            LOADERS[args.layout],
        ),
        args,
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load landed months that are missing from the tables ('tracked' layout only)."""
    _preview(jobs.catch_up(*_resolve_locations(spark, args)), args)


def withdraw_month(spark: SparkSession, args: Namespace) -> None:
    """Remove one monthly file from the raw zone and its data from the tables ('merge' layout only)."""
    dataset = open_dataset(spark, args.dataset, args.format)
    _preview(jobs.withdraw_month(args.year, args.month, args.raw_root, dataset), args)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Land newly downloaded lookups and apply them to the daily tables."""
    lookup_files = read_lookup_files(spark, args.downloads)
    changes = jobs.refresh_lookups(
        lookup_files, *_resolve_locations(spark, args), LOADERS[args.layout]
    )
    changes.groupBy("series", "change").count().orderBy("series", "change").show()


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert the raw zone to the typed Parquet tables that queries read."""
    zone = RawZone(spark, args.raw_root)
    convert_lookups(zone, args.data_dir)
    convert_flights(zone, args.data_dir, args.all_columns)


def upsert_flights(spark: SparkSession, args: Namespace) -> None:
    """Upsert one landed month into the table that holds the latest record per flight."""
    zone = RawZone(spark, args.raw_root)
    dataset = FolderDataset(spark, args.output)
    newest_flights.upsert_monthly_flights(
        dataset, zone, args.year, args.month, args.reissued
    )


def audit_raw_zone(spark: SparkSession, args: Namespace) -> None:
    """Audit the raw zone's headers, column types and lines, and write the results."""
    raw_text = read_raw_text_from_zone(RawZone(spark, args.raw_root))
    audit_dataset = FolderDataset(spark, args.output)
    for name, df in {
        "file_headers": check_headers(raw_text),
        "column_types": infer_column_types(raw_text),
    }.items():
        audit_dataset.replace(Table(name, dict(df.dtypes)), df)
    _, quarantine = split_lines(raw_text, audit_dataset)
    quarantine.groupBy("reason").count().orderBy("reason").show()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Append each flight file that arrives in the raw zone to the daily tables."""
    target = StreamTarget(FolderDataset(spark, args.output), args.every)
    await_all(watch_raw_zone(RawZone(spark, args.raw_root), target))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as Parquet files of typed flights arrive."""
    if args.job in _STREAMS_WITH_LOOKUPS and not args.raw_root:
        raise SystemExit(f"the stream {args.job} needs --raw-root, for the lookups")
    lookups = (
        [RawZone(spark, args.raw_root).read_lookups()]
        if args.job in _STREAMS_WITH_LOOKUPS
        else []
    )
    target = StreamTarget(FolderDataset(spark, args.output), args.every)
    await_all(
        STREAMS[args.job](
            flight_streams.read_flight_stream(spark, args.inbox), target, *lookups
        )
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the late-arrival model on flights before the cutoff date and save it."""
    training_flights = read_flights(spark, args.data_dir).filter(
        F.col("FlightDate") < args.cutoff
    )
    late_arrival.train(training_flights, FolderDataset(spark, args.model))


def score(spark: SparkSession, args: Namespace) -> None:
    """Score flights on or after the cutoff date with a saved model and write their late-arrival probabilities."""
    scoring_flights = read_flights(spark, args.data_dir).filter(
        F.col("FlightDate") >= args.cutoff
    )
    late_arrival.score(scoring_flights, FolderDataset(spark, args.model)).write.parquet(
        args.output
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data directory and write the result as Parquet or show its first rows."""
    result = get_queries_by_name()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=40)


def _resolve_locations(
    spark: SparkSession, args: Namespace
) -> tuple[str, str | None, Dataset]:
    return (
        args.raw_root,
        args.staging,
        open_dataset(spark, args.dataset, args.format, args.staging, dict(args.option)),
    )


def _preview(tables: DataFrame, args: Namespace) -> None:
    if args.preview:
        get_latest_rows(tables).orderBy("series", "position").show(
            PREVIEW_ROWS * len(ALL_SERIES), truncate=40
        )
