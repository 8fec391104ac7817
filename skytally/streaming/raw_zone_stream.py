"""Load the daily tables incrementally as CSV files arrive, instead of on a monthly schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.plans.lineage import staged
from skytally.schema import DAY_COLUMNS
from skytally.series.totals import STACKED_KEY, stacked_totals, summed_measures
from skytally.sinks.datasets import FolderDataset
from skytally.sinks.series_tables import SeriesTables
from skytally.sources.csv_files import CsvFiles, file_uri
from skytally.sources.raw_zone import FLIGHTS_PATH, RawZone
from skytally.streaming.target import FILE_STREAM_OPTIONS, StreamTarget

MAX_FILES_PER_BATCH = 10_000

_FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def get_streaming_tables(dataset: FolderDataset) -> SeriesTables:
    """Return the three daily tables written by the stream. Each row includes its source file path and batch ID."""
    return SeriesTables(
        dataset, {"path": "string", "batch_id": "bigint"}, partition_by=("batch_id",)
    )


def read_streaming_series(dataset: FolderDataset) -> DataFrame:
    """Read the streaming tables as one row per flight file, day and name, even if a file's parts span batches."""
    return (
        get_streaming_tables(dataset)
        .read()
        .groupBy("path", *STACKED_KEY)
        .agg(*summed_measures())
    )


def watch_raw_zone(
    zone: RawZone, target: StreamTarget, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> list[StreamingQuery]:
    """Append the daily totals of each new flight file in the raw zone to the three tables, exactly once.

    A CSV stream would apply one header to all files, so the stream is used only for file discovery. Each batch
    reads the new files with their own headers and uses the zone's current lookups. It writes its own partition of
    each table, which is overwritten on replay.
    """
    tables = get_streaming_tables(target.dataset)

    def load_batch(new_files: DataFrame, batch_id: int) -> None:
        # Only paths are collected to the driver, at most `max_files_per_batch` of them.
        if paths := [row.path for row in new_files.collect()]:
            flights = zone.read_flights(CsvFiles(zone.spark, paths))
            with staged(
                stacked_totals(flights, zone.read_lookups(), by=["path", *DAY_COLUMNS])
            ) as totals:
                tables.replace_partitions(
                    totals.withColumn("batch_id", F.lit(batch_id))
                )

    file_stream = (
        zone.spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING)
        .options(**FILE_STREAM_OPTIONS, maxFilesPerTrigger=max_files_per_batch)
        .load(zone.location(FLIGHTS_PATH))
    )
    return [
        target.each_batch(
            "raw_zone",
            file_stream.filter(zone.flight_path(file_uri()) != "").select("path"),
            load_batch,
        )
    ]
