"""Raw zone inventory, computed from the landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.csv_text import is_blank
from skytally.landing.land import Landing
from skytally.months import FileMonth
from skytally.operators.numbering import with_presorted_row_number
from skytally.schema import FILE_COLUMNS
from skytally.sources.raw_zone import (
    FLIGHT_FILE_GLOB,
    LOOKUP_PATHS,
    RawZone,
    month_path,
)
from skytally.sources.tables import literal_table
from skytally.sources.volumes import archive_name_of
from skytally.storage import folders


def build_inventory(zone: RawZone) -> DataFrame:
    """Count source files, lines, non-blank lines and characters per month or lookup, excluding headers."""
    files = zone.files(FLIGHT_FILE_GLOB, *LOOKUP_PATHS)
    file_counts = [
        (
            location.removeprefix(f"{zone.root}/"),
            folders.count_files(zone.spark, location),
        )
        for location in files.locations
    ]

    # The header is the first row of the file's first split.
    order_in_first_split = F.when(F.col("place.split_start") == 0, F.col("place.row"))
    metrics = {
        "n_lines": F.lit(1),
        "n_filled_lines": (~is_blank(F.col("line"))).cast("int"),
        "n_chars": F.length("line"),
    }
    file_stats = (
        files.lines()
        .groupBy("file")
        .agg(
            *(
                (F.sum(metric) - F.min_by(metric, order_in_first_split)).alias(name)
                for name, metric in metrics.items()
            )
        )
    )
    path = F.coalesce(
        F.nullif(zone.flight_path(F.col("file")), F.lit("")),
        zone.relative_path(F.col("file")),
    )
    path_stats = file_stats.withColumn("path", path).unionByName(
        literal_table(
            zone.spark, file_counts, {"path": "string", "n_sources": "bigint"}
        ),
        allowMissingColumns=True,
    )
    return path_stats.groupBy("path").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("n_sources", *metrics))
    )


def read_landed_lines(zone: RawZone, month: FileMonth) -> DataFrame:
    """Read a landed month's lines and number them from 1 within each source archive, without shuffling them."""
    lines = zone.files(month_path(month)).lines().select("file", "place.*", "line")
    return with_presorted_row_number(
        lines, ["file"], "split_start", "row", "line_no"
    ).select(
        archive_name_of(F.col("file")).alias("archive_name"),
        "line_no",
        F.lit(month_path(month)).alias("path"),
        "line",
    )


def month_statuses(zone: RawZone, landing: Landing) -> DataFrame:
    """Return each month's status ('landed', 'kept' or 'missing') with its archive and line counts in the raw zone."""
    months_by_status = {
        "landed": landing.landed,
        "kept": landing.kept,
        "missing": landing.missing,
    }
    rows = [
        (*month, status, month_path(month))
        for status, months in months_by_status.items()
        for month in months
    ]
    statuses = literal_table(
        zone.spark, rows, FILE_COLUMNS | {"status": "string", "path": "string"}
    )
    return statuses.join(build_inventory(zone), "path", "left").select(
        *FILE_COLUMNS,
        "status",
        F.coalesce("n_sources", F.lit(0)).alias("n_archives"),
        F.coalesce("n_filled_lines", F.lit(0)).alias("n_lines"),
    )
