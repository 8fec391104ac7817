"""Read CSV files, resolving columns by header name and casting them to declared types.

Spark applies one header to all files in a read, so a file with a different column order is silently
misaligned. This module reads each file's header separately and extracts fields by their positions in
that file. The data is still scanned only once.

Files are scanned as text and split into fields by `functions.csv_text`, as in the audits. Spark's CSV reader would
drop tab-only lines and treat a lone CR as a line terminator.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.csv_text import (
    field_text,
    header_names,
    is_blank,
    strict_cast,
    split_fields,
)
from skytally.plans.joins import BROADCAST_LIMIT_ROWS
from skytally.plans.lineage import checkpoint
from skytally.storage import folders
from skytally.storage.task_files import TaskFileReader

# A record ID combines the slot (fixed-size byte range) where its split starts with its row number in the task.
# This supports two petabytes of input, given splits of at least one slot and at most 268 million rows per task.
_SLOT_BYTES = 64 << 10
_ROWS_PER_SLOT = 1 << 28


def file_uri() -> Column:
    """Return the percent-encoded URI of each row's source file in a file scan."""
    return F.col("_metadata.file_path")


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


class CsvFiles:
    """Reads CSV files from a list of files or directories. Directories are not searched recursively."""

    def __init__(self, spark: SparkSession, locations: Iterable[str]) -> None:
        self.spark = spark
        self.locations = list(locations)

    def headers(self) -> DataFrame:
        """Return (file, length, header_line) for each file. Tasks read only as far as the header."""
        files_df = self._scan(self.spark.read.format("binaryFile")).select(
            "file", "length", "path"
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        return files_df.coalesce(parallelism).mapInArrow(
            _read_first_lines, "file string, length bigint, header_line string"
        )

    def lines(self) -> DataFrame:
        """Return (file, place, line) for all lines, including headers and blank lines, without line terminators.

        `place` is a sort key that preserves line order within a file, even if the file is split across tasks.
        """
        text_df = self._scan(self.spark.read.format("text").option("lineSep", "\n"))
        value = F.col("value")
        line = F.when(
            value.endswith("\r"), F.left(value, F.length(value) - 1)
        ).otherwise(value)
        return text_df.select("file", "place", line.alias("line"))

    def records(self) -> DataFrame:
        """Return the raw data lines that `read` would parse, as (file, line)."""
        return self._below_headers("file").select("file", "line")

    def read(
        self,
        columns: Mapping[str, str],
        file_columns: Mapping[str, Column],
        numbered: bool = False,
    ) -> DataFrame:
        """Parse each non-blank data line into a row. Missing, empty or malformed fields become null.

        `file_columns` are expressions over `file`; they come first and are computed once per file. `numbered`
        adds a unique `record_id` that increases with file name and then line position.
        """
        column_names = header_names(F.col("header_line"))
        positions = {
            f"position_{index}": _header_index(name)
            for index, name in enumerate(columns)
        }
        layout_cols = {
            "file_id": _file_id(),
            **positions,
            **file_columns,
            **({"slot": _first_slot()} if numbered else {}),
        }
        layouts_df = checkpoint(
            self.headers()
            .withColumn("names", column_names)
            .withColumns(layout_cols)
            .select(*layout_cols)
        )
        n_files, max_position = layouts_df.agg(
            F.count("*"), F.max(F.array_max(F.array(*positions)))
        ).first()

        lines_df = self._below_headers(*(["place"] if numbered else []))
        records_df = lines_df.join(
            F.broadcast(layouts_df) if n_files <= BROADCAST_LIMIT_ROWS else layouts_df,
            "file_id",
        )
        records_df = records_df.withColumn(
            "fields", split_fields(F.col("line"), (max_position or 0) + 1)
        )

        # Extract and cast in separate steps; combined, the generated method is too large for the JVM to compile.
        field_cols = (
            field_text(F.get("fields", position)).alias(name)
            for name, position in zip(columns, positions)
        )
        untyped_df = records_df.select(
            *file_columns, *field_cols, *([_record_id()] if numbered else [])
        )
        return untyped_df.withColumns(
            {
                name: strict_cast(F.col(f"`{name}`"), dtype)
                for name, dtype in columns.items()
            }
        )

    def _below_headers(self, *columns: str) -> DataFrame:
        """Select `file_id`, `line` and the given columns from `lines`, excluding headers and blank lines."""
        in_first_split = (F.col("place.split_start") == 0).alias("in_first_split")
        non_blank_df = (
            self.lines()
            .filter(~is_blank(F.col("line")))
            .select(_file_id(), in_first_split, "line", *columns)
        )
        return non_blank_df.mapInArrow(
            _drop_headers, non_blank_df.drop("in_first_split").schema
        )

    def _scan(self, reader: DataFrameReader) -> DataFrame:
        split_start = F.col("_metadata.file_block_start")
        row_id = F.monotonically_increasing_id()
        sort_key = F.struct(split_start.alias("split_start"), row_id.alias("row"))
        df = reader.load([folders.escape_glob(location) for location in self.locations])
        return df.withColumns({"file": file_uri(), "place": sort_key})


def read_csv_file(
    spark: SparkSession, location: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a single small file, such as a lookup, with the same parsing rules as `CsvFiles.read`."""
    return parse_csv_texts(
        spark.read.text(folders.escape_glob(location), wholetext=True), columns
    )


def parse_csv_texts(texts: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse small CSV files from a single-column DataFrame holding one whole file per row."""
    all_lines = F.split(F.regexp_replace(texts[0], r"\A\x{FEFF}", ""), r"\r?\n")
    files_df = texts.select(
        F.filter(all_lines, lambda line: ~is_blank(line)).alias("lines")
    )
    lines_df = files_df.withColumn("names", header_names(F.get("lines", 0))).select(
        "names", F.posexplode_outer("lines")
    )
    records_df = lines_df.filter(F.col("pos") > 0).withColumn(
        "fields", split_fields(F.col("col"))
    )
    texts = {name: field_text(F.get("fields", _header_index(name))) for name in columns}
    return records_df.select(
        *(
            strict_cast(texts[name], dtype).alias(name)
            for name, dtype in columns.items()
        )
    )


def _header_index(name: str) -> Column:
    """Return a column's zero-based index in the header's `names` array, or -1 if it is missing."""
    return F.array_position("names", name).cast("int") - 1


def _file_id() -> Column:
    return F.xxhash64("file").alias("file_id")


def _first_slot() -> Column:
    """Return each file's slot offset. The global window is safe, as Spark's file index already fits on one node."""
    n_slots = F.floor(F.col("length") / _SLOT_BYTES) + 1
    return F.sum(n_slots).over(Window.orderBy("file")) - n_slots


def _record_id() -> Column:
    slot = F.col("slot") + F.floor(F.col("place.split_start") / _SLOT_BYTES)
    return (slot * _ROWS_PER_SLOT + F.col("place.row") % _ROWS_PER_SLOT).alias(
        "record_id"
    )


def _read_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = TaskFileReader()
    for batch in batches:
        header_lines = [
            reader.first_line(location) for location in batch["path"].to_pylist()
        ]
        yield batch.drop_columns("path").append_column(
            "header_line", pa.array(header_lines, pa.string())
        )


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first row of each file. Comparing with the previous row in Spark SQL would require a shuffle."""
    previous_key = np.zeros((2, 1), np.int64)
    for batch in filter(len, batches):
        split_keys = np.stack(
            [batch["file_id"], batch["in_first_split"].cast(pa.int64())]
        )
        is_header = np.diff(split_keys, prepend=previous_key).any(axis=0) & (
            split_keys[1] == 1
        )
        previous_key = split_keys[:, -1:]
        yield batch.drop_columns("in_first_split").filter(~is_header)
