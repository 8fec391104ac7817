"""Checks on raw flight files: header validation, type inference and line-level validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.csv_text import (
    field_text,
    header_names,
    strict_cast,
    split_fields,
)
from skytally.functions.predicates import matching_condition_names
from skytally.plans.joins import broadcast_if_small
from skytally.plans.partitions import repartition_if_small
from skytally.schema import CORE_COLUMNS
from skytally.sinks.datasets import Dataset, Table
from skytally.sources.raw_text import RawText

# Candidate types for inference, narrowest first, each mapped to the types it can be widened to.
_WIDENS_TO = {
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "double": (),
    "date": (),
}
_TYPE_BITS = {dtype: 1 << position for position, dtype in enumerate(_WIDENS_TO)}

_LINE = {"line_id": "bigint", "path": "string"}
_REJECTION = {"reason": "string", "bad_columns": "string", "line": "string"}

# Partitioned into 'good' and 'quarantine' so that both outputs are written in a single pass over the lines.
CHECKED_LINES = Table(
    "checked_lines",
    _LINE | CORE_COLUMNS | _REJECTION | {"verdict": "string"},
    ("verdict",),
    rebalance=False,
)


def check_headers(raw: RawText) -> DataFrame:
    """Report the core columns that are missing from each file's header or have moved relative to the first file."""
    names = header_names(F.col("header_line"))
    headers = raw.files.select(
        "path",
        F.size(F.array_compact(names)).alias("n_columns"),
        F.struct(
            *(F.array_position(names, column).alias(column) for column in CORE_COLUMNS)
        ).alias("own"),
    )
    with_baseline = headers.withColumn(
        "baseline", headers.agg(F.min_by("own", "path")).scalar()
    )
    actual, baseline = F.col("own"), F.col("baseline")
    missing = matching_condition_names(
        {column: actual[column] == 0 for column in CORE_COLUMNS}
    )
    moved = matching_condition_names(
        {
            c: (actual[c] > 0) & (baseline[c] > 0) & (actual[c] != baseline[c])
            for c in CORE_COLUMNS
        }
    )
    return with_baseline.join(raw.lines.groupBy("path").count(), "path", "left").select(
        "path",
        F.when(missing != "", "missing")
        .when(moved != "", "moved")
        .otherwise("ok")
        .alias("status"),
        "n_columns",
        missing.alias("missing_columns"),
        moved.alias("moved_columns"),
        F.coalesce("count", F.lit(0)).alias("n_lines"),
    )


def infer_column_types(raw: RawText) -> DataFrame:
    """Infer the narrowest type for each named column, both per file and across all files.

    Where the two differ, schema inference would yield one type for a single month and another for the full history.
    Most columns have low cardinality, so fields are aggregated first and each distinct value is type-checked once.
    """
    fields = repartition_if_small(raw.lines, by=["line"]).select(
        "path", F.posexplode(split_fields(F.col("line")))
    )
    value_counts = (
        fields.groupBy("path", "pos", "col")
        .count()
        .withColumn("value", field_text(F.col("col")))
    )
    column_stats = value_counts.groupBy("path", "pos").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("n_values"),
        F.bit_and(_compatible_types_mask(F.col("value"))).alias("fits"),
    )
    columns = raw.files.select(
        "path", F.posexplode(header_names(F.col("header_line")))
    ).filter("col IS NOT NULL")
    return columns.join(column_stats, ["path", "pos"], "left").select(
        "path",
        F.col("col").alias("column_name"),
        (F.col("pos") + 1).alias("position"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        _narrowest_type_name(F.col("fits")).alias("file_type"),
        _narrowest_type_name(F.bit_and("fits").over(Window.partitionBy("col"))).alias(
            "history_type"
        ),
    )


def inferred_columns(raw: RawText) -> dict[str, str]:
    """Map each column name to its type inferred across all files, for use as a read schema when none is declared."""
    by_name = (
        infer_column_types(raw)
        .groupBy("column_name", "history_type")
        .agg(F.min("position").alias("position"))
    )
    return {
        row.column_name: row.history_type
        for row in by_name.orderBy("position", "column_name").collect()
    }


def check_lines(raw: RawText) -> DataFrame:
    """Return each line with its typed core columns, the columns that failed to parse, and any rejection `reason`."""
    bad_columns = matching_condition_names(
        {column: _is_unreadable(column) for column in CORE_COLUMNS}
    )
    reason = (
        F.when(F.col("surplus") < 0, "too_few_fields")
        .when(F.col("surplus") > 0, "too_many_fields")
        .when(F.col("bad_columns") != "", "bad_value")
    )
    checked = (
        _typed_lines(raw)
        .withColumn("bad_columns", bad_columns)
        .withColumn("reason", reason)
    )
    return checked.select(*_LINE, *CORE_COLUMNS, *_REJECTION)


def count_unreadable(raw: RawText) -> DataFrame:
    """Return the occurrence count, file count and first path for each unparseable value in a core column.

    These values are loaded as null. A frequent one, such as a date in another format, indicates an upstream change
    rather than corruption.
    """
    unparseable = (
        F.when(_is_unreadable(column), F.col(f"{column}_text")).alias(column)
        for column in CORE_COLUMNS
    )
    raw_values = (
        _typed_lines(raw)
        .select("path", *unparseable)
        .unpivot("path", list(CORE_COLUMNS), "column_name", "text")
    )
    by_file = (
        raw_values.filter("text IS NOT NULL")
        .groupBy("column_name", "text", "path")
        .count()
    )
    return by_file.groupBy("column_name", "text").agg(
        F.sum("count").alias("n_values"),
        F.count("*").alias("n_files"),
        F.min("path").alias("first_path"),
    )


def split_lines(raw: RawText, dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed flights and quarantine the rest, then read back and return both outputs."""
    is_valid = F.col("reason").isNull()
    routing_columns = {
        "verdict": F.when(is_valid, "good").otherwise("quarantine"),
        "line": F.when(~is_valid, F.col("line")),
    }
    dataset.replace(CHECKED_LINES, check_lines(raw).withColumns(routing_columns))
    written = dataset.read(CHECKED_LINES)
    return (
        written.filter(F.col("verdict") == "good").select(*_LINE, *CORE_COLUMNS),
        written.filter(F.col("verdict") == "quarantine").select(*_LINE, *_REJECTION),
    )


def _typed_lines(raw: RawText) -> DataFrame:
    """Parse lines into typed core columns, keeping each uncast value as `{column}_text`.

    `surplus` is the line's field count minus the header's.
    """
    names = header_names(F.col("header_line"))
    layouts = raw.files.select(
        "path",
        F.size(names).alias("n_fields"),
        *(
            (F.array_position(names, column).cast("int") - 1).alias(column)
            for column in CORE_COLUMNS
        ),
    )
    lines = repartition_if_small(raw.lines, by=["line"]).join(
        broadcast_if_small(layouts), "path"
    )
    raw_values = lines.withColumn("fields", split_fields(F.col("line"))).select(
        *_LINE,
        "line",
        (F.size("fields") - F.col("n_fields")).alias("surplus"),
        *(
            field_text(F.get("fields", column)).alias(f"{column}_text")
            for column in CORE_COLUMNS
        ),
    )
    return raw_values.withColumns(
        {
            column: strict_cast(F.col(f"{column}_text"), dtype)
            for column, dtype in CORE_COLUMNS.items()
        }
    )


def _is_unreadable(column: str) -> Column:
    return F.col(f"{column}_text").isNotNull() & F.col(column).isNull()


def _compatible_types_mask(value: Column) -> Column:
    """Return a bitmask of the types that the value can be cast to, or null if the value is null."""
    mask = F.when(value.isNull(), None)
    for dtype, wider_types in _WIDENS_TO.items():
        mask = mask.when(
            strict_cast(value, dtype).isNotNull(),
            sum(_TYPE_BITS[t] for t in (dtype, *wider_types)),
        )
    return mask.otherwise(0)


def _narrowest_type_name(mask: Column) -> Column:
    return F.coalesce(
        *(F.when(mask.bitwiseAND(bit) > 0, dtype) for dtype, bit in _TYPE_BITS.items()),
        F.lit("string"),
    )
