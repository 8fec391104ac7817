"""DuckDB SQL fragments for parsing raw text. Tests compare job output with reference queries built from them."""

from skytally.schema import REPORTED_COLUMNS

IS_FLIGHT_FILE = r"regexp_full_match(path, 'raw/flights/[^/]*/[^/]*\.csv')"

_TYPE_PATTERNS = {
    "string": ".+",
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields_sql(line_expr: str) -> str:
    """Build a SQL expression that splits a CSV line into a list of unquoted fields."""
    return f"""list_transform(
        regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def cast_field_sql(expr: str, dtype: str) -> str:
    """Build a SQL expression that casts a field to `dtype`, returning null if it is empty or malformed."""
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}') THEN TRY_CAST({expr} AS {dtype}) END"


def field_by_name_sql(column: str) -> str:
    """Build a SQL expression that selects a field by header name from `split_lines` or `lookup_rows`."""
    return f"fields[list_position(names, '{column}')]"


SPLIT_LINES = f"""
headers AS (SELECT path, {split_fields_sql("header_line")} AS names FROM flight_files WHERE {IS_FLIGHT_FILE}),
split_lines AS (
    SELECT line_id, path, line, names, {split_fields_sql("line")} AS fields
    FROM flight_lines JOIN headers USING (path) WHERE trim(line, ' ') <> '')"""

_TYPED_COLUMNS = ", ".join(
    f'{cast_field_sql(field_by_name_sql(name), dtype)} AS "{name}"'
    for name, dtype in REPORTED_COLUMNS.items()
)

PARSED_FLIGHTS = (
    f"{SPLIT_LINES}, parsed_flights AS (SELECT path, {_TYPED_COLUMNS} FROM split_lines)"
)

PARSED_LOOKUPS = rf"""
lookup_lines AS (
    SELECT path, lines[1] AS header_line, unnest(lines[2:]) AS line
    FROM (SELECT path, regexp_split_to_array(content, '\r?\n') AS lines FROM lookup_files)),
lookup_rows AS (
    SELECT path, {split_fields_sql("header_line")} AS names, {split_fields_sql("line")} AS fields
    FROM lookup_lines WHERE trim(line, ' ') <> ''),
parsed_airlines AS (
    SELECT nullif({field_by_name_sql("Code")}, '') AS Code, nullif({field_by_name_sql("Description")}, '') AS Description
    FROM lookup_rows WHERE path = 'raw/airlines.csv'),
parsed_airports AS (
    SELECT {cast_field_sql(field_by_name_sql("Code"), "bigint")} AS Code, nullif({field_by_name_sql("Description")}, '') AS Description
    FROM lookup_rows WHERE path = 'raw/airports.csv')"""
