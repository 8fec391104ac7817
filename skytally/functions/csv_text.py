"""Column expressions for parsing CSV text: splitting lines into fields and casting field values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field. A quoted field is captured with its opening quote but not the closing one.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+|[^,]*+)[^,]*+'

# Matches lines where quotes only enclose whole fields with no embedded commas or quotes, so they are safe to strip.
_SIMPLE_LINE_PATTERN = r'\A[^"]*+(?:(?<![^,])"[^",]*+"(?![^,])[^"]*+)*+\z'

_TYPE_PATTERNS = {
    "double": r"\A-?[0-9]+(?:\.[0-9]+)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def split_fields(line: Column, n_fields: int | None = None) -> Column:
    """Split a line into raw fields, or at least the first `n_fields` if given. Unquote each with `field_text`."""
    simple_split = F.split(
        F.replace(line, F.lit('"')), ",", -1 if n_fields is None else n_fields + 1
    )
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.rlike(_SIMPLE_LINE_PATTERN), simple_split).otherwise(
        quote_aware_split
    )


def field_text(field: Column) -> Column:
    """Unquote a field from `split_fields`, returning null if it is empty."""
    unquoted = F.replace(F.substr(field, F.lit(2)), F.lit('""'), F.lit('"'))
    return (
        F.when(field.isin("", '"'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def header_names(header_line: Column) -> Column:
    """Parse a header into an array of column names. Unnamed columns (e.g. after a trailing comma) are null."""
    return F.transform(split_fields(header_line), field_text)


def strict_cast(text: Column, dtype: str) -> Column:
    """Cast text to `dtype`, returning null for malformed values.

    Spark's casts also accept ' 5', '+5', '1e3', 'NaN' or '2024' (as a date), which indicate corrupt flight data.
    """
    if dtype == "string":
        return text
    is_well_formed = (
        text.rlike(_TYPE_PATTERNS[dtype])
        if dtype in _TYPE_PATTERNS
        else _has_integer_ends(text)
    )
    return F.when(is_well_formed, text.try_cast(dtype))


def _has_integer_ends(text: Column) -> Column:
    """Check the first and last characters, the only places an integer cast is lenient. Much cheaper than a regex.

    Strings starting with a minus or a digit sort between '-' and ':'; those starting with padding or a plus do not.
    """
    return text.between("-", ":") & F.substring(text, -1, 1).between("0", "9")
