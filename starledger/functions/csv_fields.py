"""Strict RFC 4180 parsing of single CSV lines.

``from_csv`` silently repairs stray and unclosed quotes. These expressions reject such lines
instead, so that a load can account for every input line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.parsing import ISO_DATE, cast_if_matches, matches

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# The pattern a raw field must match to be cast to each type.
_FIELD_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,18}(?:\.[0-9]+)?",
    "date": ISO_DATE,
}


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null on a stray or unclosed quote."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a well-formed field; return null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Parse text as a string, bigint, double or date without trimming; return null if invalid."""
    if data_type == "string":
        return text
    return cast_if_matches(text, _FIELD_TYPE_PATTERNS[data_type], data_type)
