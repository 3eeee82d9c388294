"""Parse numbers and dates from strings, returning null for invalid input.

Spark's casts are too permissive for a warehouse ('1.5d', 'NaN', '2021' as a date), so each parser
validates the format before casting. None of them raises, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?[0-9]+"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast to ``data_type`` if the string matches ``pattern`` and is in range, else return null."""
    return F.when(matches(text, pattern), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, ignoring surrounding spaces."""
    return cast_if_matches(text, f" *{INTEGER} *", "bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite double with optional sign, point and exponent, ignoring surrounding spaces."""
    number = cast_if_matches(text, f" *{DECIMAL_NUMBER} *", "double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring any suffix after a space or T, such as a time."""
    return F.regexp_substr(F.ltrim(text), F.lit(rf"\A{ISO_DATE}(?=[ T]|\z)")).try_cast(
        "date"
    )
