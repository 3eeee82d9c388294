"""Rule-based table cleaning. Every step is a projection or a filter, so there is no shuffle."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPES = ("int", "bigint", "float", "double")
UNKNOWN_MEMBER = 0
UNKNOWN_TEXT = "Unknown"


@dataclass(frozen=True)
class CleaningConfig:
    """Cleaning rules for a table, applied in the order below. Missing columns are skipped.

    Attributes:
        placeholders: sentinel values to replace with null. Strings apply to string columns and
            numbers to numeric columns.
        parsers: the parsing function for each string column that holds numbers or dates.
        zero_filled: measure columns whose missing values are filled with 0.
        recodes: a code-to-label mapping per column; unmapped values pass through.
        member_key: rows where this column is 0 or null are dropped. If set, the column must exist.
        unused: columns to drop.
    """

    placeholders: tuple[str | int, ...] = ()
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    zero_filled: tuple[str, ...] = ()
    recodes: Mapping[str, dict[str, str]] = field(default_factory=dict)
    member_key: str | None = None
    unused: tuple[str, ...] = ()


def clean(df: DataFrame, config: CleaningConfig) -> DataFrame:
    """Apply all cleaning rules. Rows are not deduplicated."""
    df = clean_values(df, config)
    if config.member_key:
        df = df.where(F.col(config.member_key) != UNKNOWN_MEMBER)
    return df.drop(*config.unused)


def clean_values(df: DataFrame, config: CleaningConfig) -> DataFrame:
    """Apply the value-level rules without dropping any rows or columns."""
    columns = set(df.columns)
    for placeholder in config.placeholders:
        df = df.replace(placeholder, None)
    if parsers := {
        name: parse for name, parse in config.parsers.items() if name in columns
    }:
        df = df.withColumns(
            {name: parse(F.col(name)) for name, parse in parsers.items()}
        )
    if measures := [name for name in config.zero_filled if name in columns]:
        df = df.fillna(0, measures)
    for name, replacements in config.recodes.items():
        if name in columns:
            df = df.replace(replacements, subset=[name])
    return df


def cleaning_outcome(config: CleaningConfig) -> Column:
    """Return a raw row's cleaning status: 'kept', or the drop reason 'zero_key' or 'no_key'."""
    key = F.col(config.member_key)
    if parse := config.parsers.get(config.member_key):
        key = parse(key)
    drop_reason = F.when(key.isNull(), "no_key").when(key == UNKNOWN_MEMBER, "zero_key")
    return drop_reason.otherwise("kept")


def column_kind(data_type: str) -> str:
    """Classify a type as 'numeric', 'text' or 'other', for null filling and feature selection."""
    if data_type in NUMERIC_TYPES:
        return "numeric"
    return "text" if data_type == "string" else "other"


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns of the given ``column_kind``, in schema order."""
    return [name for name, data_type in df.dtypes if column_kind(data_type) == kind]


def fill_nulls_by_type(df: DataFrame) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with 'Unknown'. Null dates stay null."""
    return df.fillna(0, columns_of_kind(df, "numeric")).fillna(UNKNOWN_TEXT)


def with_date_parts(df: DataFrame, date_col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_year``, ``_month`` and ``_day`` columns if ``date_col`` exists."""
    if date_col not in df.columns:
        return df
    parts = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    return df.withColumns(
        {f"{prefix}_{name}": extract(date_col) for name, extract in parts.items()}
    )
