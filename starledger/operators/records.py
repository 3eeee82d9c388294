"""Validate raw CSV lines against a schema, assigning a status to every line.

The input has one row per line, with ``file_name``, ``line_no`` and ``raw_line``. Lines are
validated independently, so file size and partitioning do not matter.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.csv_fields import (
    field_text,
    parse_field,
    split_fields,
    strip_carriage_return,
)
from starledger.functions.inference import common_type, infer_type_code

STATUSES = ("header", "blank", "malformed", "mistyped", "good")

_IS_HEADER = "line_no = 1"
_IS_BLANK = r"raw_line IN ('', '\r')"


def _split_lines(lines: DataFrame, n_fields: int) -> DataFrame:
    """Split each line into ``fields`` and add a ``status``, null for well-formed records."""
    status = f"""CASE WHEN {_IS_HEADER} THEN 'header' WHEN {_IS_BLANK} THEN 'blank'
                      WHEN fields IS NULL OR size(fields) <> {n_fields} THEN 'malformed' END"""
    return (
        lines.withColumn("line", strip_carriage_return(F.col("raw_line")))
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("status", F.expr(status))
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines.where(f"NOT ({_IS_HEADER} OR {_IS_BLANK})")


def validate_lines(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Parse each line into typed columns and add its ``status``, one of ``STATUSES``.

    A record is malformed unless it has exactly the expected number of RFC 4180 fields, and mistyped
    if a non-empty field fails to parse as its type. The typed columns are only meaningful when the
    status is ``good``.
    """
    text_cols = {
        f"{name}_text": field_text(F.get("fields", i))
        for i, name in enumerate(field_types)
    }
    typed_cols = {
        name: parse_field(F.col(f"{name}_text"), dtype)
        for name, dtype in field_types.items()
    }
    type_mismatch = " OR ".join(
        f"`{name}` IS NULL AND `{name}_text` IS NOT NULL" for name in field_types
    )
    status = F.expr(
        f"coalesce(status, if({type_mismatch}, 'mistyped', 'good')) AS status"
    )
    return (
        _split_lines(lines, len(field_types))
        .withColumns(text_cols)
        .withColumns(typed_cols)
        .select(*lines.columns, status, *field_types)
    )


def infer_field_types(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all well-formed records, per file and field."""
    well_formed_fields = F.when(F.isnull("status"), F.col("fields"))
    return (
        _split_lines(lines, len(field_names))
        .select(
            "file_name", F.posexplode(well_formed_fields).alias("position", "field")
        )
        .withColumn("text", field_text(F.col("field")))
        .withColumn("fit", infer_type_code(F.col("text")))
        .groupBy("file_name", "position")
        .agg(
            common_type("fit").alias("inferred_type"), F.count("fit").alias("n_values")
        )
        .withColumn("column_name", F.get(F.lit(list(field_names)), "position"))
        .select("file_name", "column_name", "inferred_type", "n_values")
    )
