"""Splittable CSV record reader with support for multiline quoted values.

Spark's built-in reader needs one task per file for multiline values. This module splits files on
line feeds and reassembles the lines of each record. Whether a line ends inside quotes depends only
on its content and on whether it started inside quotes, so the quote state is a cumulative sum:
first within each split, then across the splits of a file. Only files with multiline values are
shuffled. A task holds the lines it merges in memory, so splits stay small regardless of file size.
"""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starledger.functions.csv_fields import strip_carriage_return
from starledger.functions.parsing import matches
from starledger.runtime import (
    read_with_small_splits,
    get_shuffle_partitions,
    estimate_small_task_partitions,
)
from starledger.sources.scratch import materialize

# A quote opens a value only at the start of a field. Anywhere else it is a literal character.
_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_COMPLETE_FIELD_PATTERN = rf'{_UNCLOSED_FIELD_PATTERN}"[^,]*+|(?!")[^,]*+'

# Maximum number of multiline files to filter by path. Above this limit, all files go through the
# multiline merge, which produces the same records.
_MAX_LISTED_FILES = 10_000

_IS_NON_BLANK = r"value NOT IN ('', '\r')"
_SPLIT_KEY = ["file", "split"]
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from the header of a file at ``path``."""
    row = spark.read.text(path, lineSep="\n").where(_IS_NON_BLANK).first()
    if row is None:
        raise FileNotFoundError(f"No CSV file with a header at {path}")
    return next(csv.reader([row.value.removesuffix("\r")]))


def read_records(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read one ``record`` per row, without its trailing LF or CRLF. Skip headers and blank lines.

    Every file must start with a header matching ``names``.
    """
    columns = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value",
    ]
    lines_df = read_with_small_splits(
        spark,
        lambda session: session.read.text(path, lineSep="\n").selectExpr(*columns),
    )
    header_pattern = ",".join(
        f'"?{re.escape(name.replace('"', '""'))}"?' for name in names
    )
    is_header = matches(F.col("value"), rf"(?iu){header_pattern}\r?")
    line_in_first_split = F.when(F.col("split") == 0, F.col("line"))
    flagged_files_df = (
        _with_line_numbers(lines_df.where(_IS_NON_BLANK))
        .groupBy("file")
        .agg(
            F.min_by(is_header, line_in_first_split).alias("has_header"),
            F.bool_or(_ends_inside_quotes(F.col("value"))).alias("spans_lines"),
            F.expr("max(split) > 0 AS is_split"),
        )
        .where("spans_lines OR NOT has_header")
    )
    flagged_files = flagged_files_df.take(_MAX_LISTED_FILES + 1)
    within_limit = len(flagged_files) <= _MAX_LISTED_FILES
    files_to_check = (
        flagged_files
        if within_limit
        else flagged_files_df.where("NOT has_header").take(1)
    )
    if invalid_header_paths := [
        row.file for row in files_to_check if not row.has_header
    ]:
        raise ValueError(
            f"{invalid_header_paths[0]} does not start with the header {list(names)}"
        )
    if not within_limit:
        records_df = _merge_multiline_records(lines_df, across_splits=True)
    elif flagged_files:
        is_multiline_file = F.col("file").isin([row.file for row in flagged_files])
        has_split_files = any(row.is_split for row in flagged_files)
        merged_df = _merge_multiline_records(
            lines_df.where(is_multiline_file), across_splits=has_split_files
        )
        records_df = lines_df.where(~is_multiline_file).select("value").union(merged_df)
    else:
        records_df = lines_df.select("value")
    data_df = records_df.where(_IS_NON_BLANK).where(~is_header)
    return data_df.select(strip_carriage_return(F.col("value")).alias("record"))


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a ``line`` column that increases monotonically within each split."""
    return lines_df.withColumn("line", F.monotonically_increasing_id())


def _ends_inside_quotes(text: Column) -> Column:
    return text.contains('"') & matches(
        text, f"(?:(?:{_COMPLETE_FIELD_PATTERN}),)*+{_UNCLOSED_FIELD_PATTERN}"
    )


def _merge_multiline_records(lines_df: DataFrame, *, across_splits: bool) -> DataFrame:
    """Merge the lines of each record, grouped by the split where the record starts (``home``).

    If every file fits in one split, ``home`` is constant and split boundary detection is skipped.
    """
    value = F.col("value")
    stays_in_quotes = ~value.contains('"') | _ends_inside_quotes(
        F.concat(F.lit('"'), value)
    )
    transitions = {
        "from_outside": _ends_inside_quotes(value),
        "from_inside": stays_in_quotes,
    }
    num_partitions = estimate_small_task_partitions(lines_df)
    lines_df = _with_line_numbers(lines_df).withColumns(transitions)
    lines_df = (
        _with_start_split(lines_df)
        if across_splits
        else lines_df.withColumn("home", F.lit(0))
    )
    if num_partitions > get_shuffle_partitions(lines_df.sparkSession):
        lines_df = lines_df.repartition(num_partitions, "file", "home")

    window = (
        Window.partitionBy("file", "home")
        .orderBy("split", "line")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    record_end_flag = F.expr("int(NOT from_outside)")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "value")))
    unclosed_quote_error = F.raise_error(
        F.concat(F.lit("A quote is never closed in "), "file")
    )
    record = F.when(
        F.max(record_end_flag) == 1, F.array_join(sorted_lines["value"], "\n")
    ).otherwise(unclosed_quote_error)
    return (
        _compose_quote_transitions(lines_df, window)
        .withColumn("record", F.sum(record_end_flag).over(window) - record_end_flag)
        .groupBy("file", "home", "record")
        .agg(record.alias("value"))
        .select("value")
    )


def _with_start_split(lines_df: DataFrame) -> DataFrame:
    """Add each record's start split as ``home``. Lines are materialized to keep splits stable."""
    lines_df = materialize(lines_df)
    # Materialize for accurate size statistics, so Spark can choose a broadcast or shuffle join.
    continuations_df = materialize(_find_continuation_splits(lines_df))
    start_split = F.expr("if(line > first_end, split, coalesce(opened_in, split))")
    return lines_df.join(continuations_df, _SPLIT_KEY, "left").withColumn(
        "home", start_split
    )


def _find_continuation_splits(lines_df: DataFrame) -> DataFrame:
    """Find the splits that start in the middle of a record.

    ``opened_in`` is the earlier split where that record starts. ``first_end`` is the record's last
    line, or null if the record continues past this split.
    """
    split_window = (
        Window.partitionBy(_SPLIT_KEY).orderBy("line").rowsBetween(*_CUMULATIVE_FRAME)
    )
    identity = {"from_outside": F.lit(False), "from_inside": F.lit(True)}
    transition_aggs = [F.max_by(name, "line").alias(name) for name in identity]
    # Seed each split with an identity transition, so splits without quotes still have a row.
    seed_df = (
        lines_df.select(_SPLIT_KEY)
        .distinct()
        .withColumns(identity | {"line": F.lit(-1)})
    )
    transitions_df = lines_df.where("from_outside OR NOT from_inside").select(
        seed_df.columns
    )
    splits_df = (
        _compose_quote_transitions(seed_df.union(transitions_df), split_window)
        .groupBy(_SPLIT_KEY)
        .agg(
            *transition_aggs,
            F.expr("min(line) FILTER (WHERE NOT from_inside) AS first_end"),
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_start_split = F.expr(
        "if(from_outside AND first_end IS NULL, NULL, split)"
    )
    return (
        _compose_quote_transitions(splits_df, preceding_window)
        .withColumn("opened_in", F.max(candidate_start_split).over(preceding_window))
        .where("from_outside")
        .select(*_SPLIT_KEY, "opened_in", "first_end")
    )


def _compose_quote_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each quote state transition with the composition of all transitions in its window.

    ``from_outside`` and ``from_inside`` indicate whether a transition ends inside quotes for each
    start state. A transition therefore preserves, toggles or resets the state, and the result
    depends only on the last reset and the number of toggles since.
    """
    toggle_count = F.zeroifnull(
        F.sum(F.expr("int(from_outside AND NOT from_inside)")).over(window)
    )
    reset_offset = F.expr(
        "if(from_outside = from_inside, int(from_outside) + flips, NULL)"
    )
    last_reset_offset = F.last(reset_offset, ignorenulls=True).over(window)
    return transitions_df.withColumn("flips", toggle_count).withColumns(
        {
            name: (F.coalesce(last_reset_offset, F.lit(start_state)) + F.col("flips"))
            % 2
            == 1
            for start_state, name in enumerate(["from_outside", "from_inside"])
        }
    )
