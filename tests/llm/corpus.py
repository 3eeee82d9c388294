"""Synthetic texts and DataFrames for testing the text operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.runtime import create_literal_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "nul\x00 byte\x00",
    "a b c 語 😀 é",
)

# Names of the operators' internal columns, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "_key key _spans _cut _found _fields _position row lot a.b".split()
)


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random synthetic words of varying length."""
    word_ids = [rng.randrange(vocabulary) for _ in range(count)]
    return [f"w{'é' * (word_id % 11)}{word_id}" for word_id in word_ids]


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, each set to its own name."""
    return df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ],
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    """Assert that the default columns added by ``with_conflicting_columns`` are unchanged."""
    for row in rows:
        assert [
            row[name] for name in CONFLICTING_COLUMN_NAMES
        ] == CONFLICTING_COLUMN_NAMES
