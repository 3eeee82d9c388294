"""Test the cleaning rules on a standalone table with synthetic invalid values."""

from datetime import date

import pytest

from starledger.functions.parsing import parse_integer, parse_number
from starledger.operators.cleaning import (
    CleaningConfig,
    clean,
    fill_nulls_by_type,
    cleaning_outcome,
    with_date_parts,
)
from starledger.runtime import create_literal_df

LEAP_DAY = date(2024, 2, 29)

RULES = CleaningConfig(
    placeholders=("NULL", -1),
    parsers={"shelf": parse_integer, "price": parse_number, "absent": parse_number},
    zero_filled=("price", "absent"),
    recodes={"size": {"S": "Small"}, "absent": {"a": "b"}},
    member_key="shelf",
    unused=("added", "absent"),
)


@pytest.fixture
def items(spark):
    rows = [
        (" 7 ", "1.5", "S", -1, LEAP_DAY),
        ("8", "NULL", "null", 3, None),
        ("8", "12,50", "NULL", None, None),
        ("0", "1", "S", 1, None),
        ("NULL", "1", "S", 1, None),
    ]
    schema = "shelf string, price string, size string, stock int, added date"
    return create_literal_df(spark, rows, schema)


def test_rules_apply_by_column_type_and_skip_missing_columns(items):
    expected = [(7, 1.5, "Small", None), (8, 0.0, "null", 3), (8, 0.0, None, None)]
    assert clean(items, RULES).collect() == expected


def test_cleaning_outcome_reports_drop_reason(items):
    outcomes = [
        outcome for (outcome,) in items.select(cleaning_outcome(RULES)).collect()
    ]
    assert outcomes == ["kept", "kept", "kept", "zero_key", "no_key"]


def test_fill_nulls_fills_date_parts_but_not_dates(spark):
    df = create_literal_df(
        spark, [("", LEAP_DAY), (None, None)], "name string, added date"
    )
    assert fill_nulls_by_type(with_date_parts(df, "added", "added")).collect() == [
        ("", LEAP_DAY, 2024, 2, 29),
        ("Unknown", None, 0, 0, 0),
    ]
