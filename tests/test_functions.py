"""Test column expressions against pure-Python references. Malformed inputs are synthetic."""

import csv
import io
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.functions.csv_fields import field_text, split_fields
from starledger.functions.money import sum_money
from starledger.functions.parsing import parse_date, parse_integer, parse_number
from starledger.runtime import create_literal_df

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)

amounts = st.one_of(
    st.none(),
    st.integers(-(10**9), 10**9).map(lambda thousandths: thousandths / 1000),
    st.floats(-1e15, 1e15, exclude_min=True, exclude_max=True),
)
fields = st.text(' ,"\\aé😀', max_size=6)


def apply(spark, function, texts) -> list:
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(function(F.col("text"))).collect()]


@few_examples
@given(values=st.lists(amounts, max_size=200))
@example(values=[1.005, -1.005, 2.675, 0.1 + 0.2, 0.004, None])
@example(values=[999_999_999_999_999.9] * 200)
def test_sum_money_rounds_each_amount_half_up_to_cents(spark, values):
    df = create_literal_df(spark, [(value,) for value in values], "amount double")
    rounded = [
        Decimal(repr(value or 0)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert df.agg(sum_money("amount")).first()[0] == sum(rounded)


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            parse_integer,
            {" 2 ": 2, "+3": 3, "-007": -7, str(2**63 - 1): 2**63 - 1},
            [None, "", "NULL", "2.0", "\t1", "1\n", "١", str(2**63)],
        ),
        (
            parse_number,
            {" 1.5 ": 1.5, "-.5": -0.5, "7.": 7.0, "+1E3": 1000.0},
            [None, "", ".", "12,50", "1e999", "NaN", "Infinity", "1d", "0x10"],
        ),
        (
            parse_date,
            dict.fromkeys(
                ["1980-02-29", " 1980-02-29 at\n9", "1980-02-29T1"], date(1980, 2, 29)
            ),
            [None, "", "1981-02-29", "1990", "1990-1-5", "05/01/1990", "1990-01-051"],
        ),
    ],
)
def test_parsers_are_strict_and_return_null_for_invalid_input(
    spark, function, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert apply(spark, function, expected) == list(expected.values())


@few_examples
@given(
    records=st.lists(st.lists(fields, min_size=2, max_size=5), max_size=40),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    actual = apply(
        spark, lambda line: F.transform(split_fields(line), field_text), lines
    )
    assert actual == [[field or None for field in record] for record in records]


def test_split_fields_returns_null_for_malformed_quotes(spark):
    lines = ['a,"open', 'a,b"c', '"closed"early,b', ' "padded",b', '"""']
    assert apply(spark, split_fields, lines) == [None] * len(lines)
