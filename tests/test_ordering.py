"""Distributed ranks and running totals match the results computed from a sorted list."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starledger.operators.labelling import exact_percentile
from starledger.operators.ordering import RankedValues, running_totals
from starledger.runtime import create_literal_df
from tests.helpers import session_settings

rng = random.Random(3)

VALUES = {
    "double": [rng.lognormvariate(0, 6) for _ in range(300)]
    + [0.0] * 200
    + [-1e15, 1e15],
    "bigint": [2**63 - 1 - rng.randrange(400) for _ in range(300)] + [-(2**63)],
    "decimal(28,2)": [Decimal(10**22 + rng.randrange(50)) / 100 for _ in range(300)],
}


@pytest.mark.parametrize("data_type", VALUES)
def test_finds_value_at_rank_with_small_sort_limit(spark, data_type):
    values = VALUES[data_type]
    df = create_literal_df(
        spark, [(value,) for value in [*values, None]], f"value {data_type}"
    )
    ranked = RankedValues(df, F.col("value"), bins=64, sort_limit=10)
    assert ranked.count == len(values)
    for rank in (1, 2, 150, 290, len(values)):
        assert ranked.at(rank) == sorted(values)[rank - 1]
    with pytest.raises(ValueError, match="not among"):
        ranked.at(len(values) + 1)


@pytest.mark.parametrize(
    ("count", "wanted"), [(0, None), (1, 1), (10, 7), (11, 8), (100, 70)]
)
def test_exact_percentile_uses_nearest_rank(spark, count, wanted):
    assert exact_percentile(spark.range(1, count + 1), "id", Fraction(7, 10)) == wanted


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(1000).selectExpr("id", "id * id % 17 AS n")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = running_totals(df, F.desc("id"), ["n"]).orderBy(F.desc("id")).collect()
    expected = list(accumulate(row.n for row in actual))
    assert len(actual) == 1000
    assert [row.running_n for row in actual] == expected
    assert {row.total_n for row in actual} == {expected[-1]}
