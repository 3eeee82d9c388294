"""Tests for concurrent Spark actions and DataFrame size checks."""

from functools import partial

import pytest

from starledger.runtime import run_concurrently, fits_broadcast, repartition_small_scan


def test_concurrent_actions_preserve_result_order_and_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    get_pool = partial(sc.getLocalProperty, "spark.scheduler.pool")
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(spark, [spark.range(5).count, get_pool]) == [
            5,
            "nightly",
        ]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_action_failure_propagates_to_caller(spark):
    failing_df = spark.range(1).selectExpr("raise_error('out of stock')")
    with pytest.raises(Exception, match="out of stock"):
        run_concurrently(spark, [spark.range(5).count, failing_df.collect])


def test_large_table_is_not_broadcast_or_repartitioned(spark):
    large_df = spark.range(10**12)
    assert fits_broadcast(spark.range(10)) and not fits_broadcast(large_df)
    assert not fits_broadcast(large_df.groupBy("id").count())
    assert repartition_small_scan(large_df) is large_df
