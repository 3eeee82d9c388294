"""Dimension joins preserve all rows, stay balanced under key skew, and read only what they need."""

import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starledger import Warehouse
from starledger.operators.salting import hot_keys
from starledger.operators.star import Dimension, join_dimensions
from tests.helpers import NO_BROADCAST, get_physical_plan, session_settings

N_ROWS = 120_000
FIXED_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Skewed fact rows: a third have key 7, a third have a null key, and some are unmatched."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 5000 END AS key"
    return spark.range(N_ROWS, numPartitions=48).selectExpr("id", key_expr)


@pytest.fixture
def repeating(spark):
    """A dimension with duplicates: each key below 4,000 twice, and key 7 thousands of times."""
    keys_df = spark.range(12_000).selectExpr("if(id < 8000, id % 4000, 7) AS key")
    return Dimension(
        "members", "key", keys_df.selectExpr("key", "concat('member ', key) AS name")
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_join_returns_each_row_once_with_matching_attributes(
    spark, skewed, repeating, settings
):
    with session_settings(spark, settings):
        counts_df = join_dimensions(skewed, [repeating]).selectExpr(
            "count(*)",
            "count(DISTINCT id)",
            "count_if(name <=> if(key < 4000, concat('member ', key), NULL))",
        )
        assert counts_df.first() == (N_ROWS, N_ROWS, N_ROWS)


def test_hot_and_null_keys_are_balanced_across_partitions(spark, skewed, repeating):
    with session_settings(spark, NO_BROADCAST | FIXED_PARTITIONS):
        assert list(hot_keys(skewed, "key")) == [7]
        joined_df = join_dimensions(skewed, [repeating]).withColumn(
            "part", F.spark_partition_id()
        )
        sizes = (
            joined_df.groupBy("part")
            .agg(F.count("*").alias("n"), F.count("name"))
            .collect()
        )
    assert max(size.n for size in sizes) < 2 * N_ROWS / 16


def test_detects_hot_keys_with_small_max_result_size_and_many_partitions():
    """spark.driver.maxResultSize is fixed at startup, so this needs its own Spark application."""
    script = """if True:
        from pyspark.sql import SparkSession
        from starledger.operators.salting import hot_keys
        settings = {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.driver.maxResultSize": "32m",
            "spark.sql.shuffle.partitions": "800",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        rows = SparkSession.builder.config(map=settings).getOrCreate().range(300_000_000)
        print(hot_keys(rows.selectExpr("if(id % 3 = 0, 7, id) AS key"), "key"))"""
    root = Path(__file__).parents[1]
    proc = subprocess.run(
        [sys.executable, "-c", script], cwd=root, capture_output=True, text=True
    )
    assert proc.stdout.strip() == "{7: 4096}", proc.stderr


def test_shuffle_output_loss_does_not_drop_or_duplicate_rows(spark, skewed, repeating):
    with session_settings(spark, NO_BROADCAST | FIXED_PARTITIONS):
        joined_rdd = join_dimensions(skewed.repartition(12), [repeating]).rdd
        before = spark.sparkContext.runJob(joined_rdd, list, list(range(8)))
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        after = spark.sparkContext.runJob(joined_rdd, list, list(range(8, 16)))
    assert sorted(row.id for row in before + after) == list(range(N_ROWS))


def test_small_batch_prunes_large_dimension_with_semi_join(spark, repeating):
    batch_df = spark.range(3998, 4002).selectExpr("id AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = join_dimensions(batch_df, [repeating])
        assert "LeftSemi" in get_physical_plan(joined_df)
        names = dict(joined_df.collect())
    assert names == {3998: "member 3998", 3999: "member 3999", 4000: None, 4001: None}


def test_joins_respect_session_broadcast_threshold(spark, small):
    with session_settings(spark, NO_BROADCAST):
        assert "Broadcast" not in get_physical_plan(
            Warehouse.open(spark, small).wide_fact()
        )


def test_fact_is_shuffled_once_for_large_dimensions_sharing_join_key(
    spark, skewed, repeating
):
    labels = Dimension(
        "labels", "key", spark.range(5000).selectExpr("id AS key", "1 AS label")
    )
    with session_settings(spark, NO_BROADCAST):
        plan = get_physical_plan(join_dimensions(skewed, [repeating, labels]))
    assert len(re.findall(r"Exchange hashpartitioning\(key#\w+, _salt", plan)) == 3


def test_large_snowflaked_dimension_does_not_reshuffle_fact(spark, skewed, repeating):
    members = repeating.transform(
        lambda df: df.withColumn("group_key", F.col("key") % 3)
    )
    groups_df = spark.range(2).selectExpr("id AS group_key", "id + 10 AS code")
    with session_settings(spark, NO_BROADCAST):
        joined_df = join_dimensions(
            skewed, [members, Dimension("groups", "group_key", groups_df)]
        )
        assert (
            re.findall(r"SortMergeJoin \[([a-z_]+)", get_physical_plan(joined_df))[0]
            == "key"
        )
        correct_df = joined_df.where(
            "code <=> if(key < 4000 AND key % 3 < 2, key % 3 + 10, NULL)"
        )
        assert correct_df.count() == joined_df.count() == N_ROWS


def test_unreferenced_dimension_raises_with_dimension_name(spark, repeating):
    with pytest.raises(ValueError, match="refers to members"):
        join_dimensions(spark.range(1), [repeating])
