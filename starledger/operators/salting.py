"""Salted left joins to large dimensions on skewed join keys.

Adaptive query execution (AQE) cannot handle this skew: it does not split a skewed partition when
the other side has just been deduplicated on the join key, which is always true of a dimension.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.keys import deduplicate_by_key
from starledger.runtime import get_shuffle_partitions

_SALT = "_salt"

# Keep salt buckets much smaller than a shuffle partition, since several may hash to the same one.
_SALT_BUCKETS_PER_PARTITION = 8

# Sampling only affects how keys are distributed, not the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10


def hot_keys(df: DataFrame, key: str) -> dict:
    """Map each key estimated to fill over half a shuffle partition to its salt bucket count.

    Bucket counts are powers of two. With P partitions there are at most 2P hot keys and 16P buckets
    in total. Filtering runs on the executors, so only hot keys are collected to the driver.
    """
    counts = (
        df.select(key).sample(_SAMPLE_FRACTION, seed=0).dropna().groupBy(key).count()
    )
    rows_per_partition = counts.agg(F.sum("count")).scalar() / get_shuffle_partitions(
        df.sparkSession
    )
    key_sizes = counts.where(F.col("count") >= _MIN_SAMPLED_ROWS).select(
        key, (F.col("count") / rows_per_partition).alias("partitions")
    )
    return {
        value: 2 ** math.ceil(math.log2(_SALT_BUCKETS_PER_PARTITION * partitions))
        for value, partitions in key_sizes.where("partitions > 0.5").collect()
    }


def _salt_bucket_count(key: str, buckets_by_key: dict, for_null: int) -> Column:
    """Return the salt bucket count for a row's key, using one set lookup per distinct count."""
    bucket_count = F.when(F.isnull(key), for_null)
    for count in set(buckets_by_key.values()):
        bucket_count = bucket_count.when(
            F.col(key).isin([k for k in buckets_by_key if buckets_by_key[k] == count]),
            count,
        )
    return bucket_count.otherwise(1)


def salted_join(
    df: DataFrame, key: str, dimensions: Sequence[DataFrame], buckets_by_key: dict
) -> DataFrame:
    """Left-join the dimensions, deduplicated by ``key``, in one shuffle that salts ``hot_keys``.

    The salt is derived from a row's input partition ID. Unlike a random salt it is stable across
    task retries, and unlike a row hash it also distributes identical rows.
    """
    # Null keys never match, so they can go to any partition without replicating dimension rows.
    null_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucket_count = _salt_bucket_count(key, buckets_by_key, for_null=null_buckets)
    df = df.withColumn(_SALT, F.spark_partition_id() % bucket_count)
    for dimension in dimensions:
        hot_members = deduplicate_by_key(
            dimension.where(F.col(key).isin(list(buckets_by_key))), [key]
        )
        replicas = hot_members.withColumn(
            _SALT, F.explode(F.sequence(F.lit(1), bucket_count - 1))
        )
        salted_dimension = dimension.withColumn(_SALT, F.lit(0)).unionByName(replicas)
        df = df.join(
            deduplicate_by_key(salted_dimension, [key, _SALT]), [key, _SALT], "left"
        )
    return df.drop(_SALT)
