"""Uniformly shuffle rows into shards of exact sizes using a hypergeometric communication matrix.

Rows are hashed into source partitions and counted. The number of rows each partition sends to each
shard is sampled from the distribution of a uniform permutation. Each partition is then permuted
and split by those counts, the rows are exchanged, and each shard is permuted again. There is no
global sort. Sources are permuted in buckets (``pile``) and shards in sub-shards (``lane``), so no
task holds an entire source or shard: buckets and sub-shards grow with the square root of the row
count, regardless of the number of shards.

All randomness derives from hashing the seed and row content, so the result does not depend on file
layout, cluster size or task retries.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.runtime import literal_array

# The matrix is sampled locally and broadcast as per-bucket plans, so both sizes are capped.
_MAX_MATRIX_CELLS = 2**21
_MAX_BUCKETS = 2**19

_BUCKET_PLAN_TYPE = "struct<size long, first_shard int, cuts array<long>>"


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (the contiguous index within a shard), both 0-based.

    Shard sizes differ by at most one row, with larger shards first. No rows are dropped, and
    duplicate rows are placed independently. ``rows`` is evaluated multiple times and must be
    deterministic.
    """
    if not 0 < n_shards <= _MAX_MATRIX_CELLS:
        raise ValueError(f"There must be 1 to {_MAX_MATRIX_CELLS} shards")
    rows = rows.drop("shard", "slot")
    n_rows = rows.count()
    target_buckets = min(4 * math.isqrt(n_rows) + 1, _MAX_BUCKETS)
    n_sources = min(target_buckets, _MAX_MATRIX_CELLS // n_shards)
    n_buckets = target_buckets - target_buckets % n_sources
    n_subshards = math.ceil(n_buckets / n_shards)
    keyed_df = _with_shuffle_keys(rows, seed, max_copies=n_rows // n_buckets + 1)
    keyed_df = keyed_df.withColumn("pile", F.pmod("lot", F.lit(n_buckets)).cast("int"))

    counts = dict(keyed_df.groupBy("pile").count().collect())
    bucket_sizes = np.array(
        [counts.get(bucket, 0) for bucket in range(n_buckets)]
    ).reshape(n_sources, -1)
    shard_sizes = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    matrix = communication_matrix(
        bucket_sizes.sum(axis=1), shard_sizes, np.random.default_rng(seed)
    )
    plans = F.posexplode(
        literal_array(_pile_plans(bucket_sizes, matrix), _BUCKET_PLAN_TYPE)
    )
    single_row_df = rows.sparkSession.range(1, numPartitions=1)
    plans_df = single_row_df.select(plans.alias("pile", "plan")).select(
        "pile", "plan.*"
    )

    rank = (
        F.row_number().over(Window.partitionBy("pile").orderBy("lot")).cast("long") - 1
    )
    ranked_df = keyed_df.withColumn("rank", rank).join(F.broadcast(plans_df), "pile")
    subshard_window = Window.partitionBy("shard", "lane").orderBy(
        "second_lot", "pile", "rank"
    )
    return (
        _route_to_shards(ranked_df, n_shards, n_subshards, seed)
        .withColumn("position", F.row_number().over(subshard_window) - 1)
        .join(
            F.broadcast(_lane_offsets(plans_df, n_shards, n_subshards, seed)),
            ["shard", "lane"],
        )
        .select(
            "row.*", "shard", (F.col("lane_start") + F.col("position")).alias("slot")
        )
    )


def write_shards(rows: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write ``shuffle_into_shards`` output to a new directory as Parquet partitioned by ``shard``.

    Each shard consists of multiple files, each sorted by ``slot``.
    """
    sharded_df = shuffle_into_shards(rows, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def communication_matrix(
    source_sizes: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count each source sends to each shard under a uniform random permutation."""
    capacity = shard_sizes.copy()
    matrix = np.zeros((len(source_sizes), len(capacity)), np.int64)
    for counts, size in zip(matrix, source_sizes, strict=True):
        counts += _sample_hypergeometric(capacity, size, rng)
        capacity -= counts
    return matrix


def _sample_hypergeometric(
    capacity: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` free slots without replacement and return the count per shard.

    Slots are added or removed with equal probability until the total equals ``size``, so the sample
    is uniform by symmetry. Unlike NumPy's sampler, this supports more than 10^9 slots.
    """
    counts = np.zeros_like(capacity)
    while deficit := size - counts.sum():
        pool = capacity - counts if deficit > 0 else counts
        counts = counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return counts


def _with_shuffle_keys(rows: DataFrame, seed: int, max_copies: int) -> DataFrame:
    """Pack each row into a ``row`` struct and add a pseudorandom shuffle key, ``lot``.

    Rows with more than ``max_copies`` copies are salted so that each copy gets its own key. There
    are always fewer such hot keys than buckets.
    """
    hash_input = F.col("row")
    if any("map<" in dtype or "variant" in dtype for _, dtype in rows.dtypes):
        hash_input = hash_input.cast("string")
    packed_df = rows.select(F.struct("*").alias("row"))
    hashed_df = packed_df.withColumn("lot", F.xxhash64(F.lit(seed), hash_input))
    hot_keys = (
        hashed_df.groupBy("lot").count().where(F.col("count") > max_copies).collect()
    )
    if not hot_keys:
        return hashed_df
    is_hot_key = F.col("lot").isin([row.lot for row in hot_keys])
    salted_df = (
        hashed_df.where(is_hot_key)
        .groupBy("row", "lot")
        .count()
        .selectExpr("*", f"explode(sequence(0, count - 1, {max_copies})) AS first")
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, "lot", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {max_copies}, count) - 1)) copy",
        )
        .select("row", F.xxhash64("lot", "copy").alias("lot"))
    )
    return hashed_df.where(~is_hot_key).unionByName(salted_df)


def _pile_plans(pile_sizes: np.ndarray, matrix: np.ndarray) -> Iterator[dict]:
    """Yield each bucket's size, its first shard, and the ranks at which subsequent shards begin.

    A source is the concatenation of its buckets, so its matrix row is split across them.
    """
    for sizes, counts in zip(pile_sizes, matrix, strict=True):
        shard_ends = counts.cumsum()
        for start, stop in pairwise([0, *sizes.cumsum().tolist()]):
            first_shard = int(shard_ends.searchsorted(start, "right"))
            boundaries = shard_ends[first_shard : shard_ends.searchsorted(stop)] - start
            yield {
                "size": stop - start,
                "first_shard": first_shard,
                "cuts": boundaries.tolist(),
            }


def _route_to_shards(
    ranked_df: DataFrame, n_shards: int, n_subshards: int, seed: int
) -> DataFrame:
    """Assign each row a shard by binary search for ``rank`` in ``cuts``, and a hashed sub-shard."""

    def advance_search(offset: Column, step: Column) -> Column:
        can_advance = F.get("cuts", offset + step - 1) <= F.col("rank")
        return F.when(can_advance, offset + step).otherwise(offset)

    steps = F.lit([2**power for power in reversed(range(n_shards.bit_length()))])
    reshuffle_key = F.xxhash64(F.lit(seed), "pile", "rank")
    return ranked_df.withColumns(
        {
            "shard": F.col("first_shard")
            + F.aggregate(steps, F.lit(0), advance_search),
            "second_lot": reshuffle_key,
            "lane": F.pmod(reshuffle_key, F.lit(n_subshards)),
        }
    ).drop("cuts")


def _lane_offsets(
    plans_df: DataFrame, n_shards: int, n_subshards: int, seed: int
) -> DataFrame:
    """Compute each sub-shard's first slot from the bucket plans, without scanning the input."""
    ranks_df = (
        plans_df.where("size > 0")
        .repartition(plans_df.sparkSession.sparkContext.defaultParallelism, "pile")
        .selectExpr("*", "explode(sequence(0L, size - 1)) AS rank")
    )
    counts_df = (
        _route_to_shards(ranks_df, n_shards, n_subshards, seed)
        .groupBy("shard", "lane")
        .count()
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    return counts_df.select(
        "shard", "lane", (running_total - F.col("count")).alias("lane_start")
    )
