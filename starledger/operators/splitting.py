"""Reproducible train/test and k-fold splits that keep all rows of a key in the same split.

Keys are ordered pseudo-randomly by a seeded hash. Each split expression depends only on the key, so
it can be applied to a table of any size without a join and is deterministic across task retries.
The hash is collision-free for integer keys, which guarantees the sizes of the exact splits.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.ordering import RankedValues
from starledger.runtime import run_concurrently

TRAIN = "train"
TEST = "test"
TRAIN_FRACTION = Fraction(4, 5)
SEED = 42


def _hash_key(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def stable_split(
    key: str, train_fraction: Fraction = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Label about ``train_fraction`` of keys 'train', regardless of which other keys exist."""
    return _split_label(
        F.shiftrightunsigned(_hash_key(key, seed), 2)
        < math.floor(train_fraction * 2**62)
    )


def exact_split(
    members: DataFrame,
    key: str,
    train_fraction: Fraction = TRAIN_FRACTION,
    seed: int = SEED,
) -> Column:
    """Label exactly ``train_fraction`` of ``members`` (one row per key) 'train', rounding down."""
    hashes = RankedValues(members, _hash_key(key, seed))
    n_train = math.floor(train_fraction * hashes.count)
    return (
        _split_label(_hash_key(key, seed) <= hashes.at(n_train))
        if n_train
        else F.lit(TEST)
    )


def exact_folds(members: DataFrame, key: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign each of ``members`` a fold from 1 to ``n_folds``; fold sizes differ by at most one."""
    hashes = RankedValues(members, _hash_key(key, seed))
    if not hashes.count:
        return F.lit(1)
    ranks = [
        math.ceil(Fraction(fold * hashes.count, n_folds)) for fold in range(1, n_folds)
    ]
    upper_bounds = run_concurrently(
        members.sparkSession, [partial(hashes.at, rank) for rank in ranks]
    )
    return sum(
        ((_hash_key(key, seed) > bound).cast("int") for bound in upper_bounds), F.lit(1)
    )


def check_split(train: DataFrame, test: DataFrame, key: str, n_rows: int) -> None:
    """Raise ``ValueError`` if the splits share a key or their total row count is not ``n_rows``."""
    key_counts = train.groupBy(key).count().unionByName(test.groupBy(key).count())
    total_rows, n_shared_keys = (
        key_counts.groupBy(key)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_sides"))
        .selectExpr("zeroifnull(sum(n_rows))", "count_if(n_sides > 1)")
        .first()
    )
    if n_shared_keys:
        raise ValueError(
            f"{n_shared_keys} values of {key} are on both sides of the split"
        )
    if total_rows != n_rows:
        raise ValueError(f"The split holds {total_rows} rows instead of {n_rows}")
