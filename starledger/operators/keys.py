"""Deduplicate and filter rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.runtime import fits_broadcast, get_unused_column_name

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys. The false positive
# rate is about 1% with 10 million keys and about a third with 50 million.
_BLOOM_FILTER_WORDS = 2**21
_BITS_PER_KEY = 4


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark also applies the limit to each input partition before the shuffle, so a skewed key
    shuffles only one row per partition.
    """
    rank_col = get_unused_column_name(df, "_position")
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} = 1").drop(rank_col)


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row for each key.

    ``dropDuplicates`` cannot use hash aggregation with non-key string columns, which makes it
    twice as slow as a window function.
    """
    if any(data_type == "string" for name, data_type in df.dtypes if name not in key):
        return first_per_key(df, key, *key)
    return df.dropDuplicates(list(key))


def prefilter(table: DataFrame, load: DataFrame, key: Sequence[str]) -> DataFrame:
    """Filter a large ``table`` to the join keys of a small ``load`` with a broadcast semi join.

    This avoids shuffling the full table in a later join. The table is returned unchanged if the
    keys are too large to broadcast, or if the table itself can be broadcast.
    """
    keys = load.select(*key)
    if not fits_broadcast(keys) or fits_broadcast(table):
        return table
    return table.join(F.broadcast(keys.distinct()), list(key), "left_semi")


def flag_candidate_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true for all rows matching ``keys`` and a few false positives.

    Uses a broadcast Bloom filter of bounded size, so ``df`` is not shuffled.
    """
    word_col = get_unused_column_name(df, "_word")
    bits_col = get_unused_column_name(df, "_bits")
    cast_keys = ", ".join(
        f"CAST(`{name}` AS {dict(df.dtypes)[name]})" for name in keys.columns
    )
    key_hash = f"xxhash64({cast_keys})"
    word_index = F.expr(f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_df = keys.groupBy(word_index.alias(word_col)).agg(
        F.expr(f"bit_or({mask})").alias(bits_col)
    )
    return (
        df.withColumn(word_col, word_index)
        .join(F.broadcast(bloom_df), word_col, "left")
        .withColumn(flag_col, F.expr(f"({bits_col} & ({mask})) <=> ({mask})"))
        .drop(word_col, bits_col)
    )


def split_possible(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches; see ``flag_candidate_matches``."""
    flag_col = get_unused_column_name(df, "_possible")
    flagged = flag_candidate_matches(df, keys, flag_col)
    return flagged.where(flag_col).drop(flag_col), flagged.where(
        f"NOT {flag_col}"
    ).drop(flag_col)


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, shuffling at most the candidate matches."""
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_anti").select(df.columns)
    candidates_df, unmatched_df = split_possible(df, keys)
    return unmatched_df.unionByName(candidates_df.join(keys, keys.columns, "left_anti"))
