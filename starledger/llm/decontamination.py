"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

Standard MinHash matches sets of similar size, but a benchmark item is much smaller than a document.
Items are therefore partitioned by size, in powers of two, and for each partition a document is split
into blocks of that size. An item's MinHash value occurs in the document with probability equal to
the item's containment, and is then also the MinHash of its block with probability at least 1/3. This
bound holds wherever the shingles occur in the document, and determines how many MinHash collisions
(votes) a candidate needs. Candidates are verified by computing exact containment against the whole
document.

The index is sent to the executors to avoid shuffling the corpus. A benchmark too large for that is
searched one block of items at a time.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import (
    Ragged,
    find_sorted,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
)
from starledger.llm.columns import batch_udf, document_key, to_struct_array
from starledger.llm.words import shingles, split_terms
from starledger.runtime import get_unused_column_name
from starledger.sources.scratch import materialize

_MATCHES_TYPE = "array<struct<item_id long, containment double>>"

# False negative probability for an item right at the threshold; much lower for an exact copy.
_MISS_PROBABILITY = 1e-6

# Expected MinHash collisions for an item at the threshold. Determines the number of hash functions.
_EXPECTED_VOTES = 24

# Per-item index overhead, expressed as equivalent bytes of text.
_ITEM_BYTES = 128


class _SizePartition(NamedTuple):
    """MinHash index of the items with more than ``block / 2`` and at most ``block`` shingles.

    Row ``k`` of ``minima`` holds the sorted MinHash values of ``items`` for hash function ``k``.
    ``has_minimum`` is a lookup table on their low bits that quickly rejects most non-matches.
    """

    block: int
    minima: np.ndarray
    items: np.ndarray
    has_minimum: np.ndarray

    def candidates(
        self, text_shingles: Ragged, multipliers: np.ndarray, min_votes: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's row index with the items that collide on at least ``min_votes`` hashes.

        Items generated from one template share MinHash values, so one collision can match all of
        them. Votes are therefore counted per text, which bounds memory by the size of the index.
        """
        starts, lengths = self._agreements(text_shingles, multipliers)
        for row in np.flatnonzero(starts.lengths >= min_votes).tolist():
            colliding_items = self.items.take(
                concat_ranges(starts.row(row), lengths.row(row))
            )
            item_indices, votes = np.unique(colliding_items, return_counts=True)
            if votes.max() >= min_votes:
                yield row, item_indices[votes >= min_votes]

    def _agreements(
        self, texts: Ragged, multipliers: np.ndarray
    ) -> tuple[Ragged, Ragged]:
        """Return per-text starts and lengths of the runs in flattened ``minima`` that match a block."""
        block_counts = -(-texts.lengths // self.block)
        block_rows = np.repeat(np.arange(len(block_counts)), block_counts)
        starts = texts.offsets[block_rows] + concat_ranges(0, block_counts) * self.block
        indices = np.minimum(
            starts + np.arange(self.block)[:, None], texts.offsets[block_rows + 1] - 1
        )
        blocks = texts.values.astype(np.uint32)[indices]
        run_keys = [np.empty(0, np.int64)]
        run_lengths = [np.empty(0, np.int64)]
        for hash_index, minima in enumerate(self.minima):
            block_minima = (blocks * multipliers[hash_index]).min(axis=0)
            hits = np.flatnonzero(
                self.has_minimum.take(block_minima & len(self.has_minimum) - 1)
            )
            if len(hits):
                left, right = (
                    minima.searchsorted(block_minima[hits], side)
                    for side in ("left", "right")
                )
                run_keys.append(
                    (block_rows[hits] << 32 | hash_index * len(minima) + left)[
                        left < right
                    ]
                )
                run_lengths.append((right - left)[left < right])
        unique_keys, unique_indices = np.unique(
            np.concatenate(run_keys), return_index=True
        )
        rows, run_starts = np.divmod(unique_keys, 2**32)
        offsets = np.searchsorted(rows, np.arange(len(block_counts) + 1))
        return Ragged(run_starts, offsets), Ragged(
            np.concatenate(run_lengths)[unique_indices], offsets
        )


class ContainmentIndex:
    """Index of one block of benchmark items, for containment search over batches of texts."""

    def __init__(self, items: pa.Table, width: int, threshold: float):
        self._ids = items["item_id"].combine_chunks()
        self._width, self._threshold = width, threshold
        self._sets = shingles(
            split_terms(items["text"].combine_chunks()), width
        ).sorted_distinct()
        collision_prob = threshold / 3
        self._multipliers = odd_multipliers(
            math.ceil(_EXPECTED_VOTES / collision_prob), seed=0
        )
        self._min_votes = _binomial_quantile(
            len(self._multipliers), collision_prob, _MISS_PROBABILITY
        )
        non_empty = np.flatnonzero(self._sets.lengths)
        block_sizes = 2 ** np.ceil(np.log2(self._sets.lengths[non_empty])).astype(int)
        self._partitions = [
            self._partition(non_empty[block_sizes == size], size)
            for size in np.unique(block_sizes).tolist()
        ]

    def _partition(self, item_indices: np.ndarray, block_size: int) -> _SizePartition:
        values, offsets = self._sets.take(item_indices)
        permutations = (
            values.astype(np.uint32) * multiplier for multiplier in self._multipliers
        )
        minima = np.array(
            [np.minimum.reduceat(hashes, offsets[:-1]) for hashes in permutations]
        )
        has_minimum = np.zeros(2 ** max(20, (4 * minima.size).bit_length()), bool)
        has_minimum[minima & len(has_minimum) - 1] = True
        sorted_items = item_indices.astype(np.int32)[minima.argsort(axis=1)]
        return _SizePartition(
            block_size, np.sort(minima, axis=1), sorted_items, has_minimum
        )

    def search(self, batch: pa.Array) -> pa.Array:
        """Return the matching items for each text, with their exact containment scores."""
        text_shingles = shingles(split_terms(batch), self._width)
        matches_by_row = defaultdict(list)
        for partition in self._partitions:
            for row, item_indices in partition.candidates(
                text_shingles, self._multipliers, self._min_votes
            ):
                matches_by_row[row].append(
                    self._verified(text_shingles.row(row), item_indices)
                )

        counts = np.zeros(len(batch), int)
        item_indices = [np.empty(0, int)]
        scores = [np.empty(0)]
        for row in sorted(matches_by_row):
            for matched_items, containment in matches_by_row[row]:
                counts[row] += len(matched_items)
                item_indices.append(matched_items)
                scores.append(containment)
        ids = self._ids.take(np.concatenate(item_indices))
        matches = to_struct_array(item_id=ids, containment=np.concatenate(scores))
        return Ragged(matches, lengths_to_offsets(counts)).to_lists()

    def _verified(
        self, text_shingles: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose exact containment meets the threshold, and their scores."""
        item_shingles = self._sets.take(candidates)
        is_present = find_sorted(np.sort(text_shingles), item_shingles.values) >= 0
        containment = (
            Ragged(is_present, item_shingles.offsets).sums() / item_shingles.lengths
        )
        is_match = containment >= self._threshold
        return candidates[is_match], containment[is_match]


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest ``k`` such that P(X < k) <= ``tail_prob`` for a binomial variable X."""
    pmf = (
        math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials + 1)
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > tail_prob)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    block_bytes: int = 8 * 2**20,
    column: str = "matches",
) -> DataFrame:
    """Add ``column`` with the benchmark items found in ``text``, as ``item_id`` and ``containment``.

    Containment is the fraction of an item's distinct ``width``-word shingles that occur in the text.
    An item matches when its containment is at least ``threshold``. Case and ASCII punctuation are
    ignored. An item shorter than one shingle only matches a text consisting of exactly its words.
    Texts and items that are null or have no words never match. All input rows are returned, and
    benchmark rows are deduplicated.

    Args:
        block_bytes: maximum bytes of benchmark text to index at a time.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")

    def find_matches(items: DataFrame) -> Column:
        index = ContainmentIndex(items.toArrow(), width, threshold)
        return batch_udf(index.search, _MATCHES_TYPE)("text")

    *prior_blocks, last_block = _split_item_blocks(benchmark, block_bytes)
    if not prior_blocks:
        return docs.withColumn(column, F.sort_array(find_matches(last_block)))
    key_col = get_unused_column_name(docs, "_key")
    hit_col = get_unused_column_name(docs, "_found")
    keyed = docs.withColumn(key_col, document_key())
    hits = (
        keyed.select(key_col, F.explode(find_matches(items)).alias(hit_col))
        for items in prior_blocks
    )
    prior_hits = reduce(DataFrame.union, map(materialize, hits))
    joined = keyed.join(
        prior_hits.groupBy(key_col).agg(F.collect_set(hit_col).alias(hit_col)),
        key_col,
        "left",
    )
    matches = F.concat(find_matches(last_block), F.coalesce(hit_col, F.array()))
    return joined.withColumn(column, F.sort_array(matches)).drop(key_col, hit_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options: float
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, unchanged."""
    column = get_unused_column_name(docs, "_matches")
    with_matches = find_contamination(docs, benchmark, column=column, **search_options)
    return with_matches.where(F.size(column) == 0).drop(column)


def _split_item_blocks(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items into blocks that fit in ``max_bytes`` or hold a single item."""
    items = (
        benchmark.selectExpr("bigint(item_id) item_id", "text")
        .where("text <> ''")
        .distinct()
    )
    total_bytes = F.sum(F.octet_length("text") + _ITEM_BYTES).alias("weight")
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            total_bytes, F.count("*").alias("n_items")
        )
        (largest_bytes,) = block_sizes.where("n_items > 1").agg(F.max("weight")).first()
        if largest_bytes is None or largest_bytes <= max_bytes:
            return [items.where(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * largest_bytes / max_bytes)
