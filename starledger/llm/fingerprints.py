"""I-Match fingerprints with randomised lexicons.

Very common terms say nothing about a document, and very rare ones are mostly typing errors, so only
those within a band of inverse document frequency are kept. Their sorted list is hashed once for
each of several random subsets of that lexicon. An edit changes a hash only if it touches a term of
its subset. The subsets range from the whole lexicon to a tiny share of it, so that for short and
long documents alike some are small enough to survive an edit and large enough to hold a term.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import Ragged, find_sorted, odd_multipliers
from starledger.llm.columns import batch_udf, limit_arrow_batches, row_slices
from starledger.llm.words import split_terms
from starledger.runtime import get_unused_column_name
from starledger.sources.scratch import materialize

_N_SUBSETS = 64
_DIGITS = 8

# Each subset holds this share of what the one before holds: from all terms to about one in 3,000.
_SHRINKAGE = 0.88

_MULTIPLIERS = odd_multipliers(_N_SUBSETS, seed=1)
_CUTOFFS = ((2**32 - 1) * _SHRINKAGE ** np.arange(_N_SUBSETS)).astype(np.uint32)


@dataclass(frozen=True)
class Lexicon:
    """A stored table of ``term`` hashes, and the same in a sorted array if they are few enough."""

    table: DataFrame
    terms: np.ndarray | None


def build_lexicon(
    docs: DataFrame,
    band: tuple[float, float] = (0.2, 0.8),
    *,
    max_sent_terms: int = 4_000_000,
) -> Lexicon:
    """The terms whose inverse document frequency over all rows' ``text`` lies within ``band``.

    It is scaled to be 0 for a term of every row and 1 for a term of a single row. Terms are words
    in lower case, split at ASCII punctuation too.

    Args:
        max_sent_terms: a lexicon up to this size is sent to the executors, and a larger one is
            joined to the documents' terms. Fingerprints are the same either way.
    """
    limit_arrow_batches(docs.sparkSession)
    n_rows = docs.count()
    most, fewest = (n_rows ** (1 - bound) for bound in band)
    counts = docs.select("text").mapInArrow(_count_terms, "term long, n_rows long")
    in_band = counts.groupBy("term").agg(
        F.sum("n_rows").between(fewest, most).alias("in_band")
    )
    table = materialize(in_band.where("in_band").select("term"))
    if table.count() > max_sent_terms:
        return Lexicon(table, None)
    return Lexicon(table, np.sort(table.toArrow()["term"].to_numpy()))


def add_fingerprint(
    docs: DataFrame, lexicon: Lexicon, text: str = "text", column: str = "fingerprint"
) -> DataFrame:
    """Add ``column``, or replace it: eight hexadecimal digits per subset, zeros for an empty one.

    A fingerprint depends on the text and the lexicon alone. A text without any term of the lexicon
    is hashed by all its terms instead. One that is null or has no terms gives all zeros.
    """
    if lexicon.terms is None:
        return _add_fingerprint_by_join(docs, lexicon.table, text, column)
    table = lexicon.terms

    def fingerprints(texts: pa.Array) -> pa.Array:
        terms = _distinct_terms(texts)
        return _hash_subsets(terms, find_sorted(table, terms.values) >= 0)

    return docs.withColumn(column, batch_udf(fingerprints, "string")(text))


def estimate_similarity(one: Column | str, other: Column | str) -> Column:
    """From two fingerprint columns, an estimate of the Jaccard similarity of their kept terms.

    The number of equal hashes grows with the logarithm of 1 / (1 - similarity), which is inverted
    here. Equal fingerprints give 1, and those without an equal non-empty subset give 0.
    """

    def agrees(left: Column, right: Column) -> Column:
        return F.when(F.greatest(left, right) != "0" * _DIGITS, left == right)

    def estimate(agreements: Column) -> Column:
        equal = F.size(F.array_remove(agreements, False))
        filled = F.size(agreements)
        share = (1 - F.pow(F.lit(_SHRINKAGE), equal)) / (
            1 - F.pow(F.lit(_SHRINKAGE), filled)
        )
        return F.when(equal == filled, 1.0).otherwise(share)

    hashes = [
        F.regexp_extract_all(name, F.lit(f".{{{_DIGITS}}}"), 0) for name in (one, other)
    ]
    agreements = F.array_compact(F.zip_with(*hashes, agrees))
    # As the argument of a function, the agreements are computed once for all their uses.
    return F.transform(F.array(agreements), estimate)[0]


def _distinct_terms(texts: pa.Array) -> Ragged:
    values, offsets = split_terms(texts).hashes()
    return Ragged(values.view(np.int64), offsets).sorted_distinct()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        found = [_distinct_terms(texts[part]).values for part in row_slices(texts)]
        terms, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.record_batch({"term": terms, "n_rows": counts})


def _hash_subsets(terms: Ragged, in_lexicon: np.ndarray) -> pa.Array:
    has_none = Ragged(in_lexicon, terms.offsets).sums() == 0
    kept = terms.where(in_lexicon | np.repeat(has_none, terms.lengths))
    lots = kept.values.astype(np.uint32)
    hashes = np.empty((len(has_none), _N_SUBSETS), ">u4")
    for subset in range(_N_SUBSETS):
        members = kept.where(lots * _MULTIPLIERS[subset] <= _CUTOFFS[subset])
        hashes[:, subset] = members.sequence_hashes() >> 32
    return pa.array([row.tobytes().hex() for row in hashes], pa.string())


def _add_fingerprint_by_join(
    docs: DataFrame, lexicon: DataFrame, text: str, column: str
) -> DataFrame:
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return _distinct_terms(texts).to_lists()

    def fingerprints(texts: pa.Array, kept_terms: pa.ListArray) -> pa.Array:
        terms = _distinct_terms(texts)
        table = np.sort(Ragged.of_lists(kept_terms).values)
        return _hash_subsets(terms, find_sorted(table, terms.values) >= 0)

    key = get_unused_column_name(docs, "_digest")
    kept = get_unused_column_name(docs, "_kept")
    keyed = docs.withColumn(key, F.unhex(F.md5(F.coalesce(text, F.lit("")))))
    terms = F.explode(batch_udf(distinct_terms, "array<long>")(text)).alias("term")
    in_lexicon = keyed.select(key, terms).join(lexicon, "term", "left_semi")
    per_text = materialize(
        in_lexicon.groupBy(key).agg(F.collect_set("term").alias(kept))
    )
    joined = keyed.join(per_text, key, "left")
    return joined.withColumn(
        column, batch_udf(fingerprints, "string")(text, kept)
    ).drop(key, kept)
