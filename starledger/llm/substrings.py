"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash among its
shorter shingles. Identical windows share a minimiser, and adjacent windows usually do. Each run of
windows with the same minimiser is packed into one string and shuffled to that minimiser's bucket,
where sorting finds exact matches. Runs whose minimiser occurs in only one document are filtered
out first, so their text is never shuffled.

Skewed minimisers are salted across several buckets. Only the earliest occurrences of a window in
each bucket are then compared across buckets, using 128-bit digests.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from starledger.llm.columns import (
    KEY_TYPE,
    batch_udf,
    document_key,
    row_slices,
    to_struct_array,
    with_struct_fields,
)
from starledger.llm.words import shingles, split_words
from starledger.runtime import get_unused_column_name
from starledger.sources.scratch import Workspace

# Long enough that unrelated texts and boilerplate lines rarely share a minimiser.
_MINIMISER_WORDS = 14

# Only repetitive text produces longer runs; they are split to keep packed strings short.
_MAX_RUN_WINDOWS = 128

_RUNS_TYPE = "array<struct<minimiser long, first long, n_windows long>>"
_PACKED_RUNS_SCHEMA = (
    f"key {KEY_TYPE}, bucket long, is_split boolean, first long, packed binary"
)
_MATCHES_SCHEMA = f"key {KEY_TYPE}, start long, stop long, digest binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, *, bucket_runs: int = 256
) -> DataFrame:
    """Remove from ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input, without normalisation. Each word is removed
    with its trailing whitespace; all other characters are preserved. Every row is returned, with
    ``n_words`` (before removal) and ``n_removed`` overwriting any columns of those names.

    A null text stays null and has no words. Duplicates within a document, or between rows with the
    same id, are kept. Rows with a null id are excluded from matching.

    Args:
        window: the number of words in a window.
        bucket_runs: minimisers with more runs than this are salted. Does not affect the result.
    """
    joined_df, removal_expr, temp_columns = _with_spans(docs, window, bucket_runs)
    return with_struct_fields(joined_df, removal_expr).drop(*temp_columns)


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, *, bucket_runs: int = 256
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop fully duplicated rows."""
    joined_df, removal_expr, temp_columns = _with_spans(docs, window, bucket_runs)
    result_col = get_unused_column_name(joined_df, "_cut")
    # The explode blocks predicate pushdown, which would evaluate the UDF a second time.
    result_df = joined_df.withColumn(result_col, F.explode(F.array(removal_expr)))
    filtered_df = result_df.where(
        f"{result_col}.n_removed < greatest({result_col}.n_words, 1)"
    )
    return filtered_df.withColumn("text", F.col(result_col)["text"]).drop(
        result_col, *temp_columns
    )


def _with_spans(
    docs: DataFrame, window: int, bucket_runs: int
) -> tuple[DataFrame, Column, list]:
    """Return ``docs`` with duplicate spans, the removal expression and the temporary columns."""
    key_col = get_unused_column_name(docs, "_key")
    spans_col = get_unused_column_name(docs, "_spans")
    spans_df = repeated_spans(docs, window, bucket_runs=bucket_runs).toDF(
        key_col, spans_col
    )
    joined_df = docs.withColumn(key_col, document_key()).join(spans_df, key_col, "left")
    remove_udf = batch_udf(_cut_spans, "text string, n_words long, n_removed long")
    return (
        joined_df,
        remove_udf("text", f"{spans_col}.start", f"{spans_col}.stop"),
        [key_col, spans_col],
    )


def repeated_spans(
    docs: DataFrame, window: int = 50, *, bucket_runs: int = 256
) -> DataFrame:
    """Return duplicate word ranges (``spans``) per affected document ``key``. Spans may overlap."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.where("doc_id IS NOT NULL").select(document_key().alias("key"), "text")
    with Workspace(docs.sparkSession) as workspace:
        store = workspace.store_narrow
        matches = store(
            texts.join(_shared_runs(texts, window, bucket_runs, workspace), "key")
            .mapInArrow(partial(_pack_runs, window=window), _PACKED_RUNS_SCHEMA)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_find_repeats_in_buckets, window=window), _MATCHES_SCHEMA
            )
        )
        candidates = matches.where("digest IS NOT NULL")
        min_ids = store(
            candidates.groupBy("digest").agg(F.min("key.id").alias("earliest"))
        )
        confirmed = (
            candidates.join(min_ids, "digest")
            .where("key.id > earliest")
            .drop("earliest")
        )
        duplicates = matches.where("digest IS NULL").unionByName(confirmed)
        spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
        return workspace.keep(store(duplicates.groupBy("key").agg(spans)))


def _shared_runs(
    texts: DataFrame, window: int, bucket_runs: int, workspace: Workspace
) -> DataFrame:
    """Return each document's ``runs`` whose minimiser also occurs under another document id."""

    def minimiser_runs(batch: pa.Array) -> pa.Array:
        return _find_runs(batch, window)

    runs = workspace.store(
        texts.select("key", F.inline(batch_udf(minimiser_runs, _RUNS_TYPE)("text")))
    )
    shared = workspace.store_narrow(
        runs.groupBy("minimiser")
        .agg(
            F.ceil(F.count("*") / bucket_runs).alias("n_buckets"),
            (F.min("key.id") < F.max("key.id")).alias("is_shared"),
        )
        .where("is_shared")
    )
    runs_agg = F.collect_set(
        F.struct("minimiser", "n_buckets", "first", "n_windows")
    ).alias("runs")
    doc_runs = workspace.store_narrow(
        runs.join(shared, "minimiser").groupBy("key").agg(runs_agg)
    )
    workspace.release(runs, shared)
    return doc_runs


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the prefix-doubling shifts that grow a range from one item to ``length`` items."""
    covered = 1
    while covered < length:
        yield min(covered, length - covered)
        covered *= 2


def _find_runs(texts: pa.Array, window: int) -> pa.Array:
    """Find each text's runs of consecutive windows with the same minimiser."""
    words = split_words(texts)
    width = min(_MINIMISER_WORDS, (window + 1) // 2)
    min_hashes, offsets = shingles(words, width)
    for step in _doubling_steps(window - width + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    windows = Ragged(min_hashes, offsets).heads(
        np.maximum(np.diff(words.offsets) - window + 1, 0)
    )

    is_start = np.ones(len(windows.values) + 1, bool)
    is_start[1:-1] = windows.values[1:] != windows.values[:-1]
    is_start[windows.offsets] = True
    is_start[:-1] = (
        concat_ranges(0, np.diff(np.flatnonzero(is_start))) % _MAX_RUN_WINDOWS == 0
    )
    bounds = np.flatnonzero(is_start)
    starts = bounds[:-1]
    runs = to_struct_array(
        minimiser=windows.values[starts],
        first=windows.positions[starts],
        n_windows=np.diff(bounds),
    )
    return Ragged(runs, np.searchsorted(starts, windows.offsets)).to_lists()


def _pack_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run, with its words joined by single spaces and its target bucket."""
    for batch in batches:
        for row_slice in row_slices(batch["text"]):
            chunk = batch[row_slice]
            words = [
                text.split()
                for text in chunk["text"].cast(pa.large_binary()).to_pylist()
            ]
            minimisers, n_buckets, starts, counts = (
                field.to_numpy() for field in chunk["runs"].flatten().flatten()
            )
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["runs"].value_lengths()
            )
            spans = zip(
                row_indices.tolist(),
                starts.tolist(),
                (starts + counts + window - 1).tolist(),
            )
            packed = [
                b" ".join(words[row_index][start:stop])
                for row_index, start, stop in spans
            ]
            keys = chunk["key"].take(row_indices)
            salts = keys.field("id").to_numpy() ^ keys.field("text_hash").to_numpy()
            yield pa.record_batch(
                {
                    "key": keys,
                    "bucket": minimisers
                    + (salts + starts // _MAX_RUN_WINDOWS) % n_buckets,
                    "is_split": n_buckets > 1,
                    "first": starts,
                    "packed": pa.array(packed, pa.binary()),
                }
            )


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in rows sorted by bucket, buffering each bucket until it is complete."""
    pending = []
    for batch in batches:
        for row_slice in row_slices(batch["packed"]):
            chunk = pa.concat_batches([*pending, batch[row_slice]])
            buckets = chunk["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            pending = [chunk[last_bucket_start:]]
            if last_bucket_start:
                yield _find_repeats(chunk[:last_bucket_start], window)
    yield from (_find_repeats(chunk, window) for chunk in pending)


def _find_repeats(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return confirmed duplicate spans (null digest) and cross-bucket candidates (with digest)."""
    encoded = runs["packed"].dictionary_encode()
    words = pc.split_pattern(encoded.dictionary, " ")
    ranks = _window_ranks(
        words.flatten().dictionary_encode().indices.to_numpy(), window
    )
    offsets = words.offsets.to_numpy()
    dict_indices = encoded.indices.to_numpy()
    counts = np.diff(offsets)[dict_indices] - window + 1
    windows = Ragged(
        concat_ranges(offsets[dict_indices], counts), lengths_to_offsets(counts)
    )

    run_indices = windows.owners
    doc_ids = runs["key"].field("id").to_numpy()[run_indices]
    ranks = ranks[windows.values]
    min_ids = np.full(offsets[-1], np.iinfo(np.int64).max)
    np.minimum.at(min_ids, ranks, doc_ids)
    is_duplicate = doc_ids > min_ids[ranks]
    extends_span = (
        is_duplicate[1:] & is_duplicate[:-1] & (run_indices[1:] == run_indices[:-1])
    )
    span_starts = np.flatnonzero(is_duplicate & ~np.append(False, extends_span))
    span_ends = np.flatnonzero(is_duplicate & ~np.append(extends_span, False))

    is_split = runs["is_split"].to_numpy(zero_copy_only=False)
    candidates = np.flatnonzero(is_split[run_indices] & ~is_duplicate)
    digests = _window_digests(encoded.dictionary, windows.values[candidates], window)
    positions = concat_ranges(runs["first"].to_numpy(), counts)
    first_windows = np.append(span_starts, candidates)
    last_windows = np.append(span_ends, candidates)
    return pa.record_batch(
        {
            "key": runs["key"].take(run_indices[first_windows]),
            "start": positions[first_windows],
            "stop": positions[last_windows] + window,
            "digest": pa.array([None] * len(span_starts) + digests, pa.binary()),
        }
    )


def _window_ranks(word_ids: np.ndarray, window: int) -> np.ndarray:
    """Rank windows by prefix doubling. Two ranks are equal exactly when their windows are."""
    ranks = word_ids.astype(np.int64)
    for step in _doubling_steps(window):
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
    return ranks


def _window_digests(
    packed: pa.Array, first_words: np.ndarray, window: int
) -> list[bytes]:
    if not len(first_words):
        return []
    words = split_words(packed)
    data = memoryview(words.text.values)
    spans = zip(
        words.starts[first_words].tolist(),
        words.ends[first_words + window - 1].tolist(),
    )
    return [hashlib.sha256(data[start:stop]).digest()[:16] for start, stop in spans]


def _cut_spans(texts: pa.Array, starts: pa.ListArray, stops: pa.ListArray) -> pa.Array:
    """Remove the given word ranges and return each text with original and removed word counts."""
    words = split_words(texts)
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    for bounds, delta in ((Ragged.of_lists(starts), 1), (Ragged.of_lists(stops), -1)):
        np.add.at(deltas, words.offsets[bounds.owners] + bounds.values, delta)
    removed = Ragged(np.arange(len(words.starts)), words.offsets).where(
        deltas.cumsum()[:-1] > 0
    )

    data, offsets = words.text
    byte_starts = words.starts[removed.values]
    next_starts = np.append(words.starts, len(data))[removed.values + 1]
    lengths = np.minimum(next_starts, offsets[removed.owners + 1]) - byte_starts
    shifts = lengths_to_offsets(Ragged(lengths, removed.offsets).sums())
    cleaned = Ragged(
        np.delete(data, concat_ranges(byte_starts, lengths)), offsets - shifts
    ).to_binary()
    return to_struct_array(
        text=pc.if_else(
            texts.is_valid(), cleaned.cast(pa.binary()).view(pa.string()), None
        ),
        n_words=np.diff(words.offsets),
        n_removed=removed.lengths,
    )
