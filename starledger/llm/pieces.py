"""SentencePiece encoding and decoding, by matching the vocabulary against a suffix array.

Each batch of texts is split at boundaries that no piece can span. The segments are deduplicated,
concatenated and indexed with a suffix array in chunks of bounded size. Two binary searches per
piece find all its occurrences, which form the edges of a lattice. Edges are sorted by position and
relaxed in that order, vectorised across segments.

A unigram model's encoding is the path with the highest total score. BPE scores are merge ranks, so
BPE relaxation uses ``MergeRule.may_follow`` instead, which leaves only the model's own path.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starledger.llm.arrays import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from starledger.llm.columns import (
    ARROW_BATCH_BYTES,
    batch_udf,
    row_slices,
    to_struct_array,
    with_struct_fields,
)
from starledger.llm.vocabulary import MergeRule, Vocabulary, default_model_path

# Larger batches have a higher share of duplicate segments, which are only encoded once.
_BATCH_BYTES = ARROW_BATCH_BYTES * 5 // 4

_INDEX_BYTES = 2**18
_LINK_BATCH_SIZE = 2**20

# This byte never occurs in UTF-8, so it serves as segment separator and suffix range upper bound.
_SENTINEL_BYTE = 0xFF

# Probe text that produces mismatched ids for unsupported model types.
_PROBE_TEXT = "  Ｕnbelievably ﬁne,  naïve tokenisation\tof 12345 words… 語\n"


class Edges(NamedTuple):
    """Lattice edges sorted by start offset: the byte range and id of each piece occurrence."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray

    def where(self, indexer: np.ndarray | slice) -> "Edges":
        """Select edges by boolean mask, slice or index array."""
        return Edges(*(column[indexer] for column in self))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a BPE or unigram model. Reject other types, and BPE with user-defined symbols."""
    model = SentencePieceProcessor(model_file=path or default_model_path())
    vocabulary = Vocabulary(model)
    zero_score_ids = np.flatnonzero(vocabulary.scores[: vocabulary.size] == 0).tolist()
    probes = [_PROBE_TEXT, *model.id_to_piece(zero_score_ids)]
    if encode_texts(vocabulary, pa.array(probes)).to_pylist() != model.encode(probes):
        raise ValueError(
            "The model is not BPE or unigram, or has symbols that are kept whole"
        )
    return vocabulary


def encode(
    docs: DataFrame, vocabulary: Vocabulary, column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``column`` with the token ids for the full ``text`` of each row.

    The ids match the SentencePiece library's, without BOS or EOS tokens. Empty text produces an
    empty array and null text produces null. The library sums unigram scores over the full text in
    single precision, so it may pick a slightly worse path when two are within rounding error.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encode_texts(vocabulary, texts)

    return docs.withColumn(
        column, batch_udf(encode_batch, "array<int>", _BATCH_BYTES)("text")
    )


def encode_with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``encode``, but also add ``round_trip``: whether the ids decode to the original text.

    Both steps run in one UDF call to avoid a second transfer of the ids from Spark. The round trip
    fails for text that the model normalises or cannot represent.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(vocabulary, texts)
        decoded = pa.concat_arrays(
            [decode_ids(vocabulary, ids[row_slice]) for row_slice in row_slices(ids)]
        )
        is_lossless = pc.equal(decoded, texts.cast(pa.binary())).fill_null(True)
        return to_struct_array(token_ids=ids, round_trip=is_lossless)

    round_trip_udf = batch_udf(
        encode_and_decode, "token_ids array<int>, round_trip boolean", _BATCH_BYTES
    )
    return with_struct_fields(docs, round_trip_udf("text"))


def decode_column(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to text, preserving nulls.

    This inverts ``encode``, except that the whitespace marker U+2581 decodes to a space. Control
    ids are dropped, null or out-of-range ids decode to the unknown piece, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    def decode_batch(ids: pa.ListArray) -> pa.Array:
        return decode_ids(vocabulary, ids)

    return F.make_valid_utf8(
        batch_udf(decode_batch, "binary")(token_ids).cast("string")
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode a batch of texts as token ids."""
    segments, segment_offsets = _split_segments(vocabulary, texts)
    ids = _encode_segments(vocabulary, segments.dictionary).take(segments.indices)
    ids_per_text = Ragged(
        ids.values.to_numpy(), ids.offsets.to_numpy()[segment_offsets]
    )
    values, offsets = vocabulary.without_stand_ins(ids_per_text)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=texts.is_null()
    )


def decode_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    """Decode a batch of id lists to bytes, stripping any leading space added by encoding."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocabulary.size), ids, vocabulary.unknown_id)
    data, offsets = Ragged.of_texts(vocabulary.surfaces.take(ids))
    texts = Ragged(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    texts = texts.to_binary().cast(pa.binary())
    if vocabulary.adds_space:
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
    return pc.if_else(id_lists.is_valid(), texts, None)


def _split_segments(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded segments and the index of each text's first segment."""
    data, offsets = vocabulary.normalised(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    if len(data):
        is_boundary[1:-1] = ~vocabulary.is_inner_pair[
            np.ndarray(len(data) - 1, "<u2", data, strides=1)
        ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_binary().dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _encode_segments(vocabulary: Vocabulary, segments: pa.Array) -> pa.ListArray:
    """Encode each segment by finding the last piece of every prefix, then backtracking."""
    values, offsets = Ragged.of_texts(segments)
    text = np.insert(values, offsets, _SENTINEL_BYTE)
    separator_positions = offsets + np.arange(len(offsets))
    is_separator = np.zeros(len(text), bool)
    is_separator[separator_positions] = True

    last_pieces = np.full(len(text) + 1, -1, np.int32)
    if vocabulary.merges is None:
        best_scores = np.where(np.append(False, is_separator), 0, -np.inf)
    # Overlap chunks so each covers the pieces ending in it, their predecessors and full characters.
    overlap = 2 * int(vocabulary.lengths.max())
    for start in range(0, len(text), _INDEX_BYTES):
        window_start = max(start - overlap, 0)
        stop = start + _INDEX_BYTES
        window = slice(window_start, stop + overlap)
        edges = _match_edges(vocabulary, text[window], is_separator[window])
        edges = edges.where(edges.ends <= stop - window_start)
        if vocabulary.merges is None:
            new_edges = edges.where(edges.ends > start - window_start)
            _relax_sums(
                vocabulary,
                new_edges,
                is_separator[window],
                last_pieces[window_start:],
                best_scores[window_start:],
            )
        else:
            _relax_merges(
                vocabulary.merges,
                edges,
                is_separator[window],
                last_pieces[window_start:],
            )

    on_path = np.zeros(len(last_pieces), bool)
    ends = separator_positions[1:]
    while len(ends):
        on_path[ends] = True
        ends = ends - vocabulary.lengths[last_pieces[ends]]
        ends = ends[~is_separator[ends - 1]]
    return Ragged(last_pieces, separator_positions + 1).where(on_path).to_lists()


def _match_edges(
    vocabulary: Vocabulary, text: np.ndarray, is_separator: np.ndarray
) -> Edges:
    """Return an edge for each piece occurrence and each byte of an out-of-vocabulary character."""
    pieces = vocabulary.pieces
    lengths = vocabulary.lengths
    max_length = int(lengths.max())
    padded = np.concatenate([text, np.zeros(max_length, np.uint8)])
    suffixes = np.ndarray(len(text), f"S{max_length}", padded, strides=1)
    suffix_array = np.argsort(suffixes, kind="stable").astype(np.int32)
    sorted_suffixes = suffixes[suffix_array]

    def search_suffixes(pad_byte: int, side: str) -> np.ndarray:
        bounds = np.full((len(vocabulary.piece_ids), max_length), pad_byte, np.uint8)
        bounds[pieces.owners, pieces.positions] = pieces.values
        return np.searchsorted(
            sorted_suffixes, bounds.view(sorted_suffixes.dtype).ravel(), side
        )

    lower_bounds = search_suffixes(0, "left")
    counts = search_suffixes(_SENTINEL_BYTE, "right") - lower_bounds
    starts = suffix_array[concat_ranges(lower_bounds, counts)]
    ids = np.repeat(vocabulary.piece_ids, counts)

    is_character = vocabulary.is_character[ids]
    is_unknown = ~is_separator
    is_unknown[concat_ranges(starts[is_character], lengths[ids[is_character]])] = False
    starts = np.append(starts, np.flatnonzero(is_unknown))
    ids = np.append(ids, vocabulary.byte_ids[text[is_unknown]])
    packed_edges = np.sort(starts << 32 | ids)
    starts = (packed_edges >> 32).astype(np.int32)
    ids = packed_edges.astype(np.int32)
    return Edges(starts, starts + lengths[ids], ids)


def _offsets_in_segment(is_separator: np.ndarray) -> np.ndarray:
    """Return the byte offset of each position within its segment."""
    positions = np.arange(len(is_separator), dtype=np.int32)
    return np.append(
        0, positions - np.maximum.accumulate(np.where(is_separator, positions, 0))
    )


def _relax_sums(
    vocabulary: Vocabulary,
    edges: Edges,
    is_separator: np.ndarray,
    last_pieces: np.ndarray,
    best_scores: np.ndarray,
) -> None:
    """Run the Viterbi forward pass, updating ``best_scores`` and ``last_pieces`` in place.

    Ties go to the longest piece. Edges with the same start offset within their segments all end at
    different positions, so they can be relaxed in one vectorised step.
    """
    offsets = _offsets_in_segment(is_separator)
    edges = edges.where(np.argsort(offsets[edges.starts]))
    group_bounds = np.flatnonzero(np.diff(offsets[edges.starts], prepend=-1, append=-1))
    for start, stop in pairwise(group_bounds.tolist()):
        starts, ends, ids = edges.where(slice(start, stop))
        scores = best_scores[starts] + vocabulary.scores[ids]
        is_better = scores > best_scores[ends]
        best_scores[ends[is_better]], last_pieces[ends[is_better]] = (
            scores[is_better],
            ids[is_better],
        )


def _relax_merges(
    merges: MergeRule, edges: Edges, is_separator: np.ndarray, last_pieces: np.ndarray
) -> None:
    """Update ``last_pieces`` in place with the unique reachable edge ending at each position.

    An edge is reachable if it starts a segment or is a valid successor of a reachable edge.
    """
    end_offsets = _offsets_in_segment(is_separator)[edges.ends]
    predecessors, successors = _link_edges(
        merges, edges, np.argsort(end_offsets).astype(np.int32)
    )
    is_reachable = np.append(False, is_separator)[edges.starts] | (
        last_pieces[edges.ends] == edges.ids
    )
    group_bounds = np.flatnonzero(
        np.diff(end_offsets[predecessors], prepend=-1, append=-1)
    )
    for start, stop in pairwise(group_bounds.tolist()):
        is_reachable[successors[start:stop][is_reachable[predecessors[start:stop]]]] = (
            True
        )
    last_pieces[edges.ends[is_reachable]] = edges.ids[is_reachable]


def _link_edges(merges: MergeRule, edges: Edges, order: np.ndarray) -> np.ndarray:
    """Return a 2 x N index array pairing edges, in ``order``, with their valid successors."""
    start_counts = np.bincount(edges.starts, minlength=edges.ends.max(initial=0) + 1)
    ends = edges.ends[order]
    first_successor = lengths_to_offsets(start_counts)[ends]
    n_successors = start_counts[ends]
    links = [np.empty((2, 0), np.int32)]
    for batch_slice in bounded_slices(n_successors, _LINK_BATCH_SIZE):
        predecessors = np.repeat(order[batch_slice], n_successors[batch_slice])
        successors = concat_ranges(
            first_successor[batch_slice], n_successors[batch_slice]
        ).astype(np.int32)
        valid_indices = np.flatnonzero(
            merges.may_follow(edges.ids[predecessors], edges.ids[successors])
        )
        links.append([predecessors[valid_indices], successors[valid_indices]])
    return np.hstack(links)
