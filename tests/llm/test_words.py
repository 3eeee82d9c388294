"""Test the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm.arrays import Ragged, bounded_slices
from starledger.llm.words import shingles, split_terms, split_words
from tests.llm.corpus import split

PIECES = st.sampled_from([*"ab\x00é  \n\x0b\x1c\xa0", "abcdefgh"])
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=25).map("".join), max_size=8)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    actual = shingles(
        split_words(pa.array(["skipped", *texts], pa.string())[1:]), width
    )
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(split, texts)
    ]
    assert actual.lengths.tolist() == [len(doc_shingles) for doc_shingles in expected]
    flat = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(zip(flat, actual.values.tolist())))
        == len(set(flat))
        == len(set(actual.values))
    )


def test_terms_ignore_case_and_punctuation():
    hashes = split_terms(
        pa.array(["Élan, VITAL!", "élan vital", "élan-vitals"])
    ).hashes()
    assert hashes.row(0).tolist() == hashes.row(1).tolist() != hashes.row(2).tolist()


@given(st.lists(st.none() | st.lists(st.integers(-3, 3))))
@settings(deadline=None)
def test_ragged_array_sorts_deduplicates_and_sums_per_row(rows):
    ragged = Ragged.of_lists(pa.array(rows, pa.list_(pa.int64())))
    assert ragged.sorted_distinct().to_lists().to_pylist() == [
        sorted({*(row or ())}) for row in rows
    ]
    assert ragged.sums().tolist() == [sum(row or ()) for row in rows]


def test_slices_respect_size_limit_unless_single_item_exceeds_it():
    sizes = np.array([3, 3, 3, 20, 1, 6, 1])
    assert [
        sizes[batch_slice].tolist() for batch_slice in bounded_slices(sizes, 7)
    ] == [
        [3, 3],
        [3],
        [20],
        [1, 6],
        [1],
    ]
