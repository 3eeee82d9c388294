"""Split batches of text into words and compute 64-bit word and shingle hashes.

A word is a maximal run of characters other than the space and U+0009 to U+000D.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starledger.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Words(NamedTuple):
    """The byte range of every word in ``text``. Text ``i`` starts with word ``offsets[i]``."""

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Hash the words of each text, reading them in 8-byte blocks."""
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

        def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return blocks[starts] << (8 * (8 - np.minimum(ends - starts, 8))).view(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = mix64(read_blocks(self.starts, self.ends)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        counts = (lengths[long_words] - 1) // 8
        starts = np.repeat(self.starts[long_words], counts) + 8 * concat_ranges(
            1, counts
        )
        tails = Ragged(
            read_blocks(starts, np.repeat(self.ends[long_words], counts)),
            lengths_to_offsets(counts),
        )
        hashes[long_words] += tails.sequence_hashes()
        return Ragged(mix64(hashes), self.offsets)


def _split_on_whitespace(text: Ragged) -> Words:
    in_word = (text.values != 32) & (text.values - 9 > 4)
    word_before = np.append(False, in_word)
    word_after = np.append(in_word, False)
    mid_word = word_before & word_after
    mid_word[text.offsets] = False
    starts = np.flatnonzero(word_after ^ mid_word)
    ends = np.flatnonzero(word_before ^ mid_word)
    return Words(text, starts, ends, np.searchsorted(starts, text.offsets))


def split_words(texts: pa.Array) -> Words:
    """Split each text on whitespace, without normalisation. A null text yields no words."""
    return _split_on_whitespace(Ragged.of_texts(texts))


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase the texts. Invalid UTF-8, which Spark allows in strings, becomes U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = pa.array(
            [raw.decode(errors="replace") for raw in raw_texts], pa.string()
        )
    return pc.utf8_lower(texts)


def split_terms(texts: pa.Array) -> Words:
    """Lowercase each text and split it on whitespace and ASCII punctuation."""
    text = Ragged.of_texts(lower_case(texts))
    translated = text.values.tobytes().translate(_PUNCTUATION_TO_SPACE)
    return _split_on_whitespace(
        Ragged(np.frombuffer(translated, np.uint8), text.offsets)
    )


def shingles(words: Words, width: int) -> Ragged:
    """Return signed hashes of each text's ``width``-word shingles, in order and with duplicates.

    A text shorter than ``width`` yields one shingle of all its words, or none if it has no words.
    """
    word_hashes = words.hashes()
    counts = word_hashes.lengths
    offsets = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = word_hashes.values
    shingle_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingle_hashes *= 0xD6E8FEB86659FD93
        shingle_hashes += padded[shift : shift + len(shingle_hashes)]
    counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return Ragged(mix64(shingle_hashes).view(np.int64), offsets).heads(counts)
