"""SentencePiece vocabulary arrays and the BPE compatibility check for adjacent pieces.

BPE merges the highest-scoring adjacent pair until no merge applies. The result is the unique
sequence in which every piece, and every adjacent pair of pieces, is unchanged when encoded in
isolation. This local property reduces encoding to a path search through a lattice of pieces.
"""

# Evaluated annotations would be serialised with tasks, making every executor import sentencepiece.
from __future__ import annotations

import os
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starledger.llm.arrays import Ragged, find_sorted

SPACE_MARK = "▁"

_DEFAULT_MODEL = "piece_bpe_32k.model"

# In a unigram model, an unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10

_CONTINUATION_BYTES = range(0x80, 0xC0)


def default_model_path() -> str:
    """Return the path of the default model file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)


class MergeHistories(NamedTuple):
    """The BPE merge sequence of each piece, stored as the states before and after every merge.

    Piece ``p`` starts in state ``starts[p]``. Each state holds its first and last symbol and the
    score of the next merge, which is ``-inf`` once the piece is fully merged.
    """

    starts: np.ndarray
    first_symbols: np.ndarray
    last_symbols: np.ndarray
    next_scores: np.ndarray


class Vocabulary:
    """A BPE or unigram model as plain arrays, with ``SPACE_MARK`` replaced by spaces.

    Attributes:
        size: the model's vocabulary size.
        surfaces: the UTF-8 bytes of each id; empty for control ids.
        lengths: the byte length of each surface form.
        piece_ids: the ids that can match in a text, sorted by their bytes.
        pieces: the bytes of the ``piece_ids``.
        is_character: whether an id is a single character.
        byte_ids: the fallback id of each byte value, or placeholder ids starting at ``size`` if
            the model has no byte fallback.
        is_inner_pair: whether a byte pair, indexed as a little-endian integer, occurs in any piece.
        scores: each id's contribution to a unigram path score. The penalty for an unknown
            character is assigned to its leading byte.
        merges: the ``MergeRule`` of a BPE model, or None for a unigram model.
        adds_space: whether the model prepends a space to the text.
    """

    def __init__(self, model: SentencePieceProcessor):
        self.size = model.get_piece_size()
        self.unknown_id = model.unk_id()
        model_ids = list(range(self.size))
        special_masks = [
            check(model_ids)
            for check in (model.is_byte, model.is_control, model.is_unknown)
        ]
        pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in np.flatnonzero(~np.any(special_masks, axis=0)).tolist()
        }
        self.byte_ids = np.int32(
            model.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        )
        if self.unknown_id in self.byte_ids:
            self.byte_ids = np.arange(self.size, self.size + 256, dtype=np.int32)
        ids = range(max(self.size, self.byte_ids.max() + 1))

        surfaces = {piece_id: piece.encode() for piece, piece_id in pieces.items()}
        pairs = {
            low | high << 8
            for surface in surfaces.values()
            for low, high in pairwise(surface)
        }
        self.is_inner_pair = np.isin(np.arange(2**16), list(pairs))
        self.is_character = np.isin(
            ids, [pieces[piece] for piece in pieces if len(piece) == 1]
        )
        surfaces |= {
            byte_id: bytes([value])
            for value, byte_id in enumerate(self.byte_ids.tolist())
        }
        surfaces[self.unknown_id] = model.decode([self.unknown_id]).encode()
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self.lengths = Ragged.of_texts(self.surfaces).lengths.astype(np.int32)

        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in pieces.items()
        }
        self.scores = np.zeros(len(ids))
        self.scores[list(pieces.values())] = list(scores.values())
        leading_byte_ids = np.delete(self.byte_ids, _CONTINUATION_BYTES)
        self.scores[leading_byte_ids] = min(scores.values()) - _UNKNOWN_PENALTY

        self.merges, reachable_ids = None, pieces.values()
        if not _is_unigram(model):
            self.merges = MergeRule(pieces, scores, len(ids), self.unknown_id)
            reachable_ids = self.merges.results()
        self.piece_ids = np.int32(sorted(reachable_ids, key=surfaces.get))
        self.pieces = Ragged.of_texts(self.surfaces.take(self.piece_ids))
        self.adds_space = model.normalize("a").startswith(SPACE_MARK)
        self._normaliser = None if _only_adds_space(model) else model

    def normalised(self, texts: pa.Array) -> Ragged:
        """Return the normalised bytes of each text. Null and empty texts yield no bytes."""
        texts = texts.cast(pa.binary())
        if self._normaliser is None:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, b""), texts, prefixed)
        else:
            normalised_texts = map(
                self._normaliser.normalize, texts.fill_null(b"").to_pylist()
            )
            texts = pa.array(normalised_texts, pa.binary())
        return Ragged.of_texts(pc.replace_substring(texts, SPACE_MARK, " "))

    def without_stand_ins(self, ids: Ragged) -> Ragged:
        """Collapse each run of placeholder ``byte_ids`` into a single unknown id."""
        if len(self.lengths) == self.size:
            return ids
        is_unknown = ids.values >= self.size
        continues_run = np.append(False, is_unknown) & np.append(is_unknown, False)
        continues_run[ids.offsets] = False
        model_ids = np.where(is_unknown, self.unknown_id, ids.values)
        return Ragged(model_ids, ids.offsets).where(~continues_run[:-1])


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as SentencePiece does not expose the type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _only_adds_space(model: SentencePieceProcessor) -> bool:
    """Return whether normalisation only prepends a space, tested on spaces and the Unicode BMP."""
    text = "  " + "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)])) + "  "
    return model.normalize(text) == f" {text}".replace(" ", SPACE_MARK)


class MergeRule:
    """Determines which pieces BPE can produce and which can be adjacent in its output."""

    def __init__(
        self,
        pieces: dict[str, int],
        scores: dict[str, float],
        n_ids: int,
        unknown_id: int,
    ):
        merges = sorted(
            (pieces[piece[:split]] << 32 | pieces[piece[split:]], scores[piece])
            for piece in pieces
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        )
        self._merge_pairs = np.int64([pair for pair, _ in merges])
        # The trailing -inf is a sentinel score for pairs that are not found.
        self._merge_scores = np.array([*(score for _, score in merges), -np.inf])
        self._histories = _merge_histories(pieces, scores, n_ids, unknown_id)

    def results(self) -> list[int]:
        """Return the ids that BPE merging can produce."""
        return np.flatnonzero(self._histories.starts).tolist()

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, per id pair, whether BPE builds both pieces with no merge across their boundary.

        Both merge histories are replayed together, highest score first and leftmost first on ties.
        """
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        starts, first_symbols, last_symbols, next_scores = self._histories
        left_state, right_state = starts[
            np.array(np.divmod(pairs.dictionary.to_numpy(), 2**32))
        ]
        allowed = np.zeros(len(left_state), bool)
        pending = np.arange(len(left_state))
        while len(pending):
            boundary_pair = last_symbols[left_state] << 32 | first_symbols[right_state]
            boundary_score = self._merge_scores[
                find_sorted(self._merge_pairs, boundary_pair)
            ]
            left_score = next_scores[left_state]
            right_score = next_scores[right_state]
            is_valid = (boundary_score <= left_score) | (boundary_score < right_score)
            is_complete = np.isneginf(np.maximum(left_score, right_score))
            allowed[pending[is_valid & is_complete]] = True
            active = np.flatnonzero(is_valid & ~is_complete)
            advance_left = left_score[active] >= right_score[active]
            left_state = left_state[active] + advance_left
            right_state = right_state[active] + ~advance_left
            pending = pending[active]
        return allowed[pairs.indices.to_numpy()]


def _merge_histories(
    pieces: dict[str, int], scores: dict[str, float], n_ids: int, unknown_id: int
) -> MergeHistories:
    """Build merge histories. Unreachable ids, such as bytes, share state 0, which never merges."""
    starts = np.zeros(n_ids, np.int64)
    states = [(unknown_id, unknown_id, -np.inf)]
    for piece, piece_id in pieces.items():
        symbols, history = list(piece), []
        while True:
            pair_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            best_score = max(pair_scores, default=-np.inf)
            history.append((pieces[symbols[0]], pieces[symbols[-1]], best_score))
            if best_score == -np.inf:
                break
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if len(symbols) == 1:
            starts[piece_id] = len(states)
            states += history
    return MergeHistories(starts, *map(np.array, zip(*states, strict=True)))
