"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct byte n-grams (n = 1 to 4) shared by two
texts, normalised so that self-similarity is 1. One-versus-rest kernel ridge regression is fitted
in the span of a small set of landmark texts (the Nyström method). N-grams are hashed to a
fixed number of features, so every kernel evaluation is a matrix product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.arrays import Ragged
from starledger.llm.columns import (
    batch_udf,
    row_slices,
    to_struct_array,
    with_struct_fields,
)
from starledger.llm.words import lower_case
from starledger.operators.keys import first_per_key
from starledger.runtime import create_literal_df
from starledger.sources.scratch import Workspace

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double"
_FEATURE_HASH_BITS = 16
_ROWS_PER_MATMUL = 32
_FITTING_TASKS = 16

# One odd multiplier for each n-gram length, from one byte to four.
_NGRAM_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` is the landmark features times their dual coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the ``lang_pred`` and ``score`` for each text."""
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if is_classifiable.any():
            outputs = np.vstack(
                [
                    features @ self.weights
                    for features in _hash_ngram_features(texts.filter(is_classifiable))
                ]
            )
            clipped = outputs.clip(min=0).astype(float)
            lang_indices[is_classifiable] = outputs.argmax(axis=1)
            scores[is_classifiable] = clipped.max(axis=1) / clipped.sum(axis=1).clip(
                min=1
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return to_struct_array(lang_pred=predictions, score=scores)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, computed from the full ``text`` of each row.

    The score ranges from 0 to 1 and is low for mixed or unrecognised languages. Null texts and
    texts without letters get 'und' with score 0, as does every text if the model is empty.
    """
    return with_struct_fields(
        docs, batch_udf(model.classify, _PREDICTION_SCHEMA)("text")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, without adding columns.

    An empty model only filters out texts without letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER))
    prediction = batch_udf(model.classify, _PREDICTION_SCHEMA)("text")
    return docs.where(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    texts_per_language: int = 2000,
    n_landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and a ``text`` containing a letter.

    Executors evaluate the kernel and accumulate the normal equations. Only those sums, of size
    ``n_landmarks`` squared, and the landmark features are collected.

    Args:
        texts_per_language: maximum sample size per language. Distinct texts are sampled by hash,
            and each is used both in full and as a short excerpt.
        n_landmarks: number of landmarks, split evenly across languages. Must be at least the
            number of languages.
    """
    with Workspace(labelled_df.sparkSession) as workspace:
        languages, sample_df = _sample_per_language(
            labelled_df, texts_per_language, n_landmarks
        )
        if not languages:
            return LanguageModel((), np.zeros((2**_FEATURE_HASH_BITS, 0), np.float32))
        examples_df = workspace.store(
            _with_excerpts(sample_df).repartition(_FITTING_TASKS)
        )
        landmarks = _select_landmarks(examples_df, n_landmarks)
        accumulate_equations = partial(
            _normal_equations, landmarks=landmarks, languages=languages
        )
        partial_sums = (
            examples_df.coalesce(_FITTING_TASKS)
            .mapInArrow(accumulate_equations, "sums binary")
            .collect()
        )

    active_indices, landmark_features = _unpack_landmarks(landmarks)
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmark_features), -1
    )
    gram, targets = np.hsplit(sums, [len(landmark_features)])
    coefficients = np.linalg.lstsq(
        gram + ridge * (landmark_features @ landmark_features.T), targets, rcond=1e-12
    )[0]
    weights = np.zeros((2**_FEATURE_HASH_BITS, len(languages)), np.float32)
    weights[active_indices] = landmark_features.T @ coefficients.astype(np.float32)
    return LanguageModel(tuple(languages), weights)


def _hash_ngram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of L2-normalised, hashed n-gram presence vectors, one row per text."""
    for start in range(0, len(texts), _ROWS_PER_MATMUL):
        lowercased = lower_case(texts[start : start + _ROWS_PER_MATMUL]).cast(
            pa.string()
        )
        text_bytes = Ragged.of_texts(
            pc.binary_join_element_wise(" ", lowercased, " ", "")
        )
        padded = np.concatenate([text_bytes.values, np.zeros(3, np.uint8)])
        four_grams = np.ndarray(len(text_bytes.values), "<u4", padded, strides=1).copy()
        row_offsets = text_bytes.owners << _FEATURE_HASH_BITS
        is_present = np.zeros((len(lowercased) << _FEATURE_HASH_BITS) + 1, bool)
        for extra_bytes, multiplier in enumerate(_NGRAM_MULTIPLIERS):
            ngrams = four_grams & (2 ** (8 + 8 * extra_bytes) - 1)
            buckets = row_offsets + (ngrams * multiplier >> 32 - _FEATURE_HASH_BITS)
            # N-grams that cross a text boundary go to an extra bucket that is discarded.
            buckets[text_bytes.offsets[1:, None] - 1 - np.arange(extra_bytes)] = -1
            is_present[buckets] = True
        features = is_present[:-1].reshape(len(lowercased), -1)
        scales = np.float32([np.count_nonzero(row) ** -0.5 for row in features])
        yield features * scales[:, None]


def _sample_per_language(
    labelled_df: DataFrame, limit: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and the first ``limit`` distinct texts of each, ranked by hash."""
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select("lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("lot"))
    counts = (
        valid_df.groupBy("lang").agg(F.count_distinct("lot")).take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"Over {max_languages} languages need as many landmarks")
    counts_df = create_literal_df(
        labelled_df.sparkSession, counts, "lang string, n_texts long"
    )
    # Pre-filter to about twice the sample size to avoid shuffling the rest of the corpus.
    is_candidate = F.col("lot") / 2.0**63 * F.col("n_texts") <= 2 * limit + 50
    candidates_df = valid_df.join(F.broadcast(counts_df), "lang").where(is_candidate)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked_df = first_per_key(candidates_df, ["lang", "lot"], "lot").withColumn(
        "rank", rank
    )
    return sorted(row.lang for row in counts), ranked_df.where(F.col("rank") <= limit)


def _with_excerpts(sample_df: DataFrame) -> DataFrame:
    """Augment the sample with an 8 to 256 character excerpt per text to represent short inputs."""
    length_expr = "shiftleft(8, int(lot % 6))"
    start_expr = f"1 + int(lot div 6 % greatest(1, length(text) - {length_expr}))"
    explode_expr = f"posexplode(array(text, substring(text, {start_expr}, {length_expr}))) AS (is_excerpt, text)"
    return sample_df.selectExpr("lang", "rank", explode_expr)


def _select_landmarks(examples_df: DataFrame, n_landmarks: int) -> np.ndarray:
    """Return bit-packed feature vectors for the top-ranked examples of each language."""

    def pack_features(texts: pa.Array) -> pa.Array:
        packed = [
            np.packbits(features > 0, axis=1)
            for features in _hash_ngram_features(texts)
        ]
        return pa.array([row.tobytes() for row in np.vstack(packed)])

    candidates_df = examples_df.where(F.col("rank") <= n_landmarks).where(
        "rank % 2 <> is_excerpt"
    )
    packed_df = candidates_df.select(
        "rank", "lang", batch_udf(pack_features, "binary")("text").alias("bits")
    )
    landmark_rows = packed_df.orderBy("rank", "lang").take(n_landmarks)
    return np.array([np.frombuffer(row.bits, np.uint8) for row in landmark_rows])


def _unpack_landmarks(landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices set in any landmark, and the L2-normalised vectors over them."""
    active_indices = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(landmarks)))
    features = np.array(
        [np.unpackbits(bits)[active_indices] for bits in landmarks], np.float32
    )
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    return active_indices, features


def _normal_equations(
    batches: Iterator[pa.RecordBatch], landmarks: np.ndarray, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield [K'K | K'Y] as one row per partition, for landmark kernels K and one-hot labels Y."""
    active_indices, landmark_features = _unpack_landmarks(landmarks)
    sums = np.zeros((len(landmark_features), len(landmark_features) + len(languages)))
    for batch in batches:
        for row_slice in row_slices(batch["text"]):
            kernels = [
                features.take(active_indices, axis=1) @ landmark_features.T
                for features in _hash_ngram_features(batch["text"][row_slice])
            ]
            kernel = np.vstack(kernels).astype(float)
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"][row_slice], pa.array(languages))
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})
