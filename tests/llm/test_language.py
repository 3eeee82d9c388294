"""Test the string kernel against exact n-gram sets and the classifier on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starledger.llm import jobs, language
from starledger.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from starledger.runtime import create_literal_df
from tests.llm import corpus

SENTENCES = [
    ("en", "The weather was fine, and they walked through the whole town."),
    ("en", "She thought that nothing would change while he was away."),
    ("de", "Das Wetter war schön, und sie gingen durch die ganze Stadt."),
    ("de", "Sie dachte, dass sich nichts ändern würde, während er fort war."),
    ("ru", "Погода была хорошая, и они прошли через весь город."),
]


def labelled(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "Words without a label"), ("xx", None), ("xx", "123")]
    return fit_language_model(labelled(spark, SENTENCES * 2 + invalid_rows))


def test_kernel_matches_ngram_cosine_similarity():
    texts = ["Banana", "bandana", "é", "nab nab nab"]
    ngram_sets = [
        {encoded[i : i + n] for n in range(1, 5) for i in range(len(encoded) - n + 1)}
        for encoded in (f" {text.lower()} ".encode() for text in texts)
    ]
    (features,) = language._hash_ngram_features(pa.array(texts))
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for a in ngram_sets]
        for b in ngram_sets
    ]
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-6)


def test_predicts_language_of_held_out_documents(spark, medium):
    docs = jobs.read_documents(spark, medium)
    rows = jobs.language_predictions(spark, medium).join(docs, "doc_id").collect()
    held_out_matches = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == docs.count() and 0.2 < len(held_out_matches) / len(rows) < 0.3
    assert np.mean(held_out_matches) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_identify_language_handles_edge_cases_and_long_text(spark, model):
    long_text = "1 " * 400_000 + SENTENCES[2][1]
    texts = [None, "", "12 34 !?", "😀", long_text, "they were with the other"]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, enumerate(texts)), "score"
    )
    rows = identify_language(docs, model).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["de", "en"]
    assert [row.score for row in rows[:4]] == [0] * 4
    assert model.languages == ("de", "en", "ru")
    corpus.assert_conflicting_columns_preserved(rows)


def test_filter_drops_texts_in_unknown_languages(spark, model):
    docs = corpus.create_documents_df(
        spark, [(1, SENTENCES[0][1]), (2, "天気が良かった"), (3, None), (4, "42")]
    )
    assert filter_by_language_score(docs, model).collect() == [(1, SENTENCES[0][1])]
    assert filter_by_language_score(docs.limit(0), model).collect() == []


def test_empty_model_predicts_undetermined_and_keeps_alphabetic_text(spark):
    empty_model = fit_language_model(labelled(spark, []))
    docs = corpus.create_documents_df(spark, [(1, "text"), (2, "42"), (3, None)])
    assert {row[2:] for row in identify_language(docs, empty_model).collect()} == {
        ("und", 0)
    }
    assert filter_by_language_score(docs, empty_model).collect() == [(1, "text")]


def test_sample_is_bounded_regardless_of_partitioning_and_duplicates(spark):
    docs = spark.range(3000).selectExpr(
        "if(id < 5, 'de', 'en') lang", "concat('t', id % 900) text"
    )
    samples = [
        language._sample_per_language(df, 20, 10)[1]
        for df in (docs, docs.repartition(5))
    ]
    assert dict(samples[0].groupBy("lang").agg(F.count_distinct("text")).collect()) == {
        "de": 5,
        "en": 20,
    }
    assert sorted(samples[0].collect()) == sorted(samples[1].collect())


def test_fit_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="landmarks"):
        fit_language_model(labelled(spark, SENTENCES), n_landmarks=2)
