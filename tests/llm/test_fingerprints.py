"""Test the lexicon against document frequencies, and fingerprint sensitivity to text changes."""

import random
from collections import Counter

import numpy as np
import pytest

from starledger.llm.fingerprints import (
    add_fingerprint,
    build_lexicon,
    estimate_similarity,
)
from starledger.runtime import create_literal_df
from tests.llm import corpus

TEXTS = [
    " ".join(["the", *corpus.generate_words(random.Random(n), 150, 3000), f"typo{n}"])
    for n in range(300)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(corpus.create_documents_df(spark, enumerate(TEXTS)))


def compute_similarities(spark, lexicon, pairs) -> list[float]:
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    for name in pairs_df.columns:
        pairs_df = add_fingerprint(pairs_df, lexicon, text=name, column=name)
    return [
        value
        for (value,) in pairs_df.select(estimate_similarity("one", "other")).collect()
    ]


def test_lexicon_keeps_terms_within_document_frequency_range(lexicon):
    counts = Counter(term for text in TEXTS for term in set(text.split()))
    assert len(lexicon.terms) == sum(
        300**0.2 <= count <= 300**0.8 for count in counts.values()
    )


def test_fingerprint_ignores_order_case_duplicates_and_non_lexicon_terms(
    spark, lexicon
):
    text = TEXTS[0]
    variants = [
        " ".join(reversed(text.split())),
        text.upper(),
        f"{text}, the typo7 {text} " * 300,
    ]
    assert compute_similarities(
        spark, lexicon, [(text, variant) for variant in variants]
    ) == [1, 1, 1]


@pytest.mark.parametrize("length", [20, 600])
def test_similarity_approximates_jaccard_index(spark, lexicon, length):
    rng = random.Random(length)
    terms = sorted(
        {term for text in TEXTS for term in text.split() if term.startswith("w")}
    )
    samples = [rng.sample(terms, 2 * length) for _ in range(60)]
    for replace_rate in (0.1, 0.25, 0.5, 1):
        offset = round(replace_rate * length)
        pairs = [
            (" ".join(words[:length]), " ".join(words[offset : offset + length]))
            for words in samples
        ]
        mean_similarity = np.mean(compute_similarities(spark, lexicon, pairs))
        assert mean_similarity == pytest.approx(
            (1 - replace_rate) / (1 + replace_rate), abs=0.12
        )


def test_distinguishes_texts_without_lexicon_terms(spark, lexicon):
    pairs = [
        (None, ""),
        (" !", ""),
        ("the typo1", "The typo1."),
        ("typo1", "typo2"),
        ("the", None),
    ]
    assert compute_similarities(spark, lexicon, pairs) == [1, 1, 1, 0, 0]


def test_joined_lexicon_produces_same_fingerprints(spark, lexicon):
    joined_lexicon = build_lexicon(
        corpus.create_documents_df(spark, enumerate(TEXTS)), max_sent_terms=10
    )
    assert joined_lexicon.terms is None
    rows = enumerate([*TEXTS[:20], *TEXTS[:3], *corpus.EDGE_CASE_TEXTS])
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "_digest", "fingerprint"
    )
    expected = add_fingerprint(docs_df, lexicon).collect()
    assert sorted(add_fingerprint(docs_df, joined_lexicon).collect()) == expected
    corpus.assert_conflicting_columns_preserved(expected)


def test_empty_input_produces_empty_lexicon(spark):
    empty_df = corpus.create_documents_df(spark, [])
    lexicon = build_lexicon(empty_df)
    assert len(lexicon.terms) == 0
    assert add_fingerprint(empty_df, lexicon).collect() == []
    assert compute_similarities(spark, lexicon, [("a b", "b a"), ("a", "b")]) == [1, 0]
