"""Test passage deduplication against a brute-force index of all word n-grams."""

import random
from collections import Counter

import pytest

from starledger.llm.substrings import drop_repeated_passages, remove_repeated_passages
from starledger.runtime import session_setting
from tests.llm import corpus


def brute_force_deduplicate(rows, window: int) -> Counter:
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(corpus.split(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    expected = Counter()
    for doc_id, text in rows:
        words, removed_positions = corpus.split(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return expected


def to_result_multiset(rows) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(corpus.split(r.text))) for r in rows
    )


@pytest.mark.parametrize("bucket_runs", [3, 1000])
def test_removes_duplicate_passages_with_and_without_bucket_splitting(
    spark, bucket_runs
):
    rng = random.Random(1)
    passages = [corpus.generate_words(rng, length) for length in (49, 50, 51, 90, 400)]
    texts = []
    for _ in range(120):
        words = []
        for passage in rng.sample(passages, 2):
            words += corpus.generate_words(rng, rng.choice([0, 1, 30, 80]))
            words += passage[rng.choice([0, 0, 20]) :]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", "\t \r"]) for word in words)
        )
    long_text = " ".join(corpus.generate_words(rng, 30_000))
    texts += [
        long_text,
        long_text[5000:],
        "la " * 3000,
        "la " * 60,
        "la di " * 200,
        "di la " * 25,
    ]
    texts += [texts[0].upper(), *corpus.EDGE_CASE_TEXTS]
    ids = rng.sample(range(-300, 300), len(texts))
    rows = [*zip(ids, texts), (ids[0], texts[0]), (ids[1], texts[2]), (None, texts[3])]

    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "n_words"
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        actual = remove_repeated_passages(docs, bucket_runs=bucket_runs).collect()
    assert to_result_multiset(actual) == brute_force_deduplicate(rows, 50)
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("window", [1, 9])
def test_short_windows_with_small_vocabulary_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(corpus.generate_words(rng, rng.randrange(60), 2)))
        for doc_id in range(40)
    ]
    result_df = remove_repeated_passages(
        corpus.create_documents_df(spark, rows), window, bucket_runs=20
    )
    assert to_result_multiset(result_df.collect()) == brute_force_deduplicate(
        rows, window
    )


def test_preserves_surrounding_text_and_drops_fully_duplicated_rows(spark):
    rows = [
        (1, " a b\tc "),
        (2, " x\n\na  b c\ny\tz\n"),
        (3, "a b c"),
        (4, None),
        (5, " "),
    ]
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    deduplicated_df = drop_repeated_passages(docs, window=3)
    assert deduplicated_df.dtypes == docs.dtypes
    texts = dict(deduplicated_df.select("doc_id", "text").collect())
    assert texts == {1: " a b\tc ", 2: " x\n\ny\tz\n", 4: None, 5: " "}


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(corpus.create_documents_df(spark, [])).collect() == []
    )
