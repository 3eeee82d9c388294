"""Test containment search against a brute-force comparison of benchmark items and documents."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from starledger.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_contamination,
)
from starledger.runtime import create_literal_df
from tests.llm import corpus


def create_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def get_shingles(text: str | None) -> set:
    words = corpus.split((text or "").replace("!?", ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


@pytest.mark.parametrize("block_bytes", [2**20, 20_000])
def test_detects_full_partial_and_split_benchmark_items(spark, block_bytes):
    rng = random.Random(1)
    items = [
        corpus.generate_words(rng, length)
        for length in (5, 6, 8, 12, 20, 21, 37, 60, 300) * 5
    ]
    texts = []
    for item in items:
        midpoint, filler = len(item) // 2, corpus.generate_words(
            rng, rng.choice([0, 50, 8000])
        )
        texts += [
            filler + item + filler,
            item[:midpoint] + filler + item[max(midpoint - 4, 0) :],
        ]
        texts += [
            filler[:70] + item[: 4 + round(ratio * (len(item) - 4))]
            for ratio in (0.7, 0.75)
        ]
    texts = [*map(" ".join, [*texts, items[3] + items[4]]), *corpus.EDGE_CASE_TEXTS]
    items = list(enumerate([*map(" ".join, items), *corpus.EDGE_CASE_TEXTS]))

    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, enumerate(texts)), "matches"
    )
    actual = find_contamination(
        docs_df, create_benchmark_df(spark, items * 2), block_bytes=block_bytes
    ).collect()
    item_shingles = {
        item_id: get_shingles(text) for item_id, text in items if get_shingles(text)
    }
    assert len(actual) == len(texts)
    for row in actual:
        doc_shingles = get_shingles(row.text)
        scores = [
            (item_id, len(item & doc_shingles) / len(item))
            for item_id, item in item_shingles.items()
        ]
        assert list(map(tuple, row.matches)) == [
            pair for pair in scores if pair[1] >= 0.75
        ]
    corpus.assert_conflicting_columns_preserved(actual)


def test_drops_contaminated_docs_ignoring_case_and_punctuation(spark):
    benchmark_df = create_benchmark_df(
        spark, [(None, "Which of these rivers is the longest, and why?")]
    )
    leaked_text = 'He asked: "WHICH of these\nrivers is the longest and why" and left.'
    rows = [
        (1, leaked_text),
        (1, "Which of these rivers is wide?"),
        (None, leaked_text),
        (2, None),
        (2, None),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "_matches"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.schema == docs_df.schema
    assert [(row.doc_id, row.text) for row in clean_df.collect()] == [
        rows[1],
        rows[3],
        rows[4],
    ]


def test_search_memory_is_bounded_with_shared_template():
    rng = random.Random(2)
    template = corpus.generate_words(rng, 16)
    items = [" ".join(template + corpus.generate_words(rng, 20)) for _ in range(1000)]
    texts = [" ".join(template + corpus.generate_words(rng, 10)) for _ in range(500)]
    batch = pa.array([*texts, " ".join(template * 2000), f"{texts[0]} {items[7]}"])
    index = ContainmentIndex(pa.table({"item_id": range(1000), "text": items}), 5, 0.75)
    tracemalloc.start()
    try:
        matches = index.search(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches.to_pylist() == [[]] * 501 + [[{"item_id": 7, "containment": 1.0}]]
    assert peak_bytes < 32 * 2**20


def test_handles_empty_inputs(spark):
    docs_df = corpus.create_documents_df(spark, [(1, "a b c d e f")])
    benchmark_df = create_benchmark_df(spark, [(1, "a b c d e")])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0
