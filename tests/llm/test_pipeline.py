"""Test that each corpus pipeline stage affects only the dirty documents it targets."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from starledger.llm.pieces import decode_column, load_vocabulary
from starledger.runtime import create_literal_df
from starledger.sources.scratch import materialize
from tests.helpers import get_physical_plan
from tests.llm import corpus

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ly", "ou"],
    "de": ["sch", "ung", "ü", "keit", "pf"],
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic words from syllables typical of the language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 90, ("en", "de")[doc_id % 2]) for doc_id in range(30)
}
PASSAGE = generate_text(100, 60)
ITEM = generate_text(101, 20)
DIRTY_DOCS = {
    40: None,
    41: "12 34 !?",
    42: "天気が良かったので町を歩いた",
    43: CLEAN_DOCS[0],
    44: f"{CLEAN_DOCS[2]} {generate_text(102, 4)}",
    45: f"{generate_text(103, 70)} {PASSAGE}",
    46: f"{PASSAGE} {generate_text(104, 70)}",
    47: PASSAGE,
    48: f"{generate_text(105, 70)} {ITEM} {generate_text(106, 9)}",
}
EXPECTED_DOCS = CLEAN_DOCS | {45: DIRTY_DOCS[45], 46: generate_text(104, 70)}


def write_tables(spark, data_dir: Path, texts: dict) -> str:
    languages = {doc_id: ("en", "de")[doc_id % 2] for doc_id in CLEAN_DOCS}
    rows = [
        (doc_id, text, languages.get(doc_id), None, text and len(text))
        for doc_id, text in texts.items()
    ]
    create_literal_df(spark, rows + rows[:1], DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_literal_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), CLEAN_DOCS | DIRTY_DOCS
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    docs = corpus.with_conflicting_columns(docs, "score", "n_words", "matches")
    expected_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.collect()}
        result_df = stage(spark, docs, planted)
        assert get_physical_plan(result_df).count("ArrowEvalPython") <= 1
        docs = materialize(result_df)
        dropped_ids.append(input_ids - {row.doc_id for row in docs.collect()})
        assert docs.dtypes == expected_dtypes
    assert dropped_ids == [{40, 41, 42}, {43, 44}, {47}, {48}]
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    corpus.assert_conflicting_columns_preserved(docs.collect())


def test_run_tokenizes_remaining_documents_and_deletes_intermediate_tables(
    spark, planted
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("starledger-*"))
    tokens_df = corpus_pipeline.run(spark, planted)
    decoded_df = tokens_df.select(
        "doc_id", decode_column("token_ids", load_vocabulary())
    )
    assert sorted(decoded_df.collect()) == sorted(EXPECTED_DOCS.items())
    assert len(set(checkpoint_dir.glob("starledger-*")) - existing_tables) == 1


def test_run_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).collect() == []
