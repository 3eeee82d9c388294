"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. The input folder must contain
``documents.parquet`` and ``benchmark.parquet``. Every stage except the last returns documents.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.decontamination import drop_contaminated
from starledger.llm.jaccard import drop_near_duplicates
from starledger.llm.jobs import read_documents, token_table
from starledger.llm.language import fit_language_model, filter_by_language_score
from starledger.llm.substrings import drop_repeated_passages
from starledger.sources.folders import read_table
from starledger.sources.scratch import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on ``lang`` and drop documents that clearly match no language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and recompute ``n_chars`` if present."""
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(deduped_df.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and decode it again as a round-trip check."""
    return token_table(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result to shared storage before deleting the previous."""
    docs = read_documents(spark, sf_dir)
    with Workspace(spark) as workspace:
        previous_outputs = []
        for _, stage in STAGES:
            with Workspace(spark) as stage_workspace:
                docs = stage_workspace.keep(
                    stage_workspace.store(stage(spark, docs, sf_dir))
                )
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return workspace.keep(docs)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    options = parser.parse_args()
    builder = SparkSession.builder.appName("corpus").config("spark.ui.enabled", "false")
    run(builder.getOrCreate(), options.tables).write.parquet(options.output)
