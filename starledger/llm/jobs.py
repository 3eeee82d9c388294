"""Job entry points for the text operators. Each takes a SparkSession and a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang) and, for the jobs that need them, ``benchmark``
(item_id, text), ``labels`` (doc_id, quality) or ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.chat import format_conversations, text_parts
from starledger.llm.decontamination import find_contamination
from starledger.llm.fingerprints import add_fingerprint, build_lexicon
from starledger.llm.jaccard import jaccard_components, jaccard_links
from starledger.llm.language import fit_language_model, identify_language
from starledger.llm.licenses import scan_licenses
from starledger.llm.pieces import encode_with_round_trip, load_vocabulary
from starledger.llm.quality import fit_quality_model, score_quality
from starledger.llm.sharding import shuffle_into_shards
from starledger.llm.substrings import remove_repeated_passages
from starledger.runtime import repartition_small_scan
from starledger.sources.folders import read_table


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in ``folder``, repartitioning across the cores if there are few splits."""
    return repartition_small_scan(read_table(spark, folder, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences, the most restrictive one, and the evidence."""
    scanned = scan_licenses(read_documents(spark, folder))
    return scanned.select(
        "doc_id", "license", "license_class", "licenses", "sentence_ids"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training for evaluation."""
    held_out = _in_fold(2, 4)
    docs = read_documents(spark, folder)
    predictions = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(read_documents(spark, folder), benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "coalesce(array_max(matches.containment), 0D) AS containment",
        "matches.item_id AS item_ids",
    )


def training_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot by uniform shuffle, with a size and checksum for audits.

    The sharding strategy (``law``) balances row counts. Adding a shard would move rows between all
    shards, so ``grown_shard`` is null. A record's size is its text length in bytes plus 16.
    """
    return shuffle_into_shards(
        read_table(spark, folder, "documents"), n_shards
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def token_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return token_table(read_documents(spark, folder), model_path)


def token_table(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``. A null text has 0 tokens."""
    return encode_with_round_trip(docs, load_vocabulary(model_path)).selectExpr(
        "doc_id",
        "coalesce(array_size(token_ids), 0L) AS n_tokens",
        "token_ids",
        "round_trip",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A third of the labels are ``held_out`` from training."""
    held_out = _in_fold(1, 3)
    docs = read_documents(spark, folder)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's fingerprint using a lexicon built from the whole corpus."""
    docs = read_documents(spark, folder)
    return add_fingerprint(docs, build_lexicon(docs)).select("doc_id", "fingerprint")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text from its turns' ``parts``, falling back to ``text``."""
    turns = read_table(spark, folder, "conversations")
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", text_parts("text"))
    return format_conversations(turns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document as repeats of earlier documents, and hash the rest."""
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    text_digest = F.sha2(F.coalesce(single_spaced, F.lit("")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(read_documents(spark, folder))
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by at least 75% Jaccard similarity on five-word shingles."""
    return jaccard_components(read_documents(spark, folder))


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate count and the smallest id with the same shingle set."""
    return jaccard_links(read_documents(spark, folder)).members
