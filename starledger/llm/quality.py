"""Score document quality with a byte-level convolutional network.

Spark selects a bounded sample of the labelled documents for training. Scoring is a single pass
over the corpus without a shuffle, and reads every text in full.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from starledger.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    train,
)
from starledger.llm.columns import batch_udf, to_struct_array, with_struct_fields


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4096,
    chunks_per_example: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network to predict ``labels.quality`` (0 or 1 per ``doc_id``) from ``text``.

    Null labels and labels with no matching document are ignored. Multiple labels for the same id
    are averaged. With no labels, the network scores every text 0.5.

    Args:
        max_examples: maximum training sample size. Documents are sampled by a hash of their id.
        chunks_per_example: maximum chunks per document, evenly spaced from start to end.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks = split_into_chunks(Ragged.of_texts(texts))
        counts = np.minimum(chunks.lengths, chunks_per_example)
        strides = np.repeat((chunks.lengths - 1) / np.maximum(counts - 1, 1), counts)
        chunk_indices = np.repeat(chunks.offsets[:-1], counts) + np.rint(
            concat_ranges(0, counts) * strides
        )
        symbols = chunks.values[chunk_indices.astype(int)].ravel()
        return Ragged(symbols, lengths_to_offsets(counts * CHUNK_BYTES)).to_lists()

    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels_df = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    symbols = batch_udf(sample_chunks, "array<short>")("text").alias("symbols")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(sample_key.alias("lot"), "label", symbols)
        .distinct()
        .orderBy("lot", "symbols")
        .limit(max_examples)
        .toArrow()
    )
    values, offsets = Ragged.of_lists(examples["symbols"].combine_chunks())
    chunks = Ragged(values.reshape(-1, CHUNK_BYTES), offsets // CHUNK_BYTES)
    return train(chunks, examples["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if score >= 0.5, else 0).

    Existing columns with these names are replaced. Null text is scored as an empty string.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = network.probabilities(split_into_chunks(Ragged.of_texts(texts)))
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    return with_struct_fields(
        docs, batch_udf(score_batch, "score double, predicted int")("text")
    )
