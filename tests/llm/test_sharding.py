"""Test that sharding produces exact shard sizes, preserves all rows and shuffles uniformly."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starledger.llm import jobs, sharding
from starledger.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm import corpus


def assert_shards_balanced_and_contiguous(rows, n_shards: int) -> None:
    expected = sorted((i % n_shards, i // n_shards) for i in range(len(rows)))
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_communication_matrix_has_exact_marginals_above_one_billion_rows():
    source_sizes = np.array([0, 7, 3 * 10**10, 10**10 - 7])
    shard_sizes = np.array([10**10] * 4 + [0])
    matrix = communication_matrix(source_sizes, shard_sizes, np.random.default_rng(0))
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        [*source_sizes],
        [*shard_sizes],
    )


def test_communication_matrix_is_hypergeometric():
    rng = np.random.default_rng(1)
    source_sizes = np.array([3, 5, 4])
    shard_sizes = np.array([6, 4, 2])
    observed = Counter(
        communication_matrix(source_sizes, shard_sizes, rng)[1, 0] for _ in range(3000)
    )
    for count in range(6):
        probability = math.comb(6, count) * math.comb(6, 5 - count) / math.comb(12, 5)
        assert observed[count] / 3000 == pytest.approx(probability, abs=0.025)


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    rows = shuffle_into_shards(spark.range(6001), 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    ids, shards, slots = np.array(sorted(rows)).T
    assert ids.tolist() == list(range(6001))
    assert np.abs(np.corrcoef([ids, shards, slots]) - np.eye(3)).max() < 0.05
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(1 / 7, abs=0.02)
    assert {*shuffle_into_shards(spark.range(6001).repartition(5), 7).collect()} == {
        *rows
    }
    assert (
        len({*shuffle_into_shards(spark.range(6001), 7, seed=1).collect()} & {*rows})
        < 10
    )


@pytest.mark.parametrize("n_shards", [3, 50, 100])
def test_sort_buckets_stay_small_when_matrix_size_limits_source_count(
    spark, monkeypatch, n_shards
):
    plan_buckets = sharding._pile_plans
    recorded_sizes = []

    def plan_buckets_spy(bucket_sizes, matrix):
        recorded_sizes.append(bucket_sizes)
        return plan_buckets(bucket_sizes, matrix)

    monkeypatch.setattr(sharding, "_MAX_MATRIX_CELLS", 100)
    monkeypatch.setattr(sharding, "_pile_plans", plan_buckets_spy)
    rows = shuffle_into_shards(spark.range(6001), n_shards).collect()
    (bucket_sizes,) = recorded_sizes
    assert len(bucket_sizes) == 100 // n_shards and bucket_sizes.max() < 50
    assert_shards_balanced_and_contiguous(rows, n_shards)
    ids, shards, slots = np.array(sorted(rows)).T
    assert ids.tolist() == list(range(6001))
    assert np.abs(np.corrcoef([ids, shards, slots]) - np.eye(3)).max() < 0.05


@pytest.mark.parametrize("n_shards", [1, 8, 1000])
def test_preserves_edge_case_and_duplicate_rows(spark, n_shards):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (7, "long " * 200_000),
        *[(None, None), (1, "a")] * 150,
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "shard", "source"
    )
    actual = shuffle_into_shards(
        docs.withColumn("tags", F.expr("map(1, 2)")), n_shards
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert_shards_balanced_and_contiguous(actual, n_shards)
    corpus.assert_conflicting_columns_preserved(actual)


def test_duplicate_rows_get_distinct_shuffle_keys(spark):
    df = spark.range(900).select(F.least("id", F.lit(600)))
    assert (
        sharding._with_shuffle_keys(df, 0, max_copies=10)
        .select("lot")
        .distinct()
        .count()
        == 900
    )


def test_output_is_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    write_shards(spark.range(500), f"{tmp_path}/shards", 3)
    assert_shards_balanced_and_contiguous(
        spark.read.parquet(f"{tmp_path}/shards").collect(), 3
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(corpus.create_documents_df(spark, []), 4).collect() == []


def test_every_document_is_assigned_to_a_shard(spark, small):
    texts = dict(jobs.read_documents(spark, small).select("doc_id", "text").collect())
    rows = jobs.training_shards(spark, small).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 16 for doc_id, text in texts.items()
    }
