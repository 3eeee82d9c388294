"""Test the text jobs on generated tables: reference SQL, the CLI, and simulated executor loss."""

import threading
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from starledger.llm import jobs, jobs_sql
from starledger.llm.__main__ import JOBS, main
from starledger.sources.scratch import materialize
from tests.helpers import (
    NO_BROADCAST,
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    session_settings,
)

REFERENCE_SQL_BY_JOB = {
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.near_duplicate_links: jobs_sql.NEAR_DUPLICATE_LINKS,
}


@contextmanager
def losing_shuffle_output(spark, every: float):
    """Simulate executor loss by dropping all shuffle output up to three times."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(3):
            if not stop_event.wait(every):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql_after_shuffle_output_loss(spark, medium, job):
    with session_settings(spark, NO_BROADCAST), losing_shuffle_output(spark, every=0.7):
        assert_matches_sql(job(spark, medium), medium, REFERENCE_SQL_BY_JOB[job])


def test_shards_are_deterministic_after_shuffle_output_loss(spark, medium):
    expected = to_multiset(jobs.training_shards(spark, medium))
    rerun_df = jobs.training_shards(spark, medium)
    with losing_shuffle_output(spark, every=0.08):
        assert to_multiset(rerun_df) == expected


@pytest.mark.parametrize(
    "job", [jobs.license_scan, jobs.formatted_conversations, jobs.training_shards]
)
def test_column_expression_jobs_run_no_python_on_executors(spark, small, job):
    plan = get_physical_plan(job(spark, small))
    assert not [
        keyword for keyword in ("Python", "Arrow", "Pandas", "RDD") if keyword in plan
    ]


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("license_scan", "documents", "doc_id"),
        ("document_fingerprints", "documents", "doc_id"),
        ("formatted_conversations", "conversations", "conv_id"),
    ],
)
def test_cli_runs_job_by_name(spark, small, tmp_path, job, table, key):
    main([job, small, f"{tmp_path}/result"])
    output_df = spark.read.parquet(f"{tmp_path}/result").select(key)
    assert_matches_sql(output_df, small, f"SELECT DISTINCT {key} FROM {table}")


@pytest.fixture(scope="module")
def damaged(spark, small, tmp_path_factory) -> str:
    """Copy the tables, injecting invalid UTF-8 into every `text` column."""
    data_dir = tmp_path_factory.mktemp("damaged")
    for table in ("documents", "benchmark", "labels", "conversations"):
        df = spark.read.parquet(f"{small}/{table}.parquet")
        if "text" in df.columns:
            df = df.withColumn(
                "text", F.expr("string(x'FF20' || binary(text) || x'20E8AA')")
            )
        df.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_tolerates_invalid_utf8(spark, damaged, job):
    table = "conversations" if job is jobs.formatted_conversations else "documents"
    input_df = spark.read.parquet(f"{damaged}/{table}.parquet")
    key = input_df.columns[0]
    assert to_multiset(materialize(job(spark, damaged)).select(key)) == to_multiset(
        input_df.select(key).distinct()
    )
