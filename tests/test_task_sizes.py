"""Test that CSV reads keep task size bounded as input grows and support a session checkpoint directory."""

import pytest
from pyspark.sql import functions as F

from starledger import runtime
from starledger.sources.csv_tables import read_csv, write_csv
from tests.helpers import session_settings


@pytest.mark.parametrize("n_rows", [5_000, 20_000])
def test_multiline_csv_partition_size_stays_bounded(
    spark, tmp_path, monkeypatch, n_rows
):
    monkeypatch.setattr(runtime, "_SMALL_TASK_BYTES", 10_000)
    notes_df = spark.range(n_rows, numPartitions=1).withColumn(
        "note", F.lit("first line\nlast line")
    )
    write_csv(notes_df, f"{tmp_path}/notes")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        loaded_df = read_csv(spark, f"{tmp_path}/notes", dict(notes_df.dtypes))
        result_pdf = loaded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        sorted(zip(result_pdf.id, result_pdf.note, strict=True)) == notes_df.collect()
    )
    assert result_pdf.task.value_counts().max() <= 2_000


def test_read_csv_supports_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    sql_conf = session._jsparkSession.sessionState().conf()
    sql_conf.setConfString("spark.checkpoint.dir", f"{tmp_path}/checkpoints")
    write_csv(session.range(3), f"{tmp_path}/ids")
    assert read_csv(session, f"{tmp_path}/ids", {"id": "bigint"}).count() == 3
