"""Intermediate tables in the cluster's shared checkpoint directory.

Tables written there survive executor loss, support column pruning, and have accurate size
statistics that Spark can use to decide whether to broadcast them in later joins.
"""

import tempfile
import uuid
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starledger.runtime import (
    read_with_settings,
    session_setting,
    get_shuffle_partitions,
)
from starledger.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_OPEN_COST_BYTES_KEY = "spark.sql.files.openCostInBytes"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

_current_workspace: ContextVar["Workspace | None"] = ContextVar(
    "workspace", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(
        _create_temp_folder(spark, tempfile.mkdtemp(prefix="starledger-"))
    )
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that is deleted on application exit. ``folder`` must be a new, random path."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``; it goes when the application ends."""
    return _create_temp_folder(
        spark, f"{_get_checkpoint_dir(spark)}/starledger-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, read_as: StructType | None = None, task_rows: int | None = None
) -> DataFrame:
    """Write ``rows`` to scratch space and read it back, so later steps do not recompute it.

    The files are deleted when the enclosing ``Workspace`` exits, or else on application exit.

    Args:
        task_rows: maximum rows per task when the table is read. By default Spark sizes tasks by
            compressed bytes, which are a poor indicator of in-memory size.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    path = f"{folder}/rows"
    schema = read_as or rows.schema
    if task_rows:
        rows.write.option("maxRecordsPerFile", task_rows).parquet(path)
        materialized_df = _read_file_by_file(spark, path, schema)
    else:
        rows.write.parquet(path)
        materialized_df = spark.read.schema(schema).parquet(path)
    if workspace := _current_workspace.get():
        workspace.folders[materialized_df] = folder
    return materialized_df


def _read_file_by_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with at most one file per task."""
    settings = {_OPEN_COST_BYTES_KEY: spark.conf.get(_MAX_PARTITION_BYTES_KEY)}
    return read_with_settings(
        spark, settings, lambda session: session.read.schema(schema).parquet(path)
    )


class Workspace:
    """Context manager that owns the tables materialized within it and deletes them on exit.

    Results needed after the block must be written elsewhere, collected, or passed to ``keep``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._outer = _current_workspace.get()
        self.folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        _current_workspace.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _current_workspace.set(self._outer)
        self.release(*self.folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and immediately clean up the upstream shuffle files.

        This limits a multi-step job's executor disk usage to one step at a time.
        """
        with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
            return materialize(rows)

    def store_narrow(self, rows: DataFrame) -> DataFrame:
        """Like ``store``, but avoid a tiny file per shuffle partition for keys and counts.

        Adaptive query execution coalesces partitions by size. If that is disabled, an extra
        shuffle reduces the output to one file per core.
        """
        spark = rows.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        coalesce_enabled = all(
            spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_KEYS
        )
        needs_repartition = (
            not coalesce_enabled and get_shuffle_partitions(spark) > num_cores
        )
        return self.store(rows.repartition(num_cores) if needs_repartition else rows)

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain a table after the block exits, transferring it to the parent workspace if any."""
        folder = self.folders.pop(df)
        if self._outer:
            self._outer.folders[df] = folder
        return df

    def release(self, *dfs: DataFrame) -> None:
        """Delete materialized tables that are no longer needed."""
        for df in dfs:
            fs, hadoop_path = resolve_hadoop_path(self._spark, self.folders.pop(df))
            fs.delete(hadoop_path, True)
