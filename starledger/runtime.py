"""Spark session helpers for concurrent actions, size estimates and literals."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# Below this input size, task startup overhead outweighs the gain in parallelism.
_MIN_TASK_BYTES = 128 * 2**10

_SMALL_TASK_BYTES = 16 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]], at_most: int | None = None
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's workspace, job group and scheduler pool, so cancellation works.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the DataFrame from ``read``, with its file scan partitioned according to ``settings``.

    Spark partitions a scan using the settings of the session that opened the files. Reading in a
    cloned session keeps the overrides from affecting concurrent reads in other threads.
    """
    # Unlike a new session, a clone also inherits settings that cannot be changed at runtime.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    view_name = f"starledger_{uuid.uuid4().hex}"
    read(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on file sizes, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    # The JVM SQLConf returns the threshold as a number; ``spark.conf`` returns a string.
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Use small scan and shuffle partitions for actions whose memory use far exceeds their input.

    Within the block, the shuffle partition count scales with ``inputs`` to keep task size bounded.
    Session settings that already produce smaller partitions are preserved.
    """
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_small_task_partitions(*inputs)
    )
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    for name in (
        _MAX_PARTITION_BYTES_KEY,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        settings[name] = _get_small_task_bytes(spark, name)
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, str(value)))
        yield


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the DataFrame from ``read``, using the ``small_tasks`` split size for every scan."""
    return read_with_settings(
        spark,
        {
            _MAX_PARTITION_BYTES_KEY: str(
                _get_small_task_bytes(spark, _MAX_PARTITION_BYTES_KEY)
            )
        },
        read,
    )


def estimate_small_task_partitions(*inputs: DataFrame) -> int:
    """Estimate the number of shuffle partitions needed to process ``inputs`` in small tasks."""
    return 2 * sum(map(_get_source_bytes, inputs)) // _SMALL_TASK_BYTES


def _get_small_task_bytes(spark: SparkSession, setting: str) -> int:
    """Return the small task size in bytes, or the value of ``setting`` if that is smaller."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size = spark.conf.get(setting, None)
    return min(parse_bytes(size), _SMALL_TASK_BYTES) if size else _SMALL_TASK_BYTES


def _get_source_bytes(rows: DataFrame) -> int:
    """Sum the known source sizes of ``rows``. Unlike plan estimates, this ignores joins."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < default_size)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few splits to parallelize expensive per-row work.

    A table large enough to keep half the cores busy is returned unchanged, without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(rows)
    num_splits = 1 + size // _MIN_SPLIT_BYTES
    num_tasks = min(num_cores, size // _MIN_TASK_BYTES)
    return rows.repartition(num_tasks) if num_tasks >= 2 * num_splits else rows


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string; ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
