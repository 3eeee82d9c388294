"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place deletes before it writes, so a job that fails in between loses rows.
Here an update writes new folders and then adds a small commit file that lists the table's folders.
Until that file exists, both readers and restarted jobs see the previous version.
"""

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.runtime import create_literal_df
from starledger.sources.files import (
    list_names,
    resolve_hadoop_path,
    publish_text,
    read_text,
)

_PARTITION_COLUMN = "table_partition"


class VersionedTable:
    """The table in ``folder``, as of its latest commit. Supports one writer at a time.

    Rows are stored in numbered partitions, so an update rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._written: set[str] = set()
        names = list_names(spark, f"{folder}/commits")
        if commits := [name for name in names if name.endswith(".json")]:
            self._state = json.loads(
                read_text(spark, f"{folder}/commits/{commits[-1]}")
            )
        else:
            self._state = {"version": 0, "batch_id": -1, "partitions": {}}

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def partitions(self) -> dict[int, list[str]]:
        """The folders that make up each partition, relative to the table root."""
        return {
            int(partition_id): folders
            for partition_id, folders in self._state["partitions"].items()
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed. Batch IDs increase monotonically."""
        return batch_id <= self._state["batch_id"]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if not self.version:
            raise FileNotFoundError(f"Nothing has been committed to {self._folder}")
        paths = [
            f"{self._folder}/{folder}"
            for partition_id, folders in self.partitions.items()
            if partitions is None or partition_id in partitions
            for folder in folders
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._state["schema"])
        return self._spark.read.schema(self._state["schema"]).parquet(*paths)

    def commit(
        self,
        rows: DataFrame,
        partition: str | int,
        replacing: Collection[int] = (),
        batch_id: int | None = None,
        carried: DataFrame | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Atomically drop the partitions in ``replacing`` and append ``rows``.

        Args:
            partition: a partition ID for all rows, or a SQL expression that gives each row a
                non-null integer ID. The expression must be the same in every commit.
            batch_id: ID of the micro-batch being committed, used by ``has_batch``.
            carried: rows to retain from the replaced partitions. They are copied without a shuffle.
            rebalance: whether to shuffle ``rows`` into fewer files. Otherwise each task writes one
                file per partition that it has rows for.
        """
        partition_spec = (
            partition
            if isinstance(partition, str)
            else "the numbers that its writer gives"
        )
        if self.version and partition_spec != self._state["partition"]:
            raise ValueError(f"{self._folder} is divided by {self._state['partition']}")
        partitions = {
            key: folders
            for key, folders in self.partitions.items()
            if key not in replacing
        }
        for partition_id, folder in self._write(
            rows, str(partition), carried, rebalance
        ).items():
            partitions[partition_id] = [*partitions.get(partition_id, []), folder]
        state = {
            "version": self.version + 1,
            "batch_id": self._state["batch_id"] if batch_id is None else batch_id,
            "schema": rows.schema.toNullable().toDDL(),
            "partition": partition_spec,
            "partitions": partitions,
        }
        commit_file = f"{self._folder}/commits/{state['version']:012d}.json"
        publish_text(self._spark, commit_file, json.dumps(state))
        previous_folders = self._live_folders()
        self._state = state
        self._remove_own_folders(keep=previous_folders | self._live_folders())

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows`` as a single partition."""
        self.commit(rows, 0, replacing=self.partitions)

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the latest commit, for a retention job to delete.

        An instance only cleans up its own writes, so folders from earlier runs are left in place.
        """
        all_folders = {
            f"data/{write_id}/{name}"
            for write_id in list_names(self._spark, f"{self._folder}/data")
            for name in self._partition_names(f"data/{write_id}")
        }
        return [
            f"{self._folder}/{folder}"
            for folder in sorted(all_folders - self._live_folders())
        ]

    def _write(
        self,
        rows: DataFrame,
        partition: str,
        carried: DataFrame | None,
        rebalance: bool,
    ) -> dict[int, str]:
        """Write to a new folder. Rebalancing merges small files and splits skewed partitions."""
        write_folder = f"data/{uuid.uuid4().hex}"
        output_df = rows.withColumn(_PARTITION_COLUMN, F.expr(partition))
        if rebalance:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if carried is not None:
            output_df = output_df.unionByName(
                carried.withColumn(_PARTITION_COLUMN, F.expr(partition))
            )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._folder}/{write_folder}"
        )
        folders = {
            int(name.partition("=")[2]): f"{write_folder}/{name}"
            for name in self._partition_names(write_folder)
        }
        self._written.update(folders.values())
        return folders

    def _partition_names(self, write_folder: str) -> list[str]:
        names = list_names(self._spark, f"{self._folder}/{write_folder}")
        return [name for name in names if name.startswith(f"{_PARTITION_COLUMN}=")]

    def _live_folders(self) -> set[str]:
        return {folder for folders in self.partitions.values() for folder in folders}

    def _remove_own_folders(self, keep: set[str]) -> None:
        """Delete superseded folders written by this instance, except those readers may still use."""
        for folder in self._written - keep:
            fs, hadoop_path = resolve_hadoop_path(
                self._spark, f"{self._folder}/{folder}"
            )
            fs.delete(hadoop_path, True)
        self._written &= keep
