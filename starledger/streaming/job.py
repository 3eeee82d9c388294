"""Base class for streaming jobs: source setup, checkpointing and replay handling."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.star import Dimension, store_flattened
from starledger.runtime import create_literal_df
from starledger.sources.schemas import COLUMN_TYPES, SALES, to_ddl
from starledger.sources.scratch import Workspace
from starledger.sources.versioned import VersionedTable
from starledger.warehouse import Warehouse

Lookups = tuple[Sequence[Dimension], Collection[str]]


class StreamJob(ABC):
    """Apply each micro-batch of a stream to the tables in ``output``, using static dimensions.

    Spark tracks progress in ``<output>/checkpoint``, and after an interruption it replays the last
    batch with the same ID. ``process`` is idempotent, so no row is lost or counted twice when a
    batch is replayed.
    """

    source_table = SALES
    source_columns: tuple[str, ...] = ("*",)

    def __init__(self, warehouse: Warehouse, output: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.output = output
        self._tables: dict[str, VersionedTable] = {}
        self.dimensions = store_flattened(
            COLUMN_TYPES[self.source_table], *self.lookups()
        )

    def lookups(self) -> Lookups:
        """Return the dimensions to join to each micro-batch and the attributes needed from them.

        They are read once per run and reused across batches as ``dimensions``.
        """
        return [], []

    def source_schema(self) -> str:
        """Return the source table's DDL schema, or the declared schema if the table is missing."""
        try:
            return self.warehouse.raw(self.source_table).schema.toNullable().toDDL()
        except FileNotFoundError:
            return to_ddl(COLUMN_TYPES[self.source_table])

    def arrivals(self, landing_path: str, **options: object) -> DataFrame:
        """Stream Parquet files from ``landing_path`` using ``source_schema``.

        ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
        """
        reader = self.spark.readStream.schema(self.source_schema())
        return reader.options(**options).parquet(landing_path)

    def empty_batch(self) -> DataFrame:
        """Create an empty batch, used to derive the empty result before any batch has run."""
        return create_literal_df(self.spark, [], self.source_schema()).select(
            *self.source_columns
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume with a trigger ``interval`` ('5 minutes'), or else ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Workspace(self.spark):
                self.process(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Spark cannot prune columns through foreachBatch, so select them up front.
        writer = stream_df.select(*self.source_columns).writeStream.trigger(**trigger)
        writer = writer.foreachBatch(process_batch)
        return writer.start(checkpointLocation=f"{self.output}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the ``result``."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far, which is empty before the first batch."""

    def table(self, name: str) -> VersionedTable:
        """Return the named versioned table, for batches that depend on or overwrite stored data."""
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, f"{self.output}/{name}")
        return self._tables[name]

    def batch_path(self, table: str, batch_id: int) -> str:
        """Return the batch's own partition path in ``table``, which a replay overwrites."""
        return f"{self.output}/{table}/batch={batch_id}"
