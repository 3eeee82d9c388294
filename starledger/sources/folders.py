"""Discover and read the raw tables in a folder, whether exported as Parquet or CSV."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starledger.functions.inference import PLAIN_NUMBER
from starledger.settings import CSV_SCHEMA, CSV_TYPES
from starledger.sources.csv_tables import read_csv, snake_case
from starledger.sources.files import list_names
from starledger.sources.schemas import COLUMN_TYPES
from starledger.sources.scratch import materialize


class TableFolder:
    """A folder of Parquet (``<table>.parquet``) or CSV (``<table>.csv`` or ``<table>``) tables.

    Each table may be a file or a folder of files, and its name may be in CamelCase. Parquet takes
    precedence if both exist. The ``CSV_TYPES`` and ``CSV_SCHEMA`` settings control CSV column types.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._paths = {
            snake_case(name): f"{folder}/{name}" for name in list_names(spark, folder)
        }

    def read(
        self,
        table: str,
        *,
        staged: bool = False,
        columns: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a raw table, optionally pruned to ``columns``. Missing columns are ignored.

        If ``staged``, CSV input is materialized now to avoid parsing it on every action.
        """

        def prune_columns(df: DataFrame) -> DataFrame:
            return (
                df if columns is None else df.drop(*set(df.columns).difference(columns))
            )

        if path := self._paths.get(f"{table}_parquet"):
            return prune_columns(self._spark.read.parquet(path))
        if path := self._paths.get(f"{table}_csv") or self._paths.get(table):
            df = prune_columns(self._read_csv(path, table))
            return materialize(df) if staged else df
        raise FileNotFoundError(
            f"Table {table} has no Parquet or CSV files in {self._folder}"
        )

    def _read_csv(self, path: str, table: str) -> DataFrame:
        overrides_ddl = CSV_TYPES.of(self._spark)
        schema_mode = CSV_SCHEMA.of(self._spark)
        fields = StructType.fromDDL(overrides_ddl) if overrides_ddl else ()
        type_overrides = {
            snake_case(field.name): field.dataType.simpleString() for field in fields
        }
        if schema_mode == "declared":
            return read_csv(
                self._spark, path, COLUMN_TYPES.get(table, {}) | type_overrides
            )
        if schema_mode == "inferred":
            # Inference now also sees codes such as '1E5', so only plain numbers count as numeric.
            return read_csv(self._spark, path, type_overrides, PLAIN_NUMBER)
        raise ValueError(
            f"{CSV_SCHEMA.key} must be 'declared' or 'inferred', not {schema_mode!r}"
        )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a single raw table from a ``TableFolder``."""
    return TableFolder(spark, folder).read(table)
