"""Streaming jobs that append rows to a table."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.merging import append_new_keys
from starledger.operators.unions import union_all
from starledger.plans import deliveries
from starledger.plans.exports import EXPORT_COLUMNS, reporting_rows
from starledger.plans.scoring import load_or_fit_scorecard, score_sales
from starledger.sources.parquet_tables import read_stored, write_parquet
from starledger.sources.schemas import (
    COLUMN_TYPES,
    DELIVERED_LINES,
    DELIVERY_KEY,
    DIMENSIONS,
    SALES,
)
from starledger.streaming.job import Lookups, StreamJob
from starledger.warehouse import BOTH_BRANCHES, Warehouse


class CsvIngest(StreamJob):
    """Append valid CSV records to a typed table and quarantine the invalid ones."""

    source_table = DELIVERED_LINES

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries.load_lines(batch_df, self.batch_path("deliveries", batch_id))

    def result(self) -> DataFrame:
        path = f"{self.output}/deliveries"
        valid_df = deliveries.read_loaded_sales(self.spark, path).withColumn(
            "status", F.lit("good")
        )
        return union_all(
            [valid_df, deliveries.read_quarantine(self.spark, path)]
        ).select(
            *deliveries.LINEAGE_COLUMNS, "status", *deliveries.SALES_FIELDS, "raw_line"
        )


class AppendStreamJob(StreamJob):
    """Append the output of ``rows_for`` to ``<output>/<table_name>`` for each micro-batch."""

    table_name: str

    @abstractmethod
    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into output rows. Must not depend on any other batch."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        write_parquet(
            self.rows_for(batch_df), self.batch_path(self.table_name, batch_id)
        )

    def result(self) -> DataFrame:
        schema = self.rows_for(self.empty_batch()).schema.toNullable().toDDL()
        return read_stored(self.spark, f"{self.output}/{self.table_name}", schema).drop(
            "batch"
        )


class FactExport(AppendStreamJob):
    """Enrich incoming sales with product, category and country for the reporting table."""

    table_name = "reporting_sales"
    source_columns = tuple(
        name for name in EXPORT_COLUMNS if name in COLUMN_TYPES[SALES]
    )

    def lookups(self) -> Lookups:
        return self.warehouse.dimensions(BOTH_BRANCHES), EXPORT_COLUMNS

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        return reporting_rows(batch_df, self.dimensions)


class ScoreSales(AppendStreamJob):
    """Score incoming sales by how likely they are to come from a high-value customer.

    The model is loaded from ``<output>/model``. If missing, it is fitted on the warehouse's fact
    table and saved before the stream starts, so a restarted stream scores with the same model.
    """

    table_name = "scored_sales"

    def __init__(self, warehouse: Warehouse, output: str):
        self.scorecard = load_or_fit_scorecard(warehouse, f"{output}/model")
        super().__init__(warehouse, output)

    def lookups(self) -> Lookups:
        feature_space = self.scorecard.space
        return self.warehouse.dimensions(DIMENSIONS), [
            *feature_space.numeric,
            *feature_space.categories,
        ]

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        return score_sales(batch_df, self.dimensions, self.scorecard)


class DistinctFact(StreamJob):
    """Deduplicate incoming fact rows, dropping exact duplicates no matter how late they arrive."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new_keys(
            f"{self.output}/distinct_sales",
            batch_df,
            DELIVERY_KEY,
            "loaded_at",
            batch_id,
        )

    def result(self) -> DataFrame:
        sales_df = read_stored(
            self.spark, f"{self.output}/distinct_sales", self.source_schema()
        )
        return sales_df.drop("month", "batch")
