"""Streaming jobs that aggregate each micro-batch and add the result to running totals."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import MONEY_TYPE, money_as_double
from starledger.operators.labelling import exact_percentile
from starledger.operators.profiling import null_cells
from starledger.operators.star import flag_matches
from starledger.operators.totals import add_totals, read_totals
from starledger.plans import reports
from starledger.plans.customers import (
    HIGH_VALUE_PERCENTILE,
    REVENUE,
    CustomerValues,
    revenue_per_customer,
)
from starledger.runtime import create_literal_df
from starledger.sources.schemas import PRODUCT
from starledger.streaming.job import Lookups, StreamJob
from starledger.warehouse import FACT_KEYS


class RunningTotals(StreamJob):
    """Maintain running sums of ``batch_totals`` per ``key`` in the table ``<output>/totals``."""

    key: tuple[str, ...]

    @abstractmethod
    def batch_totals(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch to one row per key. Non-key columns must be additive across batches."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        add_totals(
            self.table("totals"), self.batch_totals(batch_df), self.key, batch_id
        )

    def totals(self) -> DataFrame:
        """Return the exact totals of all batches processed so far."""
        if not self.table("totals").version:
            return self.batch_totals(self.empty_batch())
        return read_totals(self.table("totals"), self.key)

    def result(self) -> DataFrame:
        return money_as_double(self.totals())


class QualityMonitor(RunningTotals):
    """Maintain daily counts of nulls and of foreign keys missing from the raw dimensions."""

    key = ("load_date",)

    def lookups(self) -> Lookups:
        return self.warehouse.dimensions(FACT_KEYS, cleaned=False), []

    def batch_totals(self, batch_df: DataFrame) -> DataFrame:
        flags = {
            dimension.name.removeprefix("dim_"): dimension
            for dimension in self.dimensions
        }
        projected_df = batch_df.select(
            F.to_date("loaded_at").alias("load_date"),
            null_cells(batch_df.columns).alias("nulls"),
            *FACT_KEYS.values(),
        )
        orphan_counts = [
            F.count_if(~F.col(flag)).alias(f"orphan_{flag}") for flag in flags
        ]
        return (
            flag_matches(projected_df, flags)
            .groupBy("load_date")
            .agg(
                F.count("*").alias("n_rows"),
                F.sum("nulls").alias("n_missing"),
                *orphan_counts,
            )
        )


class SalesByIncomeRegion(RunningTotals):
    """Incrementally update the report of sales by yearly income and region."""

    key = reports.INCOME_REGION
    source_columns = ("customer_key", "sales_amount")

    def lookups(self) -> Lookups:
        return reports.regional_dimensions(self.warehouse), self.key

    def batch_totals(self, batch_df: DataFrame) -> DataFrame:
        return reports.income_region_totals(batch_df, self.dimensions)


class TopProductPerRegion(RunningTotals):
    """Maintain each region's best-selling product in ``<output>/leaders``.

    Totals are stored for all products because a return can move any other product into first place.
    """

    key = reports.PRODUCT_REGION
    source_columns = ("product_key", "customer_key", "sales_amount")

    def lookups(self) -> Lookups:
        return reports.regional_dimensions(self.warehouse, PRODUCT), self.key

    def batch_totals(self, batch_df: DataFrame) -> DataFrame:
        return reports.product_region_totals(batch_df, self.dimensions)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self.table("leaders").replace(self._leaders())

    def result(self) -> DataFrame:
        leaders_table = self.table("leaders")
        return money_as_double(
            leaders_table.read() if leaders_table.version else self._leaders()
        )

    def _leaders(self) -> DataFrame:
        return reports.best_sellers(self.totals()).drop("n_rows")


class CustomerLabels(RunningTotals):
    """Maintain each customer's revenue and high-value label.

    The exact threshold is recomputed after every batch and stored in ``<output>/threshold``. Labels
    are derived at read time, so a threshold change relabels all customers without a rewrite.
    """

    key = ("customer_key",)
    source_columns = ("customer_key", "sales_amount")

    def batch_totals(self, batch_df: DataFrame) -> DataFrame:
        return revenue_per_customer(batch_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        threshold = exact_percentile(self.totals(), REVENUE, HIGH_VALUE_PERCENTILE)
        self.table("threshold").replace(
            create_literal_df(self.spark, [[threshold]], f"value {MONEY_TYPE}")
        )

    def result(self) -> DataFrame:
        threshold_table = self.table("threshold")
        threshold = (
            threshold_table.read().first().value if threshold_table.version else None
        )
        return money_as_double(CustomerValues(self.totals(), threshold).labelled())
