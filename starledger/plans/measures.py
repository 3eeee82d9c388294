"""Shared expressions and aggregations over the sales fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import MONEY_TYPE, sum_money
from starledger.sources.schemas import DELIVERY_KEY

# Default load-date cutoff between historical and newly loaded sales.
NEW_SALES_FROM = "2024-01-01"


def get_key_columns(sales: DataFrame) -> list[str]:
    """Return the available ``DELIVERY_KEY`` columns. Plain exports have no load timestamp."""
    return [name for name in DELIVERY_KEY if name in sales.columns]


def aggregate_sales(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``n_rows`` and exact ``total_sales`` by key, including duplicates and corrections."""
    total = sum_money("sales_amount").alias("total_sales")
    return sales.groupBy(*keys).agg(F.count("*").alias("n_rows"), total)


def build_rollup_measures() -> list[Column]:
    """Build expressions that sum the ``aggregate_sales`` measures, or give 0 for an empty group."""
    return [
        F.expr("zeroifnull(sum(n_rows)) AS n_rows"),
        F.expr(f"CAST(zeroifnull(sum(total_sales)) AS {MONEY_TYPE}) AS total_sales"),
    ]


def roll_up_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up the output of ``aggregate_sales`` to a coarser grain."""
    return totals.groupBy(*keys).agg(*build_rollup_measures())


def loaded_before(cutoff: str) -> Column:
    """Return a predicate for rows loaded before ``cutoff``, an ISO date or timestamp."""
    return F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
