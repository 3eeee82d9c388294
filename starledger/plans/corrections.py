"""Deduplicate redelivered and corrected sales, keeping the latest version of each order line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.money import money_as_double
from starledger.operators.keys import first_per_key
from starledger.operators.merging import upsert_latest
from starledger.operators.unions import union_all
from starledger.plans.measures import loaded_before, aggregate_sales
from starledger.sources.folders import read_table
from starledger.sources.schemas import ORDER_LINE_KEY, SALES
from starledger.sources.scratch import create_scratch_folder
from starledger.sources.versioned import VersionedTable


def merge_load(table: VersionedTable, load: DataFrame) -> None:
    """Upsert a batch of order lines by latest ``loaded_at``. Batches may arrive out of order."""
    upsert_latest(table, load, ORDER_LINE_KEY, "loaded_at")


def fact_upsert_latest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert sales in batches by load year, keeping the latest version of each order line.

    Writes to ``<output>/latest_sales``. An interrupted run can safely be restarted.
    """
    sales = read_table(spark, folder, SALES)
    table = VersionedTable(
        spark, f"{output or create_scratch_folder(spark)}/latest_sales"
    )
    years = sorted(
        year for (year,) in sales.select(F.year("loaded_at")).distinct().collect()
    )
    for year in years:
        # Unlike a filter on year(), a range predicate lets the scan skip files from other years.
        in_year = ~loaded_before(f"{year:04d}-01-01") & loaded_before(
            f"{year + 1:04d}-01-01"
        )
        merge_load(table, sales.where(in_year))
    return table.read() if table.version else sales


def restated_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reported sales per order month with totals from the latest order line versions.

    Reported sales include every fact row, so ``overstated_sales`` is the amount from duplicate
    and superseded rows.
    """
    order_month = F.trunc("order_date", "month")
    sales = read_table(spark, folder, SALES).withColumn("order_month", order_month)
    latest = first_per_key(sales, ORDER_LINE_KEY, F.desc("loaded_at"))
    restated = aggregate_sales(latest, "order_month").toDF(
        "order_month", "n_lines", "restated_sales"
    )
    combined = union_all([aggregate_sales(sales, "order_month"), restated])
    return (
        combined.groupBy("order_month")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]])
        .withColumn("overstated_sales", F.col("total_sales") - F.col("restated_sales"))
        .transform(money_as_double)
    )
