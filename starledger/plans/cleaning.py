"""Clean the dimension and fact tables, and report on the rows that are dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.cleaning import cleaning_outcome
from starledger.operators.profiling import shape
from starledger.operators.star import flag_matches
from starledger.operators.unions import union_with_label
from starledger.runtime import run_concurrently
from starledger.sources.parquet_tables import write_parquet
from starledger.sources.schemas import (
    CUSTOMER,
    DATE,
    DIMENSION_KEYS,
    DIMENSIONS,
    GEOGRAPHY,
    PRODUCT,
    SALES,
    STAR_TABLES,
)
from starledger.sources.scratch import create_scratch_folder
from starledger.warehouse import CLEANING_RULES, Warehouse

_VALID_FLAGS = {
    PRODUCT: "product_valid",
    CUSTOMER: "customer_valid",
    DATE: "date_valid",
}


def clean_product(spark: SparkSession, folder: str) -> DataFrame:
    """Clean products: drop those without a subcategory, and cast and zero-fill the measures."""
    return Warehouse.open(spark, folder).clean(PRODUCT)


def clean_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers: drop the unknown member, parse dates and expand gender codes."""
    return Warehouse.open(spark, folder).clean(CUSTOMER)


def clean_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Clean geography: replace zero placeholders with nulls and drop the unknown member."""
    return Warehouse.open(spark, folder).clean(GEOGRAPHY)


def clean_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all seven cleaned tables and return row, column and null counts for each.

    Tables are written to ``<output>/clean/<table>.parquet``, overwriting any previous run.
    """
    warehouse = Warehouse.open(spark, folder)
    output = output or create_scratch_folder(spark)

    def write_and_profile(table: str) -> DataFrame:
        cleaned = write_parquet(
            warehouse.clean(table), f"{output}/clean/{table}.parquet"
        )
        rows_in = F.lit(warehouse.raw(table).count()).cast("bigint")
        return shape(cleaned).select(
            rows_in.alias("rows_in"),
            F.col("n_rows").alias("rows_out"),
            "n_columns",
            "null_cells",
        )

    summaries = run_concurrently(
        spark, [partial(write_and_profile, table) for table in STAR_TABLES]
    )
    return union_with_label(
        dict(zip(STAR_TABLES, summaries, strict=True)), "table_name"
    )


def drop_unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dimension member's cleaning outcome: kept, or the reason it is dropped."""
    outcomes = {
        table: df.groupBy(
            DIMENSION_KEYS[table], cleaning_outcome(CLEANING_RULES[table])
        )
        .count()
        .toDF("member_key", "outcome", "n_rows")
        for table, df in Warehouse.open(spark, folder).raw_tables(DIMENSIONS).items()
    }
    return union_with_label(outcomes, "table_name").select(
        "table_name", "member_key", "n_rows", "outcome"
    )


def fact_clean_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Keep all fact rows and flag which of the three foreign keys match a cleaned dimension."""
    warehouse = Warehouse.open(spark, folder)
    flags = {_VALID_FLAGS[dim.name]: dim for dim in warehouse.dimensions(_VALID_FLAGS)}
    return flag_matches(warehouse.clean(SALES), flags)


def fact_clean_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the fact rows whose product, customer and order date keys are all valid."""
    flags = _VALID_FLAGS.values()
    return fact_clean_keep(spark, folder).where(" AND ".join(flags)).drop(*flags)
