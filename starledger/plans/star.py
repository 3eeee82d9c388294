"""Build and profile the wide fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.cleaning import column_kind
from starledger.operators.profiling import nulls_after_join
from starledger.operators.star import flatten, shared_column_conflicts
from starledger.runtime import create_literal_df
from starledger.sources.schemas import DIMENSIONS, SALES
from starledger.warehouse import CUSTOMER_BRANCH, PRODUCT_BRANCH, Warehouse


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten product, subcategory and category into one row per cleaned product."""
    return flatten(Warehouse.open(spark, folder).dimensions(PRODUCT_BRANCH))


def customer_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Left join cleaned customers to geography, keeping customers with no match."""
    return flatten(Warehouse.open(spark, folder).dimensions(CUSTOMER_BRANCH))


def star_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide fact table by joining the product, customer, geography and date dimensions."""
    return Warehouse.open(spark, folder).wide_fact()


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the wide fact table's shape and each column's data type and null count."""
    warehouse = Warehouse.load(spark, folder)
    sales = warehouse.clean(SALES)
    dtypes = warehouse.wide_fact_columns()
    columns = [
        (name, data_type, column_kind(data_type)) for name, data_type in dtypes.items()
    ]
    return (
        create_literal_df(
            spark, columns, "column_name string, data_type string, kind string"
        )
        .join(nulls_after_join(sales, warehouse.dimensions(DIMENSIONS)), "column_name")
        .withColumn("n_rows", F.lit(sales.count()).cast("bigint"))
        .withColumn("n_columns", F.lit(len(columns)))
    )


def duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate column names in the star join and conflicts hidden by keeping the first."""
    warehouse = Warehouse.open(spark, folder)
    return shared_column_conflicts(
        SALES, warehouse.clean(SALES), warehouse.dimensions(DIMENSIONS)
    )
