"""Backfill the stored wide fact table with late-arriving dimension rows."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.parsing import parse_date
from starledger.operators.keys import flag_candidate_matches
from starledger.operators.merging import month_number
from starledger.operators.star import flag_matches
from starledger.plans.measures import get_key_columns, loaded_before
from starledger.runtime import small_tasks
from starledger.sources.schemas import (
    CATEGORY_NAME,
    COUNTRY,
    CUSTOMER,
    DIMENSIONS,
    GEOGRAPHY,
    PRODUCT,
    PRODUCT_NAME,
    SALES,
)
from starledger.sources.scratch import Workspace, create_scratch_folder
from starledger.sources.versioned import VersionedTable
from starledger.warehouse import Warehouse

_LOAD_MONTH = month_number("loaded_at")

_REPAIR_FLAGS = {
    PRODUCT: "product_repaired",
    CUSTOMER: "customer_repaired",
    GEOGRAPHY: "geography_repaired",
}
_OUTPUT_COLUMNS = (
    *("product_key", "customer_key", "sales_amount"),
    *(PRODUCT_NAME, CATEGORY_NAME, "list_price"),
    *("gender", "yearly_income", "city", COUNTRY),
)


def _join_and_commit(
    table: VersionedTable,
    warehouse: Warehouse,
    sales: DataFrame,
    replacing: Collection[int] = (),
    carried: DataFrame | None = None,
) -> None:
    """Join ``sales`` to the dimensions and commit the result without repartitioning.

    Only narrow rows are shuffled. Shuffling again after the join would produce fewer files, but
    move several times the stored table's size. Small tasks keep the sort by month in memory.
    """
    with small_tasks(warehouse.spark, sales):
        enriched = warehouse.enrich(sales, DIMENSIONS)
        table.commit(enriched, _LOAD_MONTH, replacing, carried=carried, rebalance=False)


def initialize_wide_fact(table: VersionedTable, warehouse: Warehouse) -> None:
    """Write the wide fact table, partitioned by load month, unless it is already initialized."""
    if not table.version:
        _join_and_commit(table, warehouse, warehouse.clean(SALES))


def repair_wide_fact(
    table: VersionedTable, warehouse: Warehouse, late_rows: Mapping[str, DataFrame]
) -> None:
    """Re-enrich the stored sales affected by the raw dimension rows in ``late_rows``.

    The dimensions in ``warehouse`` must include those rows. Sales are selected with Bloom filters
    on the new keys, since false positives are harmless. Only their month partitions are rewritten,
    in a single commit, and unaffected sales in those partitions are copied without a shuffle.
    """
    late_dimensions = Warehouse(warehouse.spark, late_rows.__getitem__).dimensions(
        late_rows
    )
    flags = [f"_reached_by_{dimension.name}" for dimension in late_dimensions]
    is_affected = F.expr(" OR ".join(["false", *flags]))

    def flag_affected(df: DataFrame) -> DataFrame:
        for flag, dimension in zip(flags, late_dimensions, strict=True):
            df = flag_candidate_matches(df, dimension.rows.select(dimension.key), flag)
        return df

    with Workspace(warehouse.spark) as workspace:
        fact_cols = warehouse.clean(SALES).columns
        sales = workspace.store(
            flag_affected(table.read()).where(is_affected).select(fact_cols)
        )
        if months := {
            month for (month,) in sales.selectExpr(_LOAD_MONTH).distinct().collect()
        }:
            unaffected_sales = (
                flag_affected(table.read(months)).where(~is_affected).drop(*flags)
            )
            _join_and_commit(table, warehouse, sales, months, unaffected_sales)


def late_dimension_repair(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_from: str = "2020-12-01",
    first_purchase_from: str = "2024-01-01",
) -> DataFrame:
    """Backfill late product, geography and customer rows and flag the affected sales.

    Product and geography rows are late if loaded on or after ``loaded_from``; customers are late
    if their first purchase is on or after ``first_purchase_from``. If ``<output>/wide_fact`` does
    not exist, it is first built without the late rows.
    """
    warehouse = Warehouse.load(spark, folder)
    first_purchase = parse_date(F.col("date_first_purchase"))
    is_late: dict[str, Column] = {
        PRODUCT: ~loaded_before(loaded_from),
        CUSTOMER: first_purchase >= F.lit(first_purchase_from).cast("date"),
        GEOGRAPHY: ~loaded_before(loaded_from),
    }

    def read_without_late_rows(name: str) -> DataFrame:
        return warehouse.raw(name).where(
            ~is_late.get(name, F.lit(False)).eqNullSafe(True)
        )

    table = VersionedTable(spark, f"{output or create_scratch_folder(spark)}/wide_fact")
    initialize_wide_fact(table, Warehouse(spark, read_without_late_rows))
    late_rows = {
        name: warehouse.raw(name).where(condition)
        for name, condition in is_late.items()
    }
    repair_wide_fact(table, warehouse, late_rows)

    late_dimensions = Warehouse(spark, late_rows.__getitem__).dimensions(late_rows)
    sales = table.read().select(
        *get_key_columns(warehouse.raw(SALES)), *_OUTPUT_COLUMNS, "geography_key"
    )
    flags = {_REPAIR_FLAGS[dimension.name]: dimension for dimension in late_dimensions}
    return flag_matches(sales, flags).drop("geography_key")
