"""The sales warehouse: raw tables, cleaning rules and star schema joins.

fact -> product -> subcategory -> category
fact -> customer -> geography
fact -> date
"""

from collections.abc import Callable, Collection
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.parsing import parse_date, parse_integer, parse_number
from starledger.operators.cleaning import CleaningConfig, clean
from starledger.operators.star import Dimension, join_dimensions
from starledger.runtime import run_concurrently
from starledger.sources.folders import TableFolder
from starledger.sources.schemas import (
    CATEGORY,
    CUSTOMER,
    DATE,
    DIMENSION_KEYS,
    DIMENSIONS,
    GEOGRAPHY,
    PRODUCT,
    SALES,
    STAR_TABLES,
    SUBCATEGORY,
)

PRODUCT_BRANCH = (PRODUCT, SUBCATEGORY, CATEGORY)
CUSTOMER_BRANCH = (CUSTOMER, GEOGRAPHY)
BOTH_BRANCHES = (*PRODUCT_BRANCH, *CUSTOMER_BRANCH)

# The fact table's foreign key column for each dimension it references directly.
FACT_KEYS = {PRODUCT: "product_key", CUSTOMER: "customer_key", DATE: "order_date_key"}

_STRING_TYPED_MEASURES = ("standard_cost", "list_price", "weight", "dealer_price")

CLEANING_RULES = {
    SALES: CleaningConfig(unused=("carrier_tracking_number", "customer_po_number")),
    PRODUCT: CleaningConfig(
        placeholders=("NULL",),
        parsers={
            "product_subcategory_key": parse_integer,
            **dict.fromkeys(_STRING_TYPED_MEASURES, parse_number),
        },
        zero_filled=(*_STRING_TYPED_MEASURES, "safety_stock_level", "reorder_point"),
        member_key="product_subcategory_key",
    ),
    SUBCATEGORY: CleaningConfig(member_key="product_subcategory_key"),
    CATEGORY: CleaningConfig(member_key="product_category_key"),
    CUSTOMER: CleaningConfig(
        placeholders=("NULL",),
        parsers={"birth_date": parse_date, "date_first_purchase": parse_date},
        recodes={"gender": {"M": "Male", "F": "Female"}},
        member_key="customer_key",
    ),
    GEOGRAPHY: CleaningConfig(placeholders=("0", 0), member_key="geography_key"),
    DATE: CleaningConfig(member_key="date_key"),
}


class Warehouse:
    """Provide access to a warehouse's tables, opening each lazily on first use.

    ``read_table`` returns the raw DataFrame for a table name, so any source can be used. For
    example, ``Warehouse(spark, spark.table)`` reads from the catalog.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_table
        self._opened_in = copy_context()
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> "Warehouse":
        """Open a warehouse of Parquet or CSV tables in ``warehouse_dir``; see ``TableFolder``."""
        return cls(spark, TableFolder(spark, warehouse_dir).read)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        warehouse_dir: str,
        tables: Collection[str] = STAR_TABLES,
        columns: Collection[str] | None = None,
    ) -> "Warehouse":
        """Open a warehouse and stage ``tables`` for repeated reads, so CSV is parsed only once.

        If ``columns`` is given, all other columns are pruned.
        """
        read_table = partial(
            TableFolder(spark, warehouse_dir).read, staged=True, columns=columns
        )
        warehouse = cls(spark, read_table)
        warehouse.raw_tables(tables)
        return warehouse

    def raw(self, table: str) -> DataFrame:
        """Return a source table without any cleaning."""
        if table not in self._raw:
            # Data staged by the read belongs to the warehouse's workspace, not the first caller's.
            self._raw[table] = self._opened_in.copy().run(self._read, table)
        return self._raw[table]

    def raw_tables(self, tables: Collection[str]) -> dict[str, DataFrame]:
        """Return raw tables by name, opening them concurrently because file listing is slow."""
        unopened = [table for table in tables if table not in self._raw]
        run_concurrently(self.spark, [partial(self.raw, table) for table in unopened])
        return {table: self._raw[table] for table in tables}

    def clean(self, table: str) -> DataFrame:
        """Return a table with its ``CLEANING_RULES`` applied."""
        if table not in self._clean:
            self._clean[table] = clean(self.raw(table), CLEANING_RULES[table])
        return self._clean[table]

    def dimensions(
        self, tables: Collection[str], *, cleaned: bool = True
    ) -> list[Dimension]:
        """Return a ``Dimension`` for each table, with its key column renamed to the join key."""
        dimensions = []
        for table, raw_df in self.raw_tables(tables).items():
            primary_key = DIMENSION_KEYS[table]
            join_key = FACT_KEYS.get(table, primary_key)
            df = self.clean(table) if cleaned else raw_df
            dimensions.append(
                Dimension(table, join_key, df.withColumnRenamed(primary_key, join_key))
            )
        return dimensions

    def enrich(
        self,
        df: DataFrame,
        tables: Collection[str],
        attributes: Collection[str] | None = None,
        *,
        unique_key: str | None = None,
    ) -> DataFrame:
        """Join columns from the cleaned ``tables`` onto ``df``; see ``join_dimensions``."""
        return join_dimensions(
            df, self.dimensions(tables), attributes, unique_key=unique_key
        )

    def wide_fact(self) -> DataFrame:
        """Return the fact table denormalised with all columns of its cleaned dimensions."""
        return self.enrich(self.clean(SALES), DIMENSIONS)

    def wide_fact_columns(self) -> dict[str, str]:
        """Return the column names and types of ``wide_fact``, using only the table schemas."""
        columns = dict(self.clean(SALES).dtypes)
        for dimension in self.dimensions(DIMENSIONS):
            for name, data_type in dimension.rows.dtypes:
                columns.setdefault(name, data_type)
        return columns
