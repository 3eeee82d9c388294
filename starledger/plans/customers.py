"""Customer revenue, high-value labels, and train/test splits grouped by customer.

Every customer key in the fact table counts as a customer, even if it has no match in the
dimension. Sales with a null key are assigned to the unknown member (key 0).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.money import money_as_double, sum_money
from starledger.operators import labelling
from starledger.operators.cleaning import UNKNOWN_MEMBER
from starledger.operators.ordering import Number
from starledger.operators.splitting import (
    SEED,
    TEST,
    TRAIN,
    check_split,
    exact_split,
    stable_split,
)
from starledger.operators.star import Dimension, join_dimensions
from starledger.operators.unions import union_with_label
from starledger.plans.measures import NEW_SALES_FROM, get_key_columns, loaded_before
from starledger.plans.reports import INCOME_REGION, regional_dimensions
from starledger.runtime import run_concurrently
from starledger.sources.folders import read_table
from starledger.sources.parquet_tables import write_parquet
from starledger.sources.schemas import SALES
from starledger.sources.scratch import materialize, create_scratch_folder
from starledger.warehouse import Warehouse

REVENUE = "total_customer_revenue"

# Customers at or above this revenue percentile are high-value.
HIGH_VALUE_PERCENTILE = Fraction(7, 10)


def fill_missing_customer_key(sales: DataFrame) -> DataFrame:
    """Replace null customer keys with the unknown member key."""
    return sales.fillna(UNKNOWN_MEMBER, ["customer_key"])


def revenue_per_customer(sales: DataFrame) -> DataFrame:
    """Aggregate the row count (``n_rows``) and exact revenue, net of returns, per customer."""
    return (
        fill_missing_customer_key(sales)
        .groupBy("customer_key")
        .agg(F.count("*").alias("n_rows"), sum_money("sales_amount").alias(REVENUE))
    )


@dataclass(frozen=True)
class CustomerValues:
    """Materialized revenue per customer and the high-value revenue threshold."""

    revenue: DataFrame
    threshold: Number | None

    @classmethod
    def exact(cls, sales: DataFrame) -> "CustomerValues":
        """Build from sales using an exact, non-interpolated percentile as the threshold."""
        return cls.of_revenue(revenue_per_customer(sales))

    @classmethod
    def of_revenue(cls, revenue: DataFrame) -> "CustomerValues":
        """Build from the output of ``revenue_per_customer``, using an exact threshold."""
        revenue = materialize(revenue)
        return cls(
            revenue, labelling.exact_percentile(revenue, REVENUE, HIGH_VALUE_PERCENTILE)
        )

    @classmethod
    def approximate(
        cls, sales: DataFrame, rank_error: float = 0.005
    ) -> "CustomerValues":
        """Build with a threshold from a quantile sketch, with rank error at most ``rank_error``."""
        revenue = materialize(money_as_double(revenue_per_customer(sales)))
        threshold = labelling.approx_percentile(
            revenue, REVENUE, HIGH_VALUE_PERCENTILE, rank_error
        )
        return cls(revenue, threshold)

    def labelled(self) -> DataFrame:
        """Add ``label`` to the revenue table. Revenue at or above the threshold is high-value."""
        return self.revenue.withColumn(
            "label", labelling.label_by_threshold(REVENUE, self.threshold)
        )

    def label_table(self) -> DataFrame:
        """Return each customer's revenue, ``threshold`` and ``label`` for reporting."""
        labelled = self.labelled().withColumn(
            "threshold", F.lit(self.threshold).cast("double")
        )
        return money_as_double(
            labelled.select("customer_key", REVENUE, "threshold", "label")
        )

    def label_dimension(self) -> Dimension:
        """Return the labels as a dimension keyed by ``customer_key``."""
        labels = self.labelled().select("customer_key", "label")
        return Dimension("labels", "customer_key", labels, unique=True)

    def draw_sides(self, seed: int = SEED) -> Column:
        """Return a column mapping ``customer_key`` to 'train' or 'test' using ``exact_split``."""
        return exact_split(self.revenue, "customer_key", seed=seed)

    def summary(self) -> DataFrame:
        """Return the threshold with total and high-value customer counts; empty if no customers."""
        counts = self.labelled().agg(
            F.count("*").alias("n_customers"),
            F.lit(self.threshold).cast("double").alias("threshold"),
            F.sum("label").alias("n_high_value"),
        )
        return counts.where("n_customers > 0")


def labelled_sales(sales: DataFrame, customers: CustomerValues) -> DataFrame:
    """Join each sale to its customer's ``label``."""
    return join_dimensions(
        fill_missing_customer_key(sales), [customers.label_dimension()]
    )


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total revenue per customer."""
    return money_as_double(revenue_per_customer(read_table(spark, folder, SALES)))


def revenue_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the high-value threshold as the exact 70th percentile of customer revenue."""
    return CustomerValues.exact(read_table(spark, folder, SALES)).summary()


def revenue_threshold_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 70th percentile of customer revenue with a quantile sketch."""
    return CustomerValues.approximate(read_table(spark, folder, SALES)).summary()


def label_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Label the top 30 percent of customers by revenue as high-value."""
    return CustomerValues.exact(read_table(spark, folder, SALES)).label_table()


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class distribution of sales and the weights that offset class imbalance."""
    customers = CustomerValues.exact(read_table(spark, folder, SALES))
    balance = labelling.class_balance(customers.labelled(), "n_rows")
    return balance.withColumnRenamed("n_members", "n_customers")


def label_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sale its customer's label and an inverse-frequency class weight."""
    sales = read_table(spark, folder, SALES)
    customers = CustomerValues.exact(sales)
    weight = labelling.class_weight(customers.labelled(), "n_rows").alias(
        "class_weight"
    )
    labelled = labelled_sales(sales, customers)
    return labelled.select(*get_key_columns(sales), "customer_key", "label", weight)


def high_value_by_income_region(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate total and high-value customer counts and revenue by income and region."""
    warehouse = Warehouse.open(spark, folder)
    customers = CustomerValues.exact(warehouse.raw(SALES)).labelled()
    dimensions = regional_dimensions(warehouse)
    return (
        join_dimensions(customers, dimensions, INCOME_REGION, unique_key="customer_key")
        .dropna(subset=INCOME_REGION)
        .groupBy(*INCOME_REGION)
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("label").alias("n_high_value"),
            F.sum(REVENUE).alias("total_revenue"),
            F.expr(f"sum(if(label = 1, {REVENUE}, 0))").alias("high_value_revenue"),
        )
        .transform(money_as_double)
    )


def split_assignment(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Assign exactly 80 percent of customers to the train split and the rest to the test split."""
    sales = fill_missing_customer_key(read_table(spark, folder, SALES))
    customers = materialize(
        sales.groupBy("customer_key").agg(F.count("*").alias("n_rows"))
    )
    return customers.withColumn(
        "split", exact_split(customers, "customer_key", seed=seed)
    )


def split_balance(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Report counts and the largest customer's share of rows for each split and class.

    Metrics are computed over sales rows, so one large customer in the test split can dominate them.
    """
    customers = CustomerValues.exact(read_table(spark, folder, SALES))
    return (
        customers.labelled()
        .groupBy(customers.draw_sides(seed).alias("split"), "label")
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("n_rows").alias("n_rows"),
            (F.max("n_rows") / F.sum("n_rows")).alias("largest_customer_share"),
        )
    )


def split_assignment_stable(
    spark: SparkSession, folder: str, new_from: str = NEW_SALES_FROM, seed: int = SEED
) -> DataFrame:
    """Split customers approximately 80/20, keeping assignments stable as new sales arrive.

    ``split_before`` holds the split of customers with sales loaded before ``new_from``.
    """
    split_col = stable_split("customer_key", seed=seed)
    return (
        fill_missing_customer_key(read_table(spark, folder, SALES))
        .groupBy("customer_key")
        .agg(F.bool_or(loaded_before(new_from)).alias("seen_before"))
        .withColumns(
            {
                "split": split_col,
                "split_before": F.when(F.col("seen_before"), split_col),
            }
        )
    )


def split_rows(
    spark: SparkSession, folder: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write labelled sales to train and test tables with no customer overlap.

    Validates ``<output>/train_sales`` and ``<output>/test_sales`` and returns their union.
    """
    output = output or create_scratch_folder(spark)
    fact = read_table(spark, folder, SALES)
    sales = fact.select(*get_key_columns(fact), "customer_key", "sales_amount")
    customers = CustomerValues.exact(sales)
    split_col = customers.draw_sides(seed)

    def write_split(name: str) -> DataFrame:
        split_sales = (
            fill_missing_customer_key(sales)
            .where(split_col == name)
            .fillna(0, ["sales_amount"])
        )
        return write_parquet(
            labelled_sales(split_sales, customers), f"{output}/{name}_sales"
        )

    train, test, n_rows = run_concurrently(
        spark, [partial(write_split, TRAIN), partial(write_split, TEST), sales.count]
    )
    check_split(train, test, "customer_key", n_rows)
    return union_with_label({TRAIN: train, TEST: test}, "split").select(
        *train.columns, "split"
    )
