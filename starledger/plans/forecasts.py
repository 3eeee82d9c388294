"""Predict high-value customers for a year using only data available at the start of that year."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.money import money_as_double, sum_money
from starledger.operators.classifiers import LOGISTIC_THRESHOLD, fit_logistic, score
from starledger.operators.evaluation import exact_auc
from starledger.operators.labelling import exact_percentile, label_by_threshold
from starledger.operators.ordering import running_totals
from starledger.operators.star import Dimension, join_dimensions
from starledger.operators.unions import union_with_label
from starledger.operators.vectors import FeatureSpace
from starledger.plans.customers import HIGH_VALUE_PERCENTILE, fill_missing_customer_key
from starledger.plans.measures import loaded_before
from starledger.runtime import run_concurrently
from starledger.sources.parquet_tables import write_parquet
from starledger.sources.schemas import CUSTOMER, SALES
from starledger.sources.scratch import materialize, create_scratch_folder
from starledger.warehouse import Warehouse

HISTORY_FEATURES = ("past_revenue", "n_orders", "days_since_order", "yearly_income")


def build_customer_histories(warehouse: Warehouse, year: int) -> DataFrame:
    """Build ``HISTORY_FEATURES``, ``year_revenue`` and ``label`` per customer known on 1 January.

    Features use only sales both ordered and loaded before that cutoff. ``year_revenue`` covers all
    orders placed in the year, regardless of load time, and must be positive for a high-value label.
    """
    year_start = f"{year:04d}-01-01"
    cutoff = F.lit(year_start).cast("date")
    is_prior = (F.col("order_date") < cutoff) & loaded_before(year_start)
    in_year = (F.col("order_date") >= cutoff) & (
        F.col("order_date") < F.add_months(cutoff, 12)
    )
    sales = fill_missing_customer_key(warehouse.raw(SALES)).where(is_prior | in_year)
    periods = {"past": is_prior, "coming": in_year}
    per_customer = (
        sales.withColumns(
            {name: F.when(cond, sales.sales_amount) for name, cond in periods.items()}
        )
        .groupBy("customer_key")
        .agg(
            sum_money("past").alias("past_revenue"),
            F.count_distinct(F.when(is_prior, sales.sales_order_number)).alias(
                "n_orders"
            ),
            F.datediff(cutoff, F.max(F.when(is_prior, sales.order_date))).alias(
                "days_since_order"
            ),
            sum_money("coming").alias("year_revenue"),
        )
        .where("days_since_order IS NOT NULL")
    )
    income_cols = ["yearly_income"]
    joined = warehouse.enrich(
        per_customer, [CUSTOMER], income_cols, unique_key="customer_key"
    )
    histories = materialize(joined.fillna(0, income_cols))
    threshold = exact_percentile(histories, "year_revenue", HIGH_VALUE_PERCENTILE)
    label = F.when(
        F.col("year_revenue") > 0, label_by_threshold("year_revenue", threshold)
    ).otherwise(0)
    output_cols = [
        "customer_key",
        *HISTORY_FEATURES,
        "year_revenue",
        label.alias("label"),
    ]
    return money_as_double(histories.select(output_cols))


def _with_value_rank(scored: DataFrame) -> DataFrame:
    """Add ``value_rank``, the SQL rank by descending probability, without a single-task sort."""
    counts = running_totals(
        scored.groupBy("probability").count(), F.desc("probability"), ["count"]
    )
    ranks = materialize(
        counts.selectExpr("probability", "running_count - count + 1 AS value_rank")
    )
    return join_dimensions(
        scored, [Dimension("ranks", "probability", ranks, unique=True)]
    )


def next_year_value_backtest(
    spark: SparkSession, folder: str, output: str | None = None, train_year: int = 2023
) -> DataFrame:
    """Rank customers by high-value probability and backtest the model on the following year.

    The model is trained only on ``train_year`` and scores both years. The test year's ROC AUC
    is written to ``<output>/backtest_auc``.
    """
    warehouse = Warehouse.load(spark, folder, [SALES, CUSTOMER])
    years = (train_year, train_year + 1)

    def build_features(year: int) -> DataFrame:
        histories = build_customer_histories(warehouse, year)
        return FeatureSpace(HISTORY_FEATURES, {}).store(histories, histories.columns)

    train, test = run_concurrently(
        spark, [partial(build_features, year) for year in years]
    )
    model = fit_logistic(train)

    def predict(df: DataFrame) -> DataFrame:
        return materialize(score(model, df, LOGISTIC_THRESHOLD).drop("prediction"))

    def write_auc(df: DataFrame) -> None:
        write_parquet(
            exact_auc(df), f"{output or create_scratch_folder(spark)}/backtest_auc"
        )

    scored = run_concurrently(spark, [partial(predict, df) for df in (train, test)])
    rank_jobs = [partial(_with_value_rank, df) for df in scored]
    *ranked, _ = run_concurrently(spark, [*rank_jobs, partial(write_auc, scored[1])])
    return union_with_label(dict(zip(years, ranked, strict=True)), "target_year")
