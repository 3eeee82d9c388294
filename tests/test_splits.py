"""Train/test splits are grouped by customer, correctly sized, and random but reproducible."""

import math
from collections import Counter

import pytest

from starledger.operators.splitting import (
    check_split,
    exact_folds,
    exact_split,
    stable_split,
)
from starledger.plans import customers, customers_sql
from starledger.plans.measures_sql import DELIVERY_KEY_COLUMNS
from tests.helpers import to_multiset, run_sql, fetch_sql_rows


def collect_split_assignments(df) -> dict:
    return dict(df.select("customer_key", "split").collect())


@pytest.mark.parametrize("count", [0, 1, 2, 5, 99, 1000])
def test_exact_split_train_size_is_80_percent_rounded_down(spark, count):
    df = spark.range(count)
    assert df.where(exact_split(df, "id") == "train").count() == count * 4 // 5


def test_exact_split_depends_on_seed_not_row_order_or_partitioning(spark):
    def collect_train_keys(df, seed):
        return to_multiset(df.where(exact_split(df, "id", seed=seed) == "train"))

    df = spark.range(500)
    reversed_df = spark.range(499, -1, -1).repartition(7)
    assert (
        collect_train_keys(df, 1)
        == collect_train_keys(reversed_df, 1)
        != collect_train_keys(df, 2)
    )


@pytest.mark.parametrize("count", [0, 3, 5, 104])
def test_fold_sizes_differ_by_at_most_one(spark, count):
    df = spark.range(count)
    fold_counts = to_multiset(df.select(exact_folds(df, "id", 5)))
    sizes = [fold_counts[(fold,)] for fold in range(1, 6)]
    assert sum(sizes) == count and max(sizes) - min(sizes) <= 1


def test_stable_split_preserves_assignments_when_keys_are_added(spark):
    before, after = (
        to_multiset(spark.range(n).select("id", stable_split("id"))) for n in (300, 900)
    )
    assert before < after


@pytest.mark.parametrize(
    "job", [customers.split_assignment, customers.split_assignment_stable]
)
def test_split_is_not_biased_by_key_row_count_or_revenue(spark, medium, job):
    revenue_df = run_sql(medium, customers_sql.CUSTOMER_REVENUE).to_pandas()
    splits = collect_split_assignments(job(spark, medium))
    assert splits.keys() == set(revenue_df.customer_key)
    for column in revenue_df.columns:
        lower_half = revenue_df.nsmallest(len(revenue_df) // 2, column).customer_key
        train_fraction = (lower_half.map(splits) == "train").mean()
        assert abs(train_fraction - 0.8) <= 2 / math.sqrt(len(lower_half))


def test_only_existing_customers_have_previous_split(spark, small):
    query = """SELECT DISTINCT coalesce(customer_key, 0) FROM fact_internet_sales
                 WHERE loaded_at < '2024-01-01'"""
    existing_keys = {key for (key,) in fetch_sql_rows(small, query)}
    for row in customers.split_assignment_stable(spark, small).collect():
        assert row.seen_before == (row.customer_key in existing_keys)
        assert row.split_before == (row.split if row.seen_before else None)


def test_each_sale_is_written_to_its_customers_split(spark, awkward, tmp_path):
    splits = collect_split_assignments(customers.split_assignment(spark, awkward))
    query = f"""SELECT {DELIVERY_KEY_COLUMNS}, c.customer_key, coalesce(sales_amount, 0), label
                FROM fact_internet_sales AS f JOIN ({customers_sql.LABEL_CUSTOMERS}) AS c
                ON coalesce(f.customer_key, 0) = c.customer_key"""
    expected = [(*row, splits[row[3]]) for row in fetch_sql_rows(awkward, query)]
    assert to_multiset(customers.split_rows(spark, awkward, str(tmp_path))) == Counter(
        expected
    )
    written_rows = to_multiset(spark.read.parquet(f"{tmp_path}/test_sales"))
    assert written_rows == Counter(row[:-1] for row in expected if row[-1] == "test")


def test_split_balance_aggregates_by_split_and_label(spark, awkward):
    df = run_sql(awkward, customers_sql.LABELLED_REVENUE).to_pandas()
    df["split"] = df.customer_key.map(
        collect_split_assignments(customers.split_assignment(spark, awkward))
    )
    expected = [
        (*group, len(row_counts), row_counts.sum(), row_counts.max() / row_counts.sum())
        for group, row_counts in df.groupby(["split", "label"]).n_rows
    ]
    assert sorted(customers.split_balance(spark, awkward).collect()) == expected


@pytest.mark.parametrize(
    ("first_test_key", "message"), [(4, "both sides"), (6, "9 rows")]
)
def test_check_split_rejects_overlapping_keys_or_missing_rows(
    spark, first_test_key, message
):
    with pytest.raises(ValueError, match=message):
        check_split(spark.range(5), spark.range(first_test_key, 10), "id", n_rows=10)
