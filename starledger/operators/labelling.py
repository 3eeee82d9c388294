"""Derive binary labels from a percentile threshold, and class weights to balance them."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.ordering import Number, RankedValues


def exact_percentile(
    df: DataFrame, value_col: str, quantile: Fraction
) -> Number | None:
    """Return the nearest-rank percentile (rank ``ceil(quantile * n)``), or None if no values."""
    values = RankedValues(df, F.col(value_col))
    return (
        values.at(max(1, math.ceil(quantile * values.count))) if values.count else None
    )


def approx_percentile(
    df: DataFrame, value_col: str, quantile: Fraction, rank_error: float
) -> float | None:
    """Approximate the ``quantile`` to within ``rank_error``, using a single-pass sketch."""
    estimates = df.approxQuantile(value_col, [float(quantile)], rank_error)
    return estimates[0] if estimates else None


def label_by_threshold(value_col: str, threshold: Number | None) -> Column:
    """Return label 1 if the value is at least the threshold, else 0."""
    return F.when(F.col(value_col) >= F.lit(threshold), 1).otherwise(0)


def class_balance(members: DataFrame, row_count_col: str) -> DataFrame:
    """Return the member count, row count and inverse-frequency class weight per ``label``."""
    class_counts = members.groupBy("label").agg(
        F.count("*").alias("n_members"), F.sum(row_count_col).alias("n_rows")
    )
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    return class_counts.withColumn("class_weight", total_rows / F.col("n_rows"))


def class_weight(members: DataFrame, row_count_col: str) -> Column:
    """Return the inverse-frequency weight of each row's ``label``, as in ``class_balance``."""
    weights = dict(
        class_balance(members, row_count_col).select("label", "class_weight").collect()
    )
    return (
        F.when(F.col("label") == 1, weights.get(1))
        .otherwise(weights.get(0))
        .cast("double")
    )
