"""Compute feature means and sample standard deviations, and standardise feature vectors."""

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.unions import union_all
from starledger.operators.vectors import FEATURES, FeatureSpace

SCALED_FEATURES = "scaled_features"


def fit_scaler(vectors: DataFrame) -> StandardScalerModel:
    """Fit a scaler to zero mean and unit standard deviation. Constant features scale to 0."""
    scaler = StandardScaler(withMean=True, withStd=True)
    return scaler.setInputCol(FEATURES).setOutputCol(SCALED_FEATURES).fit(vectors)


def standardise(vectors: DataFrame) -> DataFrame:
    """Fit a scaler on ``vectors`` and add its output as the array column ``scaled_features``."""
    if vectors.isEmpty():
        return vectors.withColumn(SCALED_FEATURES, vector_to_array(FEATURES))
    scaled = fit_scaler(vectors).transform(vectors)
    return scaled.withColumn(SCALED_FEATURES, vector_to_array(SCALED_FEATURES))


def slot_statistics(
    space: FeatureSpace, df: DataFrame, category_counts: DataFrame
) -> DataFrame:
    """Compute ``n_nonzero``, ``mean`` and ``std`` per slot of ``space`` without building vectors.

    Args:
        df: the rows to summarise, including the numeric feature columns.
        category_counts: ``count_categories`` output for the same rows, used for the one-hot slots.
    """
    stats = union_all(
        [_numeric_statistics(df, space.numeric), _one_hot_statistics(category_counts)]
    )
    slots = space.describe(df.sparkSession)
    join_condition = F.expr("source_column = column_name AND category <=> value")
    return (
        slots.join(stats, join_condition, "left").drop("column_name", "value").fillna(0)
    )


def _numeric_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.selectExpr(*[f"double(`{name}`) AS `{name}`" for name in columns])
        .unpivot([], None, "column_name", "number")
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("number") != 0).alias("n_nonzero"),
            F.avg("number").alias("mean"),
            F.stddev_samp("number").alias("std"),
        )
    )


def _one_hot_statistics(category_counts: DataFrame) -> DataFrame:
    total_rows = F.sum("n_rows").over(Window.partitionBy("column_name"))
    return (
        category_counts.withColumn("n_all", total_rows)
        .dropna(subset="category")
        .selectExpr(
            "column_name",
            "category AS value",
            "n_rows AS n_nonzero",
            "n_rows / n_all AS mean",
            "sqrt(n_rows / n_all * try_divide(n_all - n_rows, n_all - 1)) AS std",
        )
    )
