"""Binary classification metrics over rows with a ``label`` of 0 or 1 and a non-null score.

Every metric aggregates to counts first, so a heavily skewed score collapses to a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.ordering import running_totals

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def predict(score: str, threshold: float) -> Column:
    """Return 1 if the score exceeds the threshold, else 0."""
    return (F.col(score) > threshold).cast("int")


def confusion_counts(cases: DataFrame) -> DataFrame:
    """Aggregate ``label`` and ``prediction`` into one row of ``tn``, ``fp``, ``fn`` and ``tp``."""
    return cases.selectExpr(
        *[
            f"count_if(label = {label} AND prediction = {prediction}) AS {cell}"
            for cell, (label, prediction) in CONFUSION_CELLS.items()
        ]
    )


def to_confusion_matrix(counts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Reshape each row of confusion counts into two matrix rows, one per actual ``label``."""
    matrix = "stack(2, 0, tn, fp, 1, fn, tp) AS (label, predicted_0, predicted_1)"
    return counts.selectExpr(*passthrough_columns, matrix)


def confusion_matrix(cases: DataFrame) -> DataFrame:
    """Return one row per actual ``label``, with ``predicted_0`` and ``predicted_1`` counts."""
    return to_confusion_matrix(confusion_counts(cases))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))


def _class_metrics() -> dict[str, tuple[Column, Column, Column]]:
    """Build per-class and weighted support, precision and recall from the confusion counts."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    negatives, positives = tn + fp, fn + tp
    total = negatives + positives
    precision_0 = _safe_divide(tn, tn + fn)
    precision_1 = _safe_divide(tp, tp + fp)
    weighted_precision = _safe_divide(
        precision_0 * negatives + precision_1 * positives, total
    )
    return {
        "label_0": (negatives, precision_0, _safe_divide(tn, negatives)),
        "label_1": (positives, precision_1, _safe_divide(tp, positives)),
        "weighted": (total, weighted_precision, _safe_divide(tn + tp, total)),
    }


def precision_recall(cases: DataFrame) -> DataFrame:
    """Compute per-class and support-weighted precision and recall. Division by zero yields 0."""
    metrics = _class_metrics()
    cells = [
        cell for name, values in metrics.items() for cell in (F.lit(name), *values)
    ]
    metrics_df = confusion_counts(cases).select(F.stack(F.lit(len(metrics)), *cells))
    return metrics_df.toDF("class_name", "support", "precision_value", "recall_value")


def with_weighted_metrics(counts: DataFrame) -> DataFrame:
    """Add ``weighted_precision`` and ``weighted_recall`` to rows of confusion counts."""
    _, precision, recall = _class_metrics()["weighted"]
    return counts.withColumns(
        {"weighted_precision": precision, "weighted_recall": recall}
    )


def threshold_sweep(
    cases: DataFrame,
    score: str = "probability",
    percents: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute confusion counts and weighted metrics for every threshold in a single pass."""
    threshold_structs = [
        f"""named_struct(
            'threshold_percent', {percent},
            'fp', count_if(label = 0 AND `{score}` > {percent} / 100),
            'tp', count_if(label = 1 AND `{score}` > {percent} / 100))"""
        for percent in percents
    ]
    counts = (
        cases.selectExpr(
            *_CLASS_COUNTS, f"array({', '.join(threshold_structs)}) AS above"
        )
        .selectExpr("negative", "positive", "inline(above)")
        .selectExpr(
            "threshold_percent",
            "negative - fp AS tn",
            "fp",
            "positive - tp AS fn",
            "tp",
        )
    )
    return with_weighted_metrics(counts)


_CLASSES = ["negative", "positive"]
_CLASS_COUNTS = [
    f"count_if(label = {label}) AS {name}" for label, name in enumerate(_CLASSES)
]


def _counts_by_threshold(cases: DataFrame, score: str) -> DataFrame:
    """Count each class per distinct score, with running (highest score first) and grand totals."""
    counts = cases.groupBy(F.col(score).alias("score")).agg(*map(F.expr, _CLASS_COUNTS))
    return running_totals(counts, F.desc("score"), _CLASSES)


def roc_curve(cases: DataFrame, score: str = "probability") -> DataFrame:
    """Return one ROC point per distinct ``score``, with counts and rates at or above that score."""
    return _counts_by_threshold(cases, score).selectExpr(
        "score",
        "running_positive AS tp",
        "running_negative AS fp",
        "try_divide(running_positive, total_positive) AS tpr",
        "try_divide(running_negative, total_negative) AS fpr",
    )


# For each negative, count the higher-scoring positives plus half of the tied ones. The
# products are doubles because the number of pairs can overflow a 64-bit integer.
_AUC_EXPR = """try_divide(sum(negative * (running_positive - positive / 2)),
                      double(sum(positive)) * sum(negative)) AS auc"""


def exact_auc(cases: DataFrame, score: str = "probability") -> DataFrame:
    """Return one row with ``n_positive``, ``n_negative`` and the exact ROC AUC.

    The AUC is the fraction of positive-negative pairs that the scores rank correctly, with ties
    counting as half. It is null if either class is empty.
    """
    return _counts_by_threshold(cases, score).selectExpr(
        "zeroifnull(sum(positive)) AS n_positive",
        "zeroifnull(sum(negative)) AS n_negative",
        _AUC_EXPR,
    )


def approx_auc(
    cases: DataFrame,
    score: str = "probability",
    n_points: int = 500,
    n_shards: int = 64,
) -> DataFrame:
    """Approximate ``exact_auc`` within ``1.5 / n_points`` in one pass, shuffling only sketches.

    Each class's scores are summarised by evenly spaced quantiles. This shifts its CDF by at most
    ``0.5 / n_points``, plus a sketch error of half that, and the AUC error is bounded by the sum
    over both classes. Sketches are merged in ``n_shards`` groups per class, so no single task has
    to merge the sketches of every partition; the final window then processes at most
    ``2 * n_shards * n_points`` rows.
    """
    levels = ", ".join(f"{(point + 0.5) / n_points}D" for point in range(n_points))
    quantiles = F.expr(f"percentile_approx(`{score}`, array({levels}), {4 * n_points})")
    summaries = (
        cases.withColumn("shard", F.spark_partition_id() % n_shards)
        .groupBy("label", "shard")
        .agg(quantiles.alias("quantiles"), *map(F.expr, _CLASS_COUNTS))
    )
    points = (
        summaries.select(F.explode("quantiles").alias("score"), *_CLASSES)
        .groupBy("score")
        .agg(*[F.sum(name).alias(name) for name in _CLASSES])
        .withColumn(
            "running_positive", F.sum("positive").over(Window.orderBy(F.desc("score")))
        )
    )
    return points.selectExpr(
        f"zeroifnull(sum(positive)) div {n_points} AS n_positive",
        f"zeroifnull(sum(negative)) div {n_points} AS n_negative",
        _AUC_EXPR,
    )
