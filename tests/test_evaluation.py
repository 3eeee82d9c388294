"""Test classification metrics against brute-force calculations and MLlib's evaluators."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from starledger.operators import evaluation
from starledger.runtime import create_literal_df
from tests.helpers import compute_confusion_matrix, compute_pairwise_auc

rng = np.random.default_rng(5)
LABELS = rng.integers(0, 2, 3000)
_CONTINUOUS_SCORES = np.clip(rng.normal(0.4 + 0.15 * LABELS, 0.2), 0, 1)
SCORES = {
    "spread": _CONTINUOUS_SCORES,
    "coarse": _CONTINUOUS_SCORES.round(1),
    "a third at the threshold": np.where(
        rng.random(3000) < 1 / 3, 0.45, _CONTINUOUS_SCORES
    ),
    "all equal": np.zeros(3000),
}


def create_predictions_df(spark, labels, scores):
    pairs = zip(map(int, labels), map(float, scores), strict=True)
    df = create_literal_df(spark, pairs, "label int, probability double")
    return df.withColumn("prediction", evaluation.predict("probability", 0.45))


@pytest.fixture(params=SCORES)
def scores(request):
    return SCORES[request.param]


@pytest.fixture
def cases(spark, scores):
    return create_predictions_df(spark, LABELS, scores)


@pytest.mark.parametrize(
    ("measure", "error"),
    [(evaluation.exact_auc, 1e-12), (evaluation.approx_auc, 0.003)],
)
def test_auc_matches_pairwise_reference(cases, scores, measure, error):
    expected = pytest.approx(compute_pairwise_auc(LABELS, scores), abs=error)
    assert measure(cases).first() == (sum(LABELS), sum(1 - LABELS), expected)


@pytest.mark.parametrize("measure", [evaluation.exact_auc, evaluation.approx_auc])
@pytest.mark.parametrize("labels", [[], [1, 1], [0]])
def test_auc_is_null_without_both_classes(spark, measure, labels):
    actual = measure(create_predictions_df(spark, labels, labels)).collect()
    assert actual == [(labels.count(1), labels.count(0), None)]


def test_roc_curve_has_one_point_per_threshold(cases, scores):
    expected = []
    for threshold in np.unique(scores):
        tn, fp, fn, tp = compute_confusion_matrix(LABELS, scores >= threshold)
        expected.append((threshold, tp, fp, tp / (tp + fn), fp / (fp + tn)))
    assert sorted(evaluation.roc_curve(cases).collect()) == expected


def test_confusion_matrix_treats_score_at_threshold_as_negative(cases, scores):
    tn, fp, fn, tp = compute_confusion_matrix(LABELS, scores > 0.45)
    assert evaluation.confusion_matrix(cases).collect() == [(0, tn, fp), (1, fn, tp)]


def test_threshold_sweep_returns_confusion_counts_per_threshold(cases, scores):
    expected = [
        (percent, *compute_confusion_matrix(LABELS, scores > percent / 100))
        for percent in range(5, 100, 5)
    ]
    assert [row[:5] for row in evaluation.threshold_sweep(cases).collect()] == expected


def test_metrics_match_mllib(cases):
    mllib_df = cases.selectExpr(
        "label", "probability AS rawPrediction", "double(prediction)"
    )
    weighted_row = (
        evaluation.precision_recall(cases).where("class_name = 'weighted'").first()
    )
    sweep_row = evaluation.threshold_sweep(cases, percents=[45]).first()
    for metric in ("precision", "recall"):
        evaluator = MulticlassClassificationEvaluator(
            metricName=f"weighted{metric.title()}"
        )
        expected = pytest.approx(evaluator.evaluate(mllib_df))
        assert (
            weighted_row[f"{metric}_value"]
            == sweep_row[f"weighted_{metric}"]
            == expected
        )
    expected_auc = BinaryClassificationEvaluator(numBins=0).evaluate(mllib_df)
    assert evaluation.exact_auc(cases).first().auc == pytest.approx(expected_auc)


def test_missing_class_has_zero_precision_and_recall(spark):
    actual = evaluation.precision_recall(
        create_predictions_df(spark, [1, 1], [0.9, 0.1])
    ).collect()
    assert actual == [
        ("label_0", 0, 0, 0),
        ("label_1", 2, 1, 0.5),
        ("weighted", 2, 1, 0.5),
    ]
