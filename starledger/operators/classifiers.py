"""Fit and apply logistic regression and boosted trees on stored ``FeatureSpace`` vectors.

Training data must include a ``label`` column.
"""

from operator import itemgetter

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession

from starledger.operators.boosting import Boosting, boost
from starledger.operators.evaluation import predict
from starledger.operators.splitting import SEED
from starledger.operators.vectors import FEATURES, TREE_FEATURES, VECTOR_COLUMNS
from starledger.sources.scratch import create_scratch_folder

# Default hyperparameters and decision thresholds. Probabilities above the threshold predict 1.
LOGISTIC_SETTINGS = {"maxIter": 100, "regParam": 0.05, "elasticNetParam": 0.0}
LOGISTIC_THRESHOLD = 0.45
BOOSTING_SETTINGS = {"maxIter": 50, "maxDepth": 5, "stepSize": 0.1, "maxBins": 32}
BOOSTING_THRESHOLD = 0.5


def fit_logistic(train: DataFrame, **settings) -> LogisticRegressionModel:
    """Fit an L2-regularised logistic regression, standardising the features on ``train``.

    Unlike a separate scaler stage, the estimator's built-in standardisation needs no extra pass
    and keeps the vectors sparse. ``settings`` are MLlib parameters, such as ``weightCol``.
    """
    estimator = LogisticRegression(
        featuresCol=FEATURES, family="binomial", standardization=True
    )
    return estimator.setParams(**LOGISTIC_SETTINGS | settings).fit(
        _require_non_empty(train)
    )


def fit_boosted_trees(train: DataFrame, **settings) -> GBTClassificationModel:
    """Fit gradient-boosted trees with log loss on the unscaled features.

    ``settings`` accepts MLlib's ``featuresCol``, ``seed`` and the keys of ``BOOSTING_SETTINGS``.
    """
    return run_boosting(train, **settings).model


def run_boosting(train: DataFrame, **settings) -> Boosting:
    """Like ``fit_boosted_trees``, but also return the training loss."""
    defaults = {"featuresCol": TREE_FEATURES, "seed": SEED} | BOOSTING_SETTINGS
    if unknown := settings.keys() - defaults.keys():
        raise TypeError(f"Boosted trees have no settings {sorted(unknown)}")
    get_params = itemgetter(
        "featuresCol", "maxIter", "maxDepth", "stepSize", "maxBins", "seed"
    )
    return boost(_require_non_empty(train), *get_params(defaults | settings))


def _require_non_empty(train: DataFrame) -> DataFrame:
    if train.isEmpty():
        raise ValueError("There are no examples to learn from")
    return train


def score(model: Model, examples: DataFrame, threshold: float) -> DataFrame:
    """Add the ``probability`` of label 1 and a ``prediction``, and drop the feature vectors."""
    passthrough_columns = [
        name for name in examples.columns if name not in VECTOR_COLUMNS
    ]
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.transform(examples).select(*passthrough_columns, probability)
    return scored_df.withColumn("prediction", predict("probability", threshold))


def log_loss_by_trees(
    model: GBTClassificationModel, examples: DataFrame
) -> list[float]:
    """Compute the mean log loss after each boosting iteration, in one pass over the examples."""
    # MLlib reports the deviance, which is twice the log loss.
    return [deviance / 2 for deviance in model.evaluateEachIteration(examples)]


def tree_splits(spark: SparkSession, model: GBTClassificationModel) -> list[Row]:
    """Return each split's feature index (``slot``), ``threshold`` and count-weighted ``gain``.

    Splits are read from the saved model because MLlib does not expose tree nodes to Python.
    """
    path = f"{create_scratch_folder(spark)}/model"
    model.save(path)
    nodes = (
        spark.read.parquet(f"{path}/data").select("nodeData.*").where("leftChild >= 0")
    )
    return nodes.selectExpr(
        "split.featureIndex AS slot",
        "split.leftCategoriesOrThreshold[0] AS threshold",
        "gain * rawCount AS gain",
    ).collect()
