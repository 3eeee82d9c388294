"""Train, apply and compare classifiers that identify sales to high-value customers."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import encoding, evaluation
from starledger.operators.classifiers import (
    BOOSTING_THRESHOLD,
    LOGISTIC_THRESHOLD,
    fit_boosted_trees,
    fit_logistic,
    log_loss_by_trees,
    run_boosting,
    score,
    tree_splits,
)
from starledger.operators.labelling import class_weight
from starledger.operators.splitting import SEED, TRAIN, exact_folds
from starledger.operators.star import join_dimensions
from starledger.operators.unions import union_with_label
from starledger.operators.vectors import FEATURES, TREE_FEATURES, FeatureSpace
from starledger.plans.customers import CustomerValues
from starledger.plans.experiment import Experiment
from starledger.plans.features import Examples, get_categorical_columns
from starledger.runtime import run_concurrently, create_literal_df
from starledger.sources.schemas import SALES
from starledger.sources.scratch import Workspace, materialize
from starledger.warehouse import CUSTOMER_BRANCH, Warehouse


def model_metrics(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Compare logistic regression and boosted trees on the same customer-disjoint split."""
    with Workspace(spark):
        return Experiment.prepare(Warehouse.load(spark, folder), seed).compare()


def model_metrics_leak_free(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Compare both classifiers with keys excluded from the features and no test set leakage."""
    with Workspace(spark):
        experiment = Experiment.prepare_leak_free(Warehouse.load(spark, folder), seed)
        metrics = experiment.compare()
    kinds = [slot.kind for slot in experiment.examples.space.slots()]
    slot_counts = {
        f"n_{kind}_slots": F.lit(kinds.count(kind)) for kind in ("numeric", "one_hot")
    }
    return metrics.withColumns(slot_counts)


def lr_predict(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Fit logistic regression on the training customers' sales and score all sales."""
    experiment = Experiment.prepare(Warehouse.load(spark, folder), seed, [FEATURES])
    return score(
        fit_logistic(experiment.train), experiment.both_sides, LOGISTIC_THRESHOLD
    )


def lr_weighted_predict(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Fit logistic regression with balanced class weights and score all sales."""
    experiment = Experiment.prepare(Warehouse.load(spark, folder), seed, [FEATURES])
    weight = class_weight(experiment.examples.customers.labelled(), "n_rows")
    weighted = experiment.vectors.withColumns(
        {"class_weight": weight, "split": experiment.side}
    )
    model = fit_logistic(
        weighted.where(F.col("split") == TRAIN), weightCol="class_weight"
    )
    return score(model, weighted, LOGISTIC_THRESHOLD)


def lr_threshold_sweep(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Compare logistic regression decision thresholds on the test customers' sales."""
    experiment = Experiment.prepare(Warehouse.load(spark, folder), seed, [FEATURES])
    scored = score(fit_logistic(experiment.train), experiment.test, LOGISTIC_THRESHOLD)
    return evaluation.threshold_sweep(scored, "probability")


def lr_cross_validation(
    spark: SparkSession,
    folder: str,
    n_folds: int = 5,
    seed: int = SEED,
    parallelism: int = 1,
) -> DataFrame:
    """Return out-of-fold logistic regression predictions, with folds grouped by customer.

    ``parallelism`` models are fitted concurrently. Each caches its own training data, so increase
    it only if the executors have enough memory for that many copies.
    """
    examples = Examples.learn(Warehouse.load(spark, folder))
    assign_folds = partial(
        exact_folds, examples.customers.revenue, "customer_key", n_folds, seed
    )
    fold, vectors = run_concurrently(spark, [assign_folds, examples.store])

    def score_fold(fold_id: int) -> DataFrame:
        model = fit_logistic(vectors.where(fold != fold_id))
        return score(model, vectors.where(fold == fold_id), LOGISTIC_THRESHOLD)

    fold_ids = range(1, n_folds + 1)
    scored = run_concurrently(
        spark, [partial(score_fold, i) for i in fold_ids], parallelism
    )
    by_fold = union_with_label(dict(zip(fold_ids, scored, strict=True)), "fold")
    return by_fold.select(*examples.header, "fold", "probability", "prediction")


def _build_gbt_experiment(spark: SparkSession, folder: str, seed: int) -> Experiment:
    """Prepare the train/test split and feature vectors shared by all boosted tree jobs."""
    return Experiment.prepare(Warehouse.load(spark, folder), seed, [TREE_FEATURES])


def gbt_predict(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Fit gradient-boosted trees on the training customers' sales and score all sales."""
    experiment = _build_gbt_experiment(spark, folder, seed)
    return score(
        fit_boosted_trees(experiment.train), experiment.both_sides, BOOSTING_THRESHOLD
    )


def gbt_loss_by_round(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Report training and test log loss per boosting round and flag the lowest test loss."""
    with Workspace(spark):
        experiment = _build_gbt_experiment(spark, folder, seed)
        boosting = run_boosting(experiment.train)
        eval_test = partial(log_loss_by_trees, boosting.model, experiment.test)
        train_losses, test_losses = run_concurrently(
            spark, [boosting.train_log_losses, eval_test]
        )
    best_index = test_losses.index(min(test_losses))
    rows = [
        (i + 1, loss, test_losses[i], i == best_index)
        for i, loss in enumerate(train_losses)
    ]
    schema = "n_trees int, train_log_loss double, test_log_loss double, is_best boolean"
    return create_literal_df(spark, rows, schema)


def gbt_feature_importance(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Return each feature's share of the total GBT gain. A high-ranking key indicates leakage."""
    with Workspace(spark):
        experiment = _build_gbt_experiment(spark, folder, seed)
        model = fit_boosted_trees(experiment.train)
    feature_space = experiment.examples.space
    gains = np.zeros(len(feature_space.slots()))
    for split in tree_splits(spark, model):
        gains[feature_space.slot_of_split(split.slot, split.threshold)] += split.gain
    return feature_space.describe(spark, importance=gains / (gains.sum() or 1)).drop(
        "kind"
    )


def customer_level_predict(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Predict high-value customers from demographics and geography, using one row per customer."""
    warehouse = Warehouse.open(spark, folder)
    customers = CustomerValues.exact(warehouse.raw(SALES))
    split = customers.draw_sides(seed).alias("split")
    labels = customers.labelled().select("customer_key", "label", split)
    dimensions = warehouse.dimensions(CUSTOMER_BRANCH)
    num_cols = ["yearly_income"]
    cat_cols = get_categorical_columns(dimensions)
    df = join_dimensions(
        labels, dimensions, [*num_cols, *cat_cols], unique_key="customer_key"
    )
    df = materialize(df.fillna(0, num_cols))

    is_train = F.col("split") == TRAIN
    counts = encoding.count_categories(
        df.where(is_train).selectExpr(*cat_cols, "1 AS count")
    )
    feature_space = FeatureSpace(
        num_cols, encoding.collect_categories(counts, cat_cols)
    )
    vectors = feature_space.store(
        encoding.index_categories(df, feature_space.categories), labels.columns
    )
    return score(fit_logistic(vectors.where(is_train)), vectors, LOGISTIC_THRESHOLD)
