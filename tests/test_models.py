"""Test logistic regression against a reference solver and boosted trees on held-out data."""

import re

import numpy as np
import pandas as pd
import pytest

from starledger import Warehouse
from starledger.operators.classifiers import fit_boosted_trees
from starledger.operators.evaluation import CONFUSION_CELLS
from starledger.operators.scorecard import Scorecard
from starledger.plans import (
    customers,
    customers_sql,
    features_sql,
    forecasts,
    forecasts_sql,
    models,
    scoring,
    star_sql,
)
from starledger.plans.features import CATEGORICAL_COLUMNS, learn_feature_space
from starledger.sources.schemas import CUSTOMER, DELIVERY_KEY, DIMENSIONS, SALES
from tests.helpers import (
    NO_BROADCAST,
    ReferenceLogisticRegression,
    to_multiset,
    compute_confusion_matrix,
    compute_pairwise_auc,
    run_sql,
    session_settings,
)

TOLERANCE = 0.002


def query_sorted_pandas(folder: str, query: str) -> pd.DataFrame:
    return sort_by_key(run_sql(folder, query).to_pandas())


def sort_by_key(df: pd.DataFrame) -> pd.DataFrame:
    """Sort by whichever key columns are present. Rows with equal keys are exact duplicates."""
    key_columns = [
        name for name in (*DELIVERY_KEY, "customer_key", "slot") if name in df
    ]
    return df.sort_values(key_columns, ignore_index=True)


def log_loss(df: pd.DataFrame) -> float:
    return -np.log(np.where(df.label == 1, df.probability, 1 - df.probability)).mean()


def assert_scores(scored: pd.DataFrame, expected: np.ndarray) -> None:
    np.testing.assert_allclose(scored.probability, expected, atol=TOLERANCE)
    assert (scored.prediction == (scored.probability > 0.45)).all()


def collect_scores_and_vectors(
    job, spark, folder
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return a job's scored rows with the SQL reference's dense feature vectors and labels."""
    scored = sort_by_key(job(spark, folder).toPandas())
    examples = query_sorted_pandas(folder, features_sql.DENSE_VECTORS)
    key_columns = [*DELIVERY_KEY, "customer_key", "label"]
    pd.testing.assert_frame_equal(
        scored[key_columns], examples[key_columns], check_dtype=False
    )
    return scored, np.stack(examples.vector), examples.label.to_numpy()


@pytest.mark.parametrize("warehouse", ["awkward", "small"])
def test_logistic_regression_fits_on_train_split_only(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    scored, vectors, labels = collect_scores_and_vectors(
        models.lr_predict, spark, folder
    )
    is_train = (scored.split == "train").to_numpy()
    assert_scores(
        scored,
        ReferenceLogisticRegression(vectors[is_train], labels[is_train]).probabilities(
            vectors
        ),
    )
    splits = scored.drop_duplicates(["customer_key", "split"])
    assert (
        splits.customer_key.is_unique
        and sum(splits.split == "train") == len(splits) * 4 // 5
    )


def test_weighted_regression_applies_class_weights(spark, awkward):
    scored, vectors, labels = collect_scores_and_vectors(
        models.lr_weighted_predict, spark, awkward
    )
    weights = len(labels) / np.bincount(labels)[labels]
    np.testing.assert_allclose(scored.class_weight, weights)
    is_train = (scored.split == "train").to_numpy()
    reference = ReferenceLogisticRegression(
        vectors[is_train], labels[is_train], weights[is_train]
    )
    assert_scores(scored, reference.probabilities(vectors))


def test_cross_validation_returns_out_of_fold_predictions(spark, awkward):
    scored, vectors, labels = collect_scores_and_vectors(
        models.lr_cross_validation, spark, awkward
    )
    assert scored.groupby("customer_key").fold.nunique().max() == 1
    assert set(scored.fold) == {1, 2, 3, 4, 5}
    for fold in range(1, 6):
        held_out = (scored.fold == fold).to_numpy()
        reference = ReferenceLogisticRegression(vectors[~held_out], labels[~held_out])
        assert_scores(scored[held_out], reference.probabilities(vectors[held_out]))


def test_coefficients_apply_to_standardised_features(spark, awkward):
    examples = query_sorted_pandas(awkward, features_sql.DENSE_VECTORS)
    reference = ReferenceLogisticRegression(
        np.stack(examples.vector), examples.label.to_numpy()
    )
    actual = sort_by_key(scoring.lr_coefficients(spark, awkward).toPandas())
    assert list(actual.slot) == list(range(-1, len(actual) - 1))
    np.testing.assert_allclose(
        actual.coefficient, reference.coefficients, atol=TOLERANCE
    )


def test_customer_level_model_counts_each_customer_once(spark, awkward):
    scored = sort_by_key(models.customer_level_predict(spark, awkward).toPandas())
    examples = query_sorted_pandas(
        awkward,
        f"""SELECT * EXCLUDE (loaded_at) FROM ({customers_sql.LABEL_CUSTOMERS})
            LEFT JOIN ({star_sql.CUSTOMER_GEOGRAPHY}) USING (customer_key)""",
    )
    one_hot = pd.get_dummies(
        examples[[name for name in CATEGORICAL_COLUMNS if name in examples]]
    )
    vectors = np.c_[examples.yearly_income.fillna(0), one_hot].astype(float)
    is_train = (scored.split == "train").to_numpy()
    reference = ReferenceLogisticRegression(
        vectors[is_train], examples.label[is_train].to_numpy()
    )
    assert list(scored.label) == list(examples.label)
    assert_scores(scored, reference.probabilities(vectors))


def test_new_sales_are_scored_by_model_trained_on_earlier_sales(spark, small, tmp_path):
    scored_df = scoring.saved_model_scoring(spark, small, str(tmp_path))
    examples = query_sorted_pandas(
        small, features_sql.DENSE_VECTORS_LEARNED_BEFORE_2024
    )
    is_train = (examples.loaded_at < "2024-01-01").to_numpy()
    vectors = np.stack(examples.vector)
    revenue = examples[is_train].groupby("customer_key").sales_amount.sum().round(2)
    threshold = revenue.sort_values().iloc[(7 * len(revenue) + 9) // 10 - 1]
    labels = examples.customer_key[is_train].map(revenue >= threshold).to_numpy(int)
    reference = ReferenceLogisticRegression(vectors[is_train], labels)
    assert_scores(
        sort_by_key(scored_df.toPandas()), reference.probabilities(vectors[~is_train])
    )

    # This cutoff leaves no training data, so the job must load the saved model.
    all_scored_df = scoring.saved_model_scoring(
        spark, small, str(tmp_path), new_from="2000-01-01"
    )
    assert to_multiset(scored_df) < to_multiset(all_scored_df)


def test_scorecard_round_trips_and_cannot_be_overwritten(spark, awkward, tmp_path):
    scorecard = scoring.fit_scorecard(Warehouse.open(spark, awkward))
    scorecard.save(spark, str(tmp_path))
    assert Scorecard.load(spark, str(tmp_path)) == scorecard
    with pytest.raises(FileExistsError):
        scorecard.save(spark, str(tmp_path))


def test_model_trained_on_single_class_always_predicts_it(spark, awkward):
    warehouse = Warehouse.open(spark, awkward)
    sales_df = warehouse.clean(SALES)
    scorecard = scoring.fit_scorecard(warehouse, sales_df.where("customer_key = 1"))
    scored_df = scoring.score_sales(
        sales_df, warehouse.dimensions(DIMENSIONS), scorecard
    )
    assert scored_df.select("probability", "prediction").distinct().collect() == [
        (1.0, 1)
    ]


def test_training_on_empty_fact_table_raises(spark, empty):
    with pytest.raises(ValueError, match="no examples"):
        models.lr_predict(spark, empty)


@pytest.fixture(scope="module")
def predictions(spark, awkward):
    jobs = {"lr": models.lr_predict, "gbt": models.gbt_predict}
    return {name: job(spark, awkward).toPandas() for name, job in jobs.items()}


def test_metrics_match_test_split_predictions(spark, awkward, predictions):
    metrics = models.model_metrics(spark, awkward).collect()
    assert [row.model for row in metrics] == list(predictions)
    for row in metrics:
        splits = dict(iter(predictions[row.model].groupby("split")))
        for name, split_df in splits.items():
            assert row[f"n_{name}_rows"] == len(split_df)
            assert row[f"n_{name}_customers"] == split_df.customer_key.nunique()
        test = splits["test"]
        assert tuple(row[cell] for cell in CONFUSION_CELLS) == compute_confusion_matrix(
            test.label, test.prediction
        )
        assert row.auc == pytest.approx(
            compute_pairwise_auc(test.label, test.probability), abs=0.003
        )


def test_threshold_sweep_uses_test_split(spark, awkward, predictions):
    test = predictions["lr"].query("split == 'test'")
    expected = [
        (pct, *compute_confusion_matrix(test.label, test.probability > pct / 100))
        for pct in range(5, 100, 5)
    ]
    assert [
        row[:5] for row in models.lr_threshold_sweep(spark, awkward).collect()
    ] == expected


def test_final_boosting_round_loss_matches_prediction_loss(spark, awkward, predictions):
    losses = models.gbt_loss_by_round(spark, awkward).toPandas().set_index("n_trees")
    assert list(losses.index) == list(range(1, 51))
    for name, split_df in predictions["gbt"].groupby("split"):
        assert losses.at[50, f"{name}_log_loss"] == pytest.approx(log_loss(split_df))
    assert losses.train_log_loss.is_monotonic_decreasing
    assert list(losses.index[losses.is_best]) == [losses.test_log_loss.idxmin()]


def test_lr_and_gbt_meet_minimum_auc_on_held_out_customers(spark, medium):
    auc_by_model = dict(
        models.model_metrics(spark, medium).select("model", "auc").collect()
    )
    assert auc_by_model["lr"] >= 0.65 and auc_by_model["gbt"] >= 0.65


@pytest.mark.parametrize(
    ("job", "part"),
    [
        (models.lr_weighted_predict, "split"),
        (models.customer_level_predict, "split"),
        (models.lr_cross_validation, "fold"),
    ],
)
def test_lr_variants_meet_minimum_auc_on_each_split_or_fold(spark, medium, job, part):
    for _, group_df in job(spark, medium).toPandas().groupby(part):
        assert compute_pairwise_auc(group_df.label, group_df.probability) >= 0.65


def test_train_loss_decreases_over_fifty_boosting_rounds(spark, small):
    losses = (
        models.gbt_loss_by_round(spark, small)
        .toPandas()
        .set_index("n_trees")
        .train_log_loss
    )
    assert losses[50] < min(0.6, losses[10]) and losses[10] < losses[1]


def test_feature_importances_match_prediction_model(spark, medium, monkeypatch):
    def fit_spy(train_df):
        fitted_models.append(fit_boosted_trees(train_df))
        return fitted_models[-1]

    fitted_models = []
    monkeypatch.setattr(models, "fit_boosted_trees", fit_spy)
    assert models.gbt_predict(spark, medium).where("split = 'test'").count() > 0
    actual = sort_by_key(models.gbt_feature_importance(spark, medium).toPandas())
    pattern = re.compile(r"If \(feature (\d+) <= (.+)\)")
    prediction_splits, importance_splits = (
        pattern.findall(m.toDebugString) for m in fitted_models
    )
    assert prediction_splits == importance_splits and fitted_models[0].getNumTrees == 50

    warehouse = Warehouse.open(spark, medium)
    space = learn_feature_space(warehouse, warehouse.clean(SALES))
    used_slots = {
        space.slot_of_split(int(slot), float(threshold))
        for slot, threshold in prediction_splits
    }
    assert set(actual.slot[actual.importance > 0]) == used_slots
    slots = query_sorted_pandas(medium, features_sql.FEATURE_COLUMNS)
    assert list(actual.source_column) == list(slots.source_column)
    assert actual.importance.min() >= 0 and actual.importance.sum() == pytest.approx(1)
    assert "yearly_income" in set(actual.nlargest(10, "importance").source_column)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_backtest_trains_on_first_year_and_ranks_both_years(
    spark, small, tmp_path, settings
):
    key = ["target_year", "customer_key"]
    with session_settings(spark, settings):
        actual = forecasts.next_year_value_backtest(
            spark, small, str(tmp_path)
        ).toPandas()
    actual = actual.sort_values(key, ignore_index=True)
    expected = query_sorted_pandas(small, forecasts_sql.CUSTOMER_HISTORIES).sort_values(
        key, ignore_index=True
    )
    pd.testing.assert_frame_equal(actual[expected.columns], expected, check_exact=True)

    features = expected[list(forecasts.HISTORY_FEATURES)].to_numpy(float)
    is_train = (expected.target_year == 2023).to_numpy()
    reference = ReferenceLogisticRegression(
        features[is_train], expected.label[is_train].to_numpy()
    )
    np.testing.assert_allclose(
        actual.probability, reference.probabilities(features), atol=TOLERANCE
    )
    ranks = actual.groupby("target_year").probability.rank(
        method="min", ascending=False
    )
    assert list(actual.value_rank) == list(ranks)
    auc = spark.read.parquet(f"{tmp_path}/backtest_auc").first().auc
    assert auc == pytest.approx(
        compute_pairwise_auc(actual.label[~is_train], actual.probability[~is_train])
    )


def test_leak_free_models_exclude_keys_and_test_only_categories(spark, medium):
    splits = {
        key: split
        for key, _, split in customers.split_assignment(spark, medium).collect()
    }
    star_fact = query_sorted_pandas(medium, star_sql.STAR_FACT)
    train = star_fact[star_fact.customer_key.fillna(0).map(splits) == "train"]
    numeric = query_sorted_pandas(medium, features_sql.FEATURE_COLUMNS).query(
        "kind == 'numeric'"
    )
    metrics = models.model_metrics_leak_free(spark, medium).collect()
    assert [row.model for row in metrics] == ["lr", "gbt"]
    for row in metrics:
        assert row.n_train_rows == len(train)
        assert row.n_numeric_slots == sum(
            ~numeric.source_column.str.endswith(("_key", "_idx"))
        )
        assert row.n_one_hot_slots == train[list(CATEGORICAL_COLUMNS)].nunique().sum()
        assert row.auc >= 0.65
