"""Fit and save a logistic regression model, then reuse it to score new sales."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.classifiers import LOGISTIC_THRESHOLD, fit_logistic
from starledger.operators.scaling import fit_scaler
from starledger.operators.scorecard import Scorecard
from starledger.operators.star import Dimension
from starledger.plans.features import Examples, encode_sales
from starledger.plans.measures import NEW_SALES_FROM, get_key_columns, loaded_before
from starledger.runtime import run_concurrently, create_literal_df
from starledger.sources.schemas import DIMENSIONS, SALES
from starledger.sources.scratch import Workspace, create_scratch_folder
from starledger.warehouse import Warehouse


def fit_scorecard(warehouse: Warehouse, sales: DataFrame | None = None) -> Scorecard:
    """Derive labels and fit the encoders, scaler and logistic regression on all of ``sales``."""
    with Workspace(warehouse.spark):
        examples = Examples.learn(warehouse, sales)
        vectors = examples.store()
        fit_jobs = [partial(fit_logistic, vectors), partial(fit_scaler, vectors)]
        lr_model, scaler = run_concurrently(warehouse.spark, fit_jobs)
    return Scorecard.from_models(examples.space, scaler, lr_model, LOGISTIC_THRESHOLD)


def load_or_fit_scorecard(
    warehouse: Warehouse, folder: str, sales: DataFrame | None = None
) -> Scorecard:
    """Load the scorecard from ``folder``, fitting and saving it first if it does not exist."""
    if not Scorecard.is_saved(warehouse.spark, folder):
        fit_scorecard(warehouse, sales).save(warehouse.spark, folder)
    return Scorecard.load(warehouse.spark, folder)


def score_sales(
    sales: DataFrame, dimensions: Sequence[Dimension], scorecard: Scorecard
) -> DataFrame:
    """Score raw fact rows without refitting the encoders or the model."""
    feature_space = scorecard.space
    scored = scorecard.score(
        encode_sales(sales, dimensions, feature_space.categories, feature_space.numeric)
    )
    return scored.select(
        *get_key_columns(sales), "customer_key", "probability", "prediction"
    )


def lr_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit logistic regression on all sales and return the standardised feature coefficients."""
    scorecard = fit_scorecard(Warehouse.load(spark, folder))
    coefficients = scorecard.space.describe(
        spark, coefficient=scorecard.coefficients
    ).drop("kind")
    intercept = [(-1, "intercept", None, scorecard.intercept)]
    return create_literal_df(spark, intercept, coefficients.schema.toDDL()).unionByName(
        coefficients
    )


def saved_model_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    new_from: str = NEW_SALES_FROM,
) -> DataFrame:
    """Score newly loaded sales with a saved model, without refitting.

    The model is loaded from ``<output>/model``. If it does not exist, it is first fitted on the
    sales loaded before ``new_from`` and saved.
    """
    warehouse = Warehouse.load(spark, folder)
    output = output or create_scratch_folder(spark)
    sales = warehouse.clean(SALES)
    is_historical = loaded_before(new_from)
    scorecard = load_or_fit_scorecard(
        warehouse, f"{output}/model", sales.where(is_historical)
    )
    return score_sales(
        sales.where(~is_historical), warehouse.dimensions(DIMENSIONS), scorecard
    )
