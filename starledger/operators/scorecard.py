"""A JSON-serializable logistic regression model with everything needed to score new rows."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.evaluation import predict
from starledger.operators.vectors import FeatureSpace
from starledger.runtime import literal_array
from starledger.sources.files import list_names, publish_text, read_text

_FILE_NAME = "scorecard.json"


@dataclass(frozen=True)
class Scorecard:
    """A model's feature encoding, scaling, coefficients and decision threshold.

    The coefficients and the intercept apply to features standardised by ``means`` and ``stds``.
    """

    space: FeatureSpace
    means: Sequence[float]
    stds: Sequence[float]
    coefficients: Sequence[float]
    intercept: float
    threshold: float

    @classmethod
    def from_models(
        cls,
        space: FeatureSpace,
        scaler: StandardScalerModel,
        lr_model: LogisticRegressionModel,
        threshold: float,
    ) -> "Scorecard":
        """Build a scorecard from fitted models, standardising MLlib's raw-scale coefficients."""
        means = scaler.mean.toArray()
        stds = scaler.std.toArray()
        raw_coefficients = lr_model.coefficients.toArray()
        coefficients = (raw_coefficients * stds).tolist()
        intercept = float(lr_model.intercept + raw_coefficients @ means)
        return cls(
            space, means.tolist(), stds.tolist(), coefficients, intercept, threshold
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the scorecard as JSON. Never overwrites an existing one; use a folder per model."""
        publish_text(spark, f"{folder}/{_FILE_NAME}", json.dumps(asdict(self)))

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a saved scorecard."""
        return _FILE_NAME in list_names(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scorecard":
        """Load the scorecard saved in ``folder``."""
        fields = json.loads(read_text(spark, f"{folder}/{_FILE_NAME}"))
        return cls(**fields | {"space": FeatureSpace(**fields["space"])})

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` from the numeric and category index columns.

        The weighted sum is computed directly on those columns, without building a feature vector.
        """
        scored = df.withColumn("probability", 1 / (1 + F.exp(-self._margin())))
        return scored.withColumn("prediction", predict("probability", self.threshold))

    def _margin(self) -> Column:
        pairs = zip(self.coefficients, self.stds, strict=True)
        raw_coefficients = [
            coefficient / std if std else 0.0 for coefficient, std in pairs
        ]
        terms = [
            f"`{name}` * {raw_coefficients[i]!r}D"
            for i, name in enumerate(self.space.numeric)
        ]
        margin = F.expr(" + ".join(["0D", *terms]))
        for index_col, start, size in self.space.one_hot_blocks():
            margin += F.get(
                literal_array([*raw_coefficients[start : start + size], 0.0], "double"),
                index_col,
            )
        return margin + (self.intercept - math.sumprod(raw_coefficients, self.means))
