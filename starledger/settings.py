"""Settings shared by all jobs, exposed as Spark session settings and as options on every command."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """A Spark session setting with its default value and description."""

    key: str
    default: str
    purpose: str

    def of(self, spark: SparkSession) -> str:
        """Return the session's value for this setting, or the default if unset."""
        return spark.conf.get(self.key, self.default)


MAX_CATEGORIES = Setting(
    "spark.starledger.maxCategories",
    "100000",
    "the most categories that a model may hold; more are an error",
)
CSV_TYPES = Setting(
    "spark.starledger.csv.types",
    "",
    "types of CSV columns that win over all others, e.g. 'yearly_income double, phone string'",
)
CSV_SCHEMA = Setting(
    "spark.starledger.csv.schema",
    "declared",
    "'declared' to give known CSV columns their declared types, 'inferred' to go by the values",
)
