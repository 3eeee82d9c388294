"""DuckDB comparison helpers and reference implementations for logic that SQL cannot express."""

import math
from collections import Counter
from contextlib import ExitStack, contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starledger.runtime import session_setting

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Monetary columns must match exactly. Other doubles are compared with a tolerance.
_EXACT_SUFFIXES = ("_sales", "_revenue", "_amount", "threshold")


def run_sql(warehouse_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the warehouse tables."""
    with duckdb.connect() as connection:
        for path in Path(warehouse_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(warehouse_dir: str, query: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return _to_tuples(run_sql(warehouse_dir, query))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=1e-9, atol=1e-9
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return False


def assert_matches_sql(result_df: DataFrame, warehouse_dir: str, query: str) -> None:
    """Assert that columns, types and rows (with duplicates) match the query, in any row order."""
    actual = result_df.toArrow()
    expected = run_sql(warehouse_dir, query)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        types = [
            getattr(field.type, "value_type", field.type)
            for field in (actual_field, expected_field)
        ]
        assert types[0] == types[1], actual_field.name
    assert actual.num_rows == expected.num_rows
    pairs = zip(
        *(sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)),
        strict=True,
    )
    for actual_row, expected_row in pairs:
        for name, left, right in zip(
            actual.column_names, actual_row, expected_row, strict=True
        ):
            is_match = (
                left == right
                or not name.endswith(_EXACT_SUFFIXES)
                and _is_close(left, right)
            )
            assert is_match, f"{name} differs: {actual_row} and {expected_row}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, value))
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def record_written_plans(monkeypatch) -> list[str]:
    """Return a list that captures the physical plan of every subsequent DataFrame write."""
    plans = []
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return plans


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def compute_confusion_matrix(labels, predictions) -> tuple[int, int, int, int]:
    """Return the counts of true negatives, false positives, false negatives and true positives."""
    return tuple(
        np.bincount(2 * np.asarray(labels) + np.asarray(predictions), minlength=4)
    )


def compute_pairwise_auc(labels, scores) -> float:
    """Return ROC AUC: the fraction of positive/negative pairs ranked correctly. Ties count as 0.5."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    concordance = sum(
        np.mean(np.sign(score - negatives) + 1) / 2 for score in scores[labels == 1]
    )
    return concordance / np.sum(labels == 1)


class ReferenceLogisticRegression:
    """Minimise mean log loss plus 0.025 times the squared L2 norm of standardised coefficients."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | None = None,
    ):
        weights = np.ones(len(labels)) if sample_weights is None else sample_weights
        weights = weights / weights.sum()
        self._means = weights @ features
        variances = weights @ (features - self._means) ** 2 / (1 - weights @ weights)
        self._stds = np.where(np.ptp(features, axis=0) > 0, np.sqrt(variances), np.inf)
        design = self._design(features)
        penalty = np.r_[0, np.full(features.shape[1], 0.05)]
        self.coefficients = np.zeros(design.shape[1])
        for _ in range(15):
            fitted = self.probabilities(features)
            gradient = (
                design.T @ (weights * (fitted - labels)) + penalty * self.coefficients
            )
            hessian = (design.T * (weights * fitted * (1 - fitted))) @ design + np.diag(
                penalty
            )
            self.coefficients -= np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-9

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.c_[np.ones(len(features)), (features - self._means) / self._stds]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return 1 / (1 + np.exp(-self._design(features) @ self.coefficients))
