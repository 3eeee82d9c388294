"""Test that feature vectors match MLlib's pipeline output and adapt to missing columns."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from starledger import Warehouse
from starledger.operators import encoding
from starledger.operators.classifiers import fit_boosted_trees, score
from starledger.operators.vectors import VECTOR_COLUMNS, FeatureSpace
from starledger.plans import features, features_sql
from starledger.settings import MAX_CATEGORIES
from starledger.sources.folders import read_table
from tests.helpers import assert_matches_sql, session_settings

STRING_COLUMNS = ["colour", "shape"]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "pmod(hash(id, 1), 9) - 2 AS size",
        "array('red', 'green', 'blue', 'Blue', 'grey', NULL)[id % 6] AS colour",
        "array('round', 'flat', 'flat', NULL)[pmod(hash(id, 2), 4)] AS shape",
    )
    signal_expr = (
        "size + decode(colour, 'red', 4, 'blue', -3, 0) + decode(shape, 'flat', 2, 0)"
    )
    return df.withColumn("label", F.expr(f"int({signal_expr} > pmod(hash(id, 3), 7))"))


@pytest.fixture(scope="module")
def counts(rows):
    return encoding.count_categories(rows.groupBy(STRING_COLUMNS).count())


@pytest.fixture(scope="module")
def vectors(rows, counts):
    feature_space = FeatureSpace(
        ["size"], encoding.collect_categories(counts, STRING_COLUMNS)
    )
    indexed_df = encoding.index_categories(rows, feature_space.categories)
    return feature_space.store(indexed_df, ["id", "label"], VECTOR_COLUMNS)


def test_vectors_match_mllib_pipeline(rows, vectors):
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in STRING_COLUMNS] for suffix in ("idx", "vec")
    )
    stages = [
        StringIndexer(
            inputCols=STRING_COLUMNS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=["size", *one_hot_cols], outputCol="features"),
    ]
    assembled_df = Pipeline(stages=stages).fit(rows).transform(rows)
    actual, expected = (
        df.select("id", "features").collect() for df in (vectors, assembled_df)
    )
    assert dict(actual) == dict(expected)


def test_paired_and_one_hot_encodings_give_same_tree_predictions(vectors):
    probabilities, feature_counts = [], []
    for column in VECTOR_COLUMNS:
        model = fit_boosted_trees(vectors, featuresCol=column, maxIter=4, maxDepth=3)
        probabilities.append(
            score(model, vectors, 0.5).orderBy("id").toPandas().probability
        )
        feature_counts.append(model.numFeatures)
    assert feature_counts == [8, 5]
    np.testing.assert_allclose(*probabilities)


def test_paired_slot_split_maps_to_matching_one_hot_slot(counts, vectors):
    feature_space = FeatureSpace(
        ["size"], encoding.collect_categories(counts, STRING_COLUMNS)
    )
    one_hot, paired = map(
        np.array, zip(*vectors.select(*VECTOR_COLUMNS).collect(), strict=True)
    )
    assert feature_space.slot_of_split(0, 2.5) == 0
    for tree_slot in range(1, paired.shape[1]):
        for sign in set(paired[:, tree_slot]) - {0}:
            slot = feature_space.slot_of_split(tree_slot, sign / 2)
            assert list(paired[:, tree_slot] == sign) == list(one_hot[:, slot] == 1)


def test_exceeding_max_categories_raises_instead_of_truncating(spark, counts):
    with session_settings(spark, {MAX_CATEGORIES.key: "7"}):
        assert (
            sum(map(len, encoding.collect_categories(counts, STRING_COLUMNS).values()))
            == 7
        )
        spark.conf.set(MAX_CATEGORIES.key, "6")
        with pytest.raises(ValueError, match="too many"):
            encoding.collect_categories(counts, STRING_COLUMNS)


@pytest.mark.parametrize(
    "absent",
    [
        ["phone"],
        [
            "customer_po_number",
            "weight",
            "reorder_point",
            "birth_date",
            "gender",
            "city",
        ],
        features.CATEGORICAL_COLUMNS,
    ],
)
def test_missing_columns_drop_only_their_own_features(spark, awkward, absent):
    warehouse = Warehouse(
        spark, lambda table: read_table(spark, awkward, table).drop(*absent)
    )
    expected_sql = f"""
        SELECT * REPLACE ((row_number() OVER (ORDER BY slot) - 1)::INT AS slot)
        FROM ({features_sql.FEATURE_STATISTICS})
        WHERE replace(source_column, '_idx', '') NOT IN {list(absent)}"""
    assert_matches_sql(
        features.compute_feature_statistics(warehouse), awkward, expected_sql
    )
