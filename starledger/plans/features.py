"""Build labelled feature vectors from the wide fact table.

Dimension-only features are computed before the join: category frequencies come from sales counts
per key, and categories are indexed per dimension row. The resulting numeric values are then joined
to the fact table.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import encoding, scaling
from starledger.operators.cleaning import (
    NUMERIC_TYPES,
    fill_nulls_by_type,
    with_date_parts,
)
from starledger.operators.encoding import Categories, index_column
from starledger.operators.star import Dimension, count_by_foreign_key, join_dimensions
from starledger.operators.unions import union_all
from starledger.operators.vectors import FEATURES, FeatureSpace
from starledger.plans.customers import CustomerValues, fill_missing_customer_key
from starledger.plans.measures import NEW_SALES_FROM, get_key_columns, loaded_before
from starledger.runtime import (
    run_concurrently,
    create_literal_df,
    repartition_small_scan,
)
from starledger.sources.schemas import DIMENSIONS, SALES
from starledger.sources.scratch import materialize
from starledger.warehouse import BOTH_BRANCHES, Warehouse

# String columns used as categorical features, in feature vector order.
CATEGORICAL_COLUMNS = (
    "english_product_subcategory_name",
    "english_product_category_name",
    "city",
    "state_province_name",
    "country_region_code",
    "gender",
    "english_education",
    "english_occupation",
    "marital_status",
)

# Text columns whose cardinality is too high to be useful as features.
FREE_TEXT_COLUMNS = (
    "english_product_name",
    "french_product_name",
    "spanish_product_name",
    "first_name",
    "middle_name",
    "last_name",
    "address_line1",
    "address_line2",
    "phone",
    "email_address",
)

# The label is derived from these measures, so using them as features would cause target leakage.
LEAKING_MEASURES = ("order_quantity", "sales_amount")

DATE_PARTS = ("order_year", "order_month", "order_day")

ORIGINAL_CUSTOMER_KEY = "given_customer_key"


def get_categorical_columns(dimensions: Sequence[Dimension]) -> list[str]:
    """Return the ``CATEGORICAL_COLUMNS`` present in the given dimensions."""
    available_columns = {
        name for dimension in dimensions for name in dimension.rows.columns
    }
    return [name for name in CATEGORICAL_COLUMNS if name in available_columns]


def count_categories(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Count ``sales`` rows per value of each categorical column."""
    dimensions = warehouse.dimensions(BOTH_BRANCHES)
    branch_counts = count_by_foreign_key(sales, dimensions, CATEGORICAL_COLUMNS)
    counts = [
        encoding.count_categories(df) for df in branch_counts if df.columns != ["count"]
    ]
    schema = "column_name string, category string, n_rows bigint"
    return union_all(counts or [create_literal_df(warehouse.spark, [], schema)])


def select_features(
    warehouse: Warehouse, counts: DataFrame, *, identifiers: bool = True
) -> FeatureSpace:
    """Select numeric features by data type and categories from the ``count_categories`` output.

    Args:
        identifiers: whether to include keys and category indexes as numeric features. Their
            magnitude is meaningless, and the customer key lets a model memorise customers instead
            of generalising.
    """
    columns = warehouse.wide_fact_columns()
    categorical_columns = [name for name in CATEGORICAL_COLUMNS if name in columns]
    numeric_columns = {
        name for name, data_type in columns.items() if data_type in NUMERIC_TYPES
    }
    numeric_features = [
        *sorted(numeric_columns.difference(LEAKING_MEASURES)),
        *(DATE_PARTS if "order_date" in columns else ()),
        *map(index_column, categorical_columns),
    ]
    if not identifiers:
        numeric_features = [
            name for name in numeric_features if not name.endswith(("_key", "_idx"))
        ]
    return FeatureSpace(
        numeric_features, encoding.collect_categories(counts, categorical_columns)
    )


def learn_feature_space(warehouse: Warehouse, sales: DataFrame) -> FeatureSpace:
    """Return all numeric features and the categories found in ``sales``, most frequent first."""
    return select_features(warehouse, count_categories(warehouse, sales))


def _join_category_indexes(
    sales: DataFrame,
    dimensions: Sequence[Dimension],
    categories: Categories,
    attributes: Collection[str],
) -> DataFrame:
    """Join the given dimension attributes and all category indexes to ``sales``."""
    add_indexes = partial(encoding.index_categories, categories=categories)
    indexed = [dimension.transform(add_indexes) for dimension in dimensions]
    default_indexes = {
        index_column(name): len(values) for name, values in categories.items()
    }
    return join_dimensions(sales, indexed, [*attributes, *default_indexes]).fillna(
        default_indexes
    )


def encode_sales(
    sales: DataFrame,
    dimensions: Sequence[Dimension],
    categories: Categories,
    attributes: Collection[str],
) -> DataFrame:
    """Add dimension ``attributes``, date parts and category indexes, then fill nulls.

    Nulls are filled last so that a null category is not indexed as the category 'Unknown'.
    """
    return _add_date_parts_and_fill_nulls(
        _join_category_indexes(
            fill_missing_customer_key(sales), dimensions, categories, attributes
        )
    )


def _add_date_parts_and_fill_nulls(indexed: DataFrame) -> DataFrame:
    return fill_nulls_by_type(with_date_parts(indexed, "order_date", "order"))


@dataclass(frozen=True)
class Examples:
    """A sales dataset with its customer labels and fitted feature space."""

    warehouse: Warehouse
    sales: DataFrame
    customers: CustomerValues
    space: FeatureSpace

    @classmethod
    def learn(cls, warehouse: Warehouse, sales: DataFrame | None = None) -> "Examples":
        """Compute labels and fit the feature space on ``sales`` (default: the full fact table)."""
        sales = warehouse.clean(SALES) if sales is None else sales
        customers, space = run_concurrently(
            warehouse.spark,
            [
                partial(CustomerValues.exact, sales),
                partial(learn_feature_space, warehouse, sales),
            ],
        )
        return cls(warehouse, sales, customers, space)

    @property
    def header(self) -> list[str]:
        """Columns kept alongside the features: the sale's key columns, customer key and label."""
        return [*get_key_columns(self.sales), "customer_key", "label"]

    def joined(self, attributes: Collection[str]) -> DataFrame:
        """Join dimension ``attributes``, category indexes and ``label`` to each sale.

        Null attributes are not filled. A null ``customer_key`` is replaced with 0, and the original
        value is preserved in ``given_customer_key``.
        """
        dimensions = [
            *self.warehouse.dimensions(DIMENSIONS),
            self.customers.label_dimension(),
        ]
        sales = repartition_small_scan(self.sales).withColumn(
            ORIGINAL_CUSTOMER_KEY, F.col("customer_key")
        )
        dimension_columns = [*attributes, "label"]
        return _join_category_indexes(
            fill_missing_customer_key(sales),
            dimensions,
            self.space.categories,
            dimension_columns,
        )

    def table(self, attributes: Collection[str]) -> DataFrame:
        """Return one encoded row per sale, including its ``label``, with nulls filled."""
        return _add_date_parts_and_fill_nulls(
            self.joined(attributes).drop(ORIGINAL_CUSTOMER_KEY)
        )

    def store(
        self, columns: Collection[str] = (FEATURES,), joined: DataFrame | None = None
    ) -> DataFrame:
        """Materialize the ``header`` columns and the given vector columns as model input.

        Pass a precomputed ``joined`` DataFrame to avoid repeating the join.
        """
        encoded = (
            self.table(self.space.numeric)
            if joined is None
            else _add_date_parts_and_fill_nulls(joined)
        )
        return self.space.store(encoded, self.header, columns)


def compute_feature_statistics(warehouse: Warehouse) -> DataFrame:
    """Compute the non-zero count, mean and standard deviation of each feature vector slot."""
    sales = warehouse.clean(SALES)
    counts = materialize(count_categories(warehouse, sales))
    space = select_features(warehouse, counts)
    encoded = encode_sales(
        sales, warehouse.dimensions(DIMENSIONS), space.categories, space.numeric
    )
    return scaling.slot_statistics(space, encoded, counts)


def string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the values of each categorical column by descending frequency, with null last."""
    warehouse = Warehouse.open(spark, folder)
    columns = get_categorical_columns(warehouse.dimensions(BOTH_BRANCHES))
    counts = count_categories(warehouse, warehouse.clean(SALES))
    null_categories = create_literal_df(
        spark, [(name, 0) for name in columns], "column_name string, n_rows long"
    )
    return encoding.number_categories(
        union_all([counts, null_categories])
        .groupBy("column_name", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each sale's categorical columns as arrays; nulls encode as all zeros."""
    warehouse = Warehouse.open(spark, folder)
    sales = warehouse.clean(SALES)
    categories = learn_feature_space(warehouse, sales).categories
    vectors = [
        encoding.one_hot_array(index_column(name), len(values)).alias(f"{name}_vec")
        for name, values in categories.items()
    ]
    dimensions = warehouse.dimensions(BOTH_BRANCHES)
    indexed = _join_category_indexes(
        repartition_small_scan(sales), dimensions, categories, []
    )
    return indexed.select(*get_key_columns(sales), *vectors)


def encode_new_rows(
    spark: SparkSession, folder: str, new_from: str = NEW_SALES_FROM
) -> DataFrame:
    """Encode newly loaded sales with indexes fitted on earlier loads, counting unseen values."""
    warehouse = Warehouse.open(spark, folder)
    sales = warehouse.clean(SALES)
    is_historical = loaded_before(new_from)
    categories = learn_feature_space(warehouse, sales.where(is_historical)).categories
    unseen_flags = [
        f"int({name} IS NOT NULL AND {index_column(name)} = {len(values)})"
        for name, values in categories.items()
    ]
    dimensions = warehouse.dimensions(BOTH_BRANCHES)
    indexed = _join_category_indexes(
        sales.where(~is_historical), dimensions, categories, list(categories)
    )
    n_unseen = F.expr(" + ".join(["0", *unseen_flags])).alias("n_unseen")
    return indexed.select(
        *get_key_columns(sales), *map(index_column, categories), n_unseen
    )


def model_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled, encoded dataset used to train the classifiers, with nulls filled."""
    warehouse = Warehouse.load(spark, folder)
    examples = Examples.learn(warehouse)
    dataset = examples.table(warehouse.wide_fact_columns().keys() - FREE_TEXT_COLUMNS)
    trailing_columns = [*map(index_column, examples.space.categories), "label"]
    return dataset.select(
        *[name for name in dataset.columns if name not in trailing_columns],
        *trailing_columns,
    )


def feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Describe each slot of the feature vector."""
    warehouse = Warehouse.open(spark, folder)
    return learn_feature_space(warehouse, warehouse.clean(SALES)).describe(spark)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble one labelled sparse feature vector per sale."""
    examples = Examples.learn(Warehouse.load(spark, folder))
    vector = examples.space.vector()
    return examples.table(examples.space.numeric).select(
        *examples.header,
        vector["size"].alias("n_slots"),
        vector["indices"].alias("slots"),
        vector["values"].alias("slot_values"),
    )


def scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each feature."""
    return compute_feature_statistics(Warehouse.load(spark, folder)).drop(
        "kind", "n_nonzero"
    )


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise every sale's features to mean 0 and standard deviation 1."""
    vectors = Examples.learn(Warehouse.load(spark, folder)).store()
    return scaling.standardise(vectors).drop("customer_key", FEATURES)
