"""Category indexing and one-hot encoding using plain column expressions.

Indexes match MLlib's ``StringIndexer``. Unlike it, these functions fit on pre-aggregated counts,
can be applied to each dimension table separately, and accept the empty string as a category.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.runtime import literal_array
from starledger.settings import MAX_CATEGORIES

# Maps each categorical column to its values in index order.
Categories = Mapping[str, Sequence[str]]


def index_column(column: str) -> str:
    """Return the index column name for a categorical column."""
    return f"{column}_idx"


def count_categories(counts: DataFrame) -> DataFrame:
    """Unpivot the categorical columns and sum ``count`` as ``n_rows`` per column and category."""
    unpivoted_df = counts.unpivot("count", None, "column_name", "category")
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.sum("count").alias("n_rows")
    )


def number_categories(counts: DataFrame) -> DataFrame:
    """Add a 0-based ``idx`` by descending count, with ties in code point order and nulls last."""
    window_spec = Window.partitionBy("column_name").orderBy(
        F.isnull("category"), F.desc("n_rows"), "category"
    )
    return counts.withColumn("idx", F.row_number().over(window_spec) - 1)


def collect_categories(counts: DataFrame, columns: Sequence[str]) -> Categories:
    """Collect each column's non-null categories in ``number_categories`` order.

    Raises:
        ValueError: if there are more than ``MAX_CATEGORIES`` categories in total.
    """
    limit = int(MAX_CATEGORIES.of(counts.sparkSession))
    rows = counts.dropna(subset="category").take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Columns {list(columns)} have over {limit} values, too many to encode "
            f"unless {MAX_CATEGORIES.key} is raised"
        )
    rows.sort(key=lambda row: (-row.n_rows, row.category))
    return {
        name: [row.category for row in rows if row.column_name == name]
        for name in columns
    }


def index_categories(rows: DataFrame, categories: Categories) -> DataFrame:
    """Add an index per categorical column present. Null and unseen values get the last index."""
    indexes = {}
    for name, values in categories.items():
        if name in rows.columns:
            position = F.array_position(literal_array(values, "string"), F.col(name))
            # array_position is 1-based and returns 0 for no match, which wraps to the last index.
            index = F.pmod(F.zeroifnull(position) - 1, len(values) + 1)
            indexes[index_column(name)] = index.cast("int")
    return rows.withColumns(indexes)


def one_hot_array(index_col: str, size: int) -> Column:
    """One-hot encode an index as an array of length ``size``; all zeros if null or unseen."""
    zeros = f"array_repeat(0D, {size})"
    return F.expr(
        f"slice(concat({zeros}, array(1D), {zeros}), {size + 1} - `{index_col}`, {size})"
    )
