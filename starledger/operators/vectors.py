"""Build sparse feature vectors from numeric columns and category indexes.

The output matches MLlib's ``OneHotEncoder`` and ``VectorAssembler``, which allocate an object per
row and column on every pass. Here a vector is a single column expression, materialized once.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starledger.operators.encoding import Categories, index_column
from starledger.runtime import create_literal_df
from starledger.sources.scratch import materialize

# Output column names for ``FeatureSpace.vector`` and ``FeatureSpace.tree_vector``.
FEATURES = "features"
TREE_FEATURES = "tree_features"
VECTOR_COLUMNS = (FEATURES, TREE_FEATURES)

# Model fitting caches each task's vectors as one block, many times larger than they are on disk.
_ROWS_PER_TASK = 200_000


class FeatureSlot(NamedTuple):
    """Metadata for one position in the feature vector."""

    kind: str
    source_column: str
    category: str | None


class _SparseEntry(NamedTuple):
    """SQL expressions for a categorical column's sparse entry: its condition, index and value."""

    is_set: str
    slot: str
    value: str


@dataclass(frozen=True)
class FeatureSpace:
    """The layout of a feature vector: the numeric columns, then one slot per category.

    Input rows must have the category index columns and no nulls in the numeric columns.
    """

    numeric: Sequence[str]
    categories: Categories

    def slots(self) -> list[FeatureSlot]:
        """Return the slots in vector order."""
        return [FeatureSlot("numeric", name, None) for name in self.numeric] + [
            FeatureSlot("one_hot", name, value)
            for name, values in self.categories.items()
            for value in values
        ]

    def one_hot_blocks(self) -> Iterator[tuple[str, int, int]]:
        """Yield the index column, first slot and slot count of each categorical column."""
        start = len(self.numeric)
        for name, values in self.categories.items():
            yield index_column(name), start, len(values)
            start += len(values)

    def describe(self, spark: SparkSession, **metrics: Sequence[float]) -> DataFrame:
        """Return one row per ``slot``, with a double column for each per-slot metric."""
        columns = ["slot int", "kind string", "source_column string", "category string"]
        columns += [f"{name} double" for name in metrics]
        rows = [
            (i, *slot, *(float(values[i]) for values in metrics.values()))
            for i, slot in enumerate(self.slots())
        ]
        return create_literal_df(spark, rows, ", ".join(columns))

    def vector(self) -> Column:
        """Build a sparse vector struct: ``size`` and the non-zero ``indices`` and ``values``."""
        entries = [
            _SparseEntry(f"`{index_col}` < {size}", f"{start} + `{index_col}`", "1D")
            for index_col, start, size in self.one_hot_blocks()
        ]
        return self._assemble(len(self.slots()), entries)

    def tree_vector(self) -> Column:
        """Build a compact ``vector`` for decision trees, whose cost grows with the feature count.

        A column's categories are mutually exclusive, so each pair shares a slot as -1 and +1. The
        slot's two split thresholds each isolate one category, just as two one-hot slots would.
        """
        entries, start = [], len(self.numeric)
        for index_col, _, size in self.one_hot_blocks():
            pair_index = f"shiftright(`{index_col}`, 1)"
            sign = f"(`{index_col}` & 1) * 2D - 1"
            entries.append(
                _SparseEntry(f"`{index_col}` < {size}", f"{start} + {pair_index}", sign)
            )
            start += (size + 1) // 2
        return self._assemble(start, entries)

    def slot_of_split(self, tree_slot: int, threshold: float) -> int:
        """Map a tree split on a ``tree_vector`` slot to the corresponding ``vector`` slot."""
        pair_index = tree_slot - len(self.numeric)
        for _, start, size in self.one_hot_blocks():
            if 0 <= pair_index < (size + 1) // 2:
                return start + 2 * pair_index + (threshold > 0)
            pair_index -= (size + 1) // 2
        return tree_slot

    def store(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        columns: Collection[str] = (FEATURES,),
    ) -> DataFrame:
        """Materialize ``passthrough_cols`` and the requested subset of ``VECTOR_COLUMNS``.

        The structs match ``VectorUDT.sqlType()``, so they are read back as MLlib vectors.
        Training makes several passes over its input, so it needs to be materialized anyway.
        """
        builders = {FEATURES: self.vector, TREE_FEATURES: self.tree_vector}
        assembled = df.select(
            *passthrough_cols, *[builders[name]().alias(name) for name in columns]
        )
        vector_fields = [StructField(name, VectorUDT()) for name in columns]
        schema = StructType(
            [*assembled.schema[: len(passthrough_cols)], *vector_fields]
        )
        return materialize(assembled, read_as=schema, task_rows=_ROWS_PER_TASK)

    def _assemble(self, size: int, entries: Sequence[_SparseEntry]) -> Column:
        numeric_slots = [
            f"if(`{name}` = 0, -1, {i})" for i, name in enumerate(self.numeric)
        ]
        numeric_values = [f"double(`{name}`)" for name in self.numeric]
        slots = [f"CASE WHEN {entry.is_set} THEN {entry.slot} END" for entry in entries]
        values = [
            f"CASE WHEN {entry.is_set} THEN {entry.value} END" for entry in entries
        ]
        # array_compact also stops whole-stage codegen from fusing this with upstream joins into one
        # method that is too large to JIT-compile and runs several times slower.
        return F.expr(f"""named_struct(
            'type', 0Y,
            'size', {size},
            'indices', array_remove({_array_sql(numeric_slots, "int")}, -1)
                       || array_compact({_array_sql(slots, "int")}),
            'values', array_remove({_array_sql(numeric_values, "double")}, 0D)
                      || array_compact({_array_sql(values, "double")}))""")


def _array_sql(elements: Sequence[str], element_type: str) -> str:
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"
