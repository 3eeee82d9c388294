"""Column helpers that the text operators share."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.arrays import bounded_slices
from starledger.runtime import get_unused_column_name

# Arrays derived from this much text still fit the processor's cache.
SLICE_SIZE = 2**19

# What a row counts for besides its length, so that a slice of empty texts is bounded too.
_ROW_SIZE = 64

ARROW_BATCH_BYTES = 2**23
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

KEY_TYPE = "struct<id long, text_hash long>"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Have Spark send Python ``ARROW_BATCH_BYTES`` at a time, unless the session sets its own size.

    Batches of long texts fill Spark's default size, and each task holds several copies of one
    outside the heap. Plans run later than they are built, so the setting has to stay.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def row_slices(values: pa.Array, limit: int = SLICE_SIZE) -> list[slice]:
    """Cut texts or lists into runs of whole rows with about ``limit`` bytes or elements each."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return list(
        bounded_slices(measure(values).fill_null(0).to_numpy() + _ROW_SIZE, limit)
    )


def batch_udf(
    function: Callable[..., pa.Array], return_type: str, limit: int = SLICE_SIZE
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``function`` on the ``row_slices`` of its first argument.

    Working memory then follows ``limit`` or the longest row, whatever batches Spark sends. It is
    given back after each batch, since a worker lives on while later stages fill the heap.
    """
    limit_arrow_batches(SparkSession.active())

    def sliced(*columns: pa.Array) -> pa.Array:
        parts = row_slices(columns[0], limit)
        result = pa.concat_arrays(
            [function(*(each[part] for each in columns)) for part in parts]
        )
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return result

    sliced.__name__ = function.__name__
    return F.arrow_udf(sliced, return_type)


def to_struct_array(**fields: object) -> pa.StructArray:
    """An Arrow struct array of equally long numpy or Arrow arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns with the same names."""
    name = get_unused_column_name(rows, "_fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def document_key() -> Column:
    """What identifies a document in joins: its ``doc_id`` and a hash of its ``text``.

    The key is never null, and tells apart different texts that were delivered under one id. Its
    fields are nullable as they are once stored, since a join would otherwise cast and reshuffle.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE)
