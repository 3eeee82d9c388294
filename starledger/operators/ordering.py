"""Exact order statistics and running totals for tables too large to sort in a single task.

Spark's exact percentiles collect every distinct value in one task, and an unpartitioned window does
the same with every row. These operators compute the same results in distributed passes.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.sources.scratch import materialize

Number = int | float | Decimal


@dataclass(frozen=True)
class _ValueRange:
    """The observed minimum, maximum and count of the values in a range."""

    low: Number
    high: Number
    count: int


class RankedValues:
    """Exact lookup by rank in a numeric column. Nulls are ignored and values must be finite.

    A lookup builds an equal-width histogram and narrows to the bin containing the rank, repeating
    until the remaining values are few enough to sort or all equal. This shuffles only counts but
    scans the column several times, so ``rows`` should be materialized.
    """

    def __init__(
        self, rows: DataFrame, value: Column, bins: int = 4096, sort_limit: int = 50_000
    ):
        self._values = rows.select(value.alias("value")).dropna()
        self._bins = bins
        self._sort_limit = sort_limit
        (self._all,) = self._spans(self._values)

    @property
    def count(self) -> int:
        """The number of non-null values, including duplicates."""
        return self._all.count

    def at(self, rank: int) -> Number:
        """Return the ``rank``-th smallest value (1-based)."""
        if not 1 <= rank <= self.count:
            raise ValueError(f"Rank {rank} is not among {self.count} values")
        bucket = self._all
        while bucket.low != bucket.high:
            candidates = self._values.where(
                F.col("value").between(bucket.low, bucket.high)
            )
            if bucket.count <= self._sort_limit:
                return candidates.orderBy("value").offset(rank - 1).first().value
            for bucket in self._spans(candidates, self._bin_within(bucket)):
                if rank <= bucket.count:
                    break
                rank -= bucket.count
        return bucket.low

    def _bin_within(self, bucket: _ValueRange) -> Column:
        low, high = float(bucket.low), float(bucket.high)
        if low == high:
            # The bounds are equal at double precision, so there are few distinct values to group by.
            return F.col("value")
        return F.width_bucket(
            F.col("value").cast("double"), F.lit(low), F.lit(high), self._bins
        )

    @staticmethod
    def _spans(values: DataFrame, *bin_exprs: Column) -> list[_ValueRange]:
        bins = values.groupBy(*bin_exprs).agg(
            F.min("value"), F.max("value"), F.count("*")
        )
        return sorted(
            (_ValueRange(*row[-3:]) for row in bins.collect()),
            key=lambda bucket: bucket.low,
        )


def running_totals(rows: DataFrame, order_by: Column, measures: list[str]) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<measure>`` and grand total ``total_<measure>``.

    Rows are range-partitioned by ``order_by``, which should have no ties. Each partition is summed
    in its own task and offset by the total of the preceding partitions. The partitioned rows are
    materialized because Spark could otherwise choose different range boundaries for the two plan
    branches that read them.
    """
    with_partition_id = rows.repartitionByRange(order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(with_partition_id)

    # One row per partition, so the partition count bounds the global windows and the broadcast.
    subtotals = partitioned.groupBy("_range").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    range_window = Window.orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_range",
        *[
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in measures
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in measures],
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": F.col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(running_cols)
        .drop("_range", *[f"_before_{name}" for name in measures])
    )
