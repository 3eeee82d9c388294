"""Exact monetary sums that do not depend on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(28,2)"


def sum_money(amount_col: str) -> Column:
    """Sum a double column exactly, rounding each value half up to cents.

    Nulls are treated as 0, and an empty group sums to 0.

    Decimal arithmetic costs about ten times as much per row as integer arithmetic, so amounts are
    summed as integer cents. Only values with fractional cents or too many digits for a double are
    cast through decimal. Millions of cents and their remainders are summed separately, which
    avoids 64-bit overflow for totals of up to 10^22.
    """
    quoted_col = f"`{amount_col}`"
    cents = f"""
        CASE WHEN rint({quoted_col} * 100) / 100 = {quoted_col} AND abs({quoted_col}) < 1e13
             THEN CAST(rint({quoted_col} * 100) AS bigint)
             ELSE CAST(CAST({quoted_col} AS decimal(18,2)) * 100 AS bigint) END"""
    total = f"CAST(sum({cents} div 1000000) AS decimal(19,0)) * 1000000 + sum({cents} % 1000000)"
    return F.expr(f"CAST(coalesce({total}, 0) * 0.01 AS {MONEY_TYPE})")


def money_as_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double for presentation. Call after all aggregation and ranking."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
