"""Infer the narrowest data type that can represent all values of a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.parsing import ISO_DATE, cast_if_matches, matches

PLAIN_NUMBER = r"-?[0-9]+\.[0-9]+"

_TIMESTAMP = ISO_DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

# Numeric types are ordered from narrowest to widest.
_TYPES = ("int", "bigint", "double", "date", "timestamp_ntz", "string")


def infer_type_code(
    text: Column, *, number: str = PLAIN_NUMBER, timestamps: bool = False
) -> Column:
    """Return the code of a value's narrowest type, for ``common_type``; null for null input.

    Args:
        number: regex for doubles. Integers that overflow 64 bits are also inferred as doubles.
        timestamps: whether to infer date-time values as timestamps rather than strings.
    """
    integer_type_code = (
        F.when(text.try_cast("int").isNotNull(), _TYPES.index("int"))
        .when(text.try_cast("bigint").isNotNull(), _TYPES.index("bigint"))
        .otherwise(_TYPES.index("double"))
    )
    type_code = F.when(matches(text, "-?[0-9]+"), integer_type_code)
    type_code = type_code.when(matches(text, number), _TYPES.index("double"))
    patterns = {"date": ISO_DATE} | (
        {"timestamp_ntz": _TIMESTAMP} if timestamps else {}
    )
    for data_type, pattern in patterns.items():
        type_code = type_code.when(
            cast_if_matches(text, pattern, data_type).isNotNull(),
            _TYPES.index(data_type),
        )
    return type_code.when(text.isNotNull(), _TYPES.index("string"))


def common_type(fit: str) -> Column:
    """Aggregate ``infer_type_code`` results to the narrowest common type name, else 'string'."""
    min_code, max_code = F.min(fit), F.max(fit)
    compatible = (min_code == max_code) | (max_code <= _TYPES.index("double"))
    return F.when(compatible, F.get(F.lit(list(_TYPES)), max_code)).otherwise("string")
