"""Read and write UTF-8 CSV files with headers, preserving values exactly."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.inference import common_type, infer_type_code
from starledger.functions.parsing import DECIMAL_NUMBER
from starledger.sources.csv_records import read_header, read_records

# Quotes are escaped by doubling, as in RFC 4180. Spark's defaults would drop backslashes and NULs.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def snake_case(name: str) -> str:
    """'CustomerPONumber' and 'Customer PO Number' both become 'customer_po_number'."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return re.sub(r"[\W_]+", "_", words).strip("_").lower()


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a folder of CSV files with headers in the given save mode. Nulls become empty fields."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, mode=mode, header=True)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    number_pattern: str = DECIMAL_NUMBER,
) -> DataFrame:
    """Read a CSV file with a header, or a folder of such files, into a typed DataFrame.

    Column names come from the header, are converted to snake case and are looked up in
    ``column_types``. Types of undeclared columns are inferred from all their values, which takes an
    extra pass; values must match ``number_pattern`` to be inferred as double.

    LF and CRLF line endings may be mixed, and line breaks within values are preserved. Empty fields
    are null, and repeated headers are skipped. The read fails on a record with the wrong number of
    fields, a file with a mismatched header or a value that cannot be cast to its column type.
    """
    header = read_header(spark, path)
    columns = list(map(snake_case, header))
    string_schema = ", ".join(f"`{name}` string" for name in columns)
    fields = F.from_csv("record", string_schema, _CSV_OPTIONS | {"mode": "FAILFAST"})
    # The generator blocks predicate pushdown, so each record is parsed only once.
    raw_df = read_records(spark, path, header).select(F.inline(F.array(fields)))
    if undeclared := [name for name in columns if name not in column_types]:
        column_types = {
            **column_types,
            **_infer_types(raw_df, undeclared, number_pattern),
        }
    columns_to_cast = [name for name in columns if column_types[name] != "string"]
    return raw_df.withColumns(
        {name: _cast_column(name, column_types[name]) for name in columns_to_cast}
    )


def _infer_types(
    raw_df: DataFrame, columns: Sequence[str], number_pattern: str
) -> dict[str, str]:
    type_codes = [
        infer_type_code(F.col(name), number=number_pattern, timestamps=True).alias(name)
        for name in columns
    ]
    inferred_types = raw_df.select(*type_codes).agg(*map(common_type, columns)).first()
    return dict(zip(columns, inferred_types, strict=True))


def _cast_column(name: str, data_type: str) -> Column:
    """Strictly cast a string column, allowing the 'NULL' that database exports use for nulls."""
    return F.expr(f"""
        coalesce(
            try_cast(`{name}` AS {data_type}),
            CASE WHEN `{name}` <> 'NULL'
                 THEN raise_error(concat('Column {name} needs a {data_type}, not: ', `{name}`)) END
        )""")
