"""DuckDB SQL equivalents of the queries in ``starledger.plans.deliveries``."""

from starledger.plans.deliveries import SALES_FIELDS
from starledger.plans.measures_sql import TOTAL_SALES

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(SALES_FIELDS))
_TYPE_CHECKS = {
    "string": "true",
    "bigint": "regexp_full_match({0}, '-?[0-9]{{1,18}}')",
    "double": r"regexp_full_match({0}, '-?[0-9]{{1,18}}(\.[0-9]+)?')",
    "date": """regexp_full_match({0}, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]')
               AND {0} NOT LIKE '0000%' AND try_cast({0} AS DATE) IS NOT NULL""",
}
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '')
        AS {name}""" for name in SALES_FIELDS
)
_ALL_TYPES_VALID = " AND ".join(
    f"({name} IS NULL OR {_TYPE_CHECKS[dtype].format(name)})"
    for name, dtype in SALES_FIELDS.items()
)
_TYPED_FIELDS = ", ".join(
    f"if(status = 'good', {name}, NULL)::{dtype} AS {name}"
    for name, dtype in SALES_FIELDS.items()
)

_VALIDATED_TEXT_FIELDS = rf"""
SELECT *,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN line = '' THEN 'blank'
            WHEN NOT regexp_full_match(line, '{_RECORD_PATTERN}') THEN 'malformed'
            WHEN {_ALL_TYPES_VALID} THEN 'good'
            ELSE 'mistyped' END AS status
FROM (SELECT *, {_UNQUOTED_FIELDS}
      FROM (SELECT *, regexp_replace(raw_line, '\r\z', '') AS line,
                   regexp_extract(line, '\A{_RECORD_PATTERN}\z', {list(SALES_FIELDS)}) AS f
            FROM fact_csv_lines))"""

VALIDATED_LINES = f"""
SELECT line_id, file_name, line_no, status, {_TYPED_FIELDS}, raw_line FROM ({_VALIDATED_TEXT_FIELDS})"""

CSV_SALES_LOAD = f"SELECT * EXCLUDE (status, raw_line) FROM ({VALIDATED_LINES}) WHERE status = 'good'"

CSV_FILE_RECONCILIATION = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'mistyped') AS n_mistyped,
       count(*) FILTER (status = 'good') AS n_good,
       {TOTAL_SALES} AS total_sales
FROM ({VALIDATED_LINES}) GROUP BY file_name"""


def _all_values_match(condition: str) -> str:
    return f"bool_and({condition}) FILTER (value IS NOT NULL)"


_IS_INTEGER = "regexp_full_match(value, '-?[0-9]+')"
_IS_NUMBER = r"regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')"

CSV_SCHEMA_INFERENCE = f"""
SELECT file_name, column_name,
       CASE WHEN {_all_values_match(_IS_INTEGER + " AND try_cast(value AS INT) IS NOT NULL")} THEN 'int'
            WHEN {_all_values_match(_IS_INTEGER + " AND try_cast(value AS BIGINT) IS NOT NULL")} THEN 'bigint'
            WHEN {_all_values_match(_IS_NUMBER)} THEN 'double'
            WHEN {_all_values_match(_TYPE_CHECKS["date"].format("value"))} THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values
FROM ({_VALIDATED_TEXT_FIELDS}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(SALES_FIELDS)}))
WHERE status IN ('good', 'mistyped')
GROUP BY file_name, column_name"""
