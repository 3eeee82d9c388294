"""DuckDB SQL for the results of ``starledger.plans.quality``."""

from starledger.plans.cleaning_sql import CLEANED, as_date, as_integer, as_number
from starledger.plans.measures_sql import (
    AMOUNT,
    DELIVERY_KEY_COLUMNS,
    SALES_MEASURES,
    union_all,
)
from starledger.sources.schemas import COLUMN_TYPES, STAR_TABLES

_COLUMNS = [
    (table, *column) for table in STAR_TABLES for column in COLUMN_TYPES[table].items()
]
_FOREIGN_KEYS = [
    ("product_key", "dim_product", "product_key"),
    ("customer_key", "dim_customer", "customer_key"),
    ("order_date_key", "dim_date", "date_key"),
]

MISSING_BY_COLUMN = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_missing
        FROM {table}""" for table, column, _ in _COLUMNS
)

CONTROL_TOTALS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count({column}) AS n_filled, count(DISTINCT {column}) AS n_distinct,
               {f"coalesce(sum(length({column})), 0)" if data_type == "string" else "NULL"}::BIGINT
                   AS n_chars
        FROM {table}""" for table, column, data_type in _COLUMNS
)

_DUPLICATES = union_all(f"""SELECT 'duplicates', '{table}',
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
        FROM {table}""" for table in STAR_TABLES)

_ORPHANS = union_all(
    f"""SELECT 'orphans', '{column}', count(*)
        FROM fact_internet_sales AS f ANTI JOIN {table} AS d ON f.{column} = d.{key}"""
    for column, table, key in _FOREIGN_KEYS
)

QUALITY_AUDIT = f"""
SELECT 'missing' AS check_name, table_name AS subject, sum(n_missing)::BIGINT AS n
FROM ({MISSING_BY_COLUMN}) GROUP BY ALL
UNION ALL {_DUPLICATES}
UNION ALL {_ORPHANS}"""

_COLUMN_PARSERS = {
    "product_subcategory_key": as_integer,
    **dict.fromkeys(
        ["standard_cost", "list_price", "weight", "dealer_price"], as_number
    ),
    **dict.fromkeys(["birth_date", "date_first_purchase"], as_date),
}
_PLACEHOLDERS = {"dim_product": "NULL", "dim_customer": "NULL", "dim_geography": "0"}

SENTINEL_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) FILTER ({column} IS NULL) AS n_null,
               count(*) FILTER ({column}::VARCHAR = '{placeholder}') AS n_sentinel,
               count(*) FILTER ({column}::VARCHAR <> '{placeholder}'
                                AND {_COLUMN_PARSERS.get(column, str)(column)} IS NULL) AS n_unreadable
        FROM {table}"""
    for table, placeholder in _PLACEHOLDERS.items()
    for column in COLUMN_TYPES[table]
)

DUPLICATE_FACT_ROWS = f"""
SELECT {DELIVERY_KEY_COLUMNS}, n_copies, ((n_copies - 1) * {AMOUNT})::VARCHAR::DOUBLE AS surplus_sales
FROM (SELECT *, count(*) AS n_copies FROM fact_internet_sales GROUP BY ALL)
WHERE n_copies > 1"""

FK_ORPHAN_KEYS = union_all(
    f"""SELECT '{column}' AS fk_column, key_value,
               CASE WHEN key_value IS NULL THEN 'null'
                    WHEN key_value IN (SELECT {key} FROM {table}) THEN 'dropped'
                    ELSE 'absent' END AS reason,
               n_rows, total_sales
        FROM (SELECT {column} AS key_value, {SALES_MEASURES} FROM fact_internet_sales GROUP BY ALL)
        ANTI JOIN ({CLEANED[table]}) ON key_value = {key}"""
    for column, table, key in _FOREIGN_KEYS
)

DIMENSION_KEY_FANOUT = union_all(
    f"""SELECT *, n_referring * (n_copies - 1) AS extra_rows
        FROM (SELECT '{table}' AS table_name, d.{key} AS key_value, count(*) AS n_copies,
                     (SELECT count(*) FROM {child_table} AS r WHERE r.{key} = d.{key}) AS n_referring
              FROM {table} AS d GROUP BY d.{key} HAVING count(*) > 1)"""
    for table, key, child_table in [
        ("dim_product", "product_key", "fact_internet_sales"),
        ("dim_customer", "customer_key", "fact_internet_sales"),
        ("dim_geography", "geography_key", "dim_customer"),
    ]
)

ORDER_DATE_CONFLICTS = f"""
SELECT CASE WHEN order_date IS NULL THEN 'no_order_date'
            WHEN full_date IS NULL THEN 'no_calendar_day'
            WHEN strftime(order_date, '%Y-%m') <> strftime(full_date, '%Y-%m') THEN 'other_month'
            WHEN order_date <> full_date THEN 'other_day'
            ELSE 'same_day' END AS finding,
       {SALES_MEASURES}
FROM fact_internet_sales LEFT JOIN dim_date ON order_date_key = date_key AND date_key <> 0
GROUP BY finding"""
