"""DuckDB SQL equivalents of the queries in ``starledger.plans.cleaning``."""

from starledger.plans.measures_sql import union_all
from starledger.sources.schemas import DIMENSION_KEYS, PRODUCT


def as_integer(text: str) -> str:
    """Return SQL that parses a string column as an integer, or null if invalid."""
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?[0-9]+')
                    THEN try_cast({text} AS BIGINT) END"""


def as_number(text: str) -> str:
    """Return SQL that parses a string column as a finite double, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}')
                     AND isfinite(try_cast({text} AS DOUBLE))
                    THEN try_cast({text} AS DOUBLE) END"""


def as_date(text: str) -> str:
    """Return SQL that parses the leading ISO date of a string column, or null if invalid."""
    trimmed = f"trim({text}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '(?s)[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]([ T].*)?')
                     AND {trimmed} NOT LIKE '0000%'
                    THEN try_cast({trimmed}[:10] AS DATE) END"""


def _nullif_columns(placeholder: str, columns: str) -> str:
    return ", ".join(
        f"nullif({name}, '{placeholder}') AS {name}" for name in columns.split()
    )


CLEAN_PRODUCT = f"""
SELECT * REPLACE (
    {as_integer("product_subcategory_key")} AS product_subcategory_key,
    {_nullif_columns("NULL", "english_product_name french_product_name spanish_product_name")},
    coalesce({as_number("standard_cost")}, 0) AS standard_cost,
    coalesce({as_number("list_price")}, 0) AS list_price,
    coalesce({as_number("weight")}, 0) AS weight,
    coalesce({as_number("dealer_price")}, 0) AS dealer_price,
    coalesce(safety_stock_level, 0) AS safety_stock_level,
    coalesce(reorder_point, 0) AS reorder_point)
FROM dim_product
WHERE {as_integer("dim_product.product_subcategory_key")} <> 0"""

CLEAN_CUSTOMER = f"""
SELECT * REPLACE (
    {_nullif_columns("NULL", "first_name middle_name last_name marital_status email_address")},
    {_nullif_columns("NULL", "english_education english_occupation address_line1 address_line2 phone")},
    {as_date("birth_date")} AS birth_date,
    {as_date("date_first_purchase")} AS date_first_purchase,
    CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE nullif(gender, 'NULL') END
        AS gender)
FROM dim_customer
WHERE customer_key <> 0"""

CLEAN_GEOGRAPHY = f"""
SELECT * REPLACE (
    {_nullif_columns("0", "city state_province_name country_region_code english_country_region_name")},
    nullif(sales_territory_key, 0) AS sales_territory_key)
FROM dim_geography
WHERE geography_key <> 0"""

CLEAN_SUBCATEGORY = (
    "SELECT * FROM dim_product_subcategory WHERE product_subcategory_key <> 0"
)
CLEAN_CATEGORY = "SELECT * FROM dim_product_category WHERE product_category_key <> 0"
CLEAN_DATE = "SELECT * FROM dim_date WHERE date_key <> 0"
CLEAN_SALES = """
SELECT * EXCLUDE (carrier_tracking_number, customer_po_number) FROM fact_internet_sales"""

CLEANED = {
    "fact_internet_sales": CLEAN_SALES,
    "dim_product": CLEAN_PRODUCT,
    "dim_product_subcategory": CLEAN_SUBCATEGORY,
    "dim_product_category": CLEAN_CATEGORY,
    "dim_customer": CLEAN_CUSTOMER,
    "dim_geography": CLEAN_GEOGRAPHY,
    "dim_date": CLEAN_DATE,
}

CLEAN_TABLES = union_all(f"""WITH cleaned AS ({query}),
             nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM cleaned) ON *)
        SELECT '{table}' AS table_name,
               (SELECT count(*) FROM {table}) AS rows_in,
               (SELECT count(*) FROM cleaned) AS rows_out,
               count(*)::INT AS n_columns,
               sum(value)::BIGINT AS null_cells
        FROM nulls""" for table, query in CLEANED.items())

DROP_UNKNOWN_MEMBERS = union_all(
    f"""SELECT '{table}' AS table_name, {key} AS member_key, count(*) AS n_rows,
               CASE {as_integer("product_subcategory_key") if table == PRODUCT else key} = 0
                   WHEN true THEN 'zero_key' WHEN false THEN 'kept' ELSE 'no_key' END AS outcome
        FROM {table} GROUP BY ALL""" for table, key in DIMENSION_KEYS.items()
)

FACT_CLEAN_KEEP = f"""
SELECT *,
       (product_key IN (SELECT product_key FROM ({CLEAN_PRODUCT}))) IS TRUE AS product_valid,
       (customer_key IN (SELECT customer_key FROM ({CLEAN_CUSTOMER}))) IS TRUE AS customer_valid,
       (order_date_key IN (SELECT date_key FROM ({CLEAN_DATE}))) IS TRUE AS date_valid
FROM ({CLEAN_SALES})"""

FACT_CLEAN_DROP = f"""
SELECT * EXCLUDE (product_valid, customer_valid, date_valid)
FROM ({FACT_CLEAN_KEEP})
WHERE product_valid AND customer_valid AND date_valid"""
