"""DuckDB SQL equivalents of the queries in ``starledger.plans.exports``."""

from starledger.plans.measures_sql import TOTAL_SALES
from starledger.plans.star_sql import STAR_FACT

REPORTING_ROWS = f"""
SELECT sales_order_number, order_date, customer_key, product_key, english_product_name,
       english_product_category_name, english_country_region_name, sales_amount
FROM ({STAR_FACT})"""

FACT_EXPORT = f"""
SELECT * REPLACE (
    nullif(sales_order_number, '') AS sales_order_number,
    nullif(english_product_name, '') AS english_product_name,
    nullif(english_product_category_name, '') AS english_product_category_name,
    nullif(english_country_region_name, '') AS english_country_region_name)
FROM ({REPORTING_ROWS})"""

EXPORT_INCREMENTAL_REFRESH = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS n_rows,
       count(english_product_name) AS n_with_product,
       count(english_country_region_name) AS n_with_country,
       {TOTAL_SALES} AS total_sales,
       count(*) FILTER (loaded_at >= TIMESTAMP '2024-12-01') AS n_new_rows,
       n_new_rows > 0 AS rewritten
FROM ({STAR_FACT}) GROUP BY order_month"""
