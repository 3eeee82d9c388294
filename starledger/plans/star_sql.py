"""DuckDB SQL for the results of ``starledger.plans.star``."""

from starledger.plans.cleaning_sql import (
    CLEAN_CATEGORY,
    CLEAN_CUSTOMER,
    CLEAN_DATE,
    CLEAN_GEOGRAPHY,
    CLEAN_PRODUCT,
    CLEAN_SALES,
    CLEAN_SUBCATEGORY,
)

PRODUCT_HIERARCHY = f"""
SELECT DISTINCT *
FROM ({CLEAN_PRODUCT})
LEFT JOIN ({CLEAN_SUBCATEGORY}) USING (product_subcategory_key)
LEFT JOIN ({CLEAN_CATEGORY}) USING (product_category_key)"""

CUSTOMER_GEOGRAPHY = f"""
SELECT DISTINCT *
FROM ({CLEAN_CUSTOMER})
LEFT JOIN ({CLEAN_GEOGRAPHY}) USING (geography_key)"""

_STAR_JOIN = f"""
({CLEAN_SALES}) AS f
LEFT JOIN ({PRODUCT_HIERARCHY}) AS p ON f.product_key = p.product_key
LEFT JOIN ({CUSTOMER_GEOGRAPHY}) AS c ON f.customer_key = c.customer_key
LEFT JOIN ({CLEAN_DATE}) AS d ON f.order_date_key = d.date_key"""

STAR_FACT = f"""
SELECT f.*,
       p.* EXCLUDE (product_key, loaded_at),
       c.* EXCLUDE (customer_key, sales_territory_key, loaded_at),
       d.* EXCLUDE (date_key)
FROM {_STAR_JOIN}"""

SCHEMA_REPORT = f"""
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END
           AS data_type,
       CASE WHEN column_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') THEN 'numeric'
            WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'other' END AS kind,
       nulls.value AS n_null,
       (SELECT count(*) FROM fact_internet_sales) AS n_rows,
       (count(*) OVER ())::INT AS n_columns
FROM (DESCRIBE {STAR_FACT})
JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({STAR_FACT})) ON *) AS nulls
  ON column_name = nulls.name"""

DUPLICATE_COLUMNS = f"""
SELECT 'loaded_at' AS column_name, 3 AS n_occurrences, 'fact_internet_sales' AS kept_from,
       count(*) FILTER (p.loaded_at <> f.loaded_at OR c.loaded_at <> f.loaded_at) AS n_conflicts
FROM {_STAR_JOIN}
UNION ALL
SELECT 'sales_territory_key', 2, 'fact_internet_sales',
       count(c.sales_territory_key)
           FILTER (c.sales_territory_key IS DISTINCT FROM f.sales_territory_key)
FROM {_STAR_JOIN}"""
