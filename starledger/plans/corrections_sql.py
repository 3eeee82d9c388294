"""DuckDB SQL equivalents of the queries in ``starledger.plans.corrections``."""

from starledger.plans.measures_sql import AMOUNT

LATEST_SALES = """
SELECT DISTINCT * FROM fact_internet_sales
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY sales_order_number, sales_order_line_number)
"""

RESTATED_MONTHLY_SALES = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS n_rows,
       sum(amount)::VARCHAR::DOUBLE AS total_sales,
       count(*) FILTER (age = 1) AS n_lines,
       sum(if(age = 1, amount, 0))::VARCHAR::DOUBLE AS restated_sales,
       sum(if(age > 1, amount, 0))::VARCHAR::DOUBLE AS overstated_sales
FROM (SELECT order_date, {AMOUNT} AS amount,
             row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number
                                ORDER BY loaded_at DESC) AS age
      FROM fact_internet_sales)
GROUP BY order_month"""
