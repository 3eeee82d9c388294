"""DuckDB SQL equivalents of the queries in ``starledger.plans.customers``."""

from starledger.plans.measures_sql import AMOUNT, DELIVERY_KEY_COLUMNS
from starledger.plans.reports_sql import REGION
from starledger.plans.star_sql import CUSTOMER_GEOGRAPHY

LABELLED_REVENUE = f"""
WITH revenues AS (
    SELECT coalesce(customer_key, 0) AS customer_key, count(*) AS n_rows, sum({AMOUNT}) AS revenue
    FROM fact_internet_sales GROUP BY 1),
percentile AS (
    SELECT revenue FROM revenues
    QUALIFY row_number() OVER (ORDER BY revenue) = (7 * count(*) OVER () + 9) // 10)
SELECT *,
       revenue::VARCHAR::DOUBLE AS total_customer_revenue,
       (FROM percentile)::VARCHAR::DOUBLE AS threshold,
       (revenue >= (FROM percentile))::INT AS label
FROM revenues"""

CUSTOMER_REVENUE = (
    f"SELECT customer_key, n_rows, total_customer_revenue FROM ({LABELLED_REVENUE})"
)

REVENUE_THRESHOLD = f"""
SELECT count(*) AS n_customers, threshold, sum(label)::BIGINT AS n_high_value
FROM ({LABELLED_REVENUE}) GROUP BY threshold"""

LABEL_CUSTOMERS = f"""
SELECT customer_key, total_customer_revenue, threshold, label FROM ({LABELLED_REVENUE})"""

LABEL_ROWS = f"""
SELECT {DELIVERY_KEY_COLUMNS}, c.customer_key, label,
       count(*) OVER () / count(*) OVER (PARTITION BY label) AS class_weight
FROM fact_internet_sales AS f
JOIN ({LABELLED_REVENUE}) AS c ON coalesce(f.customer_key, 0) = c.customer_key"""

CLASS_WEIGHTS = f"""
SELECT label, count(DISTINCT customer_key) AS n_customers, count(*) AS n_rows, class_weight
FROM ({LABEL_ROWS}) GROUP BY ALL"""

HIGH_VALUE_BY_INCOME_REGION = f"""
SELECT yearly_income, {REGION} AS region,
       count(*) AS n_customers,
       sum(label)::BIGINT AS n_high_value,
       sum(revenue)::VARCHAR::DOUBLE AS total_revenue,
       sum(revenue * label)::VARCHAR::DOUBLE AS high_value_revenue
FROM ({LABELLED_REVENUE}) JOIN ({CUSTOMER_GEOGRAPHY}) USING (customer_key)
WHERE yearly_income IS NOT NULL AND region IS NOT NULL
GROUP BY ALL"""
