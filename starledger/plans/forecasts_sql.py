"""DuckDB SQL for the features and labels used by ``starledger.plans.forecasts``."""

from starledger.plans.cleaning_sql import CLEAN_CUSTOMER
from starledger.plans.measures_sql import AMOUNT

CUSTOMER_HISTORIES = f"""
WITH sales AS (
    SELECT * REPLACE (coalesce(customer_key, 0) AS customer_key), {AMOUNT} AS amount,
           make_date(target_year, 1, 1) AS new_year
    FROM fact_internet_sales, (VALUES (2023), (2024)) AS years (target_year)),
past AS (
    SELECT target_year, customer_key, sum(amount)::VARCHAR::DOUBLE AS past_revenue,
           count(DISTINCT sales_order_number) AS n_orders,
           min(new_year - order_date)::INT AS days_since_order
    FROM sales WHERE order_date < new_year AND loaded_at < new_year GROUP BY ALL),
coming AS (
    SELECT target_year, customer_key, sum(amount) AS revenue
    FROM sales WHERE year(order_date) = target_year GROUP BY ALL),
joined AS (
    SELECT past.*, coalesce(yearly_income, 0) AS yearly_income, coalesce(revenue, 0) AS revenue
    FROM past LEFT JOIN coming USING (target_year, customer_key)
    LEFT JOIN (SELECT DISTINCT customer_key, yearly_income FROM ({CLEAN_CUSTOMER}))
        USING (customer_key)),
thresholds AS (
    SELECT target_year, revenue AS threshold FROM joined
    QUALIFY row_number() OVER (PARTITION BY target_year ORDER BY revenue)
            = (7 * count(*) OVER (PARTITION BY target_year) + 9) // 10)
SELECT * EXCLUDE (revenue, threshold), revenue::VARCHAR::DOUBLE AS year_revenue,
       (revenue > 0 AND revenue >= threshold)::INT AS label
FROM joined JOIN thresholds USING (target_year)"""
