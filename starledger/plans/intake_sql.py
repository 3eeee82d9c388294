"""DuckDB SQL for ``starledger.plans.intake``: compare full recomputes before and after a load."""

from starledger.plans.customers_sql import LABEL_CUSTOMERS, REVENUE_THRESHOLD
from starledger.plans.deliveries_sql import CSV_SALES_LOAD
from starledger.plans.measures_sql import TOTAL_SALES, union_all
from starledger.plans.reports_sql import SALES_BY_INCOME_REGION, TOP_PRODUCT_PER_REGION

_SUMMARY_METRICS = union_all(
    [
        "SELECT 'export' AS section, 'rows' AS item, count(*) AS figure FROM fact_internet_sales",
        f"SELECT 'export', 'total_sales', {TOTAL_SALES} FROM fact_internet_sales",
        f"""SELECT 'income_region', region || ':' || yearly_income, total_sales
            FROM ({SALES_BY_INCOME_REGION})""",
        f"""SELECT 'top_product', region || ':' || english_product_name, total_sales
            FROM ({TOP_PRODUCT_PER_REGION})""",
        *(
            f"SELECT 'label', '{name}', {name} FROM ({REVENUE_THRESHOLD})"
            for name in ("threshold", "n_customers", "n_high_value")
        ),
        f"SELECT 'customer', customer_key::VARCHAR, label FROM ({LABEL_CUSTOMERS})",
    ]
)

DELIVERY_CHANGES = f"""
WITH all_sales AS (FROM fact_internet_sales UNION ALL BY NAME FROM ({CSV_SALES_LOAD}))
SELECT section, item, earlier.figure AS value_before, later.figure AS value_after
FROM ({_SUMMARY_METRICS}) AS earlier
FULL JOIN ({_SUMMARY_METRICS.replace("fact_internet_sales", "all_sales")}) AS later USING (section, item)
WHERE section <> 'customer' OR value_before IS DISTINCT FROM value_after"""
