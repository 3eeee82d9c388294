"""DuckDB SQL for the results of ``starledger.plans.reports``."""

from starledger.plans.measures_sql import SALES_MEASURES, union_all
from starledger.plans.star_sql import STAR_FACT

REGION = """
CASE WHEN english_country_region_name IN ('United Kingdom', 'France', 'Germany') THEN 'Europe'
     WHEN english_country_region_name IN ('United States', 'Canada') THEN 'Americas'
     WHEN english_country_region_name = 'Australia' THEN 'Oceania' END"""

REGIONAL_SALES = f"SELECT *, {REGION} AS region FROM ({STAR_FACT})"

_RANK = "(rank() OVER (ORDER BY total_sales DESC))::INT AS sales_rank"

SALES_BY_INCOME_REGION = f"""
SELECT *, {_RANK}
FROM (SELECT yearly_income, region, {SALES_MEASURES} FROM ({REGIONAL_SALES}) GROUP BY ALL)
WHERE yearly_income IS NOT NULL AND region IS NOT NULL"""

SALES_BY_PRODUCT_REGION = f"""
SELECT english_product_name, region, {SALES_MEASURES}
FROM ({REGIONAL_SALES})
WHERE english_product_name IS NOT NULL AND region IS NOT NULL
GROUP BY ALL"""

TOP_PRODUCT_PER_REGION = f"""
SELECT *, {_RANK}
FROM (SELECT DISTINCT ON (region) region, english_product_name, n_rows, total_sales
      FROM ({SALES_BY_PRODUCT_REGION})
      ORDER BY region, total_sales DESC, english_product_name)"""

REGIONAL_SALES_REPORTS = f"""
SELECT report, region, yearly_income, english_product_name, n_rows, total_sales, sales_rank
FROM (SELECT 'income_region' AS report, * FROM ({SALES_BY_INCOME_REGION})
      UNION ALL BY NAME
      SELECT 'top_product' AS report, * FROM ({TOP_PRODUCT_PER_REGION})
      UNION ALL BY NAME
      SELECT 'unmapped' AS report, {SALES_MEASURES} FROM ({REGIONAL_SALES}) WHERE region IS NULL)"""

SALES_BY_YEAR_MONTH = f"""
SELECT 'month' AS grain, calendar_year, month_number, {SALES_MEASURES}
FROM ({STAR_FACT}) GROUP BY ALL
UNION ALL
SELECT 'year', calendar_year, NULL, {SALES_MEASURES}
FROM ({STAR_FACT}) GROUP BY ALL"""

SALES_BY_CATEGORY_COUNTRY = f"""
SELECT english_product_category_name, english_product_subcategory_name,
       english_country_region_name, {SALES_MEASURES}
FROM ({STAR_FACT}) GROUP BY ALL"""

REGION_MAP = f"""
SELECT english_country_region_name, region, {SALES_MEASURES}
FROM ({REGIONAL_SALES}) GROUP BY ALL"""

_MISSING_GEOGRAPHY_CAUSE = """
CASE WHEN (nullif(customer_key, 0) IN (SELECT customer_key FROM dim_customer)) IS NOT TRUE
     THEN 'no_customer'
     WHEN (nullif(geography_key, 0) IN (SELECT geography_key FROM dim_geography)) IS NOT TRUE
     THEN 'no_geography'
     WHEN english_country_region_name IS NULL THEN 'no_country' END"""

MISSING_GEOGRAPHY = f"WITH star AS ({STAR_FACT})\n" + union_all(
    f"SELECT '{cause}' AS cause, {SALES_MEASURES} FROM star WHERE {_MISSING_GEOGRAPHY_CAUSE} = '{cause}'"
    for cause in ("no_customer", "no_geography", "no_country")
)

REPORT_COVERAGE = f"WITH sales AS ({REGIONAL_SALES})\n" + union_all(
    f"SELECT '{report}' AS report, '{status}' AS status, {SALES_MEASURES} FROM sales WHERE {cond}"
    for report, attribute in [
        ("income_region", "yearly_income"),
        ("product_region", "english_product_name"),
    ]
    for status, cond in [
        ("no_region", "region IS NULL"),
        ("no_attribute", f"region IS NOT NULL AND {attribute} IS NULL"),
        ("reported", f"region IS NOT NULL AND {attribute} IS NOT NULL"),
    ]
)
