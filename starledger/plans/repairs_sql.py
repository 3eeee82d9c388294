"""DuckDB SQL for the result of ``starledger.plans.repairs``."""

from starledger.plans.cleaning_sql import CLEAN_GEOGRAPHY, CLEAN_PRODUCT
from starledger.plans.measures_sql import DELIVERY_KEY_COLUMNS
from starledger.plans.star_sql import STAR_FACT


def _is_late(key: str, dimension_sql: str) -> str:
    return f"({key} IN (SELECT {key} FROM ({dimension_sql}) WHERE loaded_at >= '2020-12-01')) IS TRUE"


REPAIRED_SALES = f"""
SELECT {DELIVERY_KEY_COLUMNS}, product_key, customer_key, sales_amount,
       english_product_name, english_product_category_name, list_price,
       gender, yearly_income, city, english_country_region_name,
       {_is_late("product_key", CLEAN_PRODUCT)} AS product_repaired,
       (date_first_purchase >= '2024-01-01') IS TRUE AS customer_repaired,
       {_is_late("geography_key", CLEAN_GEOGRAPHY)} AS geography_repaired
FROM ({STAR_FACT})"""
