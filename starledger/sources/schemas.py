"""Names and column types of the raw warehouse tables.

Columns that the source system exports with placeholder values, such as prices and birth dates,
are declared as strings. They are cast to their target types during cleaning.
"""

SALES = "fact_internet_sales"
PRODUCT = "dim_product"
SUBCATEGORY = "dim_product_subcategory"
CATEGORY = "dim_product_category"
CUSTOMER = "dim_customer"
GEOGRAPHY = "dim_geography"
DATE = "dim_date"
DELIVERED_LINES = "fact_csv_lines"

# Primary key of each dimension, in the order their columns appear in the denormalized fact table.
DIMENSION_KEYS = {
    PRODUCT: "product_key",
    SUBCATEGORY: "product_subcategory_key",
    CATEGORY: "product_category_key",
    CUSTOMER: "customer_key",
    GEOGRAPHY: "geography_key",
    DATE: "date_key",
}
DIMENSIONS = tuple(DIMENSION_KEYS)
STAR_TABLES = (SALES, *DIMENSIONS)

# An order line can be loaded several times; a later version is a correction. Fact rows with the
# same DELIVERY_KEY are exact duplicates.
ORDER_LINE_KEY = ("sales_order_number", "sales_order_line_number")
DELIVERY_KEY = (*ORDER_LINE_KEY, "loaded_at")

PRODUCT_NAME = "english_product_name"
SUBCATEGORY_NAME = "english_product_subcategory_name"
CATEGORY_NAME = "english_product_category_name"
COUNTRY = "english_country_region_name"

COLUMN_TYPES = {
    SALES: {
        "sales_order_number": "string",
        "sales_order_line_number": "int",
        "product_key": "bigint",
        "customer_key": "bigint",
        "order_date_key": "bigint",
        "order_date": "date",
        "order_quantity": "int",
        "sales_amount": "double",
        "carrier_tracking_number": "string",
        "customer_po_number": "string",
        "sales_territory_key": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    PRODUCT: {
        "product_key": "bigint",
        "product_subcategory_key": "string",
        "english_product_name": "string",
        "french_product_name": "string",
        "spanish_product_name": "string",
        "standard_cost": "string",
        "list_price": "string",
        "weight": "string",
        "dealer_price": "string",
        "safety_stock_level": "int",
        "reorder_point": "int",
        "loaded_at": "timestamp_ntz",
    },
    SUBCATEGORY: {
        "product_subcategory_key": "bigint",
        "product_subcategory_alternate_key": "bigint",
        "english_product_subcategory_name": "string",
        "product_category_key": "bigint",
    },
    CATEGORY: {
        "product_category_key": "bigint",
        "english_product_category_name": "string",
    },
    CUSTOMER: {
        "customer_key": "bigint",
        "geography_key": "bigint",
        "first_name": "string",
        "middle_name": "string",
        "last_name": "string",
        "birth_date": "string",
        "marital_status": "string",
        "gender": "string",
        "email_address": "string",
        "yearly_income": "int",
        "english_education": "string",
        "english_occupation": "string",
        "address_line1": "string",
        "address_line2": "string",
        "phone": "string",
        "date_first_purchase": "string",
    },
    GEOGRAPHY: {
        "geography_key": "bigint",
        "city": "string",
        "state_province_name": "string",
        "country_region_code": "string",
        "english_country_region_name": "string",
        "sales_territory_key": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    DATE: {
        "date_key": "bigint",
        "full_date": "date",
        "calendar_year": "int",
        "calendar_quarter": "int",
        "month_number": "int",
        "weekday_number": "int",
    },
    DELIVERED_LINES: {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
