"""DuckDB SQL equivalents of the queries in ``starledger.plans.features``."""

from starledger.plans.customers_sql import LABELLED_REVENUE
from starledger.plans.measures_sql import DELIVERY_KEY_COLUMNS, union_all
from starledger.plans.star_sql import STAR_FACT

_CATEGORICAL_COLUMNS = """
    english_product_subcategory_name english_product_category_name city state_province_name
    country_region_code gender english_education english_occupation marital_status""".split()
_NUMERIC_COLUMNS = """
    calendar_quarter calendar_year customer_key dealer_price geography_key list_price month_number
    order_date_key product_category_key product_key product_subcategory_alternate_key
    product_subcategory_key reorder_point safety_stock_level sales_order_line_number
    sales_territory_key standard_cost weekday_number weight yearly_income""".split()
_NUMERIC_FEATURES = [*_NUMERIC_COLUMNS, "order_year", "order_month", "order_day"]
_NUMERIC_FEATURES += [f"{name}_idx" for name in _CATEGORICAL_COLUMNS]


def _format_columns(columns: list[str], template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in columns)


def _build_index_ctes(fit_predicate: str = "true") -> str:
    """Build the ``star``, ``numbering`` and ``indexed`` CTEs.

    ``numbering`` fits category indexes on the rows of ``star`` matching ``fit_predicate``, and
    ``indexed`` applies them to all rows.
    """
    counts_query = union_all(
        f"""SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_rows
            FROM star WHERE {fit_predicate} AND {name} IS NOT NULL GROUP BY {name}
            UNION ALL
            SELECT '{name}', NULL, count(*) FROM star WHERE {fit_predicate} AND {name} IS NULL"""
        for name in _CATEGORICAL_COLUMNS
    )
    index_template = """(SELECT min(idx) FROM numbering
                WHERE column_name = '{0}' AND (category = {0} OR category IS NULL)) AS {0}_idx"""
    return f"""
WITH star AS ({STAR_FACT}),
numbering AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name
                                  ORDER BY category IS NULL, n_rows DESC, category) - 1)::INT AS idx
    FROM ({counts_query})),
indexed AS (SELECT *, {_format_columns(_CATEGORICAL_COLUMNS, index_template)} FROM star)"""


_BEFORE_2024 = "loaded_at < TIMESTAMP '2024-01-01'"
_CATEGORY_COUNT = "(SELECT max(idx) FROM numbering WHERE column_name = '{0}')"
_ONE_HOT = (
    "list_transform(range("
    + _CATEGORY_COUNT
    + "), lambda slot: (slot = {0}_idx)::DOUBLE)"
)
_UNSEEN_FLAG = "({0} IS NOT NULL AND {0}_idx = " + _CATEGORY_COUNT + ")::INT"

STRING_INDEX = f"{_build_index_ctes()} SELECT * FROM numbering"

ONE_HOT = f"""{_build_index_ctes()}
SELECT {DELIVERY_KEY_COLUMNS}, {_format_columns(_CATEGORICAL_COLUMNS, _ONE_HOT + " AS {0}_vec")} FROM indexed"""

ENCODE_NEW_ROWS = f"""{_build_index_ctes(_BEFORE_2024)}
SELECT {DELIVERY_KEY_COLUMNS}, {_format_columns(_CATEGORICAL_COLUMNS, "{0}_idx")},
       {_format_columns(_CATEGORICAL_COLUMNS, _UNSEEN_FLAG, " + ")} AS n_unseen
FROM indexed WHERE NOT {_BEFORE_2024}"""

_FILL_NUMERIC_NULLS = _format_columns(
    [*_NUMERIC_COLUMNS, "order_quantity", "sales_amount"], "coalesce(i.{0}, 0) AS {0}"
)
_FILL_CATEGORICAL_NULLS = _format_columns(
    [*_CATEGORICAL_COLUMNS, "english_country_region_name"],
    "coalesce({0}, 'Unknown') AS {0}",
)

# CTEs for the model dataset, feature layout, dense vectors and per-slot statistics.
# Must follow the CTEs from ``_build_index_ctes``.
_VECTOR_CTES = f"""
dataset AS (
    SELECT i.* EXCLUDE (english_product_name, french_product_name, spanish_product_name, first_name,
                        middle_name, last_name, address_line1, address_line2, phone, email_address,
                        {_format_columns(_CATEGORICAL_COLUMNS, "{0}_idx")})
               REPLACE ({_FILL_NUMERIC_NULLS}, {_FILL_CATEGORICAL_NULLS}),
           {_format_columns(["year", "month", "day"], "coalesce({0}(order_date), 0)::INT AS order_{0}")},
           {_format_columns(_CATEGORICAL_COLUMNS, "{0}_idx")},
           label
    FROM indexed AS i
    JOIN ({LABELLED_REVENUE}) AS c ON coalesce(i.customer_key, 0) = c.customer_key),
layout AS (
    SELECT (row_number() OVER (ORDER BY block, idx) - 1)::INT AS slot, kind, source_column, category
    FROM (SELECT 0 AS block, unnest(range({len(_NUMERIC_FEATURES)})) AS idx, 'numeric' AS kind,
                 unnest({_NUMERIC_FEATURES}) AS source_column, NULL AS category
          UNION ALL
          SELECT list_position({_CATEGORICAL_COLUMNS}, column_name), idx, 'one_hot', column_name, category
          FROM numbering WHERE category IS NOT NULL)),
vectors AS (
    SELECT {DELIVERY_KEY_COLUMNS}, customer_key, label, sales_amount,
           flatten([[{_format_columns(_NUMERIC_FEATURES, "{0}::DOUBLE")}],
                    {_format_columns(_CATEGORICAL_COLUMNS, _ONE_HOT)}]) AS vector
    FROM dataset),
figures AS (
    SELECT slot, avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std,
           count(*) FILTER (value <> 0) AS n_nonzero
    FROM (SELECT unnest(range(len(vector))) AS slot, unnest(vector) AS value FROM vectors)
    GROUP BY slot)"""
_WITH_VECTORS = f"{_build_index_ctes()}, {_VECTOR_CTES}"

DENSE_VECTORS = f"{_WITH_VECTORS} SELECT * FROM vectors"

DENSE_VECTORS_LEARNED_BEFORE_2024 = f"""{_build_index_ctes(_BEFORE_2024)}, {_VECTOR_CTES}
SELECT * FROM vectors"""

MODEL_DATASET = f"{_WITH_VECTORS} SELECT * FROM dataset"

FEATURE_COLUMNS = f"{_WITH_VECTORS} SELECT * FROM layout"

FEATURE_STATISTICS = f"""{_WITH_VECTORS}
SELECT layout.*, {_format_columns(["n_nonzero", "mean", "std"], "coalesce({0}, 0) AS {0}")}
FROM layout LEFT JOIN figures USING (slot)"""

ASSEMBLE_FEATURES = f"""{_WITH_VECTORS}
SELECT * EXCLUDE (sales_amount, vector),
       len(vector)::INT AS n_slots,
       list_filter(range(len(vector)), lambda slot: vector[slot + 1] <> 0)::INT[] AS slots,
       list_filter(vector, lambda value: value <> 0) AS slot_values
FROM vectors"""

SCALER_STATISTICS = f"SELECT * EXCLUDE (kind, n_nonzero) FROM ({FEATURE_STATISTICS})"

STANDARD_SCALE = f"""{_WITH_VECTORS}
SELECT {DELIVERY_KEY_COLUMNS}, label,
       list_transform(vector, lambda x, i: if(stds[i] = 0, 0, (x - means[i]) / stds[i]))
           AS scaled_features
FROM (SELECT *, (SELECT list(mean ORDER BY slot) FROM figures) AS means,
                (SELECT list(std ORDER BY slot) FROM figures) AS stds
      FROM vectors)"""
