"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

from collections.abc import Iterable

# Cast via VARCHAR to round the decimal representation; a direct DuckDB cast rounds the binary value.
AMOUNT = "coalesce(sales_amount::VARCHAR::DECIMAL(18, 2), 0)"
TOTAL_SALES = f"coalesce(sum({AMOUNT}), 0)::VARCHAR::DOUBLE"
SALES_MEASURES = f"count(*) AS n_rows, {TOTAL_SALES} AS total_sales"
DELIVERY_KEY_COLUMNS = "sales_order_number, sales_order_line_number, loaded_at"


def union_all(queries: Iterable[str]) -> str:
    """Combine queries into one statement with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
