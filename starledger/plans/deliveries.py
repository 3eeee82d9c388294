"""Ingest sales from raw CSV lines and reconcile line counts per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.money import sum_money
from starledger.operators.records import (
    STATUSES,
    infer_field_types,
    validate_lines,
    filter_data_lines,
)
from starledger.runtime import repartition_small_scan
from starledger.sources.folders import read_table
from starledger.sources.parquet_tables import read_stored
from starledger.sources.schemas import COLUMN_TYPES, DELIVERED_LINES, to_ddl
from starledger.sources.scratch import create_scratch_folder

# Field names and types of a sales record, in CSV column order.
SALES_FIELDS = {
    "sales_order_number": "string",
    "sales_order_line_number": "bigint",
    "product_key": "bigint",
    "customer_key": "bigint",
    "order_date_key": "bigint",
    "order_date": "date",
    "order_quantity": "bigint",
    "sales_amount": "double",
    "carrier_tracking_number": "string",
    "customer_po_number": "string",
}
LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")


def load_lines(lines: DataFrame, path: str) -> None:
    """Write valid records to ``<path>/table=sales`` and the rest to ``<path>/table=quarantine``.

    A single partitioned write populates both tables, so each line is parsed once without caching.
    """
    validated = validate_lines(
        repartition_small_scan(filter_data_lines(lines)), SALES_FIELDS
    )
    routed = validated.selectExpr(
        *LINEAGE_COLUMNS,
        "status",
        *[f"if(status = 'good', {name}, NULL) AS {name}" for name in SALES_FIELDS],
        "if(status = 'good', NULL, raw_line) AS raw_line",
        "if(status = 'good', 'sales', 'quarantine') AS table",
    )
    routed.write.partitionBy("table").parquet(path, mode="overwrite")


def read_loaded_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed sales records written by ``load_lines`` at or under ``path``."""
    return _read_loaded(spark, path, "sales").select(*LINEAGE_COLUMNS, *SALES_FIELDS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines rejected by ``load_lines``, with the rejection reason in ``status``."""
    return _read_loaded(spark, path, "quarantine").select(
        *LINEAGE_COLUMNS, "status", "raw_line"
    )


def _read_loaded(spark: SparkSession, path: str, table: str) -> DataFrame:
    column_types = (
        COLUMN_TYPES[DELIVERED_LINES]
        | SALES_FIELDS
        | {"status": "string", "table": "string"}
    )
    return read_stored(spark, path, to_ddl(column_types)).where(F.col("table") == table)


def csv_sales_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load valid CSV records and quarantine invalid ones without failing the job.

    The sales and quarantine tables are written under ``<output>/deliveries``.
    """
    path = f"{output or create_scratch_folder(spark)}/deliveries"
    load_lines(read_table(spark, folder, DELIVERED_LINES), path)
    return read_loaded_sales(spark, path)


def csv_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's lines by validation status and sum the sales from its valid records."""
    lines = repartition_small_scan(read_table(spark, folder, DELIVERED_LINES))
    status_counts = [
        F.expr(f"count_if(status = '{status}') AS n_{status}") for status in STATUSES
    ]
    return (
        validate_lines(lines, SALES_FIELDS)
        .withColumn("loaded_amount", F.expr("if(status = 'good', sales_amount, NULL)"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *status_counts,
            sum_money("loaded_amount").cast("double").alias("total_sales"),
        )
    )


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types, showing where invalid values force a fallback to string."""
    lines = repartition_small_scan(read_table(spark, folder, DELIVERED_LINES))
    return infer_field_types(lines, list(SALES_FIELDS))
