"""Ingest delivered sales files and incrementally update the export, reports and labels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.money import money_as_double
from starledger.functions.regions import region_of
from starledger.operators.star import Dimension, join_dimensions
from starledger.operators.totals import add_totals, read_totals
from starledger.operators.unions import union_with_label, union_all
from starledger.plans import deliveries, reports
from starledger.plans.customers import CustomerValues, revenue_per_customer
from starledger.plans.exports import EXPORT_COLUMNS
from starledger.plans.measures import aggregate_sales
from starledger.runtime import run_concurrently, create_literal_df
from starledger.sources.files import list_names, publish_text
from starledger.sources.parquet_tables import write_parquet
from starledger.sources.schemas import COUNTRY, DELIVERED_LINES, PRODUCT_NAME, SALES
from starledger.sources.scratch import Workspace, materialize, create_scratch_folder
from starledger.sources.versioned import VersionedTable
from starledger.warehouse import BOTH_BRANCHES, Warehouse


class IncrementalSalesLoader:
    """Maintain the tables in ``output`` derived from the fact table and all ingested files.

    Batch 0 is the initial fact load; each later batch holds the new files from one run. File names
    are committed first, every step is idempotent, and the completion marker is written last. The
    next run therefore resumes an interrupted batch, and no file is counted twice.

    Consumers read ``reporting_sales``, ``sales_by_income_region``, ``top_product_per_region`` and
    ``customer_labels``. Rejected records are stored in ``deliveries``.
    """

    def __init__(self, warehouse: Warehouse, output: str):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._output = output
        self._files, self._sales_totals, self._revenue = (
            VersionedTable(self._spark, f"{output}/{name}")
            for name in ("files", "sales_totals", "customer_revenue")
        )

    def take_in(self, lines: DataFrame) -> DataFrame:
        """Ingest valid records from all new files and return the metrics before and after."""
        if not self._is_finished(0):
            self._apply(self._warehouse.clean(SALES), 0)
        snapshot_path = f"{self._output}/figures_before"
        if self._is_finished(self._files.version):
            write_parquet(self._figures(), snapshot_path)
        else:
            self._apply_files(lines, self._files.version)

        batch_id = self._files.version + 1
        file_names = lines.select("file_name").distinct()
        new_files = materialize(
            file_names.join(self._known_files(), "file_name", "left_anti")
        )
        if not new_files.isEmpty():
            self._files.commit(new_files, batch_id)
            self._apply_files(lines, batch_id)
        return _compare_snapshots(
            self._spark.read.parquet(snapshot_path), self._figures()
        )

    def _known_files(self) -> DataFrame:
        if not self._files.version:
            return create_literal_df(self._spark, [], "file_name string")
        return self._files.read()

    def _is_finished(self, batch_id: int) -> bool:
        return str(batch_id) in list_names(self._spark, f"{self._output}/finished")

    def _apply_files(self, lines: DataFrame, batch_id: int) -> None:
        files = Dimension(
            "files", "file_name", self._files.read([batch_id]), unique=True
        )
        batch_lines = join_dimensions(lines, [files.with_marker("_is_own")]).where(
            "_is_own"
        )
        path = f"{self._output}/deliveries/batch={batch_id}"
        deliveries.load_lines(batch_lines.select(lines.columns), path)
        self._apply(deliveries.read_loaded_sales(self._spark, path), batch_id)

    def _apply(self, sales: DataFrame, batch_id: int) -> None:
        """Enrich a batch once, append it to the export, and update the reports and labels."""
        required_cols = [*EXPORT_COLUMNS, "yearly_income"]
        enriched = self._warehouse.enrich(sales, BOTH_BRANCHES, required_cols)
        with Workspace(self._spark):
            joined = materialize(enriched.select(required_cols))
            steps = (self._export, self._update_reports, self._update_labels)
            run_concurrently(
                self._spark, [partial(step, joined, batch_id) for step in steps]
            )
        publish_text(self._spark, f"{self._output}/finished/{batch_id}", "")

    def _export(self, sales: DataFrame, batch_id: int) -> None:
        columns = [
            F.col(name).cast(data_type) for name, data_type in EXPORT_COLUMNS.items()
        ]
        write_parquet(
            sales.select(columns), f"{self._output}/reporting_sales/batch={batch_id}"
        )

    def _update_reports(self, sales: DataFrame, batch_id: int) -> None:
        grain = reports.REGIONAL_GRAIN
        totals = aggregate_sales(sales.withColumn("region", region_of(COUNTRY)), *grain)
        add_totals(self._sales_totals, totals, grain, batch_id)
        reports.write_regional_reports(self._sales_totals.read(), self._output)

    def _update_labels(self, sales: DataFrame, batch_id: int) -> None:
        add_totals(
            self._revenue, revenue_per_customer(sales), ["customer_key"], batch_id
        )
        customers = CustomerValues.of_revenue(
            read_totals(self._revenue, ["customer_key"])
        )
        write_parquet(customers.label_table(), f"{self._output}/customer_labels")

    def _figures(self) -> DataFrame:
        """Return the output tables' current metrics as ``section``, ``item`` and ``value``."""

        def read_table(name: str) -> DataFrame:
            return self._spark.read.parquet(f"{self._output}/{name}")

        def read_report(name: str, column: str) -> DataFrame:
            return read_table(name).selectExpr(
                f"concat(region, ':', {column})", "total_sales"
            )

        labels = read_table("customer_labels")
        label_counts = labels.groupBy("threshold").agg(
            F.count("*").alias("n_customers"), F.sum("label").alias("n_high_value")
        )
        export = aggregate_sales(read_table("reporting_sales")).withColumnRenamed(
            "n_rows", "rows"
        )
        sections = {
            "export": money_as_double(export).unpivot([], None, "item", "value"),
            "income_region": read_report("sales_by_income_region", "yearly_income"),
            "top_product": read_report("top_product_per_region", PRODUCT_NAME),
            "label": label_counts.unpivot([], None, "item", "value"),
            "customer": labels.selectExpr("string(customer_key)", "double(label)"),
        }
        aligned_sections = {
            name: df.toDF("item", "value") for name, df in sections.items()
        }
        return union_with_label(aligned_sections, "section")


def _compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each metric's before and after values, excluding customers with unchanged labels."""
    snapshots = {"value_before": before, "value_after": after}
    unioned = union_all(
        df.withColumnRenamed("value", name) for name, df in snapshots.items()
    )
    items = unioned.groupBy("section", "item").agg(
        *[F.max(name).alias(name) for name in snapshots]
    )
    return items.where("section <> 'customer' OR NOT value_before <=> value_after")


def delivered_sales_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest newly delivered files and report the resulting changes.

    The export, both regional reports and the customer labels under ``output`` are built from the
    fact table on the first run and updated incrementally afterwards.
    """
    warehouse = Warehouse.open(spark, folder)
    loader = IncrementalSalesLoader(warehouse, output or create_scratch_folder(spark))
    return loader.take_in(warehouse.raw(DELIVERED_LINES))
