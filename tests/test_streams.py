"""Test that streaming jobs match batch results after restarts, replays and late-arriving data."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from starledger import Warehouse
from starledger.operators.scorecard import Scorecard
from starledger.plans.customers_sql import LABELLED_REVENUE
from starledger.plans.deliveries_sql import VALIDATED_LINES
from starledger.plans.exports_sql import REPORTING_ROWS
from starledger.plans.reports_sql import SALES_BY_INCOME_REGION, TOP_PRODUCT_PER_REGION
from starledger.plans.scoring import score_sales
from starledger.sources.schemas import CUSTOMER, DATE, DIMENSIONS, PRODUCT, SALES
from starledger.streaming import appends, totals
from tests.awkward_warehouse import make_edge_case_tables, write_table
from tests.helpers import (
    NO_BROADCAST,
    assert_matches_sql,
    to_multiset,
    session_settings,
)

REFERENCE_SQL_BY_JOB = {
    appends.CsvIngest: f"""SELECT * REPLACE (if(status = 'good', NULL, raw_line) AS raw_line)
                           FROM ({VALIDATED_LINES}) WHERE status NOT IN ('header', 'blank')""",
    appends.FactExport: REPORTING_ROWS,
    appends.DistinctFact: f"SELECT DISTINCT * FROM {SALES}",
    totals.SalesByIncomeRegion: SALES_BY_INCOME_REGION,
    totals.TopProductPerRegion: TOP_PRODUCT_PER_REGION,
    totals.CustomerLabels: LABELLED_REVENUE,
}


def catch_up(job_type, warehouse, base_dir):
    job = job_type(warehouse, f"{base_dir}/output")
    return job.catch_up(job.arrivals(f"{base_dir}/landing"))


@pytest.fixture
def deliver(spark, awkward, tmp_path):
    """Return a function that writes rows to a new landing file and runs a fresh job instance."""
    landing_dir = tmp_path / "landing"

    def write_and_run(job_type, rows):
        file_path = landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet"
        write_table(file_path, job_type.source_table, rows)
        return catch_up(job_type, Warehouse.open(spark, awkward), tmp_path)

    return write_and_run


def run_with_injected_failure(deliver, job_type):
    """Run three micro-batches, failing the second between its write and its checkpoint commit."""

    class FailingJob(job_type):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

    rows = make_edge_case_tables()[job_type.source_table]
    deliver(job_type, rows[0::3])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(FailingJob, rows[1::3])
    return deliver(job_type, rows[2::3])


@pytest.mark.parametrize("job_type", REFERENCE_SQL_BY_JOB)
def test_stream_matches_batch_result_after_recovery(deliver, awkward, job_type):
    result_df = run_with_injected_failure(deliver, job_type)
    query = (
        f"SELECT {', '.join(result_df.columns)} FROM ({REFERENCE_SQL_BY_JOB[job_type]})"
    )
    assert_matches_sql(result_df, awkward, query)


@pytest.mark.parametrize("job_type", [*REFERENCE_SQL_BY_JOB, totals.QualityMonitor])
def test_empty_batch_produces_empty_table(deliver, job_type):
    assert deliver(job_type, []).isEmpty()


@pytest.mark.parametrize(
    "job_type", [*REFERENCE_SQL_BY_JOB, totals.QualityMonitor, appends.ScoreSales]
)
def test_empty_landing_dir_produces_empty_table(spark, awkward, tmp_path, job_type):
    (tmp_path / "landing").mkdir()
    assert catch_up(job_type, Warehouse.open(spark, awkward), tmp_path).collect() == []


@pytest.mark.parametrize("job_type", [appends.DistinctFact, appends.ScoreSales])
def test_stream_reads_extra_warehouse_columns(spark, awkward, tmp_path, job_type):
    base_warehouse = Warehouse.open(spark, awkward)
    sales_df = (
        base_warehouse.raw(SALES)
        .distinct()
        .selectExpr("*", "1.25D * order_quantity AS freight")
    )
    sales_df.write.parquet(f"{tmp_path}/landing")
    warehouse = Warehouse(
        spark, lambda table: sales_df if table == SALES else base_warehouse.raw(table)
    )
    result_df = catch_up(job_type, warehouse, tmp_path)
    if job_type is appends.ScoreSales:
        scorecard = Scorecard.load(spark, f"{tmp_path}/output/model")
        assert "freight" in scorecard.space.numeric
        sales_df = score_sales(sales_df, warehouse.dimensions(DIMENSIONS), scorecard)
    assert to_multiset(result_df) == to_multiset(sales_df)


def test_incremental_runs_write_only_updated_customers(spark, deliver, tmp_path):
    def make_sales(customer_keys: range) -> list:
        return [
            (*template[:3], key, *template[4:7], 1.0 * key, *template[8:])
            for key in customer_keys
        ]

    template = make_edge_case_tables()[SALES][0]
    deliver(totals.CustomerLabels, make_sales(range(30_000)))
    for run in range(10):
        result_df = deliver(totals.CustomerLabels, make_sales(range(run, 30_000, 600)))
    all_written_df = spark.read.parquet(
        f"{tmp_path}/output/totals/data", recursiveFileLookup=True
    )
    assert all_written_df.count() == 30_000 + 10 * 50
    assert result_df.selectExpr("count(*)", "sum(n_rows)").first() == (30_000, 30_500)


def test_daily_quality_counts_match_python_reference(deliver):
    tables = make_edge_case_tables()
    dimension_keys = [
        {row[0] for row in tables[table]} for table in (PRODUCT, CUSTOMER, DATE)
    ]
    counts_by_day = {}
    for row in tables[SALES]:
        orphan_flags = [
            key not in keys for key, keys in zip(row[2:5], dimension_keys, strict=True)
        ]
        counts_by_day.setdefault(row[-1].date(), []).append(
            (1, row.count(None), *orphan_flags)
        )
    expected = [
        (day, *map(sum, zip(*counts, strict=True)))
        for day, counts in counts_by_day.items()
    ]
    assert to_multiset(
        run_with_injected_failure(deliver, totals.QualityMonitor)
    ) == Counter(expected)


def test_resumed_stream_scores_with_saved_model(spark, deliver, awkward, tmp_path):
    result_df = run_with_injected_failure(deliver, appends.ScoreSales)
    warehouse = Warehouse.open(spark, awkward)
    scorecard = Scorecard.load(spark, f"{tmp_path}/output/model")
    expected_df = score_sales(
        warehouse.raw(SALES), warehouse.dimensions(DIMENSIONS), scorecard
    )
    assert to_multiset(result_df) == to_multiset(expected_df)


def test_refund_can_change_top_product(deliver):
    template = make_edge_case_tables()[SALES][0]

    def make_sale(product_key, amount):
        return (*template[:2], product_key, 1, *template[4:7], amount, *template[8:])

    top_products = deliver(
        totals.TopProductPerRegion, [make_sale(9, 50.0), make_sale(8, 30.0)]
    ).collect()
    assert top_products == [("Americas", "plain", 50.0)]
    top_products = deliver(totals.TopProductPerRegion, [make_sale(9, -25.0)]).collect()
    assert top_products == [("Americas", "Unknown", 30.0)]


def test_deduplicates_across_batches_with_broadcast_disabled(spark, deliver):
    rows = make_edge_case_tables()[SALES]
    with session_settings(spark, NO_BROADCAST):
        deliver(appends.DistinctFact, rows[:400])
        assert to_multiset(deliver(appends.DistinctFact, rows[200:])) == Counter(
            set(rows)
        )
