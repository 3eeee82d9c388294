"""Jobs that store tables can be repeated, reordered and interrupted without harm."""

from collections import Counter
from pathlib import Path

import pytest

from starledger import Warehouse
from starledger.operators import totals
from starledger.operators.keys import split_possible
from starledger.operators.merging import upsert_latest
from starledger.operators.totals import add_totals, read_totals
from starledger.plans import corrections, deliveries, intake, repairs
from starledger.plans.cleaning_sql import CLEAN_CUSTOMER
from starledger.plans.corrections_sql import LATEST_SALES
from starledger.plans.deliveries_sql import VALIDATED_LINES
from starledger.plans.exports_sql import REPORTING_ROWS
from starledger.plans.intake_sql import DELIVERY_CHANGES
from starledger.plans.repairs_sql import REPAIRED_SALES
from starledger.plans.star_sql import STAR_FACT
from starledger.runtime import create_literal_df
from starledger.sources import versioned
from starledger.sources.schemas import (
    CUSTOMER,
    DELIVERED_LINES,
    GEOGRAPHY,
    PRODUCT,
    SALES,
)
from starledger.sources.versioned import VersionedTable
from tests.helpers import (
    NO_BROADCAST,
    assert_matches_sql,
    to_multiset,
    record_written_plans,
    session_settings,
    fetch_sql_rows,
)


@pytest.fixture
def sales(spark, awkward):
    return Warehouse.open(spark, awkward).raw(SALES)


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def stop(*_, **__):
    raise InterruptedError


def test_loads_may_come_in_any_order_and_more_than_once(
    spark, awkward, sales, tmp_path
):
    loads = [
        sales.where(f"pmod(hash(loaded_at), 3) = {number}") for number in (2, 0, 1)
    ]
    for load in loads:
        corrections.merge_load(VersionedTable(spark, str(tmp_path)), load)
    table = VersionedTable(spark, str(tmp_path))
    corrections.merge_load(table, loads[0])
    assert table.version == len(loads)
    assert_matches_sql(table.read(), awkward, LATEST_SALES)


def test_a_merge_that_stops_midway_leaves_the_table_as_it_was(
    spark, awkward, sales, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/latest_sales"
    corrections.merge_load(
        VersionedTable(spark, folder), sales.where("year(loaded_at) = 2023")
    )
    before = to_multiset(VersionedTable(spark, folder).read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "publish_text", stop)
        corrections.fact_upsert_latest(spark, awkward, str(tmp_path))
    assert to_multiset(VersionedTable(spark, folder).read()) == before

    resumed = corrections.fact_upsert_latest(spark, awkward, str(tmp_path))
    assert_matches_sql(resumed, awkward, LATEST_SALES)
    unused = VersionedTable(spark, folder).unused_folders()
    assert unused and not any(
        name in file for name in unused for file in resumed.inputFiles()
    )


def test_a_second_writer_cannot_overwrite_a_commit(spark, tmp_path):
    first, second = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    first.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second.replace(spark.range(2))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 1


def test_a_load_too_large_to_broadcast_moves_few_stored_rows(
    spark, tmp_path, monkeypatch
):
    def recording(rows, keys):
        possible, others = split_possible(rows, keys)
        moved.append(possible.count())
        return possible, others

    def rows(ids, month: str):
        return ids.selectExpr(
            "id", f"make_timestamp_ntz(2024, {month}, 1, 0, 0, 0) AS at"
        )

    moved = []
    table = VersionedTable(spark, str(tmp_path))
    upsert_latest(table, rows(spark.range(100_000), "1 + id % 2"), ["id"], "at")
    february = table.partitions[202402]
    for module in ("keys", "merging"):
        monkeypatch.setattr(f"starledger.operators.{module}.split_possible", recording)
    with session_settings(spark, NO_BROADCAST):
        upsert_latest(table, rows(spark.range(0, 100_000, 100), "3"), ["id"], "at")
    assert len(moved) == 2 and all(1000 <= count < 1100 for count in moved)
    assert table.partitions[202402] == february
    assert to_multiset(table.read().selectExpr("month(at)")) == {
        (1,): 49_000,
        (2,): 50_000,
        (3,): 1000,
    }


@pytest.mark.parametrize("limit", ["-1", "5k"])
def test_totals_are_added_once_and_settled_when_increments_have_grown(
    spark, tmp_path, monkeypatch, limit
):
    def add(batch_id: int, keys: range) -> VersionedTable:
        table = VersionedTable(spark, str(tmp_path))
        ones = create_literal_df(spark, [(key, 1) for key in keys], "id long, n long")
        add_totals(table, ones, ["id"], batch_id)
        return table

    monkeypatch.setattr(totals, "_MAX_INCREMENTS", 2)
    batches = [range(5000), *[range(4990, 5010)] * 3, range(20_000), range(1)]
    folders, expected = [], Counter()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        for batch_id, keys in enumerate(batches):
            add(batch_id, keys)
            table = add(batch_id, keys)
            expected.update(keys)
            assert dict(read_totals(table, ["id"]).collect()) == expected
            folders.append(sum(map(len, table.partitions.values())))
    assert folders == [1, 2, 3, 2, 3, 1]


def test_a_table_keeps_its_division(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(4), "id % 2")
    with pytest.raises(ValueError, match="is divided by"):
        table.commit(spark.range(4), "id % 3")


@pytest.mark.parametrize(
    "order", [(GEOGRAPHY, CUSTOMER, PRODUCT), (PRODUCT, CUSTOMER, GEOGRAPHY)]
)
def test_late_dimension_rows_may_arrive_in_any_order_and_twice(
    spark, awkward, tmp_path, order
):
    def known(table: str):
        return whole.raw(table).where("hash(*) % 2 = 0" if table in missing else "true")

    whole = Warehouse.open(spark, awkward)
    missing = set(order)
    table = VersionedTable(spark, str(tmp_path))
    repairs.initialize_wide_fact(table, Warehouse(spark, known))
    for name in (*order, order[0]):
        missing.discard(name)
        arrived = {name: whole.raw(name).where("hash(*) % 2 <> 0")}
        repairs.repair_wide_fact(table, Warehouse(spark, known), arrived)
    assert_matches_sql(table.read(), awkward, STAR_FACT)


def test_sales_are_not_shuffled_again_once_they_are_wide(spark, small, monkeypatch):
    plans = record_written_plans(monkeypatch)
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "200"}):
        sales = repairs.late_dimension_repair(spark, small)
    assert_matches_sql(sales, small, REPAIRED_SALES)
    stored, repaired = (plan for plan in plans if "table_partition" in plan)
    for plan in (stored, repaired):
        after_the_joins, join, _ = plan.partition("Join")
        assert join and "Exchange" not in after_the_joins


def test_a_stopped_intake_is_completed_and_takes_no_file_twice(
    spark, awkward, tmp_path, monkeypatch
):
    warehouse = Warehouse.open(spark, awkward)
    output = str(tmp_path)
    lines = warehouse.raw(DELIVERED_LINES)
    intake.IncrementalSalesLoader(warehouse, output).take_in(lines.limit(0))
    export = list_data_files(tmp_path / "reporting_sales")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(intake.IncrementalSalesLoader, "_update_labels", stop)
        intake.IncrementalSalesLoader(warehouse, output).take_in(
            lines.where("file_name < 'b'")
        )

    resumed = intake.delivered_sales_refresh(spark, awkward, output)
    assert_matches_sql(resumed, awkward, DELIVERY_CHANGES)
    assert export < list_data_files(tmp_path / "reporting_sales")
    rejected = f"SELECT line_id FROM ({VALIDATED_LINES}) WHERE status IN ('malformed', 'mistyped')"
    quarantine = deliveries.read_quarantine(spark, f"{output}/deliveries").select(
        "line_id"
    )
    assert_matches_sql(quarantine, awkward, rejected)
    again = intake.delivered_sales_refresh(spark, awkward, output).collect()
    assert again and all(row.value_before == row.value_after for row in again)


def test_rejected_lines_are_kept_as_they_came(spark, awkward, tmp_path):
    deliveries.csv_sales_load(spark, awkward, str(tmp_path))
    rejected = f"""SELECT line_id, file_name, line_no, status, raw_line FROM ({VALIDATED_LINES})
                   WHERE status IN ('malformed', 'mistyped')"""
    quarantine = deliveries.read_quarantine(spark, f"{tmp_path}/deliveries")
    assert to_multiset(quarantine) == Counter(fetch_sql_rows(awkward, rejected))
