"""Tables round-trip through CSV, and invalid input raises errors. Corrupt files are synthetic."""

import csv
import random
from collections import Counter
from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from starledger import Warehouse
from starledger.runtime import run_concurrently, create_literal_df
from starledger.sources import csv_records
from starledger.sources.csv_tables import read_csv, snake_case, write_csv
from starledger.sources.schemas import CATEGORY, CUSTOMER, SALES, STAR_TABLES
from starledger.sources.scratch import Workspace, materialize, create_scratch_folder
from tests.awkward_warehouse import TEXTS, make_edge_case_tables
from tests.helpers import NO_BROADCAST, to_multiset, get_physical_plan, session_settings

TYPES = {"id": "int", "text": "string"}
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "1k",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_file(path: Path, rows, line_end="\n", encoding="utf-8") -> str:
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.mark.parametrize("open_warehouse", [Warehouse.open, Warehouse.load])
def test_round_trip_only_changes_empty_strings_to_null(
    spark, awkward, tmp_path, open_warehouse
):
    for table, df in Warehouse.open(spark, awkward).raw_tables(STAR_TABLES).items():
        write_csv(df.repartition(3), f"{tmp_path}/{table}")
    originals = make_edge_case_tables()
    for table, df in (
        open_warehouse(spark, str(tmp_path)).raw_tables(STAR_TABLES).items()
    ):
        expected = [
            tuple(None if cell == "" else cell for cell in row)
            for row in originals[table]
        ]
        assert to_multiset(df) == Counter(expected), table


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_round_trip_handles_lf_crlf_and_bom(spark, tmp_path, line_end, encoding):
    char_combinations = map("".join, product('a ,"\\\n\r\t\0#', repeat=3))
    rows = list(enumerate([*filter(None, TEXTS), *char_combinations]))
    path = write_file(tmp_path / "rows.csv", [list(TYPES), *rows], line_end, encoding)
    write_csv(read_csv(spark, path, TYPES), f"{tmp_path}/copy")
    assert to_multiset(read_csv(spark, f"{tmp_path}/copy", TYPES)) == Counter(rows)


@pytest.mark.parametrize("settings", [{}, SMALL_SPLITS])
def test_reads_many_files_with_mixed_line_endings(spark, tmp_path, settings):
    texts = ["plain", "a\rb", "ends in\r", "a\nb", "a\r\nb", "\r\n\n"]
    rows = []
    for i in range(120):
        file_rows = [(i, text) for text in texts[: i % 7]]
        write_file(
            tmp_path / f"{i} %.csv", [list(TYPES), *file_rows], ["\r\n", "\n"][i % 2]
        )
        rows += file_rows
    with session_settings(spark, settings):
        assert to_multiset(read_csv(spark, str(tmp_path), TYPES)) == Counter(rows)


@pytest.mark.parametrize("spans_lines", [False, True])
def test_large_file_is_split_across_partitions(spark, tmp_path, spans_lines):
    rng = random.Random(1)
    tokens = [
        " back\\",
        ",",
        '"',
        "slash",
        "\r",
        *["\n", "\r\n", "\nid,text\n"] * spans_lines,
    ]
    lengths = [rng.choice([1, 2, 5, 9]) for _ in range(1500)] + [2000, 1]
    texts = ["".join(rng.choices(tokens, k=length)) for length in lengths]
    rows = list(enumerate([*texts, ("no quote" + "\n" * spans_lines) * 500, "last"]))
    path = write_file(tmp_path / "rows.csv", [list(TYPES), *rows], "\r\n", "utf-8-sig")
    with session_settings(spark, SMALL_SPLITS):
        df = read_csv(spark, path, TYPES)
        assert to_multiset(df) == Counter(rows)
        assert (
            max(to_multiset(df.selectExpr("spark_partition_id()")).values())
            < len(rows) / 2
        )
        assert ("Exchange" in get_physical_plan(df)) == spans_lines


def test_single_split_multiline_file_is_read_without_materializing(spark, tmp_path):
    rows = [(i, "two\r\nlines") for i in range(500)]
    path = write_file(tmp_path / "rows.csv", [list(TYPES), *rows])
    with Workspace(spark) as workspace:
        df = read_csv(spark, path, TYPES)
        assert not workspace.folders
        # The result is the same even if the file ends up in multiple splits at execution time.
        with session_settings(spark, SMALL_SPLITS):
            assert to_multiset(df) == Counter(rows)


def test_reads_files_beyond_listing_limit_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_MAX_LISTED_FILES", 2)
    rows = list(
        enumerate(["plain", 'a "b"', "a\nb", "\r\n", "long\n" * 3000, "c\n", "last"])
    )
    for row in rows:
        write_file(tmp_path / f"{row[0]}.csv", [list(TYPES), row])
    with session_settings(spark, SMALL_SPLITS | NO_BROADCAST):
        df = read_csv(spark, str(tmp_path), TYPES)
        assert to_multiset(df) == Counter(rows)
        assert "Broadcast" not in get_physical_plan(df)
    write_file(tmp_path / "other.csv", [["text", "id"]])
    with pytest.raises(ValueError, match="other.csv does not start with the header"):
        read_csv(spark, str(tmp_path), TYPES)


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        '"ID",text\n1,5" disk\n\n2,"two\nlines"\n3,8" disk'
    )
    expected = {(1, '5" disk'), (2, "two\nlines"), (3, '8" disk')}
    assert to_multiset(read_csv(spark, str(tmp_path), TYPES)) == Counter(expected)


@pytest.mark.parametrize(
    ("text", "message"),
    [('id,text\n1,"open\n2,b\n', "never closed"), ("text,id\n1,2\n", "header")],
)
def test_unclosed_quote_or_header_mismatch_raises(spark, tmp_path, text, message):
    write_file(tmp_path / "good.csv", [list(TYPES), (1, "a")])
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), TYPES).collect()


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    header = list("abcdefg")
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    write_file(tmp_path / "1.csv", [header, [1, 1, 1, "2024-02-29", timestamp, 1, ""]])
    write_file(tmp_path / "2.csv", [header, [-7, 2**31, "2.5E-3", "", "", "NULL", ""]])
    df = read_csv(spark, str(tmp_path), {})
    expected_types = [
        "int",
        "bigint",
        "double",
        "date",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert df.dtypes == list(zip(header, expected_types, strict=True))
    assert max(df.collect()) == (1, 1, 1.0, date(2024, 2, 29), timestamp, "1", None)


def test_reads_database_export_with_camel_case_names_and_extra_columns(spark, tmp_path):
    header = [
        "CustomerKey",
        "YearlyIncome",
        "Phone",
        "TotalChildren",
        "LastVisit",
        "Title",
    ]
    rows = [
        [1, "NULL", "007", 2, "2024-02-29", "NULL"],
        [2, 10000, "008", "", "", "Dr"],
    ]
    write_file(tmp_path / "DimCustomer.csv", [header, *rows], "\r\n")
    customers_df = Warehouse.open(spark, str(tmp_path)).raw(CUSTOMER)
    assert customers_df.columns == list(map(snake_case, header))
    assert sorted(customers_df.collect()) == [
        (1, None, "007", 2, date(2024, 2, 29), "NULL"),
        (2, 10000, "008", None, None, "Dr"),
    ]


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("CustomerPONumber", "customer_po_number"),
        ("AddressLine1", "address_line1"),
        ("a_b", "a_b"),
    ],
)
def test_snake_case(name, wanted):
    assert snake_case(name) == wanted


@pytest.mark.parametrize(
    ("record", "message"),
    [(["x", "a"], "id needs .*int"), ([1, "a", "extra"], "MALFORMED")],
)
def test_record_with_schema_mismatch_raises(spark, tmp_path, record, message):
    path = write_file(tmp_path / "rows.csv", [list(TYPES), record])
    with pytest.raises(Exception, match=message):
        read_csv(spark, path, TYPES).collect()


@pytest.mark.parametrize("table", [SALES, CATEGORY])
def test_table_without_files_raises_with_table_name(spark, tmp_path, table):
    (tmp_path / CATEGORY).mkdir()
    with pytest.raises(FileNotFoundError, match=table):
        Warehouse.open(spark, str(tmp_path)).raw(table)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(create_literal_df(spark, [(1,)], "id int"))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in f
        for f in materialized_df.inputFiles()
    )
    assert materialized_df.collect() == [(1,)]


def test_workspace_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    external_df = materialize(spark.range(1))
    with Workspace(spark):
        with Workspace(spark) as inner:
            retained_df = inner.keep(inner.store(spark.range(2)))
            (thread_df,) = run_concurrently(
                spark, [lambda: materialize(spark.range(3))]
            )
        assert exists_on_disk(retained_df) and not exists_on_disk(thread_df)
    assert exists_on_disk(external_df) and not exists_on_disk(retained_df)


def test_narrow_table_file_count_is_capped_at_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    settings = SMALL_SPLITS | {"spark.sql.shuffle.partitions": str(3 * cores)}
    with session_settings(spark, settings), Workspace(spark) as workspace:
        df = workspace.store_narrow(
            spark.range(1000).selectExpr("id % 500 AS key").distinct()
        )
        assert (len(df.inputFiles()), df.count()) == (cores, 500)


def test_narrow_table_file_count_scales_with_size_under_aqe(spark):
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(4 * cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    with session_settings(spark, settings), Workspace(spark) as workspace:
        small_df, large_df = (
            workspace.store_narrow(
                spark.range(size).selectExpr("xxhash64(id) AS key").distinct()
            )
            for size in (100, 30_000 * cores)
        )
        assert len(small_df.inputFiles()) == 1 and len(large_df.inputFiles()) > cores


def test_warehouse_remains_readable_after_workspace_closes(spark, tmp_path):
    write_file(tmp_path / f"{CUSTOMER}.csv", [["first_name"], ["two\nlines"]])
    warehouse = Warehouse.open(spark, str(tmp_path))
    with Workspace(spark):
        warehouse.raw(CUSTOMER)
    assert warehouse.raw(CUSTOMER).collect() == [("two\nlines",)]


def test_cluster_without_checkpoint_dir_raises():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_context))
