"""End-to-end ETL tests on a hand-written landing file of synthetic records."""

import datetime
import os
from collections import Counter
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from tests.compare import to_records, count_rows_on_disk, tuples
from tillroll.plans import (
    bronze,
    etl,
    maintenance,
    queries,
    retraction,
    serving,
    silver,
)
from tillroll.plans.warehouse import SERVED_TOTALS, SERVED_TRANSACTIONS, Warehouse
from tillroll.sources import deliveries
from tillroll.sources.tables import Layout, SchemaMismatchError, Table
from tillroll.synthetic.generator import create_batches

EDGE_CASES = """\
transaction_id,customer_id,amount,timestamp,merchant
T01,C1,10.10,2024-03-05T08:00:00Z,SHOP_A
T02,C1,20.20,05/03/2024 23:59,SHOP_A
T03,C1,5.00,2024-03-06T00:00:00Z,???INVALID###
T03,C2,7.00,2024-03-06T01:00:00Z,SHOP_B
T04,,9.00,2024-03-05T09:00:00Z,SHOP_B
T04,C2,11.00,2024-03-05T09:30:00Z,SHOP_B
T05,C2,-3.00,2024-03-05T10:00:00Z,SHOP_A
T06,C6,0.00,2024-03-05T11:00:00Z,SHOP_A
T07,C2,250000.00,2024-03-05T12:00:00Z,SHOP_A
T08,C3,4.50,not-a-date,SHOP_B
T09,C3,abc,2024-03-05T13:00:00Z,SHOP_B
T10,C3,1.25,2024-03-05T23:30:00-05:00,SHOP_B
,C4,2.00,2024-03-05T14:00:00Z,SHOP_A
,C4,3.00,2024-03-05T15:00:00Z,SHOP_A
T11,C5,6.00,2024-03-05T16:00:00Z,SHOP_A
T11,,-6.00,2024-03-05T17:00:00Z,SHOP_B
"""
LATE_FILE = (
    "header\nT12,C1,0.70,2024-03-05T20:00:00Z,SHOP_A\nT01,C9,99,2024-03-05,SHOP_B\n"
)

MARCH_5 = datetime.date(2024, 3, 5)
MARCH_6 = datetime.date(2024, 3, 6)
EXPECTED_TOTALS = [
    ("C1", MARCH_5, 30.3),
    ("C1", MARCH_6, 5.0),
    ("C2", MARCH_5, 250000.0),
    ("C3", MARCH_5, 1.25),
    ("C4", MARCH_5, 2.0),
    ("C5", MARCH_5, 6.0),
]
EXPECTED_REPORTS = [
    ("bronze", 16, 16, 0, 16),
    ("serve_transactions", 16, 14, 2, 11),
    ("silver", 16, 7, 0, 7),
    ("serve_totals", 7, 6, 1, 6),
]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "batch_1.csv").write_text(EDGE_CASES)
    return tmp_path / "landing"


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(f"{tmp_path}/warehouse")


@pytest.fixture
def raw(spark, folder, warehouse) -> str:
    bronze.rebuild_bronze(spark, str(folder), warehouse.bronze)
    return warehouse.bronze


def read_table_rows(spark, location: str, *columns: str) -> list[tuple]:
    return tuples(Table(spark, location).read().select(*columns or ["*"]))


def test_etl_aggregates_first_duplicate_and_serves_latest(spark, folder, warehouse):
    assert etl.run_etl(spark, str(folder), warehouse) == EXPECTED_REPORTS
    assert read_table_rows(spark, warehouse.served_totals) == EXPECTED_TOTALS
    assert tuples(spark.table("dev.daily_customer_totals")) == EXPECTED_TOTALS
    customer_by_txn = dict(
        read_table_rows(
            spark, warehouse.served_transactions, "transaction_id", "customer_id"
        )
    )
    assert [customer_by_txn[txn_id] for txn_id in ("T03", "T04", "T11")] == [
        "C2",
        "C2",
        None,
    ]
    assert read_table_rows(
        spark, warehouse.quarantine(SERVED_TRANSACTIONS), "amount"
    ) == [(2.0,), (3.0,)]
    assert read_table_rows(
        spark, warehouse.quarantine(SERVED_TOTALS), "daily_total"
    ) == [(4.5,)]


def test_rerun_leaves_served_tables_unchanged_until_late_file_arrives(
    spark, folder, warehouse
):
    etl.run_etl(spark, str(folder), warehouse)
    transactions = read_table_rows(spark, warehouse.served_transactions)
    etl.run_etl(spark, str(folder), warehouse)
    assert read_table_rows(spark, warehouse.served_transactions) == transactions
    assert read_table_rows(spark, warehouse.served_totals) == EXPECTED_TOTALS

    (folder / "batch_2.csv").write_text(LATE_FILE)
    etl.run_etl(spark, str(folder), warehouse)
    assert read_table_rows(spark, warehouse.served_totals) == [
        ("C1", MARCH_5, 31.0),
        *EXPECTED_TOTALS[1:],
    ]
    assert (
        read_table_rows(spark, warehouse.silver, "run_id")
        == [(1,)] * 7 + [(2,)] * 7 + [(3,)] * 7
    )


def test_etl_does_not_reuse_totals_from_concurrent_job(spark, folder, raw, warehouse):
    silver.append_daily_totals(spark, raw, warehouse.silver)
    assert etl.Journal.current(spark, warehouse).run_id == 2
    # The run has been assigned an ID, but another job uses the same ID before the run appends.
    silver.append_daily_totals(spark, raw, warehouse.silver)
    (folder / "batch_2.csv").write_text(LATE_FILE)
    etl.run_etl(spark, str(folder), warehouse)
    assert read_table_rows(spark, warehouse.served_totals) == [
        ("C1", MARCH_5, 31.0),
        *EXPECTED_TOTALS[1:],
    ]
    assert (
        read_table_rows(spark, warehouse.silver, "run_id")
        == [(1,)] * 7 + [(2,)] * 7 + [(3,)] * 7
    )


def test_etl_runs_after_in_place_silver_compaction(spark, folder, raw, warehouse):
    for _ in range(2):
        silver.append_daily_totals(spark, raw, warehouse.silver)
    assert maintenance.compact_totals(spark, warehouse.silver).count() == 7
    (folder / "batch_2.csv").write_text(LATE_FILE)
    assert etl.run_etl(spark, str(folder), warehouse)[2] == ("silver", 18, 7, 0, 14)
    assert read_table_rows(spark, warehouse.served_totals) == [
        ("C1", MARCH_5, 31.0),
        *EXPECTED_TOTALS[1:],
    ]
    recompacted_df = maintenance.compact_totals(spark, warehouse.silver)
    assert tuples(recompacted_df.select("run_id", "merged_rows")) == [(3, 3)] * 7


def test_refresh_detects_bronze_rebuild_with_late_file(spark, warehouse, tmp_path):
    folder = tmp_path / "late"
    totals_path = warehouse.derived("totals")
    folder.mkdir()
    for name, record in (("batch_2", "T2,C1,10"), ("batch_1", "T1,C2,7")):
        (folder / f"{name}.csv").write_text(f"header\n{record},2024-03-05\n")
        bronze.rebuild_bronze(spark, str(folder), warehouse.bronze)
        silver.refresh_totals(spark, warehouse.bronze, totals_path)
    assert read_table_rows(spark, totals_path, "customer_id", "daily_total") == [
        ("C1", 10.0),
        ("C2", 7.0),
    ]


def test_retraction_removes_landing_day_from_all_tables(spark, folder, warehouse):
    bad_file = folder / "batch_0.csv"
    bad_file.write_text(
        "header\nT01,C9,1,2024-03-05\nT99,C1,2,2024-03-05\nT98,C3,3,junk\n"
    )
    mtime = datetime.datetime.fromisoformat("2024-03-06T00:00:00+00:00").timestamp()
    os.utime(bad_file, (mtime, mtime))
    etl.run_etl(spark, str(folder), warehouse)
    changes_df = retraction.retract_landing_day(spark, warehouse, MARCH_6)
    assert tuples(changes_df) == [
        ("C1", MARCH_5, 1, 1, 22.2, 30.3),
        ("C9", MARCH_5, 1, 0, 1.0, None),
    ]
    rows_written = count_rows_on_disk(warehouse.root)
    assert retraction.retract_landing_day(spark, warehouse, MARCH_6).isEmpty()
    assert count_rows_on_disk(warehouse.root) == rows_written

    quarantine_path = warehouse.quarantine(SERVED_TOTALS)
    serving.serve_totals(
        spark, warehouse.silver, warehouse.served_totals, quarantine_path
    )
    assert read_table_rows(spark, warehouse.served_totals) == EXPECTED_TOTALS
    assert read_table_rows(spark, quarantine_path, "daily_total") == [(4.5,)]
    table_paths = (
        warehouse.bronze,
        warehouse.served_transactions,
        warehouse.quarantine("retracted"),
    )
    assert [Table(spark, path).count() for path in table_paths] == [16, 11, 3]


def test_restarted_run_generates_each_batch_once(spark, small_dir):
    rows = to_records(queries.etl_generate_to_serving(spark, small_dir))
    assert set(Counter(row["file_id"] for row in rows).values()) == {400}
    total_cents, latest_amounts = Counter(), {}
    for row in sorted(rows, key=lambda row: (row["file_id"], row["row_index"])):
        assert row["counted"] == all(
            row["row_index"] % interval for interval in (30, 50, 75)
        )
        row["key"] = row["customer_id"], row["transaction_date"][:10]
        total_cents[row["key"]] += round(100 * row["amount"]) * row["counted"]
        latest_amounts[row["transaction_id"]] = row["amount"]
    for row in rows:
        assert row["served_amount"] == latest_amounts[row["transaction_id"]]
        assert row["served_total"] == (
            total_cents[row["key"]] / 100 if row["counted"] else None
        )


def test_repeated_generate_stage_counts_delivery_once(spark, folder, warehouse):
    landed_at = datetime.datetime(2024, 3, 5, tzinfo=datetime.timezone.utc)
    generation = etl.GenerationConfig(
        create_batches(spark, 2, landed_at), seed=1, batch_size=5
    )
    stages = etl.build_etl_stages(spark, str(folder), warehouse, 1, generation)
    with mock.patch.object(
        deliveries, "read_batches", wraps=deliveries.read_batches
    ) as read_spy:
        first_report = stages["generate"]()
        reports = etl.run_etl(spark, str(folder), warehouse, generation=generation)
    assert first_report == reports[0] == ("generate", 0, 10, 0, 10)
    assert reports[1] == ("bronze", 26, 26, 0, 26)
    assert read_spy.call_count == 1


def test_first_run_counts_bronze_rows_only_during_load(spark, folder, warehouse):
    def spy_on(cls: type, name: str):
        return mock.patch.object(
            cls, name, autospec=True, side_effect=getattr(cls, name)
        )

    with spy_on(Table, "count") as count_spy, spy_on(
        Layout, "count_by_partition"
    ) as partition_spy:
        assert etl.run_etl(spark, str(folder), warehouse) == EXPECTED_REPORTS
    assert warehouse.bronze not in [
        call.args[0].location for call in count_spy.mock_calls
    ]
    assert serving.TRANSACTIONS_LAYOUT not in [
        call.args[0] for call in partition_spy.mock_calls
    ]


def test_restart_reports_current_bronze_row_count(spark, folder, warehouse):
    journal = etl.Journal.current(spark, warehouse)
    bronze_table = Table(spark, warehouse.bronze)
    stages = etl.build_etl_stages(spark, str(folder), warehouse, journal.run_id)
    etl.run_stages({"bronze": stages["bronze"]}, journal)
    bronze_table.append(bronze_table.read())
    assert etl.run_etl(spark, str(folder), warehouse)[1:3] == [
        ("serve_transactions", 32, 28, 4, 11),
        ("silver", 32, 7, 0, 7),
    ]


def test_etl_recovers_when_any_stage_fails_after_writing(spark, folder, warehouse):
    journal = etl.Journal.current(spark, warehouse)
    jobs = etl.build_etl_stages(spark, str(folder), warehouse, journal.run_id)
    stages = {name: mock.Mock(wraps=job) for name, job in jobs.items()}
    for name, job in jobs.items():

        def write_then_fail(job=job):
            job()
            raise OSError("lost connection")

        failing_stage = mock.Mock(wraps=write_then_fail)
        with pytest.raises(OSError, match="lost connection"):
            etl.run_stages(
                stages | {name: failing_stage}, etl.Journal.current(spark, warehouse)
            )
        assert failing_stage.call_count == 2

    assert [stage.call_count for stage in stages.values()] == [1, 1, 1, 0]
    assert etl.run_etl(spark, str(folder), warehouse) == EXPECTED_REPORTS
    assert read_table_rows(spark, warehouse.served_totals) == EXPECTED_TOTALS


def test_missing_landing_folder_fails_run_and_preserves_bronze(spark, raw, warehouse):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        etl.run_etl(spark, f"{warehouse.root}/absent", warehouse)
    assert Table(spark, raw).count() == 16
    assert not Table(spark, warehouse.silver).exists()


def test_null_keys_without_quarantine_fail_upsert_before_writing(spark, raw, warehouse):
    with pytest.raises(serving.NullKeyError, match="2 rows"):
        serving.serve_transactions(spark, raw, warehouse.served_transactions)
    assert read_table_rows(spark, warehouse.served_transactions) == []


def test_append_daily_totals_assigns_next_run_id_and_validates_schema(
    spark, raw, warehouse
):
    for _ in range(2):
        silver.append_daily_totals(spark, raw, warehouse.silver)
    assert read_table_rows(spark, warehouse.silver, "run_id") == [(1,)] * 7 + [(2,)] * 7
    with pytest.raises(SchemaMismatchError):
        silver.append_daily_totals(spark, raw, silver=raw)


def test_incremental_append_adds_only_new_ids_and_is_idempotent(
    spark, folder, raw, warehouse
):
    (folder / "batch_2.csv").write_text(LATE_FILE)
    args = (spark, str(folder), raw, warehouse.quarantine("bronze"))
    assert bronze.append_new_transactions(*args) == bronze.AppendReport(2, 1, 15, 2)
    assert bronze.append_new_transactions(*args) == bronze.AppendReport(3, 0, 16, 2)
    assert read_table_rows(spark, raw, "run_id", "transaction_id")[16:] == [(2, "T12")]
    assert Table(spark, warehouse.quarantine("bronze")).count() == 2
