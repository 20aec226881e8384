"""What withdrawing one day from a long history costs. All purchases are made up for the tests."""

import datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif

from tests.compare import assert_same_rows, get_executed_plan, rows_per_shuffle, tuples
from tillroll.operators import joins
from tillroll.plans import retraction, serving, silver
from tillroll.plans.warehouse import Warehouse
from tillroll.session import settings
from tillroll.sources.datasets import SCHEMAS
from tillroll.sources.tables import Table

MARCH_5 = datetime.date(2024, 3, 5)
GOOD, BAD = (
    datetime.datetime(2024, 3, day, tzinfo=datetime.timezone.utc) for day in (6, 7)
)


@pytest.fixture
def filled(spark, frame, tmp_path_factory):
    """Makes a warehouse with all four tables from landing times, ids, customers, amounts, days."""

    def fill(bought: list[tuple]) -> Warehouse:
        warehouse = Warehouse(
            str(tmp_path_factory.mktemp("warehouse")), in_catalog=False
        )
        raw = warehouse.bronze
        aside = warehouse.quarantine
        rows = [(seq, 1, 1, *row, "SHOP") for seq, row in enumerate(bought)]
        Table(spark, raw).append(frame(SCHEMAS["bronze_transactions"], rows))
        serving.serve_transactions(
            spark, raw, warehouse.served_transactions, aside("rows")
        )
        silver.append_daily_totals(spark, raw, warehouse.silver)
        serving.serve_totals(
            spark, warehouse.silver, warehouse.served_totals, aside("totals")
        )
        return warehouse

    return fill


def test_a_withdrawal_shuffles_only_the_rows_that_it_concerns(
    spark, frame, tmp_path, monkeypatch
):
    # B's row for C1 never counts, although its first row has nothing to do with the withdrawal.
    bought = [(GOOD, "B", "C3", 1.0), (BAD, "A", "C1", 2.0), (GOOD, "A", "C2", 4.0)]
    bought += [
        (GOOD, "B", "C1", 8.0),
        (GOOD, None, "C1", 16.0),
        (GOOD, None, "C1", 32.0),
    ]
    bought += [(GOOD, f"T{number}", f"D{number}", 1.0) for number in range(2000)]
    rows = [(seq, 1, 1, *row, "2024-03-05", "SHOP") for seq, row in enumerate(bought)]
    warehouse = Warehouse(str(tmp_path), in_catalog=False)
    Table(spark, warehouse.bronze).append(frame(SCHEMAS["bronze_transactions"], rows))
    silver.append_daily_totals(spark, warehouse.bronze, warehouse.silver)
    serving.serve_totals(spark, warehouse.silver, warehouse.served_totals)
    moved = []

    def measured(store):
        def measure_and_store(*arguments):
            moved.extend(rows_per_shuffle(arguments[-1]))
            return store(*arguments)

        return measure_and_store

    for name in ("staged", "materialize_counted"):
        monkeypatch.setattr(retraction, name, measured(getattr(retraction, name)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        changes = retraction.retract_landing_day(spark, warehouse, BAD.date())
    assert tuples(changes) == [
        ("C1", MARCH_5, 1, 0, 18.0, 16.0),
        ("C2", MARCH_5, 0, 1, None, 4.0),
    ]
    assert 0 < max(moved) < 20


def test_a_withdrawal_repeats_no_scan_and_reads_back_only_its_totals(
    spark, filled, monkeypatch
):
    bought = [
        (GOOD, f"T{number}", f"C{number}", 1.0, "2024-03-05") for number in range(500)
    ]
    warehouse = filled([*bought, (BAD, "A", "C1", 2.0, "2024-03-05")])
    plans = []

    def note_and_write(writer, path, write=DataFrameWriter.parquet):
        plans.append(get_executed_plan(writer._df))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_and_write)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        changes = retraction.retract_landing_day(spark, warehouse, BAD.date())
    scans = [line for line in "".join(plans).splitlines() if "FileScan" in line]
    of_raw_rows = [
        scan for scan in scans if "transaction_id" in scan and "landed_at" in scan
    ]
    assert sum(warehouse.bronze in scan for scan in of_raw_rows) == 5
    assert sum(warehouse.bronze not in scan for scan in of_raw_rows) == 4
    assert tuples(changes) == [("C1", MARCH_5, 1, 0, 3.0, 1.0)]
    assert 0 < max(rows_per_shuffle(changes)) < 20


def test_odd_rows_end_as_if_the_withdrawn_ones_had_never_come(spark, filled):
    day = "2024-03-05"
    bought = [
        *[
            (BAD, None, "C1", 1.0, day),
            (GOOD, None, "C1", 2.0, day),
            (GOOD, None, "C2", 4.0, day),
        ],
        *[
            (BAD, "A", None, 1.0, day),
            (GOOD, "A", "C2", 8.0, day),
            (GOOD, "A", "C2", 8.0, day),
        ],
        *[
            (GOOD, "B", "C2", 16.0, day),
            (BAD, "B", "C3", 1.0, day),
            (GOOD, "B", None, None, None),
        ],
        *[(GOOD, "C", "C4", 1.0, day), (BAD, "C", "C4", 2.0, day)],
        *[(BAD, "", "", 1.0, day), (BAD, "", "", 1.0, day)],
        *[(BAD, "D", "C5", 1.0, None), (GOOD, "D", "C5", -1.0, day)],
    ]
    warehouse = filled(bought)
    unspoilt = filled([row for row in bought if row[0] == GOOD])
    assert tuples(retraction.retract_landing_day(spark, warehouse, BAD.date())) == [
        ("", MARCH_5, 1, 0, 1.0, None),
        ("C1", MARCH_5, 1, 1, 1.0, 2.0),
        ("C2", MARCH_5, 0, 1, 16.0, 24.0),
    ]
    for locations in zip(warehouse.tables.values(), unspoilt.tables.values()):
        tables = [Table(spark, location).read() for location in locations]
        assert_same_rows(*[rows.drop("seq", "run_id", "run_at") for rows in tables])


def test_an_upsert_counts_only_the_months_that_it_left_alone(spark, frame, tmp_path):
    def rows(*ids: str | None):
        return frame(
            SCHEMAS["served_transactions"], [(name, *[None] * 4) for name in ids]
        )

    served = serving.get_or_create_transactions_table(spark, f"{tmp_path}/served")
    served.append(rows("202401a", "202401b", "202402a"))
    served.append(rows("202401a"), removed=rows("202401b"))
    raw = Table(spark, f"{tmp_path}/raw")
    raw.append(rows("202402b", "202402b", "", None).withColumn("seq", lit(1)))
    with mock.patch.object(
        Table, "count", autospec=True, side_effect=Table.count
    ) as count:
        report = serving.serve_transactions(
            spark, raw.location, served.location, f"{tmp_path}/q"
        )
    assert report == ("serve_transactions", 4, 3, 1, 4)
    count.assert_called_once_with(mock.ANY, {"202401"})


def test_the_latest_run_is_read_from_rows_only_once_they_are_merged(
    spark, frame, tmp_path
):
    totals = frame(SCHEMAS["served_totals"], [("C1", MARCH_5, 1.0), ("C1", None, 2.0)])
    table = Table(spark, str(tmp_path), silver.SILVER_LAYOUT)
    assert silver.get_latest_run_id(table) == 0
    for run_id, rows in {9: totals, 10: totals, 11: totals.limit(0)}.items():
        table.append(silver.with_run_metadata(rows, run_id))
    with mock.patch.object(Table, "read", side_effect=AssertionError):
        assert silver.get_latest_run_id(table) == 10
    table.append(
        silver.with_run_metadata(totals, 12).withColumn(
            "merged_rows", lit(1).cast("long")
        )
    )
    assert silver.get_latest_run_id(table) == 12


@pytest.mark.parametrize(("words", "most_keys"), [(2**21, 105), (1, 1000)])
def test_a_screen_passes_every_row_of_a_wanted_key(
    spark, monkeypatch, words, most_keys
):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", words)
    rows = spark.range(3000).select(nullif(col("id") % 1000, lit(0)).alias("key"))
    passed = joins.prefilter_by_keys(
        rows, rows.filter("key IS NULL OR key < 100"), ["key"]
    )
    counts = dict(tuples(passed.groupBy("key").count()))
    assert counts.keys() >= {None, *range(1, 100)}
    assert set(counts.values()) == {3}
    assert len(counts) <= most_keys
