"""Test erasure of inactive customers against hand-computed results. All customers are synthetic."""

import datetime
from pathlib import Path
from unittest import mock

import pytest

from tests.compare import assert_same_rows
from tillroll.plans.erasure import erase_inactive
from tillroll.plans.serving import TOTALS_LAYOUT, TRANSACTIONS_LAYOUT
from tillroll.sources.datasets import SCHEMAS
from tillroll.sources.tables import Table

EARLY = datetime.date(2024, 3, 17)
CUTOFF = datetime.date(2024, 3, 18)
PURCHASES = SCHEMAS["served_transactions"]
TOTALS = SCHEMAS["served_totals"]


def make_purchases(
    customer_ids: list[str | None], timestamps: list[str | None]
) -> list[tuple]:
    return [
        (f"T{i}", customer_id, 1.0, timestamps[i], "SHOP")
        for i, customer_id in enumerate(customer_ids)
    ]


def test_erasure_recovers_from_failure_after_each_write(spark, frame, tmp_path):
    # C1 has an activity date only in the bronze table and C2 only in the served totals. C3 is
    # active under a differently cased ID, and C4 has no valid date in any table.
    raw_timestamps = ["17/03/2024 23:59", None, "2024-01-01", "never"]
    null_timestamps = [None] * 2
    active_row = ("c3", CUTOFF, 3.0)
    undated_row = ("C4", None, 4.0)
    cases = {
        Table(spark, f"{tmp_path}/bronze"): (
            PURCHASES,
            make_purchases(["C1", "c2\t", "C3", "C4"], raw_timestamps),
            make_purchases([None, None, "C3", "C4"], raw_timestamps),
        ),
        Table(spark, f"{tmp_path}/silver"): (
            TOTALS,
            [(" c1", None, 1.0), undated_row],
            [undated_row],
        ),
        Table(spark, f"{tmp_path}/rows", TRANSACTIONS_LAYOUT): (
            PURCHASES,
            make_purchases(["C1", "C3"], null_timestamps),
            make_purchases([None, "C3"], null_timestamps),
        ),
        Table(spark, f"{tmp_path}/totals", TOTALS_LAYOUT): (
            TOTALS,
            [("C2", EARLY, 2.0), active_row],
            [active_row],
        ),
    }
    for table, (schema, initial_rows, _) in cases.items():
        table.append(frame(schema, initial_rows), token="loaded")
    locations = [table.location for table in cases]
    original_replace = Table.replace
    written_locations = set()

    def replace_then_fail_once(table: Table, *args) -> None:
        original_replace(table, *args)
        if table.location not in written_locations:
            written_locations.add(table.location)
            raise OSError("stopped")

    with mock.patch.object(Table, "replace", replace_then_fail_once):
        for _ in locations:
            with pytest.raises(OSError, match="stopped"):
                erase_inactive(spark, CUTOFF, *locations)

    files_before = set(tmp_path.rglob("*"))
    superseded_dirs = erase_inactive(spark, CUTOFF, *locations)
    assert set(tmp_path.rglob("*")) == files_before
    assert {Path(directory.removeprefix("file:")) for directory in superseded_dirs} == {
        Path(location, "_replaced") for location in locations
    }
    for table, (schema, _, expected_rows) in cases.items():
        assert_same_rows(table.read(), frame(schema, expected_rows))
        assert spark.read.parquet(table.location).count() == len(expected_rows)
        assert table.last_token() == "loaded"


def test_erasure_rejects_non_parquet_tables(spark):
    with pytest.raises(ValueError, match="Parquet"):
        erase_inactive(spark, CUTOFF, "a", "b", "cassandra:dev.c", "cassandra:dev.d")
