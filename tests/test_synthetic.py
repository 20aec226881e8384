"""Tests for synthetic batch generation and defect injection."""

import datetime
import re
import statistics
from operator import itemgetter

import pyarrow as pa
import pytest

from tests.brute_force import group_by
from tests.compare import assert_same_rows, to_records, tuples
from tillroll.schemas import CORRUPT_MERCHANT, TRANSACTION_COLUMNS
from tillroll.session import settings
from tillroll.sources import landing
from tillroll.sources.datasets import load
from tillroll.synthetic import defects, generator, queries

# Daylight saving time starts in the 24 hours before this timestamp in the test time zone.
LANDED_AT = datetime.datetime(2024, 3, 10, 12, tzinfo=datetime.timezone.utc)


def test_default_batches_have_expected_defect_counts(spark, tmp_path):
    batches = generator.create_batches(spark, 5, LANDED_AT)
    delivery = generator.land_batches(batches, str(tmp_path), seed=1)
    assert [
        count for _, count in tuples(generator.count_records_per_file(spark, delivery))
    ] == [400] * 5

    rows = to_records(landing.read_records(spark, str(tmp_path)))
    assert len(rows) == 2000
    assert len({row["transaction_id"] for row in rows}) == 2000 - 35
    assert sum(row["amount"] < 0 for row in rows) == 30
    assert sum(row["customer_id"] is None for row in rows) == 70
    assert sum("/" in row["transaction_date"] for row in rows) == 35
    assert sum(abs(row["amount"]) >= 5000 for row in rows) == 25
    corruption_rate = statistics.mean(
        row["merchant"] == CORRUPT_MERCHANT for row in rows
    )
    assert corruption_rate == pytest.approx(0.483, abs=0.05)


def test_valid_batches_match_expected_distributions(spark, awkward_dir):
    files_df = load(spark, awkward_dir, "landing_files")
    landing_times = dict(tuples(files_df.select("file_id", "landed_at")))
    rows = to_records(queries.generate_batches(spark, awkward_dir))
    assert (
        len({row["transaction_id"] for row in rows})
        == len(rows)
        == 400 * len(landing_times)
    )
    hours_ago = []
    for row in rows:
        assert re.fullmatch(r"\d{20}[1-9]\d\d", row["transaction_id"])
        assert re.fullmatch(r"C[1-9]\d{4}", row["customer_id"])
        assert 5 <= row["amount"] == round(row["amount"], 2) <= 500
        event_time = datetime.datetime.strptime(
            row["transaction_date"], "%Y-%m-%dT%H:%M:%S%z"
        )
        hours_ago.append(
            (landing_times[row["file_id"]] - event_time) / datetime.timedelta(hours=1)
        )
    assert 0 < min(hours_ago) < 0.5 and 23.5 < max(hours_ago) <= 24
    assert statistics.mean(row["amount"] for row in rows) == pytest.approx(
        252.5, abs=10
    )
    assert {row["merchant"] for row in rows} == set(generator.MERCHANTS)
    for batch in group_by(rows, itemgetter("file_id")).values():
        assert 45 <= len({row["customer_id"] for row in batch}) <= 50


@pytest.mark.parametrize(
    "query",
    [
        queries.generate_transaction_ids,
        queries.generate_customers,
        queries.generate_amounts,
        queries.generate_timestamps,
        queries.generate_merchants,
    ],
)
def test_single_column_matches_full_batch_regardless_of_partitioning(
    spark, awkward_dir, query
):
    with settings(spark, {"spark.sql.shuffle.partitions": 23}):
        expected = query(spark, awkward_dir).toArrow()
    assert_same_rows(
        queries.generate_batches(spark, awkward_dir).select(expected.column_names),
        expected,
    )


def test_generated_rows_round_trip_through_landing_files(spark, awkward_dir):
    valid_df = generator.generate_valid_transactions(
        load(spark, awkward_dir, "landing_files"), queries.SEED
    )
    expected_df = defects.inject_all(valid_df, queries.SEED).withColumnRenamed(
        "batch_id", "file_id"
    )
    assert_same_rows(
        queries.generate_landing_batches(spark, awkward_dir),
        expected_df.select("file_id", "row_index", *TRANSACTION_COLUMNS),
    )


def test_different_seeds_generate_different_rows(spark):
    batches = generator.create_batches(spark, 1, LANDED_AT)
    first, second = (
        tuples(generator.generate_valid_transactions(batches, seed, 10))
        for seed in (1, 2)
    )
    assert not set(first) & set(second)


def apply_defects(batch: list[dict], index: int) -> dict:
    row = batch[index] | {"row_index": index}
    if index % 50 == 0 and index and batch[index - 1]["transaction_id"] is not None:
        row["transaction_id"] = batch[index - 1]["transaction_id"]
    for interval, factor in [(75, -1), (90, 1000)]:
        if index % interval == 0 and row["amount"] is not None:
            row["amount"] *= factor
    if index % 30 == 0:
        row["customer_id"] = None
    date_str = row["transaction_date"] or ""
    if index % 60 == 0 and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", date_str, re.ASCII
    ):
        row["transaction_date"] = (
            f"{date_str[8:10]}/{date_str[5:7]}/{date_str[:4]} {date_str[11:16]}"
        )
    return row


def test_injects_overlapping_defects_into_existing_table_by_row_index(
    spark, awkward_dir
):
    raw_rows = to_records(
        load(spark, awkward_dir, "bronze_transactions").orderBy("seq")
    )
    batches = group_by(raw_rows, itemgetter("batch_id")).values()
    expected = [
        apply_defects(batch, index) for batch in batches for index in range(len(batch))
    ]
    actual = queries.inject_defects(spark, awkward_dir).drop("merchant").toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


@pytest.mark.parametrize(
    "query", [queries.inject_defects, queries.inject_invalid_merchants]
)
def test_merchant_corruption_rate_increases_with_row_index(spark, medium_dir, query):
    original_merchants = dict(
        tuples(load(spark, medium_dir, "bronze_transactions").select("seq", "merchant"))
    )
    rows = to_records(query(spark, medium_dir))
    assert all(
        row["merchant"] in (original_merchants[row["seq"]], CORRUPT_MERCHANT)
        for row in rows
    )
    eligible_rows = [
        row for row in rows if original_merchants[row["seq"]] != CORRUPT_MERCHANT
    ]
    buckets = group_by(eligible_rows, lambda row: row["row_index"] // 40 + 1)
    for weight in (1, 3, 5):
        corruption_rate = statistics.mean(
            row["merchant"] == CORRUPT_MERCHANT for row in buckets[weight]
        )
        assert corruption_rate == pytest.approx(weight / (weight + 5), abs=0.04)
