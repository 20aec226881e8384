"""Tests that compare sketch estimates with exact counts."""

import bisect
from collections import Counter
from operator import itemgetter

import pytest

from tests.brute_force import group_by
from tests.compare import to_records, run_sql, tuples
from tillroll.functions.duckdb_sql import CLEAN, PARSED_DATE
from tillroll.sketches import bloom, counts, queries
from tillroll.sources.datasets import load

TEXT_COLUMNS = ["transaction_id", "customer_id", "merchant"]


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    periods = f"""
        SELECT customer_id, unnest(['day', 'week', 'month', 'all']) AS grain,
            unnest([day, date_trunc('week', day), date_trunc('month', day), NULL])::DATE AS start
        FROM (SELECT customer_id, {PARSED_DATE} AS day FROM bronze_transactions)
        WHERE customer_id IS NOT NULL AND day IS NOT NULL"""
    query = f"SELECT grain, start, count(DISTINCT customer_id) AS n FROM ({periods}) GROUP BY ALL"
    exact = {
        (r["grain"], r["start"]): r["n"] for r in run_sql(data_dir, query).to_pylist()
    }
    estimates = tuples(queries.approx_active_customers(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    query = f"""
        SELECT known.merchant, amount FROM {CLEAN} AS bought
        LEFT JOIN known_merchants AS known ON bought.merchant = known.merchant ORDER BY amount"""
    groups = group_by(run_sql(data_dir, query).to_pylist(), itemgetter("merchant"))
    estimates = tuples(queries.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(groups) * len(counts.PERCENTILES)
    for merchant, percentile, row_count, estimate in estimates:
        amounts = [row["amount"] for row in groups[merchant]]
        assert row_count == len(amounts)
        assert estimate in amounts
        assert (
            bisect.bisect_left(amounts, estimate)
            <= (percentile / 100 + 0.002) * row_count
        )
        assert (
            bisect.bisect_right(amounts, estimate)
            >= (percentile / 100 - 0.002) * row_count
        )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    raw_df = load(spark, data_dir, "bronze_transactions")
    exact = Counter(
        (column, row[column]) for row in to_records(raw_df) for column in TEXT_COLUMNS
    )
    row_count = raw_df.count()
    multi_partition_df = counts.find_heavy_hitters(raw_df.repartition(7), TEXT_COLUMNS)
    for actual in map(
        tuples, [queries.approx_heavy_keys(spark, data_dir), multi_partition_df]
    ):
        assert {key for key in exact if exact[key] > 0.002 * row_count} <= {
            row[:2] for row in actual
        }
        for column, value, estimate, table_rows in actual:
            assert table_rows == row_count
            assert (
                exact[column, value]
                >= 0.001 * row_count
                >= abs(estimate - exact[column, value])
            )


def test_served_id_bloom_filter_has_no_false_negatives(spark, data_dir):
    served, raw = (
        Counter(
            row["transaction_id"] for row in to_records(load(spark, data_dir, name))
        )
        for name in ("served_transactions", "bronze_transactions")
    )
    del raw[None]
    results = tuples(queries.approx_served_id_screen(spark, data_dir))
    assert [row[:2] for row in results] == sorted(raw.items())
    positives = {
        transaction_id for transaction_id, _, maybe_served in results if maybe_served
    }
    assert served.keys() & raw.keys() <= positives
    assert len(positives - served.keys()) <= 0.02 * len(raw.keys() - served.keys()) + 5


def test_full_bloom_filter_has_bounded_size_and_false_positive_rate(spark, tmp_path):
    def make_ids_df(start: int, end: int):
        return spark.range(start, end).selectExpr("string(id) AS transaction_id")

    bloom.write_bloom_filter(make_ids_df(0, 2_000_000), str(tmp_path))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 4 * 2_000_000
    )
    non_members_df = bloom.probe_bloom_filter(
        spark, make_ids_df(-100_000, 0), str(tmp_path)
    )
    assert non_members_df.filter("maybe_served").count() < 0.02 * 100_000
