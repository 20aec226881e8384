"""Brute-force tests for checks and reports with no reference SQL, and example-based repair tests."""

import datetime
import math
import random
from collections import Counter
from operator import itemgetter

import pytest

from tests.awkward import START, write_tables
from tests.brute_force import (
    edit_distance,
    group_by,
    merge_overlapping_sets,
    trimmed_range,
)
from tests.compare import assert_same_rows, to_records, run_sql, tuples
from tillroll.analytics import duckdb_sql as analytics_sql
from tillroll.analytics.merchants import affinity
from tillroll.analytics.queries import linked_customer_groups, velocity_alerts
from tillroll.functions.duckdb_sql import CLEAN, RECORDS
from tillroll.quality import landing, profile, queries, repairs, rows
from tillroll.schemas import CORRUPT_MERCHANT
from tillroll.sources.datasets import SCHEMAS, load
from tillroll.sources.tables import Table


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(spark, data_dir):
    return load(spark, data_dir, "bronze_transactions")


def reference_repair(raw_name: str, known_names: list[str]) -> tuple:
    def normalize(name: str) -> str:
        return name.strip(" ").encode().upper().decode().replace(" ", "_")

    distances = {
        name: edit_distance(normalize(raw_name), normalize(name))
        for name in known_names
    }
    min_dist = min(distances.values())
    nearest = [name for name in known_names if distances[name] == min_dist]
    if raw_name == CORRUPT_MERCHANT:
        return "marker", None, None
    if raw_name in known_names:
        return "known", raw_name, 0
    if min_dist > 2:
        return "unmatched", None, None
    return (
        ("ambiguous", None, min_dist)
        if len(nearest) > 1
        else ("repaired", nearest[0], min_dist)
    )


def test_merchant_names_map_to_unique_nearest_match(spark, data_dir, raw):
    known_names = [
        row["merchant"] for row in to_records(load(spark, data_dir, "known_merchants"))
    ]
    counts = Counter(
        row["merchant"] for row in to_records(raw.dropna(subset="merchant"))
    )
    expected = [
        (name, counts[name], *reference_repair(name, known_names))
        for name in sorted(counts)
    ]
    assert tuples(queries.repair_merchant_names(spark, data_dir)) == expected


def test_clipped_amount_limits_match_brute_force(spark, data_dir):
    matched = run_sql(
        data_dir, f"FROM {CLEAN} SEMI JOIN known_merchants USING (merchant)"
    )
    purchases_by_merchant = group_by(matched.to_pylist(), itemgetter("merchant"))
    limits = tuples(queries.clipped_amount_limits(spark, data_dir))
    assert [row[0] for row in limits] == sorted(purchases_by_merchant)
    for merchant, *actual in limits:
        amounts = [row["amount"] for row in purchases_by_merchant[merchant]]
        assert actual == pytest.approx(
            [len(amounts), *trimmed_range(amounts)], rel=1e-9
        )


def test_customer_groups_are_connected_components_of_shared_ids(spark, data_dir, raw):
    edges = tuples(
        raw.dropna(subset="customer_id").select("transaction_id", "customer_id")
    )
    by_id = group_by(edges, lambda row: row if row[0] is None else row[0])
    groups = merge_overlapping_sets(
        [customer for _, customer in pairs] for pairs in by_id.values()
    )
    expected = [
        (customer, min(group), len(group)) for group in groups for customer in group
    ]
    assert tuples(linked_customer_groups(spark, data_dir)) == sorted(expected)


def test_velocity_alerts_count_dense_bursts_at_second_granularity(spark, tmp_path):
    rng = random.Random(1)
    times = [
        START + datetime.timedelta(seconds=rng.randint(-3000, 3000) / 4)
        for _ in range(3000)
    ]
    purchases = [
        (
            seq,
            1,
            1,
            START,
            f"T{seq}",
            "C1",
            rng.choice([0.1, 1.005]),
            ts.isoformat(),
            "SHOP",
        )
        for seq, ts in enumerate(times)
    ]
    folder = write_tables(tmp_path, {"bronze_transactions": purchases})
    assert_same_rows(
        velocity_alerts(spark, folder), run_sql(folder, analytics_sql.PURCHASE_BURSTS)
    )


def test_affinity_matches_sql_with_small_tile_width(spark, data_dir, raw):
    pairs_df = affinity(raw, load(spark, data_dir, "known_merchants"), tile_width=2)
    assert_same_rows(pairs_df, run_sql(data_dir, analytics_sql.MERCHANT_AFFINITY))


def test_audit_sample_has_exact_quotas_regardless_of_partitioning(spark, data_dir, raw):
    sample_df = queries.stratified_audit_sample(spark, data_dir)
    assert_same_rows(
        profile.sample_for_audit(raw.repartition(5), 42).select(sample_df.columns),
        sample_df,
    )
    unweighted_df = sample_df.drop("weight")
    assert unweighted_df.exceptAll(raw.select(unweighted_df.columns)).isEmpty()
    samples_by_run = group_by(to_records(sample_df), itemgetter("run_id"))
    for run_id, row_count in Counter(row["run_id"] for row in to_records(raw)).items():
        quota = math.ceil(row_count / 100)
        assert [row["weight"] for row in samples_by_run[run_id]] == [
            row_count / quota
        ] * quota


def test_audit_sample_is_uniformly_distributed(spark):
    df = spark.range(100_000).selectExpr("id AS seq", "0 AS run_id")
    counts = Counter(
        row["seq"] // 10_000 for row in to_records(profile.sample_for_audit(df, seed=1))
    )
    assert all(65 < counts[decile] < 135 for decile in range(10))


def test_quality_gate_publishes_or_quarantines_whole_batches(spark, raw, tmp_path):
    published = Table(spark, f"{tmp_path}/published")
    quarantined = Table(spark, f"{tmp_path}/held")
    verdicts_df = rows.apply_batch_quality_gate(
        raw, published.location, quarantined.location
    )
    for table, condition in [(published, "passed"), (quarantined, "NOT passed")]:
        expected_df = raw.join(verdicts_df.filter(condition), "batch_id", "left_semi")
        assert_same_rows(table.read(), expected_df.select(raw.columns))


def test_load_with_quarantine_writes_each_record_to_exactly_one_table(
    spark, data_dir, tmp_path
):
    paths = [f"{tmp_path}/loaded", f"{tmp_path}/quarantine"]
    counts = landing.load_with_quarantine(
        load(spark, data_dir, "landing_lines"), *paths
    )
    valid_df, invalid_df = (
        Table(spark, path).read().select("file_id", "line_no") for path in paths
    )
    assert counts == (valid_df.count(), invalid_df.count())
    expected = run_sql(data_dir, f"SELECT file_id, line_no FROM {RECORDS}")
    assert_same_rows(valid_df.union(invalid_df), expected)


def test_recovers_only_unambiguous_records(frame):
    # These malformed files are synthetic test data.
    files = [
        [
            "amount,transaction_id,customer_id,merchant,timestamp",
            "$2.50,T1,C1,Q,2024-03-05",
        ],
        [
            'T2,C2,"7,50",2024-03-05,Q',
            'T3,C3,"1,250",2024-03-05,Q',
            "T4,C4,n/a,2024-03-05,Q",
        ],
        ["some,other,header", "T5,C5,1.00,2024-03-05,Q"],
    ]
    lines = [
        (i, n, line)
        for i, file in enumerate(files)
        for n, line in enumerate(file, start=1)
    ]
    recovered_df = repairs.recover_records(
        frame("file_id bigint, line_no int, line string", lines)
    )
    assert tuples(recovered_df) == [
        (0, 2, "T1", "C1", 2.5, "2024-03-05", "Q", "column_order,amount_format"),
        (1, 1, "T2", "C2", 7.5, "2024-03-05", "Q", "missing_header,amount_format"),
    ]


def test_misdated_purchases_are_classified_using_landing_time(frame):
    landed_at = datetime.datetime(2024, 1, 14, tzinfo=datetime.timezone.utc)
    expected = [
        ("01/12/2024 09:00", "month_first", datetime.date(2024, 1, 12)),
        ("01/13/2024 09:00", "month_first", datetime.date(2024, 1, 13)),
        ("2024-07-01", "unexplained", None),
        ("2024-12-31", "wrong_year", datetime.date(2023, 12, 31)),
        ("soon", "unreadable", None),
    ]
    timestamps = ["12/01/2024 09:00", "2024-01-15", *(row[0] for row in expected)]
    records = [
        (n, 1, 1, landed_at, f"T{n}", "C1", 1.0, ts, None)
        for n, ts in enumerate(timestamps)
    ]
    misdated_df = repairs.find_misdated_purchases(
        frame(SCHEMAS["bronze_transactions"], records)
    )
    assert (
        tuples(misdated_df.select("transaction_date", "cause", "likely_day"))
        == expected
    )
