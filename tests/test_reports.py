"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

import datetime
import math

import pytest

from tests.awkward import START
from tests.compare import tuples
from tillroll.analytics import customers, merchants, series, suspicious
from tillroll.quality import amounts, repairs, rows
from tillroll.sources.datasets import SCHEMAS


def day(number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Friday, March 1, 2024."""
    return datetime.date(2024, 3, 1) + datetime.timedelta(number - 1)


@pytest.fixture(scope="module")
def totals(frame):
    data = [("a", -8, 10.0), ("a", 1, 0.1), ("a", 2, 0.2), ("a", 8, 5.0), ("b", 2, 0.6)]
    data += [("b", 3, math.nan), ("c", 8, 5.0), ("c", 9, None)]
    return frame(
        SCHEMAS["served_totals"],
        [(customer, day(n), total) for customer, n, total in data],
    )


@pytest.fixture(scope="module")
def raw(frame):
    """Return a factory for one run's bronze rows from (ID, customer, amount, time, merchant) tuples."""

    def make_bronze_df(*purchases: tuple):
        records = [
            (
                seq,
                1,
                1,
                START,
                txn_id,
                customer,
                amount,
                time and f"2024-03-05T{time}Z",
                merchant,
            )
            for seq, (txn_id, customer, amount, time, merchant) in enumerate(purchases)
        ]
        return frame(SCHEMAS["bronze_transactions"], records)

    return make_bronze_df


def test_time_series_reports_for_single_customer(totals):
    customer_df = totals.filter("customer_id = 'a'")
    assert [row[2:] for row in tuples(series.rolling_spend(customer_df))] == [
        (10.0, 10.0, 10.0, 1),
        (0.1, 10.1, 10.1, 2),
        (0.3, 10.3, 10.3, 3),
        (5.2, 15.3, 15.3, 4),
    ]
    assert tuples(series.find_streaks(customer_df)) == [
        ("a", day(-8), day(-8), 1, 10.0, None),
        ("a", day(1), day(2), 2, 0.3, 8),
        ("a", day(8), day(8), 1, 5.0, 5),
    ]
    assert tuples(series.monthly_statements(customer_df)) == [
        ("a", day(-28), 1, 10.0, day(-8), 10.0, None),
        ("a", day(1), 3, 5.3, day(8), 5.0, -4.7),
    ]
    assert [row[4] for row in tuples(series.fill_gaps(customer_df))] == [
        *range(9),
        0,
        *range(6),
        0,
    ]


def test_detects_spike_and_fits_exponential_trend(frame):
    history = [(customer, day(n + 1), 2.0**n) for customer in "abc" for n in range(5)]
    df = frame(
        SCHEMAS["served_totals"], [*history, ("b", day(9), 80.0), ("c", day(9), 80.01)]
    )
    assert tuples(series.detect_spikes(df)) == [("c", day(9), 80.01, 5, 4.0)]
    assert tuples(series.fit_trends(df))[0][3:] == pytest.approx(
        (0, math.log(2), 0), abs=1e-6
    )


def test_daily_and_weekly_customer_reports(totals):
    assert tuples(customers.top_spenders(totals))[-2:] == [
        (day(8), 1, "a", 5.0, 0.5),
        (day(8), 2, "c", 5.0, 0.5),
    ]
    assert tuples(customers.active_customers(totals)) == [
        (day(-8), 1, 1, 1, 1),
        (day(1), 0, 1, 1, 1),
        (day(2), 1, 2, 2, 2),
        (day(8), 1, 2, 3, 3),
    ]
    assert tuples(customers.cohort_retention(totals)) == [
        (day(-10), 0, 1, 1, 1.0, 10.0),
        (day(-10), 1, 1, 1, 1.0, 0.3),
        (day(-10), 2, 1, 1, 1.0, 5.0),
        (day(-3), 0, 1, 1, 1.0, 0.6),
        (day(4), 0, 1, 1, 1.0, 5.0),
    ]


def test_customer_spend_ranking_and_rfm_scores(totals):
    assert tuples(customers.rank_customers_by_spend(totals)) == [
        ("a", 15.3, 1, pytest.approx(15.3 / 20.9)),
        ("b", 0.6, 3, 1.0),
        ("c", 5.0, 2, pytest.approx(20.3 / 20.9)),
    ]
    assert tuples(customers.rfm_scores(totals, day(10))) == [
        ("a", 2, 4, 15.3, 2, 4, 4),
        ("b", 8, 1, 0.6, 1, 1, 1),
        ("c", 2, 1, 5.0, 2, 1, 2),
    ]


def test_merchant_affinity_and_spend_rollup(frame, raw):
    visits = [
        ("a", "X"),
        ("a", "X"),
        ("a", "Y"),
        ("b", "X"),
        ("c", "Y"),
        ("d", "unlisted"),
    ]
    df = raw(
        *[
            (str(n), cust, 1.5, "08:00:00", merchant)
            for n, (cust, merchant) in enumerate(visits)
        ]
    )
    merchants_df = frame(SCHEMAS["known_merchants"], [("X", "cafe"), ("Y", "cafe")])
    assert tuples(merchants.affinity(df, merchants_df)) == [("X", "Y", 2, 2, 1, 0.75)]
    assert tuples(merchants.spend_rollup(df, merchants_df))[:3] == [
        ("all", None, None, None, 6, 4, 9.0),
        ("category", None, None, None, 1, 1, 1.5),
        ("category", "cafe", None, None, 5, 3, 7.5),
    ]


def test_double_charge_and_burst_thresholds_are_inclusive(raw):
    times = ["08:00:00", "08:02:00", "08:04:01", "08:07:00", "08:10:00", "08:12:01"]
    df = raw(*[(time, "a", 2.0, time, "X") for time in times])
    assert tuples(suspicious.detect_double_charges(df)) == [
        (1, 0, "a", "X", 2.0, 120.0)
    ]
    assert tuples(suspicious.detect_bursts(df).drop("event_time")) == [
        (4, "a", 5, 10.0)
    ]


def test_control_totals_and_malformed_customer_ids(raw):
    df = raw(
        ("T1", "C1", 1.005, "08:00:00", "X"),
        ("T1", "C1", 2.0, "08:00:00", "X"),
        ("T2", None, -3.0, None, "X"),
        ("T3", "c1", math.inf, None, "X"),
        ("T4", " c1", 4.0, None, "X"),
        ("T5", " ", 5.0, "08:00:00", "X"),
    )
    assert [row[1:] for row in tuples(rows.compute_control_totals(df))] == [
        ("bad_amount", 1, 0.0),
        ("counted", 2, 6.01),
        ("duplicate_id", 1, 2.0),
        ("no_day", 1, 4.0),
        ("null_customer", 1, -3.0),
    ]
    assert tuples(repairs.find_malformed_customer_ids(df)) == [
        (" ", 1, 5.0, None, None, None),
        (" c1", 1, 4.0, "C1", 1, 1.01),
    ]


@pytest.mark.parametrize(
    "spent",
    [
        [1e27, 2e27, 3e27, 4e27, 1e30],
        [2.0**200 * n for n in (1, 2, 3, 4, 24)],
        [1, 2, 3, 4, 23.01],
    ],
)
def test_detects_outliers_of_any_magnitude(raw, spent):
    df = raw(
        *[(str(n), "a", float(amount), None, "X") for n, amount in enumerate(spent)]
    )
    assert tuples(amounts.find_customer_outliers(df)) == [
        (4, "a", spent[4], spent[2], spent[0])
    ]
