"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.compare import tuples
from tillroll.functions import csv_text, dates, money
from tillroll.functions.columns import floor_div
from tillroll.session import settings

MARCH_5 = datetime.date(2024, 3, 5)


def utc(*parts: int) -> datetime.datetime:
    return datetime.datetime(*parts, tzinfo=datetime.timezone.utc)


def evaluate(frame, expression, inputs, data_type="string") -> dict:
    df = frame(f"given {data_type}", [(value,) for value in inputs])
    return dict(tuples(df.withColumn("result", expression(col("given")))))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_purchase_day_parses_valid_date_prefix(spark, frame, ansi):
    valid = [
        "2024-03-05T23:30:00-05:00",
        "2024-3-5",
        "\t 2024-03-05junk",
        "2024-03-5xT",
    ]
    valid += ["05/03/2024 10:04", "5/3/2024"]
    invalid = [
        "2024-02-30T08:00:00Z",
        "31/02/2024",
        "12/25/2024",
        "2024/03/05",
        "24-03-05",
    ]
    invalid += ["2024-03-051", "0000-01-01", "junk", "", None]
    expected = dict.fromkeys(valid, MARCH_5) | dict.fromkeys(invalid)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(frame, dates.purchase_day, expected) == expected


def test_purchase_instant_applies_offset_and_defaults_to_utc(frame):
    expected = {
        "2024-03-05T23:30:00-05:00": utc(2024, 3, 6, 4, 30),
        " 2024-03-10 02:30:00.5 ": utc(2024, 3, 10, 2, 30, 0, 500_000),
        "5/3/2024 8:07": utc(2024, 3, 5, 8, 7),
    }
    expected |= dict.fromkeys(
        ["2024-03-05", "2024-03-05T24:00:00Z", "2024-03-05T01:30:00+18:01"]
    )
    assert evaluate(frame, dates.purchase_instant, expected) == expected


def test_id_timestamp_round_trips(frame):
    timestamps = [
        utc(2024, 3, 10, 2, 30, 59, 7),
        utc(1969, 12, 31, 23, 59, 59, 999_999),
    ]

    def round_trip(timestamp):
        return dates.parse_id_timestamp(
            concat(dates.format_id_timestamp(timestamp), lit("123"))
        )

    assert evaluate(frame, round_trip, timestamps, "timestamp_ltz") == {
        ts: ts for ts in timestamps
    }


def test_parse_amount_accepts_decimals_and_rejects_java_literals(frame):
    expected = {" 7 ": 7.0, "+.5": 0.5, "1e2": 100.0, "-Infinity": -math.inf}
    expected |= dict.fromkeys(["7d", "0x1p3", "Inf", "$7.50", "1,50", " "])
    assert evaluate(frame, csv_text.parse_amount, expected) == expected


def test_field_count_includes_empty_fields_and_ignores_quoted_commas(frame):
    expected = {"a": 1, "a,,": 3, '"a,b",c': 2, 'a,"b "" , c",': 3}
    assert evaluate(frame, csv_text.field_count, expected) == expected


def test_split_fields_drops_extra_fields_and_preserves_long_values(frame):
    commas = "," * 30_000
    expected = {f'a,"b,",c,d,e{commas}': "e", f'a,b,c,d,"{commas}"': commas}
    merchants = evaluate(
        frame, lambda line: csv_text.split_fields(line)["merchant"], expected
    )
    assert merchants == expected


def test_floor_div_is_exact_for_positive_and_negative_values(frame):
    numbers = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    quotients = evaluate(frame, lambda number: floor_div(number, 7), numbers, "bigint")
    assert quotients == {number: number // 7 for number in numbers}


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1, 0.2], 0.3),
        ([1.005], 1.01),
        ([0.004] * 3, 0.01),
        ([1e15, 0.01, -1e15], 0.01),
        ([1e22, 0.25, -1e22], 0.25),
        ([9e37, 1.5e22, -9e37], 1.5e22),
        ([1.23456789012345e22, -1.2345678901e22], 234500000000.0),
        ([9e37, 9e37], 1.8e38),
        ([1e300, 1.0], 1e300),
        ([None], None),
    ],
)
def test_sum_amounts_is_exact_and_rounds_once(frame, amounts, expected):
    df = frame("amount double", [(amount,) for amount in amounts])
    assert df.agg(money.sum_amounts("amount")).first()[0] == expected
