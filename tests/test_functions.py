"""Tests for DST transitions, text formats, bounding boxes and calendar rules against hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, utc
from tillcast.functions import clock, flags, geo, text


def assert_expression_results(spark, data_type: str, expression, cases: dict) -> None:
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    results = df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, results)) == cases


def test_wall_to_utc_handles_both_dst_transitions(spark):
    cases = {
        datetime(2025, 3, 30, 2, 59, 59): utc("2025-03-30 00:59:59"),
        datetime(2025, 3, 30, 3, 0): utc("2025-03-30 01:00"),
        datetime(2025, 3, 30, 3, 30): utc("2025-03-30 01:00"),
        datetime(2025, 3, 30, 4, 0): utc("2025-03-30 01:00"),
        datetime(2025, 10, 26, 2, 59, 59, 999_999): utc("2025-10-25 23:59:59.999999"),
        datetime(2025, 10, 26, 3, 0): None,
        datetime(2025, 10, 26, 3, 30): None,
        datetime(2025, 10, 26, 4, 0): utc("2025-10-26 02:00"),
        datetime(2025, 3, 9, 2, 30): utc("2025-03-09 00:30"),
        datetime(1960, 1, 1, 0, 0, 1): utc("1959-12-31 22:00:01"),
        None: None,
    }
    assert_expression_results(
        spark,
        "timestamp_ntz",
        lambda v: clock.wall_to_utc(clock.wall_from_ntz(v)),
        cases,
    )


def test_wall_to_utc_handles_half_hour_utc_offset(spark):
    cases = {
        datetime(2025, 10, 5, 2, 45): utc("2025-10-04 16:30"),
        datetime(2025, 4, 6, 2, 45): None,
    }
    zone = "Australia/Adelaide"
    assert_expression_results(
        spark,
        "timestamp_ntz",
        lambda v: clock.wall_to_utc(clock.wall_from_ntz(v), zone),
        cases,
    )


def test_nearest_hour_rounds_half_to_even(spark):
    cases = {
        utc("2025-10-24 10:30"): utc("2025-10-24 10:00"),
        utc("2025-10-24 11:30"): utc("2025-10-24 12:00"),
        utc("2025-10-24 10:30:00.000001"): utc("2025-10-24 11:00"),
        utc("2025-10-24 11:29:59.999999"): utc("2025-10-24 11:00"),
        utc("1969-12-31 23:30"): utc("1970-01-01 00:00"),
        utc("9000-01-01 10:30:00.000001"): utc("9000-01-01 11:00"),
    }
    assert_expression_results(spark, "timestamp", clock.nearest_hour, cases)


def test_hours_in_day_accounts_for_dst(spark):
    cases = {date(2025, 3, 30): 23, date(2025, 6, 1): 24, date(2025, 10, 26): 25}
    assert_expression_results(
        spark, "date", lambda day: clock.hours_in_day(day, clock.LOCAL_ZONE), cases
    )


def test_parses_till_timestamps(spark):
    cases = {
        "3/7/2025, 6:04:09 PM": datetime(2025, 3, 7, 18, 4, 9),
        "03/09/2025, 02:30:00 am": datetime(2025, 3, 9, 2, 30),
        "1/1/2025, 12:00:00 AM": datetime(2025, 1, 1),
        "2/29/2024, 12:00:00 PM": datetime(2024, 2, 29, 12),
        "2/29/2025, 12:00:00 PM": None,
        "1/1/2025, 0:00:00 AM": None,
        "1/1/2025, 1:0:00 AM": None,
        "1/1/2025,  1:00:00 AM": None,
        "1/1/2025, 1:00:00 AM\n": None,
        "45931.52": None,
    }
    assert_expression_results(
        spark, "string", lambda v: clock.wall_to_ntz(text.parse_till_time(v)), cases
    )


def test_parses_and_formats_iso_timestamps(spark):
    parse_cases = {
        "2025-05-23 16:00:00": utc("2025-05-23 16:00"),
        "2025-05-23T16:00:00Z": utc("2025-05-23 16:00"),
        "2025-05-23 16:00:00-03:30": utc("2025-05-23 19:30"),
        "2025-05-23 16:00": None,
        "2025-05-23 16:00:00+02": None,
        "2025-05-23 16:00:60": None,
        "2025-13-01 00:00:00": None,
    }
    assert_expression_results(spark, "string", text.parse_iso_time, parse_cases)
    format_cases = {utc("2025-03-09 02:20:07.999999"): "2025-03-09T02:20:07Z"}
    assert_expression_results(spark, "timestamp", text.format_iso_time, format_cases)


def test_formats_amounts(spark):
    cases = {
        12.0: "12.0",
        12.5: "12.5",
        -3.071: "-3.07",
        99.999: "100.0",
        1e10: "10000000000.0",
    }
    assert_expression_results(spark, "double", text.format_amount, cases)


def test_parses_bounding_boxes(spark):
    cases = {
        "24,60,24.5,60.5": [24, 60, 24.5, 60.5],
        " -1 , .5,+2.,3 ": [-1, 0.5, 2, 3],
        **{
            invalid: [None] * 4
            for invalid in ("1,2,3", "1,2,3,4,5", "1;2;3;4", "NaN,2,3,4", "", None)
        },
    }
    assert_expression_results(
        spark,
        "string",
        lambda bbox: F.array(*geo.parse_box_edges(bbox).values()),
        cases,
    )
