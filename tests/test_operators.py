"""Test operators against hand-computed results and brute-force implementations."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import AS_OF, RAIN, TEMPERATURE, hours, make_site_hours
from tests.support import assert_same, make_df, collect_sorted_rows, utc
from tillcast.models import linear, metrics
from tillcast.operators import features, grid, locations, sales, spine, trends, weather
from tillcast.operators.horizon import ForecastSources
from tillcast.operators.ordering import number_rows
from tillcast.operators.ranges import range_join


def make_exports(spark, *rows):
    return make_df(
        spark, "export_rows", [("Details", AS_OF, None, *row, None) for row in rows]
    )


def make_site(spark, code=None, box=None):
    return make_df(spark, "sites", [(1, code, None, box, None)])


def test_units_per_price(spark):
    units_by_price = {
        None: 1,
        math.nan: 1,
        -12: 1,
        0: 1,
        15: 1,
        15.01: 2,
        25: 2,
        95: 9,
        95.01: 10,
        500: 10,
    }
    exports_df = make_exports(
        spark,
        *(("1/1/2025, 1:00:00 PM", str(price), price) for price in units_by_price),
    )
    counts_df = (
        sales.split_into_units(sales.get_accepted_sales(exports_df))
        .groupBy("apd")
        .count()
    )
    assert dict(collect_sorted_rows(counts_df)) == {
        str(price): count for price, count in units_by_price.items()
    }


def test_location_map_matches_brute_force(spark):
    rng = random.Random(0)

    def make_random_strings(count, max_length):
        return [
            "".join(rng.choices("AaSß.🍕", k=rng.randint(0, max_length)))
            for _ in range(count)
        ]

    codes = [*make_random_strings(40, 3), None]
    tills = set(make_random_strings(200, 9))
    sites_df = make_df(spark, "site_id bigint, apd_code string", enumerate(codes))
    mapped_df = locations.location_map(
        make_df(spark, "apd string", zip(tills)), sites_df
    )
    matches_df = mapped_df.filter("site_id IS NOT NULL").select("apd", "site_id")
    assert set(collect_sorted_rows(matches_df)) == {
        (till, site_id)
        for till in tills
        for site_id, code in enumerate(codes[:-1])
        if code.upper() in till
    }
    assert matches_df.count() == matches_df.distinct().count()


def test_outlier_date_extends_series_without_missing_hours(spark):
    start, end = utc("1999-01-01"), utc("2025-01-01")
    hourly_df = make_df(
        spark, "key int, times timestamp, n int", [(1, start, 5), (1, end, 6)]
    )
    n_hours = (end - start).days * 24 + 1
    filled_df = spine.fill_gaps(hourly_df, "key", {"n": 0})
    assert collect_sorted_rows(
        filled_df.agg(F.count("*"), F.count_distinct("times"), F.sum("n"))
    ) == [(n_hours, n_hours, 11)]
    assert (
        spine.build_hourly_spine(spine.get_time_spans(hourly_df, "key"), "key")
        .distinct()
        .count()
        == n_hours
    )


def test_fill_gaps_spreads_large_gap_across_partitions(spark):
    start, end = utc("2025-01-01"), utc("2925-01-01")
    filled_df = spine.fill_gaps(
        make_df(spark, "key int, times timestamp", [(1, start), (1, end)]), "key", {}
    )
    partition_sizes = [
        count
        for _, count in filled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == (end - start).days * 24 + 1
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_hourly_weather_skips_nulls_and_leaves_outages_null(spark):
    readings = {"00:00": 2, "00:10": None, "00:50": 4, "02:00": 9}
    rows = [
        (1, utc(f"2025-01-01 {time}"), "Air temperature", value, AS_OF)
        for time, value in readings.items()
    ]
    hourly_df = weather.hourly_weather(make_df(spark, "station_readings", rows))
    assert [row[2] for row in collect_sorted_rows(hourly_df)] == [3, None, 9]


def test_forward_fill_propagates_nulls_and_stops_at_last_sample(spark):
    rows = [
        ("pie", date(2025, 1, day), value, False, AS_OF)
        for day, value in ((1, 40), (2, None), (4, 60))
    ]
    hourly_df = trends.forward_fill_hourly(
        trends.build_trend_series(make_df(spark, "search_interest", rows))
    )
    assert [row[2] for row in collect_sorted_rows(hourly_df)] == [40] * 24 + [
        None
    ] * 48 + [60]


def test_windows_use_row_offsets_across_time_gaps(spark):
    rows = [
        (1, utc(f"2025-01-01 0{hour}:00"), hour + 1, 0) for hour in (0, 1, 2, 3, 5, 6)
    ]
    history_df = make_df(
        spark,
        "site_id long, times timestamp, temp_vals double, precip_vals double",
        rows,
    )
    windowed_rows = collect_sorted_rows(
        features.build_windowed_hours(history_df).select(
            "times", "temp_lag1", "temp_roll4"
        )
    )
    assert [row[1] for row in windowed_rows] == [None, 1, 2, 3, 4, 6]
    assert [row[2] for row in windowed_rows] == [None] * 4 + [2.5, 3.75]


def test_training_table_drops_168_warm_up_rows(spark):
    rows = make_site_hours(1, utc("2025-01-01"), 168) + make_site_hours(
        2, utc("2025-01-01"), 169
    )
    training_df = features.to_training_table(
        features.build_training_features(make_df(spark, "site_history", rows))
    )
    assert len(training_df.columns) == 3 + 73
    assert collect_sorted_rows(
        training_df.select("site_id", "hours_open", "wd_3", "m_1", "h_0")
    ) == [(2, 168, 1, 1, 1)]


def test_bucketed_row_numbers_match_unbucketed(spark):
    df = spark.range(500).selectExpr("id % 3 AS key", "id * 7919 % 1009 - 500 AS value")
    bucketed_df = number_rows(df, ["key"], "value", bucket=F.floor(F.col("value") / 37))
    assert_same(bucketed_df, number_rows(df, ["key"], "value"))


def test_range_join_matches_brute_force(spark):
    rng = random.Random(0)
    points = [
        (i, rng.randint(-40, 40) / 8, rng.randint(-40, 40) / 8) for i in range(300)
    ]
    sizes = [-1, 0, 0.001, 0.125, 0.25, 1, 4, 7.3, 1e300, math.inf]
    boxes = [
        (i, x, x + rng.choice(sizes), y - rng.choice(sizes), y)
        for i, x, y in points[:150]
    ]
    joined_df = range_join(
        make_df(spark, "point int, x double, y double", points),
        make_df(
            spark,
            "box int, x0 double, x1 double, y0 double, y1 double",
            [*boxes, (-1, *[None] * 4)],
        ),
        {"x": ("x0", "x1"), "y": ("y0", "y1")},
    )
    assert collect_sorted_rows(joined_df.select("point", "box")) == [
        (point_id, box_id)
        for point_id, x, y in points
        for box_id, x0, x1, y0, y1 in boxes
        if x0 <= x <= x1 and y0 <= y <= y1
    ]


def test_point_forecast_breaks_ties_by_lowest_cell_and_ignores_older_runs(spark):
    old_run_time = utc("2025-10-23")
    new_run_time = utc("2025-10-24")
    valid_time = utc("2025-10-25")
    rows = [
        (old_run_time, valid_time, *RAIN, 0, 0, 60.25, 24.0, 1.0),
        (new_run_time, valid_time, *TEMPERATURE, 0, 1, 60.25, 24.5, 300.0),
        (new_run_time, valid_time, *TEMPERATURE, 0, 0, 60.25, 24.0, 283.15),
    ]
    sites_df = make_site(spark, box="24,60,24.5,60.5")
    forecast_df = grid.point_forecast(
        make_df(spark, "forecast_grid", rows), sites_df, AS_OF
    )
    assert collect_sorted_rows(forecast_df) == [
        (1, valid_time, new_run_time, 10.0, None)
    ]


def make_constant_model(spark, intercept):
    return linear.from_saved_models(
        make_df(spark, "saved_models", [(1, AS_OF, AS_OF, intercept, [])])
    )


@pytest.mark.parametrize("level", [0, 10**9])
def test_error_metrics_are_invariant_to_sales_offset(spark, level):
    points = [
        ("2025-01-01 00:00", 1, 1),
        ("2025-01-01 01:00", 2, 2),
        ("2025-01-02 00:00", 3, 5),
    ]
    rows = [
        (1, utc(timestamp), level + actual, level + predicted)
        for timestamp, actual, predicted in points
    ]
    scored_df = make_df(
        spark, "site_id long, times timestamp, sales long, prediction double", rows
    )
    hourly_metrics = metrics.errors_by_grain(scored_df, ["site_id"]).first().hourly
    assert tuple(hourly_metrics) == pytest.approx((3, 4 / 3, 2 / 3, -1), rel=1e-6)
