"""An incremental refresh reads and rebuilds only the data affected by new input, and matches the batch job."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import HOUR, hours
from tests.support import make_df, utc
from tillcast.operators import features, weather
from tillcast.sources.store import StoredTable

START = utc("2025-04-07")
DAY = timedelta(days=1)


def build_batch_training_table(spark, history: dict):
    return features.to_training_table(
        features.build_training_features(
            make_df(spark, "site_history", history.values())
        )
    )


def make_sales_rows(days, tills=("AA-1", "BB-1")) -> list[tuple]:
    sale_times = [f"{START + day * DAY:%m/%d/%Y}, 12:30:00 PM" for day in days]
    return [
        ("Details", START, 1, sale_time, till, 20.0, None)
        for sale_time in sale_times
        for till in tills
    ]


def make_weather_readings(days) -> list[tuple]:
    return [
        (
            station_id,
            timestamp,
            parameter,
            (timestamp.day * timestamp.hour + station_id) % 17 / 4,
            START,
        )
        for day in days
        for timestamp in hours(START + day * DAY, 24)
        for station_id in (1, 2)
        for parameter in weather.STATION_PARAMETERS.values()
    ]


def make_trend_rows(keyword: str, hour_offset: int, values) -> list[tuple]:
    week_starts = ((START + 7 * week * DAY).date() for week in range(len(values)))
    return [
        (keyword, start, value, False, START + hour_offset * HOUR)
        for start, value in zip(week_starts, values)
    ]


def test_read_with_previous_uses_one_shuffle(spark, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path), "id bigint, sales bigint", key=["id"])
    table.replace(spark.range(4).selectExpr("id", "id AS sales"))
    table.append(
        spark.range(3, 5).selectExpr("id", "id + 10 AS sales"),
        removed=spark.range(1, 3),
    )
    table.append(spark.range(2, 3).selectExpr("id", "id + 20 AS sales"))
    current_df = table.read_with_previous(F.col("sales"), F.expr("id div 2"))
    current_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(current_df.collect()) == [
        (0, 0, 1, None),
        (2, 22, 3, None),
        (3, 13, 2, 3),
        (4, 14, 2, None),
    ]
