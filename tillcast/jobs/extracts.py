"""Extract jobs for observed weather, forecast weather, search interest and rule-based calendars."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.flags import CONSTRUCTION_RULE, OPENING_RULES, PROMOTION_RULES
from tillcast.operators import (
    calendars,
    grid,
    grid_payloads,
    station_payloads,
    trends,
    weather,
)
from tillcast.operators.spine import get_time_spans
from tillcast.runtime import run_concurrently
from tillcast.sources.inputs import Inputs, read_validated
from tillcast.sources.store import overwrite_table

WEATHER_HISTORY_DAYS = 300


def _filter_by_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Filter to rows where ``column`` is in ``values``, or return all rows if ``values`` is empty."""
    return df.filter(F.col(column).isin(*values)) if values else df


def station_weather(
    inputs: Inputs,
    output: str,
    end: datetime,
    days: int = WEATHER_HISTORY_DAYS,
    stations: Sequence[int] = (),
) -> DataFrame:
    """Write each station's recent temperature and precipitation, and report its time span."""
    (readings,) = inputs.checked("station_readings")
    return _write_station_files(
        _filter_by_values(readings, "station_id", stations), output, end, days
    )


def payload_weather(
    inputs: Inputs,
    output: str,
    payloads: str,
    end: datetime,
    days: int = WEATHER_HISTORY_DAYS,
) -> DataFrame:
    """Write each station's recent weather from the provider's nested payloads, and quarantine invalid ones."""
    payloads_df = read_validated(
        inputs.spark, payloads, station_payloads.PAYLOAD_SCHEMA
    )
    weather_df, _ = run_concurrently(
        inputs.spark,
        lambda: _write_station_files(
            station_payloads.extract_payload_readings(payloads_df), output, end, days
        ),
        lambda: overwrite_table(
            station_payloads.get_rejected_payloads(payloads_df),
            f"{output}/rejected_payloads",
            csv=True,
        ),
    )
    return weather_df


def _write_station_files(
    readings: DataFrame, output: str, end: datetime, days: int
) -> DataFrame:
    recent_readings = weather.filter_required_parameters(
        weather.filter_recent_readings(readings, end, days)
    )
    # Rebalancing produces one file per station, splitting it only if it would be very large.
    observations = weather.get_latest_observations(recent_readings).hint(
        "rebalance", "station_id"
    )
    sorted_df = observations.sortWithinPartitions("station_id", "times")
    weather_table, _ = run_concurrently(
        readings.sparkSession,
        lambda: overwrite_table(
            sorted_df,
            f"{output}/station_weather",
            csv=True,
            partition_by=["station_id"],
        ),
        lambda: overwrite_table(
            get_time_spans(recent_readings, "station_id"),
            f"{output}/station_spans",
            csv=True,
        ),
    )
    return weather_table.read()


def point_forecast(
    inputs: Inputs,
    output: str,
    as_of: datetime,
    hours_ahead: int = grid.WEATHER_HOURS,
    boxes: Sequence[str] = (),
) -> DataFrame:
    """Write each site's weather forecast, and report its source grid point, if any.

    If given, the bounding boxes in ``boxes`` replace the sites table, with site IDs starting at 1.
    """
    (runs,) = inputs.checked("forecast_grid")
    if boxes:
        sites = inputs.spark.createDataFrame(
            list(enumerate(boxes, 1)), "site_id bigint, bbox string"
        )
    else:
        (sites,) = inputs.checked("sites")
    steps = grid.filter_forecast_steps(runs, as_of, hours_ahead)
    selected_cells = grid.choose_cells(steps, sites)
    forecast = (
        grid.join_cell_weather(steps, selected_cells)
        .select("site_id", "times", "run_time", *weather.WEATHER_COLUMNS)
        .repartition("site_id")
        .sortWithinPartitions("site_id", "times")
    )
    points = sites.select("site_id").join(selected_cells, "site_id", "left")
    points = points.withColumn("has_point", F.col("run_time").isNotNull())
    forecast_table, _ = run_concurrently(
        inputs.spark,
        lambda: overwrite_table(forecast, f"{output}/weather_forecast", csv=True),
        lambda: overwrite_table(points, f"{output}/grid_points", csv=True),
    )
    return forecast_table.read()


def payload_forecast(
    inputs: Inputs,
    output: str,
    payloads: str,
    as_of: datetime,
    hours_ahead: int = grid.WEATHER_HOURS,
) -> DataFrame:
    """Write each site's weather forecast and grid point from the provider's nested forecast run payloads."""
    payloads_df = read_validated(inputs.spark, payloads, grid_payloads.PAYLOAD_SCHEMA)
    forecast = grid_payloads.point_forecast(
        payloads_df, *inputs.checked("sites"), as_of, hours_ahead
    )
    sorted_df = forecast.repartition("site_id").sortWithinPartitions("site_id", "times")
    return overwrite_table(sorted_df, f"{output}/weather_forecast", csv=True).read()


def search_trend(
    inputs: Inputs,
    output: str,
    trend_period: trends.Period = trends.TREND_PERIOD,
    keywords: Sequence[str] = (),
) -> DataFrame:
    """Write each keyword's current trend series."""
    (interest,) = inputs.checked("search_interest")
    series = trends.build_trend_series(
        _filter_by_values(interest, "keyword", keywords), trend_period
    )
    sorted_df = series.sortWithinPartitions("keyword", "times")
    return overwrite_table(sorted_df, f"{output}/search_trends", csv=True).read()


def rule_calendars(inputs: Inputs, output: str) -> DataFrame:
    """Write rule-based promotion, construction and opening calendars, for use instead of recorded ones."""
    promotions = calendars.rule_calendar(inputs.spark, PROMOTION_RULES)
    tables = {
        "promo_calendar": promotions.withColumn("times", F.col("times").cast("string")),
        "construction_calendar": calendars.rule_calendar(
            inputs.spark, [CONSTRUCTION_RULE]
        ),
        "opening_calendar": calendars.rule_calendar(inputs.spark, OPENING_RULES),
    }
    stored_tables = [
        overwrite_table(df, f"{output}/{name}") for name, df in tables.items()
    ]
    return stored_tables[0].read()
