"""Build feature rows for the forecast horizon."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.functions.flags import BASE_SCENARIO
from tillcast.functions.values import all_not_null
from tillcast.operators import features, grid, trends
from tillcast.operators.weather import WEATHER_COLUMNS
from tillcast.runtime import checkpoint, run_concurrently, repartition_by_hash

HORIZON_HOURS = 96

# The input tables of ``ForecastSources``, in field order.
FORECAST_TABLES = ("site_history", "sites", "forecast_grid", "search_interest")
# The only history columns that a forecast reads.
HISTORY_COLUMNS = ("site_id", "times", *WEATHER_COLUMNS, "trend")


@dataclass(frozen=True)
class ForecastSources:
    """The inputs to a forecast, excluding the models."""

    history: DataFrame
    sites: DataFrame
    grid: DataFrame
    interest: DataFrame
    trend_period: trends.Period = trends.TREND_PERIOD


def horizon_end(as_of: Column | str) -> Column:
    """Return the last hour covered by a forecast made at ``as_of``."""
    return clock.add_hours(clock.nearest_hour(as_of), HORIZON_HOURS)


def extend_series(
    history: DataFrame, future: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Compute covariates and window features for the ``future`` hours from the preceding rows.

    ``future`` provides the forecast weather and ``fresh_trend``. Where ``fresh_trend`` is null, the
    last trend in ``history`` is forward-filled. Flags use the base scenario. Hours with a missing
    weather value or too few preceding rows are dropped.
    """
    common_columns = [*series_keys, "times", *WEATHER_COLUMNS]
    valid_future = future.filter(all_not_null(WEATHER_COLUMNS))
    hours = history.select(*common_columns, "trend").unionByName(
        valid_future.select(
            *common_columns, "fresh_trend", F.lit(True).alias("is_ahead")
        ),
        allowMissingColumns=True,
    )
    fill_window = (
        Window.partitionBy(*series_keys)
        .orderBy("times")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_trend = F.last("trend", ignorenulls=True).over(fill_window)
    forward_filled = repartition_by_hash(hours, *series_keys).withColumn(
        "trend", last_trend
    )
    return (
        features.with_weather_windows(forward_filled, series_keys)
        .filter(F.col("is_ahead") & features.is_warmed_up())
        .withColumns(
            {
                "trend": F.coalesce("fresh_trend", "trend"),
                **BASE_SCENARIO.flags("times"),
            }
        )
        .drop("fresh_trend", "is_ahead")
    )


def get_weather_forecast(sources: ForecastSources, as_of: datetime) -> DataFrame:
    """Return each site's on-the-hour weather after ``as_of`` through the end of the horizon.

    Rows missing either weather value are dropped.
    """
    start = clock.timestamp_literal(as_of)
    times = F.col("times")
    in_horizon = (
        (times > start)
        & (times <= horizon_end(start))
        & (times == clock.hour_start(times))
    )
    forecast = grid.point_forecast(sources.grid, sources.sites, as_of)
    return forecast.filter(in_horizon & all_not_null(WEATHER_COLUMNS))


class ForecastSnapshot(NamedTuple):
    """A point-in-time snapshot of each site's recent history, weather forecast and ``fresh_trend``."""

    tails: DataFrame
    weather: DataFrame
    trend: DataFrame

    def hours(self) -> DataFrame:
        """Return the forecast hours with their covariates and window features."""
        return extend_series(
            self.tails, self.weather.join(self.trend, "site_id"), ["site_id"]
        )


def build_snapshot(
    sources: ForecastSources, as_of: datetime, checkpoint_history: bool = False
) -> ForecastSnapshot:
    """Build a snapshot using only the history, forecast runs and trend fetches available at ``as_of``.

    With ``checkpoint_history``, the recent history (``tails``) is checkpointed eagerly, so reusing it
    does not rescan the full history.
    """

    def get_recent_history() -> DataFrame:
        cutoff = clock.timestamp_literal(as_of)
        recent_history = features.get_latest_hours(
            sources.history, sources.sites, cutoff, features.WARM_UP_ROWS
        )
        return checkpoint(recent_history) if checkpoint_history else recent_history

    results = run_concurrently(
        sources.sites.sparkSession,
        get_recent_history,
        lambda: get_weather_forecast(sources, as_of),
        lambda: trends.get_site_fresh_trends(
            sources.sites, sources.interest, as_of, sources.trend_period
        ),
    )
    return ForecastSnapshot(*results)


def future_hours(sources: ForecastSources, as_of: datetime) -> DataFrame:
    """Return each site's hours after ``as_of`` through the end of the horizon, from the snapshot at that time."""
    return build_snapshot(sources, as_of).hours()


def future_features(sources: ForecastSources, as_of: datetime) -> DataFrame:
    """Build compact feature rows for ``future_hours``, measuring elapsed time from each site's first hour."""
    origins = sources.history.groupBy("site_id").agg(F.min("times").alias("origin"))
    hours = features.with_time_features(
        future_hours(sources, as_of).join(origins, "site_id")
    )
    return hours.selectExpr("site_id", "times", *features.COMPACT_FEATURES)
