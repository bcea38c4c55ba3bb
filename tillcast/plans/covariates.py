"""Queries over weather, search interest and calendars, and their alignment with demand."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import extracts
from tillcast.operators import (
    alignment,
    calendars,
    demand,
    features,
    grid,
    trends,
    weather,
)
from tillcast.operators.spine import get_time_spans
from tillcast.plans.dates import FORECAST_AS_OF, WEATHER_HISTORY_END
from tillcast.runtime import new_workspace_path
from tillcast.sources.inputs import Inputs


def station_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's last 300 days of temperature and precipitation to CSV and return the rows."""
    inputs = Inputs(spark, data_dir)
    return extracts.station_weather(
        inputs, new_workspace_path(spark), WEATHER_HISTORY_END
    )


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean temperature and precipitation for every hour of its time span."""
    return weather.hourly_weather(Inputs(spark, data_dir)["station_readings"])


def station_time_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first and last reading times, which bound the training period of its sites."""
    readings = weather.filter_required_parameters(
        Inputs(spark, data_dir)["station_readings"]
    )
    return get_time_spans(readings, "station_id")


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station outages that exclude hours from training."""
    inputs = Inputs(spark, data_dir)
    return weather.find_weather_gaps(inputs["station_readings"], inputs["sites"])


def point_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each site's 120-hour weather forecast to CSV and return the rows."""
    return extracts.point_forecast(
        Inputs(spark, data_dir), new_workspace_path(spark), FORECAST_AS_OF
    )


def latest_run_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and precipitation for every grid cell and step of the latest forecast run."""
    runs = Inputs(spark, data_dir)["forecast_grid"]
    return grid.select_latest_run(grid.filter_forecast_steps(runs, FORECAST_AS_OF))


def nearest_grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each site's bounding box is usable, and the grid cell nearest its centre."""
    inputs = Inputs(spark, data_dir)
    return grid.nearest_cells(inputs["forecast_grid"], inputs["sites"])


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's weather forecast error against its station's observations."""
    inputs = Inputs(spark, data_dir)
    sites = inputs["sites"]
    forecast = grid.point_forecast(inputs["forecast_grid"], sites, FORECAST_AS_OF)
    return weather.compute_forecast_errors(
        forecast, inputs["station_readings"], sites, FORECAST_AS_OF
    )


def search_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each keyword's current weekly trend to CSV and return the rows."""
    return extracts.search_trend(Inputs(spark, data_dir), new_workspace_path(spark))


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's weekly trend, forward-filled to hourly rows."""
    return trends.forward_fill_hourly(
        trends.build_trend_series(Inputs(spark, data_dir)["search_interest"])
    )


def latest_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend value used in each site's forecast, and its source."""
    inputs = Inputs(spark, data_dir)
    return trends.get_latest_trend(
        inputs["sites"],
        inputs["search_interest"],
        inputs["site_history"],
        FORECAST_AS_OF,
    )


def promo_calendar_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded promotion flags by UTC timestamp."""
    return calendars.utc_calendar(Inputs(spark, data_dir)["promo_calendar"])


def local_calendars_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded opening and construction flags by UTC timestamp."""
    inputs = Inputs(spark, data_dir)
    return calendars.local_calendars(
        inputs["opening_calendar"], inputs["construction_calendar"]
    )


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based flags for every hour of each site's history."""
    return calendars.rule_flags(Inputs(spark, data_dir)["site_history"])


def rule_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the rule-based flags used for forecasting differ from those used in training."""
    history = features.deduplicate_hours(Inputs(spark, data_dir)["site_history"])
    return calendars.flag_mismatches(history)


def _load_demand_and_sources(
    inputs: Inputs,
) -> tuple[DataFrame, alignment.CovariateSources]:
    sources = alignment.CovariateSources(
        *(inputs[name] for name in alignment.COVARIATE_TABLES)
    )
    return demand.hourly_demand(inputs["export_rows"], sources.sites), sources


def aligned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site's hourly demand to all nine covariates, dropping incomplete hours."""
    return alignment.aligned_hours(*_load_demand_and_sources(Inputs(spark, data_dir)))


def alignment_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the demand hours dropped during alignment, per site and covariate source."""
    return alignment.alignment_losses(
        *_load_demand_and_sources(Inputs(spark, data_dir))
    )
