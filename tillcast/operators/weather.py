"""Aggregate stored weather station readings into hourly means."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.functions.values import all_not_null, nan_to_null
from tillcast.operators.spine import fill_gaps, get_time_spans, with_next_hour

# Maps each weather column to its source station parameter.
STATION_PARAMETERS = {
    "temp_vals": "Air temperature",
    "precip_vals": "Precipitation intensity",
}
WEATHER_COLUMNS = list(STATION_PARAMETERS)


def filter_required_parameters(readings: DataFrame) -> DataFrame:
    """Filter to temperature and precipitation readings."""
    return readings.filter(F.col("param_name").isin(*STATION_PARAMETERS.values()))


def filter_recent_readings(readings: DataFrame, end: datetime, days: int) -> DataFrame:
    """Filter to readings in the ``days`` days up to ``end``. Both bounds are inclusive."""
    start = clock.add_hours(clock.timestamp_literal(end), -24 * days)
    return readings.filter(F.col("times").between(start, clock.timestamp_literal(end)))


def get_latest_observations(readings: DataFrame) -> DataFrame:
    """Pivot to one row per station and time, keeping each parameter's latest fetched value, even if null."""
    latest_values = [
        F.max_by(
            nan_to_null("reading"),
            F.when(F.col("param_name") == name, F.col("fetched_at")),
        )
        for name in STATION_PARAMETERS.values()
    ]
    return (
        filter_required_parameters(readings)
        .groupBy("station_id", "times")
        .agg(
            *(
                value.alias(column)
                for value, column in zip(latest_values, WEATHER_COLUMNS)
            )
        )
    )


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute mean weather per station for hours with readings. Precipitation is a rate, so it is averaged too."""
    return (
        get_latest_observations(readings)
        .groupBy("station_id", clock.hour_start("times").alias("times"))
        .agg(*(F.avg(column).alias(column) for column in WEATHER_COLUMNS))
    )


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Return mean weather for every hour from a station's first reading to its last, with nulls for outages."""
    return fill_gaps(
        compute_hourly_means(readings), "station_id", dict.fromkeys(WEATHER_COLUMNS)
    )


def find_weather_gaps(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each range of consecutive hours with missing station values, and count the affected sites.

    Gaps are detected between successive complete hours, without generating a row per missing hour.
    Sentinel hours just outside a station's span count as complete, to bound leading and trailing gaps.
    """
    complete_hours = compute_hourly_means(readings).filter(
        all_not_null(WEATHER_COLUMNS)
    )
    sentinel_hours = F.array(
        clock.epoch_hour("first_time") - 1, clock.epoch_hour("last_time") + 1
    )
    padded_hours = complete_hours.select(
        "station_id", clock.epoch_hour("times").alias("hour")
    ).union(
        get_time_spans(filter_required_parameters(readings), "station_id").select(
            "station_id", F.explode(sentinel_hours)
        )
    )
    gaps = with_next_hour(padded_hours, "station_id").filter("next_hour > hour + 1")

    site_counts = sites.groupBy("station_id").agg(F.count("*").alias("n_sites"))
    return gaps.join(site_counts, "station_id", "left").select(
        "station_id",
        clock.from_epoch_hour(F.col("hour") + 1).alias("gap_start"),
        clock.from_epoch_hour(F.col("next_hour") - 1).alias("gap_end"),
        F.expr("next_hour - hour - 1").alias("n_hours"),
        F.coalesce("n_sites", F.lit(0)).alias("n_sites"),
    )


def compute_forecast_errors(
    forecast: DataFrame, readings: DataFrame, sites: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the bias and mean absolute error of each site's weather forecast, by whole days after ``as_of``."""
    start = clock.timestamp_literal(as_of)
    observed = compute_hourly_means(readings.filter(F.col("times") >= start))
    observed = observed.withColumnsRenamed(
        {"temp_vals": "temp_seen", "precip_vals": "precip_seen"}
    )
    errors = (
        forecast.join(sites.select("site_id", "station_id"), "site_id")
        .join(observed, ["station_id", "times"])
        .select(
            "site_id",
            F.floor(clock.hours_between(start, "times") / 24)
            .cast("int")
            .alias("lead_day"),
            F.expr("temp_vals - temp_seen").alias("temp_miss"),
            F.expr("precip_vals - precip_seen").alias("precip_miss"),
        )
        .filter(all_not_null(["temp_miss", "precip_miss"]))
    )
    return errors.groupBy("site_id", "lead_day").agg(
        F.count("*").cast("int").alias("n_hours"),
        F.avg("temp_miss").alias("temp_bias"),
        F.avg(F.abs("temp_miss")).alias("temp_mae"),
        F.avg("precip_miss").alias("precip_bias"),
        F.avg(F.abs("precip_miss")).alias("precip_mae"),
    )
