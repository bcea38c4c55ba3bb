"""Point-in-time forecast inputs: each request sees only the data available when it was made.

A request's time affects its forecast only through the ``situation`` struct: the request hour,
horizon end, weather run and grid cell, and fresh trend. A site has only a few distinct situations
per hour regardless of request volume, and each is forecast only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.functions.text import format_iso_time
from tillcast.operators import features, grid, horizon, trends
from tillcast.operators.horizon import ForecastSources
from tillcast.operators.joins import salted_join
from tillcast.operators.nearest import nearest_in_boxes
from tillcast.operators.ranges import range_join
from tillcast.operators.segments import get_segment_key, split_hot_sites
from tillcast.operators.weather import WEATHER_COLUMNS
from tillcast.runtime import compute_bounds, checkpoint, run_concurrently

SITUATION_KEY = ["site_id", "situation"]

# Validity intervals are inclusive ranges of epoch microseconds.
_VALIDITY_AXES = {"moment": ("valid_from", "valid_to")}
_MAX_VALID_TO = 2**62


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def request_windows(requests: DataFrame) -> DataFrame:
    """Return each request's hourly horizon, plus its required weather range as UTC strings."""
    return deduplicate_requests(requests).select(
        "request_id",
        clock.nearest_hour("requested_at").alias("horizon_start"),
        horizon.horizon_end("requested_at").alias("horizon_end"),
        format_iso_time("requested_at").alias("weather_from"),
        format_iso_time(clock.add_hours("requested_at", grid.WEATHER_HOURS)).alias(
            "weather_to"
        ),
    )


def resolve_request_situations(
    requests: DataFrame, sources: ForecastSources
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with their situation, and the future hours of each situation.

    Requests with an unknown site or no weather forecast have no situation and are dropped.
    """
    min_time, max_time = compute_bounds(requests, "requested_at")
    forecast_steps = sources.grid.filter(
        (F.col("run_time") <= max_time)
        & F.col("times").between(
            min_time, clock.add_hours(max_time, grid.WEATHER_HOURS)
        )
    )
    unique_requests = deduplicate_requests(requests).withColumn(
        "moment", F.unix_micros("requested_at")
    )
    sites = sources.sites.select("site_id", "bbox", "keyword")
    site_requests = checkpoint(
        salted_join(unique_requests, sites, ["site_id"], "request_id")
    )
    request_situations, lookback_history = run_concurrently(
        requests.sparkSession,
        lambda: checkpoint(_assign_situations(site_requests, forecast_steps, sources)),
        lambda: checkpoint(
            _add_lookback_validity(
                _filter_lookback_history(
                    site_requests, sources.history, min_time, max_time
                )
            )
        ),
    )

    situations = request_situations.select(*SITUATION_KEY).distinct()
    future_weather = grid.join_cell_weather(
        forecast_steps, situations.select(*SITUATION_KEY, "situation.*")
    ).filter(
        F.expr("times > hour AND times <= horizon_end")
        & (F.col("times") == clock.hour_start("times"))
    )
    situation_times = situations.withColumn("moment", F.unix_micros("situation.hour"))
    past_hours = range_join(
        situation_times,
        lookback_history,
        _VALIDITY_AXES,
        keys=["site_id"],
        salt_by="situation",
    )
    return request_situations, horizon.extend_series(
        past_hours, future_weather, SITUATION_KEY
    )


def _assign_situations(
    requests: DataFrame, forecast_steps: DataFrame, sources: ForecastSources
) -> DataFrame:
    situation = F.struct(
        clock.hour_start("requested_at").alias("hour"),
        horizon.horizon_end("requested_at").alias("horizon_end"),
        *grid.RUN_CELL,
        "fresh_trend",
    )
    cells, fresh_trends = run_concurrently(
        requests.sparkSession,
        lambda: _select_nearest_cells(requests, forecast_steps),
        lambda: _select_latest_trends(requests, sources),
    )
    joined = cells.join(fresh_trends, "request_id", "left")
    return joined.select("request_id", "site_id", situation.alias("situation"))


def _add_validity_interval(
    df: DataFrame, keys: Sequence[str], start_col: str, offset: int = 1
) -> DataFrame:
    """Add a validity interval from ``start_col`` until the row's key has ``offset`` newer rows."""
    start = F.unix_micros(start_col)
    superseded_at = F.lead(start, offset, _MAX_VALID_TO).over(
        Window.partitionBy(*keys).orderBy(start_col)
    )
    return df.withColumns({"valid_from": start, "valid_to": superseded_at - 1})


def _select_nearest_cells(requests: DataFrame, forecast_steps: DataFrame) -> DataFrame:
    """Select the latest run, then the nearest cell, with a step in each request's bbox and weather range.

    A step applies to requests made up to ``WEATHER_HOURS`` before it. Steps at most that far apart
    form a contiguous validity interval, so a request joins only the few runs valid at its time.
    """
    window_micros = grid.WEATHER_HOURS * clock.HOUR_MICROS
    step_micros = F.unix_micros("times")
    intervals = forecast_steps.groupBy(
        *grid.RUN_CELL,
        "lat",
        "lon",
        F.floor(step_micros / window_micros).alias("stretch"),
    ).agg(
        F.greatest(F.unix_micros("run_time"), F.min(step_micros) - window_micros).alias(
            "valid_from"
        ),
        F.max(step_micros).alias("valid_to"),
    )
    candidate_cells = checkpoint(
        nearest_in_boxes(intervals, requests, ["run_time", "valid_from", "valid_to"])
        .groupBy("bbox", "valid_from", "valid_to")
        .agg(F.min(grid.cell_sort_key()).alias("cell"))
    )
    return (
        range_join(
            requests,
            candidate_cells,
            _VALIDITY_AXES,
            keys=["bbox"],
            salt_by="request_id",
        )
        .groupBy("request_id", "site_id", "requested_at")
        .agg(F.min("cell").alias("cell"))
        .select("request_id", "site_id", "requested_at", "cell.*")
    )


def _select_latest_trends(requests: DataFrame, sources: ForecastSources) -> DataFrame:
    """Look up each request's ``fresh_trend`` in its keyword's latest fetch as of the request time."""
    fetches = trends.get_fresh_trends(sources.interest, sources.trend_period)
    fetch_intervals = _add_validity_interval(fetches, ["keyword"], "fetched_at")
    joined = range_join(
        requests,
        checkpoint(fetch_intervals),
        _VALIDITY_AXES,
        keys=["keyword"],
        salt_by="request_id",
    )
    return joined.select("request_id", "fresh_trend")


def _filter_lookback_history(
    requests: DataFrame, history: DataFrame, min_time: Column, max_time: Column
) -> DataFrame:
    """Filter history to the sites and lookback hours needed by requests from ``min_time`` to ``max_time``."""
    requested_sites = requests.select("site_id").distinct()
    warm_up_hours = features.get_latest_hours(
        history, requested_sites, min_time, features.WARM_UP_ROWS
    )
    in_range_hours = history.filter(
        (F.col("times") > min_time) & (F.col("times") <= max_time)
    )
    return checkpoint(
        warm_up_hours.unionByName(features.deduplicate_hours(in_range_hours))
        .join(requested_sites, "site_id", "left_semi")
        .select("site_id", "times", *WEATHER_COLUMNS, "trend")
    )


def _add_lookback_validity(history: DataFrame) -> DataFrame:
    """Add the validity interval during which each hour is inside the lookback window."""
    segmented = split_hot_sites(history, features.WARM_UP_ROWS)
    intervals = _add_validity_interval(
        segmented, get_segment_key(segmented), "times", features.WARM_UP_ROWS
    )
    if "segment" not in segmented.columns:
        return intervals.select(*history.columns, "valid_from", "valid_to")
    # An hour near the end of a segment is duplicated in the next one, where it gets its true valid_to.
    return intervals.groupBy(*history.columns, "valid_from").agg(
        F.min("valid_to").alias("valid_to")
    )
