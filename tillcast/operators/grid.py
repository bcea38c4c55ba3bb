"""Convert stored grid forecast runs into one hourly weather series per site."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import clock, geo
from tillcast.functions.values import nan_to_null
from tillcast.operators.joins import salted_join
from tillcast.operators.nearest import nearest_in_boxes
from tillcast.operators.weather import WEATHER_COLUMNS
from tillcast.runtime import broadcast_if_small, checkpoint

# Maps each weather column to its source grid parameter: (level in metres, parameter name).
GRID_PARAMETERS = {
    "temp_vals": (2, "2 metre temperature"),
    "precip_vals": (10, "surface precipitation amount, rain, convective"),
}
KELVIN_AT_ZERO_CELSIUS = 273.15

WEATHER_HOURS = 120
RUN_CELL = ["run_time", "grid_row", "grid_col"]


def filter_forecast_steps(
    grid: DataFrame, as_of: datetime, hours: int = WEATHER_HOURS
) -> DataFrame:
    """Filter to runs issued by ``as_of`` and forecast steps within the following ``hours``."""
    start = clock.timestamp_literal(as_of)
    in_horizon = F.col("times").between(start, clock.add_hours(start, hours))
    return grid.filter((F.col("run_time") <= start) & in_horizon)


def with_measures(grid: DataFrame) -> DataFrame:
    """Map each grid value to its weather column, if any, converting Kelvin to Celsius."""
    measures = {
        column: F.when(
            (F.col("level_m") == level) & (F.col("param_name") == name),
            nan_to_null("grid_value"),
        )
        for column, (level, name) in GRID_PARAMETERS.items()
    }
    measures["temp_vals"] -= KELVIN_AT_ZERO_CELSIUS
    return grid.withColumns(measures)


def measure_aggregates() -> list[Column]:
    """Return aggregates that collapse rows, including duplicates, to one per run, cell and step."""
    return [F.max(column).alias(column) for column in WEATHER_COLUMNS]


def select_latest_run(steps: DataFrame) -> DataFrame:
    """Return one row per cell and step of the latest run. Gaps are never filled from older runs."""
    latest_run_time = steps.agg(F.max("run_time")).scalar()
    return (
        with_measures(steps.filter(F.col("run_time") == latest_run_time))
        .groupBy("grid_row", "grid_col", "times", "run_time")
        .agg(
            F.min("lat").alias("lat"), F.min("lon").alias("lon"), *measure_aggregates()
        )
    )


def cell_sort_key() -> Column:
    """Build a sort key that orders by latest run, then nearest cell, then lowest row and column."""
    age = -F.unix_micros("run_time")
    return F.struct(age.alias("age"), "dist2", "grid_row", "grid_col", "run_time")


def nearest_cells(grid: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each site's bounding box centre, nearest cell and status (``ok``, ``no_cell`` or ``bad_box``)."""
    cells = grid.select("grid_row", "grid_col", "lat", "lon").distinct()
    status = (
        F.when(F.col("lon_min").isNull(), "bad_box")
        .when(F.col("grid_row").isNull(), "no_cell")
        .otherwise("ok")
    )
    return (
        salted_join(sites, nearest_in_boxes(cells, sites), ["bbox"], "site_id", "left")
        .withColumns(geo.parse_box_edges(F.col("bbox")))
        .select(
            "site_id",
            status.alias("box_status"),
            geo.box_centre("lat").alias("centre_lat"),
            geo.box_centre("lon").alias("centre_lon"),
            "grid_row",
            "grid_col",
            "dist2",
        )
    )


def choose_cells(steps: DataFrame, sites: DataFrame) -> DataFrame:
    """For each site, select the latest run with a cell in its bounding box, and that run's nearest cell.

    The result is checkpointed because it has only one row per site and callers read it more than once.
    """
    cells = steps.select(*RUN_CELL, "lat", "lon").distinct()
    best_cell = F.min(F.struct(cell_sort_key().alias("cell"), "lat", "lon"))
    box_cells = (
        nearest_in_boxes(cells, sites, ["run_time"])
        .groupBy("bbox")
        .agg(best_cell.alias("choice"))
    )
    site_cells = salted_join(sites, box_cells, ["bbox"], "site_id").select(
        "site_id", "choice.*"
    )
    return checkpoint(site_cells.select("site_id", "cell.*", "lat", "lon").drop("age"))


def join_cell_weather(steps: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Join ``site_cells`` to the forecast steps on run and cell, adding ``times`` and the weather columns.

    Each cell is aggregated to one row per step before the join fans it out to sites.
    """
    cell_keys = broadcast_if_small(site_cells.select(*RUN_CELL))
    cell_weather = (
        with_measures(steps.join(cell_keys, RUN_CELL, "left_semi"))
        .groupBy(*RUN_CELL, "times")
        .agg(*measure_aggregates())
    )
    return salted_join(
        site_cells, cell_weather, RUN_CELL, "site_id", fan_out=WEATHER_HOURS
    )


def point_forecast(
    grid: DataFrame, sites: DataFrame, as_of: datetime, hours: int = WEATHER_HOURS
) -> DataFrame:
    """Return each site's weather for the ``hours`` from ``as_of``, using a single run and cell per site."""
    steps = filter_forecast_steps(grid, as_of, hours)
    forecast = join_cell_weather(steps, choose_cells(steps, sites))
    return forecast.select("site_id", "times", "run_time", *WEATHER_COLUMNS)
