"""Process forecast runs in the provider's raw format: 2D arrays of coordinates and values.

Each row holds a full run or a chunk of one: a rectangle of the grid starting at ``first_row`` and
``first_col``, with some or all of its ``fields``. A field is the array for one step, level and parameter.

Values outnumber coordinates several hundred to one, and very few are needed. Only the coordinates are
therefore exploded to select cells. The value arrays are then indexed in place at those cells.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators import grid
from tillcast.operators.grid import GRID_PARAMETERS, RUN_CELL
from tillcast.operators.weather import WEATHER_COLUMNS
from tillcast.runtime import (
    broadcast_if_small,
    checkpoint,
    build_range_filter,
    is_small,
)

PAYLOAD_SCHEMA = """
    run_time timestamp, first_row int, first_col int, lat array<array<double>>, lon array<array<double>>,
    fields array<struct<times: timestamp, level_m: int, param_name: string, grid_values: array<array<double>>>>
"""
_CHUNK_KEY = ["run_time", "first_row", "first_col"]


def get_forecast_steps(payloads: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Return the distinct forecast steps in the ``hours`` from ``as_of`` for each run issued by then."""
    steps = payloads.select(
        "run_time", F.explode(F.array_distinct("fields.times")).alias("times")
    )
    return grid.filter_forecast_steps(steps, as_of, hours).distinct()


def explode_payload_cells(payloads: DataFrame) -> DataFrame:
    """Explode payloads to one row per cell with its grid indices and chunk key, dropping missing coordinates."""
    grid_rows = payloads.select(
        *_CHUNK_KEY, F.posexplode(F.arrays_zip("lat", "lon")).alias("down", "line")
    )
    points = F.posexplode(
        F.arrays_zip(F.col("line.lat").alias("lat"), F.col("line.lon").alias("lon"))
    )
    cells = grid_rows.select(
        *_CHUNK_KEY, "down", points.alias("across", "point")
    ).selectExpr(
        *_CHUNK_KEY,
        "first_row + down AS grid_row",
        "first_col + across AS grid_col",
        "point.lat",
        "point.lon"
    )
    return cells.na.drop()


def _is_used(field: Column) -> Column:
    used_params = (
        F.struct(F.lit(level), F.lit(name)) for level, name in GRID_PARAMETERS.values()
    )
    return F.struct(field.level_m, field.param_name).isin(*used_params)


def extract_cell_values(payloads: DataFrame, cells: DataFrame) -> DataFrame:
    """Extract temperature and precipitation at ``cells`` as flat grid rows.

    ``cells`` is a materialised subset of the ``explode_payload_cells`` output. Out-of-bounds indices yield nulls.
    """
    chunk_cells = cells.groupBy(*_CHUNK_KEY).agg(
        F.collect_set(F.struct("grid_row", "grid_col")).alias("cells")
    )

    def extract_value(field: Column, cell: Column) -> Column:
        row_values = F.get(field.grid_values, cell.grid_row - F.col("first_row"))
        columns = {name: cell[name] for name in RUN_CELL[1:]} | {
            "times": field.times,
            "level_m": field.level_m,
            "param_name": field.param_name,
            "grid_value": F.get(row_values, cell.grid_col - F.col("first_col")),
        }
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    chunks = payloads.select(*_CHUNK_KEY, F.filter("fields", _is_used).alias("fields"))
    # The arrays compress so well that, without a hint, Spark might broadcast the payload side.
    joined = chunks.join(
        (
            F.broadcast(chunk_cells)
            if is_small(cells)
            else chunk_cells.hint("shuffle_hash")
        ),
        _CHUNK_KEY,
    )
    values = F.transform(
        "fields",
        lambda field: F.transform("cells", lambda cell: extract_value(field, cell)),
    )
    return joined.select("run_time", F.inline(F.flatten(values)))


def point_forecast(
    payloads: DataFrame,
    sites: DataFrame,
    as_of: datetime,
    hours: int = grid.WEATHER_HOURS,
) -> DataFrame:
    """Return each site's weather for the ``hours`` from ``as_of``, with the source cell's ``lat`` and ``lon``.

    Each site uses the latest run with a step in that period and a cell in its bounding box, at the cell
    nearest the box centre. Every step of that run in the period yields a row, even if the cell has no value.
    """
    steps = checkpoint(get_forecast_steps(payloads, as_of, hours))
    pruned_payloads = payloads.filter(build_range_filter(steps, "run_time"))
    steps = broadcast_if_small(steps)
    cells = explode_payload_cells(pruned_payloads).join(steps, "run_time", "left_semi")
    site_cells = grid.choose_cells(cells, sites)
    selected_cells = cells.join(
        broadcast_if_small(site_cells.select(*RUN_CELL)), RUN_CELL, "left_semi"
    )
    selected_cells = checkpoint(selected_cells.drop("lat", "lon").distinct())
    cell_steps = selected_cells.select(*RUN_CELL).join(steps, "run_time")
    values = grid.filter_forecast_steps(
        extract_cell_values(pruned_payloads, selected_cells), as_of, hours
    )
    forecast = grid.join_cell_weather(
        values.unionByName(cell_steps, allowMissingColumns=True), site_cells
    )
    return forecast.select(
        "site_id", "times", "run_time", "lat", "lon", *WEATHER_COLUMNS
    )
