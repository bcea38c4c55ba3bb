"""Find the grid cell nearest the centre of each bounding box without enumerating every cell in the box."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import geo
from tillcast.operators.ranges import SMALLEST_TILE, range_join
from tillcast.runtime import checkpoint, run_concurrently

_AXES = {"lat": ("lat_from", "lat_to"), "lon": ("lon_from", "lon_to")}
_RADIUS_GROWTH_FACTOR = 4
_FULL_CIRCLE = 360


def _search_radii(cells: DataFrame) -> Iterator[float]:
    """Yield radii growing from about twice the grid spacing, estimated from the interquartile range, to infinity."""
    iqr_exprs = [
        f"approx_percentile({axis}, 0.75) - approx_percentile({axis}, 0.25)"
        for axis in _AXES
    ]
    spacing_expr = (
        f"try_divide(2 * greatest({', '.join(iqr_exprs)}), sqrt(count(lat, lon)))"
    )
    # Deduplicate first: with a distinct count, Spark would keep a sketch per point and merge them serially in one task.
    points = cells.select(*_AXES).distinct()
    radius = max(SMALLEST_TILE, 2 * (points.selectExpr(spacing_expr).first()[0] or 0))
    while radius < _FULL_CIRCLE:
        yield radius
        radius *= _RADIUS_GROWTH_FACTOR
    yield math.inf


def _build_search_regions(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the intersection of each overlapping box and layer, with the point in it nearest the box centre."""
    extent_exprs = [
        f"{agg_func}({axis}) AS {axis}_{suffix}"
        for axis in _AXES
        for agg_func, suffix in (("min", "low"), ("max", "high"))
    ]
    layers = (
        cells.groupBy("layer")
        .agg(*map(F.expr, extent_exprs))
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    boxes = (
        sites.select("bbox")
        .distinct()
        .withColumns({**geo.parse_box_edges(F.col("bbox")), "layers": layers})
    )
    regions = boxes.select(
        "bbox",
        *geo.BOX_EDGES,
        F.inline(F.when(F.isnotnull("lat_min"), F.col("layers"))),
    )
    for axis in _AXES:
        low = F.greatest(f"{axis}_low", f"{axis}_min")
        high = F.least(f"{axis}_high", f"{axis}_max")
        start = F.least(F.greatest(geo.box_centre(axis), low), high)
        overlap = {f"{axis}_low": low, f"{axis}_high": high, f"{axis}_start": start}
        regions = regions.filter(low <= high).withColumns(overlap)
    return regions


def _search_within(cells: DataFrame, regions: DataFrame, radius: float) -> DataFrame:
    """Find each region's nearest ``cell`` within ``radius`` of its start point.

    ``is_final`` is true if a larger radius cannot change the result.
    """
    window_bounds = {}
    covers_region = F.lit(True)
    min_outside_dist2 = F.lit(radius * radius)
    for axis, (from_column, to_column) in _AXES.items():
        start, low, high = (
            F.col(f"{axis}_{suffix}") for suffix in ("start", "low", "high")
        )
        window_bounds |= {
            from_column: F.greatest(start - radius, low),
            to_column: F.least(start + radius, high),
        }
        covers_region &= (start - radius <= low) & (start + radius >= high)
        # Lower bound on the squared distance from the box centre to any cell outside the search window.
        min_outside_dist2 += (start - geo.box_centre(axis)) ** 2
    extra_columns = [
        name for name in cells.columns if name not in ("layer", "grid_row", "grid_col")
    ]
    cell = F.struct(
        geo.squared_distance_to_centre().alias("dist2"),
        "grid_row",
        "grid_col",
        *extra_columns,
    )
    candidates = range_join(
        cells, regions.withColumns(window_bounds), _AXES, keys=["layer"]
    )
    nearest = candidates.groupBy("bbox", "layer").agg(F.min(cell).alias("cell"))
    is_nearest = F.coalesce(
        F.col("cell.dist2") < min_outside_dist2 * (1 - 1e-9), F.lit(False)
    )
    return regions.join(nearest, ["bbox", "layer"], "left").withColumn(
        "is_final", covers_region | is_nearest
    )


def nearest_in_boxes(
    cells: DataFrame, sites: DataFrame, layer_keys: Sequence[str] = ()
) -> DataFrame:
    """For each distinct ``bbox``, return the cell inside it nearest its centre, with squared distance ``dist2``.

    ``layer_keys`` groups cells into layers, such as one per run, and each layer yields its own row.
    Ties are broken by the lowest ``grid_row`` and ``grid_col``. The search starts with a few cells around
    the centre and expands only for boxes where a nearer cell could still lie outside the search window.
    """
    cells = checkpoint(cells.withColumn("layer", F.xxhash64(F.lit(0), *layer_keys)))
    pending_regions, radii = run_concurrently(
        cells.sparkSession,
        lambda: checkpoint(_build_search_regions(cells, sites)),
        lambda: list(_search_radii(cells)),
    )
    matches = []
    for radius in radii:
        results = checkpoint(_search_within(cells, pending_regions, radius))
        matches.append(
            results.filter("is_final AND cell IS NOT NULL").select("bbox", "cell.*")
        )
        pending_regions = results.filter("NOT is_final").drop("cell", "is_final")
        if pending_regions.isEmpty():
            break
    return reduce(DataFrame.union, matches)
