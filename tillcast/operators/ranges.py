"""Join points to the ranges or bounding boxes that contain them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.joins import salted_join

# Tile widths are powers of this number, so a range covers at most five tiles along each axis.
TILE_BASE = 4
SMALLEST_TILE = TILE_BASE**-3


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    axes: Mapping[str, tuple[str, str]],
    keys: Sequence[str] = (),
    salt_by: str | None = None,
) -> DataFrame:
    """Join each point to the ranges that contain it (bounds inclusive) and match on ``keys``.

    ``axes`` maps each numeric column of ``points`` to its lower and upper bound columns in ``ranges``.

    A naive range join would compare every point with every range. Instead, each range is assigned a
    tile width close to its extent and exploded into the few tiles it overlaps. Each point is replicated
    once per width in use. An equi-join on the tile then pairs only near neighbours, and a very wide
    range produces no more rows than a narrow one. ``ranges`` is read twice.

    If one side is skewed, with many rows sharing a key and tile, set ``salt_by`` to a column of that
    side that varies among those rows. Hot tiles are then salted across several tasks.
    """
    has_valid_bounds = " AND ".join(f"{low} <= {high}" for low, high in axes.values())
    extents = ", ".join(
        f"double({high}) - double({low})" for low, high in axes.values()
    )
    width_expr = f"pow({TILE_BASE}, floor(log({TILE_BASE}, greatest({extents}, {SMALLEST_TILE}D))))"
    ranges = ranges.filter(has_valid_bounds).withColumn(
        "tile_width", F.expr(width_expr)
    )

    tile_widths = ranges.agg(F.collect_set("tile_width")).scalar()
    points = points.withColumn("tile_width", tile_widths).withColumn(
        "tile_width", F.explode("tile_width")
    )
    tile_columns = [f"{axis}_tile" for axis in axes]
    for tile_column, (axis, (low, high)) in zip(tile_columns, axes.items()):
        overlapping_tiles = (
            f"sequence(floor({low} / tile_width), floor({high} / tile_width))"
        )
        ranges = ranges.withColumn(tile_column, F.expr(f"explode({overlapping_tiles})"))
        points = points.withColumn(tile_column, F.expr(f"floor({axis} / tile_width)"))

    in_range = " AND ".join(
        f"{axis} BETWEEN {low} AND {high}" for axis, (low, high) in axes.items()
    )
    # Force a sort-merge join rather than a broadcast: Spark's size estimates ignore that both sides were exploded.
    ranges = ranges.hint("merge")
    join_keys = [*keys, "tile_width", *tile_columns]
    if salt_by:
        skewed_side, other_side = (
            (points, ranges) if salt_by in points.columns else (ranges, points)
        )
        candidates = salted_join(skewed_side, other_side, join_keys, salt_by)
    else:
        candidates = points.join(ranges, join_keys)
    return candidates.filter(in_range).drop("tile_width", *tile_columns)
