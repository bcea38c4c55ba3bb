"""Column expressions for forecast bounding boxes and planar latitude-longitude distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounding box edges, in the order they appear in the comma-separated string.
BOX_EDGES = ("lon_min", "lat_min", "lon_max", "lat_max")

_DECIMAL = r" *[+-]?(\d+(\.\d*)?|\.\d+) *"
_BOX_PATTERN = rf"^{_DECIMAL}(,{_DECIMAL}){{3}}\z"


def parse_box_edges(text: Column) -> dict[str, Column]:
    """Parse a bounding box into named edges. All are null unless the string is four comma-separated decimals."""
    coordinates = F.when(
        text.rlike(_BOX_PATTERN), F.split(text, ",").try_cast("array<double>")
    )
    return {edge: F.get(coordinates, index) for index, edge in enumerate(BOX_EDGES)}


def box_centre(axis: str) -> Column:
    """Return the midpoint of a row's bounding box along ``"lat"`` or ``"lon"``."""
    return F.expr(f"({axis}_min + {axis}_max) / 2")


def squared_distance_to_centre() -> Column:
    """Return the squared Euclidean distance from ``lat`` and ``lon`` to the box centre, using unprojected degrees."""
    delta_lat = F.col("lat") - box_centre("lat")
    delta_lon = F.col("lon") - box_centre("lon")
    return delta_lat * delta_lat + delta_lon * delta_lon
