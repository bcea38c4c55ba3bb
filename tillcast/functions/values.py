"""Column expressions for handling null and NaN values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above all other numbers and propagates it through averages."""
    return F.nanvl(column, F.lit(None))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all of the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))
