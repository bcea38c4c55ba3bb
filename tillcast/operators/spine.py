"""Build hourly time spines and fill gaps in hourly series."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.clock import epoch_hour, from_epoch_hour
from tillcast.runtime import repartition_by_hash

# Series are processed in chunks, so neither a long series nor an outlier date centuries away
# creates an oversized task or array.
CHUNK_HOURS = 4_096


def _split_into_chunks(
    df: DataFrame, first_hour: Column, last_hour: Column
) -> DataFrame:
    chunk_starts = F.when(
        first_hour <= last_hour, F.sequence(first_hour, last_hour, F.lit(CHUNK_HOURS))
    )
    return df.select(
        "*", last_hour.alias("span_end"), F.explode(chunk_starts).alias("piece_start")
    )


def _explode_chunk_hours(chunks: DataFrame) -> DataFrame:
    hours = F.expr(
        f"sequence(piece_start, least(piece_start + {CHUNK_HOURS - 1}, span_end))"
    )
    exploded = chunks.withColumn("spine_hour", F.explode(hours))
    return exploded.withColumn("times", from_epoch_hour(F.col("spine_hour")))


def get_time_spans(df: DataFrame, key: str) -> DataFrame:
    """Return each key's earliest and latest ``times`` as ``first_time`` and ``last_time``."""
    return df.groupBy(key).agg(
        F.min("times").alias("first_time"), F.max("times").alias("last_time")
    )


def build_hourly_spine(spans: DataFrame, key: str) -> DataFrame:
    """Generate one row per key and hour from ``first_time`` to ``last_time``, or none if they are reversed.

    The chunks of a long span are distributed across tasks.
    """
    chunks = _split_into_chunks(
        spans, epoch_hour("first_time"), epoch_hour("last_time")
    )
    return _explode_chunk_hours(repartition_by_hash(chunks, key, "piece_start")).select(
        key, "times"
    )


def _link_hours_by_chunk(hourly: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Add ``next_hour`` and return the rows linked within their chunk, and each chunk's last row.

    Each chunk is sorted independently. Only the first and last row of every chunk are shuffled to
    a single partition per key, to link across chunk boundaries.
    """
    chunk_window = Window.partitionBy(
        key, F.floor(F.col("hour") / CHUNK_HOURS)
    ).orderBy("hour")
    linked = hourly.withColumns(
        {
            "next_hour": F.lead("hour").over(chunk_window),
            "is_first": F.lag("hour").over(chunk_window).isNull(),
        }
    ).withColumn("is_last", F.col("next_hour").isNull())
    next_boundary_hour = F.lead("hour").over(Window.partitionBy(key).orderBy("hour"))
    boundary_rows = linked.filter("is_first OR is_last").withColumn(
        "next_hour", next_boundary_hour
    )
    return linked.filter("NOT is_last"), boundary_rows.filter("is_last")


def with_next_hour(hourly: DataFrame, key: str) -> DataFrame:
    """Add ``next_hour``, null for each key's last row. Rows must be unique by key and integer ``hour``."""
    interior_rows, boundary_rows = _link_hours_by_chunk(hourly, key)
    return interior_rows.union(boundary_rows).drop("is_first", "is_last")


def fill_gaps(
    hourly: DataFrame, key: str, fill_values: Mapping[str, object]
) -> DataFrame:
    """Add the missing hours between each key's first and last hour, populated with ``fill_values``.

    Gaps within a chunk are filled in their current partition. Gaps that cross a chunk boundary can be
    arbitrarily long, so their chunks are distributed across tasks.
    """
    linked_dfs = _link_hours_by_chunk(
        hourly.select(key, epoch_hour("times").alias("hour"), *fill_values), key
    )
    interior_chunks, boundary_chunks = (
        _split_into_chunks(df, F.col("hour"), F.expr("coalesce(next_hour - 1, hour)"))
        for df in linked_dfs
    )
    spine = _explode_chunk_hours(
        interior_chunks.union(repartition_by_hash(boundary_chunks, key, "piece_start"))
    )
    is_original = F.col("spine_hour") == F.col("hour")
    value_cols = [
        F.when(is_original, F.col(name)).otherwise(value).alias(name)
        for name, value in fill_values.items()
    ]
    return spine.select(key, "times", *value_cols)
