"""Row numbering within ordered groups, including groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: str, bucket: Column | None = None
) -> DataFrame:
    """Add ``row_no`` (1-based, ascending by ``order_by``), ``group_rows`` and ``group_first``.

    Without ``bucket``, each group is sorted in a single task. If given, ``bucket`` must be monotonically
    non-decreasing in ``order_by``. Each bucket is then sorted independently, and only the per-bucket
    row counts are shuffled to one task to compute the bucket offsets.
    """
    if bucket is None:
        ordered_window = Window.partitionBy(*keys).orderBy(order_by)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.select(
            "*",
            F.row_number().over(ordered_window).cast("bigint").alias("row_no"),
            F.count("*").over(unbounded_window).alias("group_rows"),
            F.min(order_by).over(unbounded_window).alias("group_first"),
        )

    bucketed = rows.withColumn("bucket", bucket)
    ordered_window = Window.partitionBy(*keys).orderBy("bucket")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.count("*").alias("size"), F.min(order_by).alias("least"))
        .select(
            *keys,
            "bucket",
            (F.sum("size").over(ordered_window) - F.col("size")).alias("rows_before"),
            F.sum("size").over(unbounded_window).alias("group_rows"),
            F.min("least").over(unbounded_window).alias("group_first"),
        )
    )
    bucket_row_no = F.row_number().over(
        Window.partitionBy(*keys, "bucket").orderBy(order_by)
    )
    return (
        bucketed.join(offsets, [*keys, "bucket"])
        .withColumn("row_no", F.col("rows_before") + bucket_row_no)
        .select(*rows.columns, "row_no", "group_rows", "group_first")
    )


def last_rows(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Return the latest ``count`` rows per key by ``times``.

    Spark applies the window group limit in each task before the shuffle, which reduces skew from hot keys.
    """
    recency_rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("times")))
    return (
        rows.withColumn("age", recency_rank).filter(F.col("age") <= count).drop("age")
    )


def trim_edges(
    rows: DataFrame, keys: Sequence[str], order_by: str, head: int = 0, tail: int = 0
) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` rows of each group. Intended for small groups."""
    numbered = number_rows(rows, keys, order_by)
    trimmed = numbered.filter(f"row_no > {head} AND row_no <= group_rows - {tail}")
    return trimmed.select(*rows.columns)
