"""Mitigate data skew by splitting the history of very large sites across tasks.

Window functions need a site's hours sorted in one partition, which is fine for most sites. A *hot*
site, one with more than ``SEGMENT_ROWS`` rows, is split into segments instead. If a history has any
hot site, all rows get a ``segment`` column, which is 0 for regular sites, and downstream steps
process the segments separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import epoch_hour
from tillcast.operators.ordering import number_rows
from tillcast.runtime import broadcast_if_small, checkpoint

# About five and a half years of hourly rows.
SEGMENT_ROWS = 50_000


def get_segment_key(rows: DataFrame) -> list[str]:
    """Return the partition key of a history: ``site_id``, plus ``segment`` if present."""
    return ["site_id", "segment"] if "segment" in rows.columns else ["site_id"]


def as_single_segment(history: DataFrame) -> DataFrame:
    """Return the history in the output format of ``split_hot_sites`` without splitting any site."""
    return history.selectExpr(
        "*", "false AS is_overlap", "timestamp(NULL) AS site_start"
    )


def split_hot_sites(history: DataFrame, overlap: int) -> DataFrame:
    """Count rows per site and split hot sites into segments.

    Each segment starts with the preceding ``overlap`` rows, flagged ``is_overlap``, so a window that
    looks back no further gives the same result as on the unsplit site. ``site_start`` is a hot site's
    first hour and null for other sites. A site that is hot only because of duplicates has them
    dropped before any shuffle.
    """
    row_counts = history.groupBy("site_id").count()
    hot_sites = row_counts.filter(F.col("count") > SEGMENT_ROWS).select("site_id")
    if hot_sites.isEmpty():
        return as_single_segment(history)

    hot_sites = broadcast_if_small(checkpoint(hot_sites))
    hot_history = history.join(hot_sites, "site_id", "left_semi").dropDuplicates(
        ["site_id", "times"]
    )
    numbered = number_rows(
        hot_history, ["site_id"], "times", F.floor(epoch_hour("times") / SEGMENT_ROWS)
    )
    base_segment = f"(row_no - 1) div {SEGMENT_ROWS}"
    last_segment = f"(least(row_no + {overlap}, group_rows) - 1) div {SEGMENT_ROWS}"
    segments = numbered.withColumn(
        "segment", F.expr(f"explode(sequence({base_segment}, {last_segment}))")
    )
    segments = segments.selectExpr(
        *history.columns,
        f"segment > {base_segment} AS is_overlap",
        "group_first AS site_start",
        "segment",
    )
    regular_history = as_single_segment(history.join(hot_sites, "site_id", "left_anti"))
    return segments.unionByName(regular_history.withColumn("segment", F.lit(0)))


def join_by_site(rows: DataFrame, site_lookup: DataFrame) -> DataFrame:
    """Join rows to a per-site lookup without shuffling a hot site back into one partition.

    The lookup is replicated for each segment, so ``rows`` keeps its partitioning. Without the merge
    hint, Spark may mistake well-compressed history for the small side and broadcast it. A sort-merge
    join can spill to disk, and windowed rows are already sorted by the join key.
    """
    if "segment" in rows.columns:
        max_segments = (
            rows.filter("segment > 0")
            .groupBy("site_id")
            .agg(F.max("segment").alias("segment"))
        )
        segment_ids = F.expr("explode(sequence(0, coalesce(segment, 0)))")
        site_lookup = site_lookup.join(max_segments, "site_id", "left").withColumn(
            "segment", segment_ids
        )
    return rows.join(site_lookup.hint("merge"), get_segment_key(rows))
