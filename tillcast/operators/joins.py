"""Joins on skewed keys, such as a popular keyword or bounding box.

Adaptive query execution (AQE) does not handle these reliably. It splits a skewed join only if both sides
come directly from a shuffle, which is not true of a side just aggregated by the join key. It also detects
skew from input size alone, ignoring the join's fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.runtime import checkpoint, is_small, repartition_by_hash

# A key is hot if it would produce more than this many joined rows in one task.
TASK_ROWS = 2_000_000
# Caps the broadcast list of hot keys. Keys beyond the cap are joined unsalted, which is safe because
# each accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Join on ``keys``, salting each hot key to spread its ``rows`` across as many tasks as needed.

    ``salt_by`` is a column that varies within a key, and ``fan_out`` is the approximate number of
    ``lookup`` rows per key. ``how`` must be inner or any left join type. Keys are counted eagerly, so
    ``rows`` should be cheap to read. ``lookup`` rows are replicated only for hot keys.
    """
    if how != "inner" and not how.startswith("left"):
        raise ValueError(f"A {how} join would repeat the unmatched copies of a hot key")
    key_hash = F.xxhash64(*keys)
    num_salts = F.least(F.ceil(F.count("*") * fan_out / TASK_ROWS), F.count("*"))
    hot_keys = (
        rows.groupBy(key_hash.alias("hot_key"))
        .agg(num_salts.alias("salts"))
        .filter("salts > 1")
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, list(keys), how)
    top_hot_keys = F.broadcast(
        checkpoint(hot_keys.orderBy(F.desc("salts")).limit(MAX_HOT_KEYS))
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(top_hot_keys, key_hash == F.col("hot_key"), "left").na.fill(
            1, ["salts"]
        )
        return repartition_by_hash(
            joined.select(*df.columns, F.expr(salt_expr).alias("salt")), *keys, "salt"
        )

    salted_rows = with_salt(rows, f"pmod(xxhash64({salt_by}), salts)")
    # Join keys must have the same type on both sides to produce the same hash.
    cast_lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated_lookup = with_salt(cast_lookup, "explode(sequence(0, salts - 1))")
    return salted_rows.join(replicated_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def join_site_lookup(
    hours: DataFrame, site_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join site hours to a materialised lookup, using a broadcast join if it is small and a salted join otherwise."""
    if is_small(site_lookup):
        return hours.join(F.broadcast(site_lookup), "site_id", how)
    return salted_join(hours, site_lookup, ["site_id"], "times", how)
