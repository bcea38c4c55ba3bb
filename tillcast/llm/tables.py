"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import salted_join
from tillcast.runtime import is_small, new_workspace_path

_SUM_BLOCK = 1 << 14
# Directories written by ``materialise`` during the current stage of ``run_stages``.
_stage_folders: ContextVar[list[str]] = ContextVar("stage_folders")


def materialise(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint ``df`` to Parquet in the shared workspace, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = new_workspace_path(spark)
    df.write.parquet(path, compression=compression)
    _stage_folders.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def run_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run ``stages`` in sequence, materialising each output and keeping only the final one.

    When a stage completes, its intermediate tables and the previous stage's output are deleted. Peak storage
    is therefore one stage's input, intermediate tables and output, regardless of the number of stages. Only
    directories created by this call are deleted, and a failed stage deletes nothing.
    """
    spark, previous_paths = df.sparkSession, []
    for stage in stages:
        token = _stage_folders.set(stage_paths := [])
        try:
            df = materialise(stage(df))
        finally:
            _stage_folders.reset(token)
        for path in map(
            spark._jvm.org.apache.hadoop.fs.Path, previous_paths + stage_paths[:-1]
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        previous_paths = stage_paths[-1:]
    return df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialised lookup table with unique keys. Broadcast it if measured as small, else salt the join."""
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)


def null_safe_key(col_name: str) -> Column:
    """Build a null-safe join key from a string column, so that nulls match only other nulls."""
    return F.coalesce(F.concat(F.lit("="), F.col(col_name)), F.lit(""))


def row_key() -> Column:
    """Return a 64-bit hash of ``doc_id`` and ``text`` that distinguishes rows even with null or duplicate ids."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1) derived from the seed and column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def with_global_position(df: DataFrame, order_by: Column) -> DataFrame:
    """Add a zero-based global row number, ``position``, without sorting in a single partition."""
    partitioned = materialise(
        df.repartitionByRange(order_by).withColumn("range", F.spark_partition_id())
    )
    n_preceding = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    # Safe to broadcast: there is only one row per partition.
    offsets = F.broadcast(
        partitioned.groupBy("range")
        .count()
        .select("range", n_preceding.alias("offset"))
    )
    position = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("range").orderBy(order_by))
        - 1
    )
    return partitioned.join(offsets, "range").select(
        *df.columns, position.alias("position")
    )


def sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting arrays, which must all have ``shape``.

    The arrays are reduced block by block in a shuffle, so only the final sum is collected to the driver.
    """
    size = math.prod(shape)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).astype(np.float64).ravel()
        starts = [
            start
            for start in range(0, size, _SUM_BLOCK)
            if values[start : start + _SUM_BLOCK].any()
        ]
        blocks = [values[start : start + _SUM_BLOCK].tobytes() for start in starts]
        yield pa.record_batch(
            {
                "start": pa.array(starts, pa.int64()),
                "part": pa.array(blocks, pa.binary()),
            }
        )

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_sum = sum(
            np.frombuffer(block.as_buffer())
            for batch in batches
            for block in batch["part"]
        )
        yield pa.record_batch(
            {"start": [key[0].as_py()], "part": [block_sum.tobytes()]}
        )

    schema = "start long, part binary"
    total = np.zeros(size)
    for start, block in (
        df.mapInArrow(emit_blocks, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
        .collect()
    ):
        total[start : start + _SUM_BLOCK] = np.frombuffer(block)
    return total.reshape(shape)
