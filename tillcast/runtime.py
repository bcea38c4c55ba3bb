"""Spark runtime utilities: session setup, shared storage and execution helpers."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 << 20
MAX_CONCURRENT_ACTIONS = 12
GROUPING_TASK_ROWS = 750_000

_PARTITION_SETTINGS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)
_SPARK_DEFAULT_PARTITIONS = 200
# Input column names are trimmed, so the leading space prevents a name collision.
_LOCALITY_COLUMN = " neighbourhood"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has min/max statistics that let scans skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One forecast generates more classes than the default cache holds, and streaming jobs rerun it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tillcast")
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if none is set.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local sessions fall back to a
    temporary folder, which is created here and removed when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        folder = _get_local_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage for a job that has no output location."""
    return f"{ensure_shared_folder(spark)}/tillcast-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a DataFrame of numeric, datetime and string columns is small enough to broadcast.

    Estimating the size executes the plan, so pass a materialized DataFrame.
    """
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes_expr = " + ".join([str(8 + 8 * len(df.columns)), *length_exprs])
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()
    return total_bytes <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``is_small``. Larger DataFrames fall back to a shuffle join."""
    return F.broadcast(df) if is_small(df, max_bytes) else df


def compute_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals, for predicate pushdown into other scans."""
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    value = F.unix_micros(column) if is_timestamp else F.col(column)
    min_value, max_value = map(F.lit, df.agg(F.min(value), F.max(value)).first())
    if is_timestamp:
        return F.timestamp_micros(min_value), F.timestamp_micros(max_value)
    return min_value, max_value


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that restricts ``column`` to its min/max range in ``df``."""
    return F.col(column).between(*compute_bounds(df, column))


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to at least one per core."""
    configured = [spark.conf.get(setting, None) for setting in _PARTITION_SETTINGS]
    cores = spark.sparkContext.defaultParallelism
    fallback = cores if _is_local(spark) else max(cores, _SPARK_DEFAULT_PARTITIONS)
    return int(next(filter(None, configured), fallback))


def repartition_by_hash(df: DataFrame, *keys: str, multiplier: int = 1) -> DataFrame:
    """Hash-partition ``df`` into ``multiplier`` times the shuffle partition count, before a slow or fan-out step.

    Adaptive query execution sizes tasks by their input and would coalesce a small table into one partition.
    """
    return df.repartition(
        multiplier * get_shuffle_partition_count(df.sparkSession), *keys
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the tasks needed for each partition to fit in memory. Runs a count, so pass a materialized ``df``."""
    return max(
        get_shuffle_partition_count(df.sparkSession),
        math.ceil(df.count() / GROUPING_TASK_ROWS),
    )


def aggregate_by_locality(
    df: DataFrame,
    keys: Sequence[Column | str],
    locality_key: Column,
    *aggs: Column,
    in_ranges: bool = False,
) -> DataFrame:
    """Group by high-cardinality ``keys`` and compute ``aggs``, or return the distinct keys if there are none.

    Map-side aggregation only wastes memory when few rows share a key. Instead, the rows are counted and shuffled
    unaggregated into partitions of bounded size. ``locality_key`` must be determined by ``keys``; rows that share it
    are co-located and so compress well. ``in_ranges`` selects range partitioning instead of hash partitioning.
    """
    repartition = df.repartitionByRange if in_ranges else df.repartition
    shuffled_df = repartition(estimate_task_count(df), locality_key)
    locality = locality_key.alias(_LOCALITY_COLUMN)
    agg_df = (
        shuffled_df.groupBy(*keys, locality).agg(*aggs)
        if aggs
        else shuffled_df.select(*keys, locality).distinct()
    )
    return agg_df.drop(_LOCALITY_COLUMN)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
