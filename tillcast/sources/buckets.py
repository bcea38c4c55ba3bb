"""Store hourly site data as bucketed, sorted Spark tables.

Feature engineering, model fitting and backtesting all start by partitioning the data by site. Bucketing by
site incurs that shuffle once, at write time, rather than in every job that reads the data.

Spark only gets bucketing metadata from a catalog, so the layout is stored alongside the files, which are
registered in the session catalog as an external table on read. No metastore is needed.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.operators.features import HOUR_KEY
from tillcast.sources.inputs import read_table
from tillcast.sources.store import overwrite_table

_LAYOUT_SCHEMA = "folder string, buckets int, columns string"


def _table_name(location: str) -> str:
    return f"site_hours_{hashlib.sha256(location.encode()).hexdigest()[:32]}"


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> DataFrame:
    """Deduplicate ``df`` by site and hour, overwrite ``path`` with one sorted file per bucket, and read it back.

    Set ``num_buckets`` to roughly the desired task count, and use the same value for tables that are joined.
    """
    spark = df.sparkSession
    folder = f"buckets-{uuid.uuid4().hex}"
    location = f"{path}/{folder}"
    # Deduplication reuses the shuffle and sort that bucketing requires.
    window = Window.partitionBy("site_id").orderBy("times")
    prev_time = F.lag("times").over(window)
    is_first = F.row_number().over(window) == 1
    flagged_df = df.repartition(num_buckets, "site_id").withColumn(
        "is_new", is_first | ~prev_time.eqNullSafe(F.col("times"))
    )
    deduplicated_df = flagged_df.filter("is_new").drop("is_new")
    writer = deduplicated_df.write.format("parquet").option("path", location)
    writer.bucketBy(num_buckets, "site_id").sortBy(*HOUR_KEY).saveAsTable(
        _table_name(location)
    )
    layout = {
        "folder": folder,
        "buckets": num_buckets,
        "columns": df.schema.toNullable().toDDL(),
    }
    layout_df = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in layout.items())
    )
    overwrite_table(layout_df, f"{path}/layout")
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_bucketed`` in any session. Grouping or windowing by site needs no shuffle."""
    folder, num_buckets, schema_ddl = read_table(
        spark, f"{path}/layout", _LAYOUT_SCHEMA
    ).first()
    location = f"{path}/{folder}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {_table_name(location)} ({schema_ddl}) USING parquet
            CLUSTERED BY (site_id) SORTED BY ({", ".join(HOUR_KEY)}) INTO {num_buckets} BUCKETS LOCATION :location""",
        {"location": location},
    )
    return spark.table(_table_name(location))
