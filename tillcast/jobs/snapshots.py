"""Export snapshots of merged tables for tools that do not support their commit layout.

Merges and streams write only changed rows, so a table's folders also contain superseded rows and
tombstones. A snapshot contains only the current rows, each exactly once.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources import files
from tillcast.sources.inputs import Inputs
from tillcast.sources.store import METADATA_COLUMNS, StoredTable


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table, taking the key from its manifest and inferring the schema from its files."""
    manifests = files.find(spark, f"{files.escape_glob(path)}/_manifest-*.json")
    if not manifests:
        raise FileNotFoundError(f"{path} holds no finished table")
    manifest = json.loads(files.read_text(spark, max(manifests)))
    if manifest["format"] != "parquet":
        raise ValueError(
            f"{path} is only ever written whole, so its newest commit is its snapshot"
        )
    # List the commits again, since a job may have stopped after committing but before writing the manifest.
    folders = [
        files.escape_glob(commit.folder)
        for commit in StoredTable(spark, path, StructType()).commits()
    ]
    if not any(files.list_data_files(spark, folder) for folder in folders):
        raise FileNotFoundError(
            f"{path} has no file yet from which to take its columns"
        )
    raw_df = (
        spark.read.option("basePath", path).parquet(*folders).drop(*METADATA_COLUMNS)
    )
    return StoredTable(spark, path, raw_df.schema, manifest["key"]).read()


def snapshot(
    inputs: Inputs, output: str, name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write the current rows of a merged table as a new folder of plain Parquet files.

    Reads table ``name`` from the input folder. If ``output`` exists, the job fails without modifying it. With
    ``order_by``, each file holds one sorted range of those columns, so readers can skip files by their statistics.
    """
    rows = read_current_rows(inputs.spark, f"{inputs.folder}/{name}")
    (rows.sort(*order_by) if order_by else rows).write.parquet(output, mode="error")
    return inputs.spark.read.schema(rows.schema).parquet(files.escape_glob(output))
