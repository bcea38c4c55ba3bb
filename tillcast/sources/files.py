"""File utilities for Parquet and CSV data with declared schemas."""

import csv
import io
import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillcast.runtime import repartition_by_hash

_CSV_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}

CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a declared column, which Spark would otherwise read as all nulls."""


def escape_glob(text: str) -> str:
    """Escape glob metacharacters in ``text``, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob, on any file system the session can access."""
    hadoop = spark._jvm.org.apache.hadoop
    glob = hadoop.fs.Path(pattern)
    statuses = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    if not statuses:
        return []
    # Join the paths into one string to fetch them in a single JVM call instead of several per path.
    paths = spark._jvm.scala.Predef.genericWrapArray(
        hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return paths.mkString("\0").split("\0")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so readers never see partial content."""
    target_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = target_path.getFileSystem(spark._jsc.hadoopConfiguration())
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not filesystem.rename(temp_path, target_path):
        raise OSError(f"{path} could not be written")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, including underscore-prefixed files that Spark's readers skip."""
    source_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    with closing(
        source_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(source_path)
    ) as stream:
        return bytes(stream.readAllBytes()).decode()


def require_columns(
    path: str, schema: StructType, actual_columns: Iterable[str]
) -> None:
    """Raise ``MissingColumnError`` if any column in ``schema`` is missing from ``actual_columns``."""
    missing = sorted(set(schema.names) - set(actual_columns))
    if missing:
        raise MissingColumnError(f"{path} lacks the columns {', '.join(missing)}")


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the URIs of the files that Spark reads for a path."""
    return spark.read.format("binaryFile").load(path).inputFiles()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path. Local files are memory-mapped."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem
    ), path


def _parse_partition_columns(uri: str) -> list[str]:
    return re.findall("/([^/=]+)=[^/]*(?=/)", uri)


def _read_file_columns(uri: str, is_csv: bool) -> list[str]:
    """Return the column names in a CSV header or Parquet footer, or an empty list if the file is unreadable."""
    try:
        filesystem, path = resolve_arrow_path(uri)
        if not is_csv:
            return pq.read_schema(path, filesystem=filesystem).names
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8-sig", newline=""
        ) as lines:
            return next(csv.reader(lines), [])
    except (OSError, ValueError, pa.ArrowException):
        return []


def require_columns_per_file(
    spark: SparkSession, uris: Sequence[str], schema: StructType, is_csv: bool
) -> None:
    """Raise ``MissingColumnError`` if any file is missing a declared column. Spark itself inspects only one file.

    Executors read the headers or footers. Any file they cannot validate is rechecked with Spark's reader,
    so the check also works on file systems that only Spark can access.
    """

    def has_required_columns(file_uris: pa.Array) -> pa.Array:
        names = (
            [*_read_file_columns(uri, is_csv), *_parse_partition_columns(uri)]
            for uri in file_uris.to_pylist()
        )
        return pa.array(map(set(schema.names).issubset, names), pa.bool_())

    if len(uris) > 1:
        uris_df = repartition_by_hash(
            spark.createDataFrame(pa.table({"uri": uris})), "uri"
        )
        # Mark the UDF nondeterministic so that the filter is not pushed below the repartition.
        has_columns_udf = F.arrow_udf(
            has_required_columns, "boolean"
        ).asNondeterministic()
        uris = [uri for (uri,) in uris_df.filter(~has_columns_udf("uri")).collect()]
    for uri in uris:
        reader = (
            spark.read.format("csv").options(**_CSV_DIALECT)
            if is_csv
            else spark.read.format("parquet")
        )
        if columns := reader.load(escape_glob(unquote(uri))).columns:
            require_columns(
                unquote(uri), schema, [*columns, *_parse_partition_columns(uri)]
            )


def csv_read_options(schema: StructType) -> dict[str, str]:
    """Return strict read options that round-trip data written with ``CSV_WRITE_OPTIONS``."""
    options = {**_CSV_DIALECT, "mode": "FAILFAST", "enforceSchema": "false"}
    if any(isinstance(field.dataType, StringType) for field in schema):
        # Strings may span lines. A custom null marker distinguishes empty strings from nulls.
        options.update(multiLine="true", nullValue="\0null\0")
        # This defaults to the NUL character, which would then be dropped from quoted strings.
        options.update(charToEscapeQuoteEscaping='"')
    return options


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from one of the CSV files at ``path``."""
    return spark.read.options(**_CSV_DIALECT).csv(path).columns


def scan_csv(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """Read CSV files that have exactly the columns in ``layout``, in the same order."""
    return spark.read.schema(layout).options(**csv_read_options(layout)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files that share a header, whose columns may be in any order.

    Timestamps without a time zone are parsed as UTC. A column missing from any file fails the job immediately;
    a malformed value, or a null in a ``NOT NULL`` column, fails it when that value is read.
    """
    header = read_csv_header(spark, path)
    require_columns(path, schema, header)
    require_columns_per_file(spark, list_data_files(spark, path), schema, is_csv=True)
    layout = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    df = scan_csv(spark, path, layout)
    not_null_checks = {
        field.name: F.coalesce(
            field.name, F.raise_error(f"{path} has an empty {field.name}")
        )
        for field in schema
        if not field.nullable
    }
    return df.select(*schema.names).withColumns(not_null_checks)
