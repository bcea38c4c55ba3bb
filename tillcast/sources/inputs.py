"""Locate and read a job's input tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tillcast.runtime import run_concurrently
from tillcast.sources import files
from tillcast.sources.schemas import INPUT_SCHEMAS, UPSERT_KEYS
from tillcast.sources.store import StoredTable

_FILE_COLUMN = "source_file"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _list_commit_folders(table: StoredTable) -> list[str]:
    if not (commits := table.commits()):
        raise FileNotFoundError(f"{table.path} holds no finished table")
    return [files.escape_glob(commit.folder) for commit in commits]


def is_stored_table(path: str) -> bool:
    """Return whether ``path`` refers to a ``StoredTable`` rather than plain files."""
    return not path.rstrip("/").endswith((".parquet", ".csv"))


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, key: Sequence[str] = ()
) -> DataFrame:
    """Read a table with a declared schema.

    A path that ends in ``.parquet`` or ``.csv`` is a file, a folder of files or a glob in that format.
    Any other path is a ``StoredTable`` in either format, with ``key`` as its optional upsert key.
    """
    path = path.rstrip("/")
    schema = _to_struct_type(schema)
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
    if path.endswith(".csv"):
        return files.read_csv(spark, path, schema)
    table = StoredTable(spark, path, schema, key)
    latest_folder = _list_commit_folders(table)[-1]
    uris = files.list_data_files(spark, latest_folder)
    # CSV tables are always overwritten, so the latest commit is a full snapshot.
    if any(uri.endswith(".csv") for uri in uris):
        return files.read_csv(spark, latest_folder, schema)
    if uris:
        files.require_columns(path, schema, spark.read.parquet(latest_folder).columns)
    return table.read()


def read_with_inferred_schema(
    spark: SparkSession, path: str, schema_hints: StructType | str
) -> DataFrame:
    """Read a table with the merged schema of its files. ``path`` is interpreted as in ``read_table``.

    CSV files must share a header, and their columns are read as strings unless ``schema_hints`` specifies a type.
    """
    path = path.rstrip("/")
    if path.endswith(".csv"):
        dtypes = {field.name: field.dataType for field in _to_struct_type(schema_hints)}
        header = files.read_csv_header(spark, path)
        csv_schema = StructType(
            [
                StructField(name, dtypes.get(name.strip().lower(), StringType()))
                for name in header
            ]
        )
        return files.scan_csv(spark, path, csv_schema)
    folders = (
        [path]
        if path.endswith(".parquet")
        else _list_commit_folders(StoredTable(spark, path, schema_hints))
    )
    return spark.read.option("mergeSchema", "true").parquet(*folders)


def read_validated(
    spark: SparkSession, path: str, schema: StructType | str, key: Sequence[str] = ()
) -> DataFrame:
    """Like ``read_table``, but also check every plain Parquet file and raise if one is missing a column."""
    df = read_table(spark, path, schema, key)
    if path.rstrip("/").endswith(".parquet"):
        files.require_columns_per_file(spark, df.inputFiles(), df.schema, is_csv=False)
    return df


@dataclass(frozen=True)
class Inputs:
    """A job's input tables, each read from ``<folder>/<name>.parquet`` unless overridden in ``locations``."""

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    needed: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.locations) - set(INPUT_SCHEMAS))
        if unknown:
            raise ValueError(f"No such input tables: {', '.join(unknown)}")

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return self.locations.get(name, f"{self.folder}/{name}.parquet").rstrip("/")

    def last_commit(self, name: str) -> int | None:
        """Return the latest commit of a ``StoredTable``, or None for a table of plain files."""
        path = self.location(name)
        if not is_stored_table(path):
            return None
        return StoredTable(self.spark, path, INPUT_SCHEMAS[name]).last_commit()

    def with_tables(self, **locations: str) -> "Inputs":
        """Return a copy with the given table locations overridden."""
        return replace(self, locations={**self.locations, **locations})

    def needing(self, **columns: Sequence[str]) -> "Inputs":
        """Return a copy that requires and reads only the given columns of the specified tables."""
        return replace(self, needed={**self.needed, **columns})

    def _source(self, name: str) -> tuple:
        schema = _to_struct_type(INPUT_SCHEMAS[name])
        pruned_schema = StructType(
            [schema[column] for column in self.needed.get(name, schema.names)]
        )
        return self.spark, self.location(name), pruned_schema, UPSERT_KEYS.get(name, ())

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(*self._source(name))

    def checked(self, *names: str) -> list[DataFrame]:
        """Read tables after validating that each has all its declared columns.

        Jobs call this first to fail fast, before writing any output.
        """
        reads = (partial(read_validated, *self._source(name)) for name in names)
        return run_concurrently(self.spark, *reads)

    def _watching(self, name: str) -> tuple[DataStreamReader, str]:
        path = self.location(name)
        # By default, Spark skips files modified more than a week before the newest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        # Streaming sources require a folder or a glob. This glob matches the path even if it is a single file.
        return reader, f"{path[:-1]}[{path[-1]}]"

    def arrivals(self, name: str, max_batch_files: int = 10_000) -> DataFrame:
        """Stream the paths of a table's new files without opening them, for use with ``rows_of``."""
        reader, pattern = self._watching(name)
        reader = reader.options(
            maxFilesPerTrigger=max_batch_files, recursiveFileLookup=True
        )
        return reader.load(pattern, "binaryFile", _FILE_LISTING_SCHEMA).select(
            "_metadata.file_path"
        )

    def rows_of(self, name: str, paths_df: DataFrame) -> DataFrame:
        """Read the files listed in one micro-batch of ``arrivals``. Spark does not scan the table's other files."""
        return self[name].filter(
            F.col("_metadata.file_path").isin([path for (path,) in paths_df.collect()])
        )

    def stream(self, name: str, max_batch_bytes: int = 64 << 30) -> DataFrame:
        """Stream a table's new files, for ``validate_batch``. A backlog is split into bounded micro-batches."""
        path = self.location(name)
        schema = _to_struct_type(INPUT_SCHEMAS[name])
        reader, pattern = self._watching(name)
        reader = reader.schema(schema).option("maxBytesPerTrigger", max_batch_bytes)
        is_csv = path.endswith(".csv")
        df = (
            reader.options(**files.csv_read_options(schema)).csv(pattern)
            if is_csv
            else reader.parquet(pattern)
        )
        return df.withColumn(
            _FILE_COLUMN, F.struct("_metadata.file_path", F.lit(is_csv).alias("is_csv"))
        )


def validate_batch(batch_df: DataFrame) -> DataFrame:
    """Validate that each file in an ``Inputs.stream`` micro-batch has all columns, and return the batch's rows."""
    df = batch_df.drop(_FILE_COLUMN)
    sources = batch_df.select(f"{_FILE_COLUMN}.*").distinct().collect()
    uris = [source.file_path for source in sources]
    is_csv = any(source.is_csv for source in sources)
    files.require_columns_per_file(batch_df.sparkSession, uris, df.schema, is_csv)
    return df
