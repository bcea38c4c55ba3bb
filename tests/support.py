"""Test helpers for building small tables and comparing results."""

from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.sources.schemas import INPUT_SCHEMAS
from tillcast.sources.store import StoredTable


def utc(text: str) -> datetime:
    """Parse an ISO timestamp without a time zone as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema)).toNullable()
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    table = make_arrow_table(schema, rows)
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema)).toNullable()
    return spark.createDataFrame(table, spark_schema)


def write_tables(data_dir: Path, tables: dict[str, Iterable[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a Spark or Arrow result to pandas, with timestamps as timezone-naive UTC."""
    if isinstance(data, pd.DataFrame):
        return data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table
    ]
    return pa.table(columns, names=table.column_names).to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    table = df.orderBy(*df.columns).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def get_commit_folder(spark: SparkSession, path: str) -> Path:
    """Return the commit folder of a stored table that has exactly one commit."""
    (commit,) = StoredTable(spark, path, StructType()).commits()
    return Path(commit.folder)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's CSV or Parquet output, inferring the schema from its files."""
    folder = get_commit_folder(spark, path)
    if any(folder.rglob("*.csv")):
        return spark.read.csv(
            str(folder), header=True, inferSchema=True, multiLine=True, escape='"'
        )
    return spark.read.parquet(str(folder))


def run_sql(data_dir: str, sql: str, **frames: pd.DataFrame | pa.Table) -> pd.DataFrame:
    """Run SQL in DuckDB over the input tables in ``data_dir`` and any additional ``frames``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS.keys() - frames.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, frame in frames.items():
            connection.register(name, frame)
        return to_pandas(connection.sql(sql).to_arrow_table())


def assert_same(
    actual: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Tolerances apply only to float columns."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_columns = [name for name in actual if actual[name].dtype.kind == "f"]
    sort_columns = [
        *(name for name in actual if name not in float_columns),
        *float_columns,
    ]
    actual, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    for name in sort_columns:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol, atol, err_msg=name
            )
        else:
            matches = (actual[name] == expected[name]) | (
                actual[name].isna() & expected[name].isna()
            )
            assert (
                matches.all()
            ), f"{name} differs:\n{actual[~matches].head()}\n{expected[~matches].head()}"


def corrupt_table_files(table_dir, but_for=()) -> None:
    """Corrupt a table's Parquet files outside the ``but_for`` partitions, so a test fails if it reads them."""
    for file in table_dir.rglob("*.parquet"):
        if file.parent.name not in {f"part={partition}" for partition in but_for}:
            file.write_bytes(b"damaged")


def epoch_day(text: str) -> int:
    return (utc(text) - utc("1970-01-01")).days
