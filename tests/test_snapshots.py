"""Test snapshots of merged tables using a non-Spark Parquet reader."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_same
from tillcast.jobs.snapshots import read_current_rows, snapshot
from tillcast.sources.inputs import Inputs
from tillcast.sources.store import StoredTable, overwrite_table


@pytest.mark.parametrize("part", [None, "id div 10"])
def test_snapshot_excludes_superseded_and_deleted_rows(spark, tmp_path, part):
    table = StoredTable(
        spark, f"{tmp_path}/t[1]", "id bigint, value string", key=["id"], part=part
    )
    table.replace(spark.range(30).withColumn("value", F.lit("old")))
    table.append(
        spark.range(25, 35).withColumn("value", F.lit("new")), removed=spark.range(5)
    )
    snapshot(Inputs(spark, str(tmp_path)), f"{tmp_path}/plain", "t[1]")
    expected = [
        {"id": row_id, "value": "old" if row_id < 25 else "new"}
        for row_id in range(5, 35)
    ]
    assert pq.read_table(tmp_path / "plain").sort_by("id").to_pylist() == expected


def test_commit_is_visible_without_manifest(spark, tmp_path, monkeypatch):
    table = overwrite_table(spark.range(3), str(tmp_path))
    monkeypatch.setattr(table, "_write_manifest", lambda number: None)
    table.append(spark.range(3, 5))
    assert_same(read_current_rows(spark, str(tmp_path)), spark.range(5))


def test_snapshot_does_not_overwrite_existing_output(spark, tmp_path):
    overwrite_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        snapshot(Inputs(spark, str(tmp_path)), str(tmp_path), "table")
    assert read_current_rows(spark, f"{tmp_path}/table").count() == 3


def test_snapshot_of_empty_table_preserves_schema(spark, tmp_path):
    overwrite_table(spark.range(0), f"{tmp_path}/table")
    snapshot(Inputs(spark, str(tmp_path)), f"{tmp_path}/plain", "table")
    assert pq.read_table(tmp_path / "plain").to_pydict() == {"id": []}


def test_rejects_tables_without_parquet_files(spark, tmp_path):
    overwrite_table(spark.range(3), f"{tmp_path}/text", csv=True)
    StoredTable(spark, f"{tmp_path}/unfilled", "id bigint", part="id").replace(
        spark.range(0)
    )
    for name, message in (
        ("absent", "no finished table"),
        ("text", "written whole"),
        ("unfilled", "no file yet"),
    ):
        with pytest.raises((FileNotFoundError, ValueError), match=message):
            read_current_rows(spark, f"{tmp_path}/{name}")
