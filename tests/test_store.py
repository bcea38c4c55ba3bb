"""Test stored tables, input path resolution and CSV I/O."""

import math
from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, make_df, collect_sorted_rows, utc
from tillcast.sources import files, store
from tillcast.sources.files import MissingColumnError
from tillcast.sources.inputs import Inputs
from tillcast.sources.store import StoredTable, overwrite_table

KEY_VALUE_SCHEMA = "key int, value string"


def test_table_without_commits_is_empty(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/absent", KEY_VALUE_SCHEMA)
    assert (
        table.last_commit(),
        collect_sorted_rows(table.read()),
        table.superseded(),
    ) == (0, [], [])


def test_replace_does_not_affect_active_readers_or_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = overwrite_table(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]), str(tmp_path)
    )
    (first_commit,), previous_df = table.commits(), table.read()
    table.replace(previous_df.withColumn("value", F.lit("new")))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )
    assert table.superseded() == [first_commit.folder]
    assert (tmp_path / "notes.txt").exists()


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = overwrite_table(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]), str(tmp_path)
    )
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "half written")]))
    Path(table.commits()[-1].folder, "_SUCCESS").unlink()
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("value", F.raise_error("stopped").cast("string"))
        )
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "new")]))
    assert (table.last_commit(), collect_sorted_rows(table.read())) == (2, [(1, "new")])


def test_append_skips_duplicate_commit_number(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in ("first", "again"):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, value)]), number=10)
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(2, "next")]))
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "next")]
    assert collect_sorted_rows(table.written(after=10)) == [(2, "next")]


@pytest.mark.parametrize("key", [[], ["key"]])
def test_compaction_preserves_rows_and_reduces_commit_count(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(store, "FOLD_SIZE", 2)
    table, expected = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key), []
    for batch in (
        [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        [(1, "e"), (4, "f")],
        [(1, "g"), (1, "h")],
        [(2, "i")],
        [],
        [(4, "j")],
        [(2, "k")],
    ):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, batch))
        table.fold()
        expected = sorted(
            [row for row in expected if not key or row[0] not in dict(batch)] + batch
        )
        assert collect_sorted_rows(table.read()) == expected
    assert [(commit.since, commit.number) for commit in table.commits()] == [
        (1, 1),
        (2, 4),
        (5, 6),
        (7, 7),
    ]
    assert len(table.superseded()) == 5
    assert collect_sorted_rows(table.written(after=6)) == [(2, "k")]


def test_table_path_supports_spaces_and_glob_characters(spark, tmp_path):
    table = overwrite_table(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), f"{tmp_path}/week [3] {{ä}} 100%"
    )
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        "",
        " a ",
        'say "hi"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "#",
        "null",
        "\t",
        "🍕",
        None,
    ]
    numbers = [0.1 + 0.2, -0.0, 1e-300, math.inf, -math.inf, None]
    timestamp = utc("1960-10-26 00:30:00.000001")
    rows = [(text, timestamp, number) for text in texts for number in numbers]
    df = make_df(spark, "text string, times timestamp, number double", rows)
    assert_same(overwrite_table(df, str(tmp_path), csv=True).read(), df, rtol=0, atol=0)


def make_csv_inputs(spark, input_dir: Path, **contents: str) -> Inputs:
    for name, content in contents.items():
        (input_dir / f"{name}.csv").write_text(content)
    return Inputs(
        spark, str(input_dir), {name: f"{input_dir}/{name}.csv" for name in contents}
    )


def test_csv_timestamps_without_timezone_default_to_utc(spark, tmp_path):
    content = "request_id,site_id,requested_at\n1,,2025-03-09 02:30:00\n2,,2025-03-09T04:30:00+02:00"
    requests_df = make_csv_inputs(spark, tmp_path, forecast_requests=content)[
        "forecast_requests"
    ]
    assert [row[2] for row in collect_sorted_rows(requests_df)] == [
        utc("2025-03-09 02:30")
    ] * 2


@pytest.mark.parametrize(
    ("time", "error"), [("soon", "FAILED_READ_FILE"), ("", "empty requested_at")]
)
def test_invalid_timestamp_raises_error(spark, tmp_path, time, error):
    inputs = make_csv_inputs(
        spark,
        tmp_path,
        forecast_requests=f"request_id,site_id,requested_at\n1,1,{time}",
    )
    with pytest.raises(Exception, match=error):
        inputs["forecast_requests"].collect()


def test_missing_column_raises_error(spark, tmp_path, small_dir):
    with pytest.raises(MissingColumnError, match="const"):
        make_csv_inputs(spark, tmp_path, construction_calendar="times\n")[
            "construction_calendar"
        ]
    wrong_table_paths = {
        "construction_calendar": f"{small_dir}/opening_calendar.parquet"
    }
    with pytest.raises(MissingColumnError, match="const"):
        Inputs(spark, small_dir, wrong_table_paths).checked(
            "sites", "construction_calendar"
        )


def test_read_does_not_list_files_in_superseded_commits(spark, tmp_path):
    # Create fake markers to simulate a long commit history and an object store directory marker.
    for commit_no in range(1, 501):
        commit_dir = tmp_path / f"commit_no={commit_no}" / "write=full-old"
        commit_dir.mkdir(parents=True)
        (commit_dir / "_SUCCESS").touch()
    (tmp_path / "commit_no=7_$folder$").touch()
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(2, "b")]))

    with mock.patch.object(files, "find", wraps=files.find) as mock_find:
        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    glob_patterns = [
        call.args[1].rpartition("commit_no=")[2] for call in mock_find.call_args_list
    ]
    assert glob_patterns == ["*", "502/write=*/_SUCCESS", "501/write=*/_SUCCESS"]
    assert len(table.superseded()) == 500


def test_rejects_unknown_and_missing_inputs(spark, tmp_path):
    with pytest.raises(ValueError, match="saved_model"):
        Inputs(spark, str(tmp_path), {"saved_model": "x"})
    with pytest.raises(FileNotFoundError):
        Inputs(spark, str(tmp_path), {"saved_models": str(tmp_path)})["saved_models"]


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('\0",\\\n\r a', repeat=length)
    ]
    df = make_df(
        spark,
        "text string, text_no int",
        [(text, i) for i, text in enumerate([None, *texts])],
    )
    assert collect_sorted_rows(
        overwrite_table(df, str(tmp_path), csv=True).read()
    ) == collect_sorted_rows(df)
