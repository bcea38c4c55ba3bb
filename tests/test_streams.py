"""Streaming results are independent of row order, micro-batch boundaries, failures and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from tests.odd_tables import AS_OF, HOUR, edge_case_tables, make_site_hours
from tests.stops import fail_on_commit
from tests.support import (
    make_arrow_table,
    assert_same,
    epoch_day,
    make_df,
    run_sql,
    collect_sorted_rows,
    utc,
)
from tillcast.incremental.tails import HistoryTails
from tillcast.plans import replays_sql as sql
from tillcast.sources.inputs import Inputs
from tillcast.streaming import feeds


@pytest.mark.parametrize(
    ("feed", "source", "result_table", "expected"),
    [
        (feeds.build_new_sales_feed, "export_rows", "sales", sql.STREAM_NEW_SALES),
        (feeds.hourly_demand, "export_rows", "hourly_demand", sql.STREAM_HOURLY_DEMAND),
        (
            feeds.hourly_weather,
            "station_readings",
            "hourly_weather",
            sql.STREAM_HOURLY_WEATHER,
        ),
        (
            feeds.point_forecast,
            "forecast_grid",
            "point_forecast",
            sql.STREAM_POINT_FORECAST,
        ),
        (
            feeds.build_weather_windows_feed,
            "site_history",
            "windows",
            sql.STREAM_WEATHER_WINDOWS,
        ),
        (
            feeds.build_daily_error_feed,
            "site_history",
            "daily_errors",
            sql.STREAM_DAILY_ERROR,
        ),
        (
            feeds.build_request_forecast_feed,
            "forecast_requests",
            "answers",
            sql.STREAM_REQUEST_FORECASTS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_handles_shuffled_files_and_commit_failure(
    spark, odd_dir, tmp_path, feed, source, result_table, expected
):
    rows = edge_case_tables()[source]
    random.Random(0).shuffle(rows)
    source_dir = tmp_path / "inbox.parquet"
    source_dir.mkdir()

    def write_batch(batch_index: int) -> None:
        path = source_dir / f"{batch_index}.parquet"
        pq.write_table(make_arrow_table(source, rows[batch_index::3]), path)
        # Backdate each file's modification time to a month before the previous file's.
        os.utime(path, (0, path.stat().st_mtime - batch_index * 30 * 86_400))

    def run_stream():
        return feed(
            Inputs(spark, odd_dir, {source: str(source_dir)}), f"{tmp_path}/out"
        ).catch_up()

    write_batch(0)
    run_stream()
    write_batch(1)
    with fail_on_commit(result_table, after_writing=True):
        run_stream()
    write_batch(2)
    assert_same(run_stream(), run_sql(odd_dir, expected))


def test_live_requests_skip_old_history_and_late_requests_stay_correct(
    spark, odd_dir, tmp_path
):
    # Site 2 has been inactive for months, and site 8 has so many gaps that its windows span weeks.
    history = [
        *make_site_hours(1, utc("2025-08-01"), 2_100),
        *make_site_hours(2, utc("2025-03-01"), 900),
        *make_site_hours(8, utc("2025-06-01"), 400, gap_share=0.9),
    ]
    table_dirs = {
        name: tmp_path / f"{name}.parquet"
        for name in ("site_history", "forecast_requests")
    }
    inputs = Inputs(
        spark, odd_dir, {name: str(path) for name, path in table_dirs.items()}
    )
    requests = []

    def write_batch(table: str, name: str, rows: list[tuple]) -> None:
        table_dirs[table].mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), table_dirs[table] / f"{name}.parquet"
        )

    def request_and_verify(offset_hours: int) -> None:
        batch = [
            (100 * offset_hours + site_id, site_id, AS_OF + offset_hours * HOUR)
            for site_id in (1, 2, 8)
        ]
        requests.extend(batch)
        write_batch("forecast_requests", f"after{offset_hours}", batch)
        forecasts_df = feeds.build_request_forecast_feed(
            inputs, f"{tmp_path}/out", late_hours=2
        ).catch_up()
        tables = {"site_history": history, "forecast_requests": requests}
        expected = run_sql(
            odd_dir,
            sql.STREAM_REQUEST_FORECASTS,
            **{n: make_arrow_table(n, t) for n, t in tables.items()},
        )
        assert_same(forecasts_df, expected)
        assert expected[expected.request_id // 100 == offset_hours].n_days.sum() > 0
        assert collect_sorted_rows(state_table.read().groupBy("site_id").count()) == [
            (1, 168),
            (2, 168),
            (8, 168),
        ]

    state_table = HistoryTails(spark, f"{tmp_path}/out").table
    write_batch("site_history", "hours", history)
    request_and_verify(0)
    first_cutoff = state_table.last_commit()
    write_batch(
        "site_history", "hours", [row for row in history if row[1] > AS_OF - 3 * HOUR]
    )
    request_and_verify(1)
    request_and_verify(26)
    assert state_table.last_commit() == first_cutoff + 26
    write_batch("site_history", "hours", history)
    request_and_verify(3)


def test_late_history_before_cutoff_is_used_in_later_forecasts(
    spark, odd_dir, tmp_path
):
    # Site 1 has no data for ten days and site 2 has none yet, while site 8 advances the cutoff past their rows.
    site1_rows = make_site_hours(1, utc("2025-08-01"), 2_100)
    on_time_rows = [row for row in site1_rows if row[1] < AS_OF - 240 * HOUR]
    late_rows = [
        row for row in site1_rows if AS_OF - 240 * HOUR <= row[1] < AS_OF - 150 * HOUR
    ]
    late_rows += make_site_hours(2, utc("2025-03-01"), 900)
    table_dirs = {
        name: tmp_path / f"{name}.parquet"
        for name in ("site_history", "forecast_requests")
    }
    inputs = Inputs(
        spark, odd_dir, {name: str(path) for name, path in table_dirs.items()}
    )

    def write_batch(table: str, name: str, rows: list[tuple]) -> None:
        table_dirs[table].mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), table_dirs[table] / f"{name}.parquet"
        )

    def run_stream():
        return feeds.build_request_forecast_feed(
            inputs, f"{tmp_path}/out", late_hours=2
        ).catch_up()

    write_batch("site_history", "current", make_site_hours(8, utc("2025-10-23"), 48))
    write_batch("site_history", "on_time", on_time_rows)
    write_batch("forecast_requests", "before", [(0, 1, AS_OF)])
    run_stream()
    requests = [(site_id, site_id, AS_OF) for site_id in (1, 2)]
    write_batch("site_history", "on_time", [])
    write_batch("site_history", "overdue", late_rows)
    write_batch("forecast_requests", "after", requests)
    with fail_on_commit("backfilled_hours", after_writing=True):
        run_stream()
    forecasts_df = run_stream()
    tables = {"site_history": on_time_rows + late_rows, "forecast_requests": requests}
    expected = run_sql(
        odd_dir,
        sql.STREAM_REQUEST_FORECASTS,
        **{n: make_arrow_table(n, t) for n, t in tables.items()},
    )
    assert_same(forecasts_df.filter("request_id > 0"), expected)
    assert (
        expected.n_days.min() > 0
        and forecasts_df.select("report").distinct().count() == 3
    )


@pytest.mark.parametrize(
    ("kind", "write"), [("parquet", pq.write_table), ("csv", csv.write_csv)]
)
def test_each_new_file_is_read_once(spark, tmp_path, kind, write):
    source_dir = tmp_path / f"new hours.{kind}"
    batches = []
    source_dir.mkdir()
    inputs = Inputs(spark, "", {"site_history": str(source_dir)})

    def collect_batch(batch_df, _batch_id) -> None:
        batches.append(
            collect_sorted_rows(
                inputs.rows_of("site_history", batch_df).select("site_id")
            )
        )

    for site_id in (1, 2):
        history = make_arrow_table(
            "site_history", make_site_hours(site_id, utc("2025-01-01"), 2)
        )
        write(
            history.select(history.column_names[::-1]),
            source_dir / f"site {site_id}.{kind}",
        )
        writer = (
            inputs.arrivals("site_history")
            .writeStream.foreachBatch(collect_batch)
            .trigger(availableNow=True)
        )
        writer.start(checkpointLocation=f"{tmp_path}/progress").awaitTermination()
    assert batches == [[(1,), (1,)], [(2,), (2,)]]


def test_backfilled_rows_merge_into_tails_when_cutoff_advances(spark, tmp_path):
    history = make_site_hours(1, utc("2025-01-01"), 24 * 30)
    late_rows = make_site_hours(2, utc("2024-06-01"), 400)
    tails = HistoryTails(spark, str(tmp_path), late_hours=0)
    tails.advance(
        make_df(spark, "site_history", history),
        make_df(spark, "forecast_requests", [(1, 1, utc("2025-01-20"))]),
    )
    tails.merge(make_df(spark, "site_history", [*late_rows, *late_rows, history[-1]]))
    assert collect_sorted_rows(tails.backfilled.read().groupBy("site_id").count()) == [
        (2, 168)
    ]
    tails.advance(
        make_df(spark, "site_history", history),
        make_df(spark, "forecast_requests", [(2, 1, utc("2025-01-25"))]),
    )
    assert tails.backfilled.read().isEmpty()
    assert collect_sorted_rows(tails.read().filter("site_id = 2").select("times")) == [
        row[1:2] for row in late_rows[-168:]
    ]


def test_far_future_request_does_not_advance_cutoff_past_history(spark, tmp_path):
    history_df = make_df(
        spark, "site_history", make_site_hours(1, utc("2025-01-01"), 24 * 30)
    )
    tails = HistoryTails(spark, str(tmp_path), late_hours=23)
    tails.advance(
        history_df, make_df(spark, "forecast_requests", [(1, 1, utc("2205-01-01"))])
    )
    assert tails.table.last_commit() == 24 * epoch_day("2025-01-30")
    live_history_df = tails.history_for(
        history_df, make_df(spark, "forecast_requests", [(2, 1, utc("2025-01-31"))])
    )
    assert live_history_df.count() == 168 + 23


def test_running_stream_picks_up_new_csv_files(spark, tmp_path):
    source_dir = tmp_path / "inbox.csv"
    source_dir.mkdir()
    feed = feeds.hourly_weather(
        Inputs(spark, "", {"station_readings": str(source_dir)}), f"{tmp_path}/out"
    )
    query = feed.start(every="100 milliseconds")
    try:
        for day, reading in ((2, 4.0), (3, 6.5)):
            staged_file = tmp_path / f"{day}.csv"
            staged_file.write_text(
                "station_id,times,param_name,reading,fetched_at\n"
                f"1,2025-01-01 00:10:00,Air temperature,{reading},2025-01-0{day} 00:00:00"
            )
            staged_file.rename(source_dir / staged_file.name)
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(feed.read()) == [
                (1, utc("2025-01-01"), reading, None)
            ]
    finally:
        query.stop()
