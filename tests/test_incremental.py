"""Incremental merges are restartable, idempotent and order-independent, and write only changed rows."""

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import AS_OF, make_site_hours
from tests.stops import fail_on_commit
from tests.support import (
    assert_same,
    corrupt_table_files,
    epoch_day,
    make_df,
    run_sql,
    to_pandas,
    collect_sorted_rows,
    utc,
)
from tillcast.incremental.features import (
    DailyErrorStore,
    TrainingTableStore,
    WeatherWindowStore,
)
from tillcast.incremental.models import ModelStore
from tillcast.models import linear
from tillcast.operators import features, sales
from tillcast.plans import forecasts_sql
from tillcast.sources.inputs import Inputs


@pytest.fixture
def data(spark, odd_dir) -> Inputs:
    return Inputs(spark, odd_dir)


@pytest.fixture(autouse=True)
def frequent_folds(monkeypatch) -> None:
    monkeypatch.setattr("tillcast.sources.store.FOLD_SIZE", 3)


def split_into_three_batches(df):
    """Split rows by hash into three batches that each span the full time range."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(3))
    return [df.where(bucket == batch_id) for batch_id in range(3)]


@pytest.mark.parametrize("unwritten", ["tails", "training_table"])
def test_in_order_hours_are_written_exactly_once(spark, data, tmp_path, unwritten):
    history_df = data["site_history"]
    time_col = F.col("times")
    store = TrainingTableStore(spark, str(tmp_path))
    store.merge(history_df.where(time_col < utc("2025-10-20 13:00")))
    overlapping_df = history_df.where(
        time_col.between(utc("2025-10-19"), utc("2025-10-30"))
    )
    with fail_on_commit(unwritten):
        store.merge(overlapping_df)
    store.merge(overlapping_df)
    store.merge(history_df.where(time_col > utc("2025-10-30")))

    expected_df = features.to_training_table(
        features.build_training_features(history_df)
    )
    assert_same(store.table.written(), expected_df)


def test_day_split_across_batches_is_fully_aggregated(data, odd_dir, tmp_path):
    history_df = data["site_history"]
    in_first_batch = F.col("times") < utc("2025-10-29 23:00")
    store = DailyErrorStore(
        linear.from_saved_models(data["saved_models"]), str(tmp_path)
    )
    store.merge(history_df.where(in_first_batch))
    store.merge(history_df.where(~in_first_batch))
    assert_same(store.table.read(), run_sql(odd_dir, forecasts_sql.DAILY_ERRORS))


def test_retraining_is_atomic_and_idempotent(spark, data, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.start_from(data["saved_models"])
    with fail_on_commit("models"):
        store.retrain(data["site_history"], AS_OF)
    assert collect_sorted_rows(store.table.read()) == collect_sorted_rows(
        data["saved_models"]
    )

    store.retrain(data["site_history"], AS_OF)
    retrained_models = collect_sorted_rows(store.table.read())
    store.start_from(data["saved_models"])
    store.retrain(data["site_history"].withColumn("sales", F.col("sales") + 1), AS_OF)
    assert (
        collect_sorted_rows(store.table.read())
        == retrained_models
        != collect_sorted_rows(data["saved_models"])
    )


def test_late_hour_reads_only_nearby_partitions_and_rewrites_169_windows(
    spark, tmp_path
):
    history_df = make_df(
        spark, "site_history", make_site_hours(1, utc("2025-01-01"), 3000)
    )
    is_late = F.col("times") == utc("2025-02-20 12:00")
    week = epoch_day("2025-02-20") // 7
    store = WeatherWindowStore(spark, str(tmp_path))
    store.merge(history_df.where(~is_late))
    corrupt_table_files(tmp_path / "hours", but_for=range(week - 3, week + 4))
    store.merge(history_df.where(is_late))
    assert store.table.written(after=1).count() == 169
    assert_same(
        store.table.read(),
        features.build_training_features(history_df).select(*store.table.schema.names),
    )


def test_late_hour_in_sparse_history_matches_batch_result(spark, tmp_path):
    rows = make_site_hours(1, utc("2025-01-01"), 800, gap_share=0.7)
    store = TrainingTableStore(spark, str(tmp_path))
    store.merge(make_df(spark, "site_history", rows[:300] + rows[301:]))
    store.merge(make_df(spark, "site_history", [rows[300]]))
    expected_df = features.build_training_features(make_df(spark, "site_history", rows))
    assert_same(store.table.read(), features.to_training_table(expected_df))
