"""Salting distributes a hot key across tasks without changing join results."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, make_df, run_sql, to_pandas
from tillcast.operators import joins
from tillcast.plans import (
    covariates,
    covariates_sql,
    forecasts,
    forecasts_sql,
    history,
    history_sql,
    sales,
    sales_sql,
)
from tillcast.runtime import run_concurrently

QUERIES_WITH_SHARED_KEYS = {
    sales.hourly_demand: sales_sql.HOURLY_DEMAND,
    sales.site_locations: sales_sql.SITE_LOCATIONS,
    sales.demand_reconciliation: sales_sql.DEMAND_RECONCILIATION,
    covariates.nearest_grid_cell: covariates_sql.NEAREST_GRID_CELL,
    covariates.latest_trend: covariates_sql.LATEST_TREND,
    history.calendar_indicators: history_sql.CALENDAR_INDICATORS,
    forecasts.hourly_forecast: forecasts_sql.HOURLY_FORECAST,
}


@pytest.fixture
def sites(spark):
    """Return sites with three hot keywords (including one null and one unmatched) and two rare ones."""
    keywords = ["pizza"] * 600 + [None] * 150 + ["unknown"] * 150 + ["soup", "Soup"]
    return make_df(spark, "site_id bigint, keyword string", enumerate(keywords))


@pytest.fixture
def trends(spark):
    rows = [
        ("pizza", 1.0),
        ("pizza", 1.0),
        ("pizza", None),
        ("soup", 2.0),
        (None, 3.0),
        ("unused", 4.0),
    ]
    return make_df(spark, "keyword string, trend double", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sites, trends, monkeypatch, how):
    monkeypatch.setattr(joins, "TASK_ROWS", 20)
    salted_df = joins.salted_join(sites, trends, ["keyword"], "site_id", how)
    assert_same(salted_df, sites.join(trends, "keyword", how))


def test_hot_keys_over_broadcast_limit_are_joined_unsalted(sites, trends, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    salted_df = joins.salted_join(
        sites, trends, ["keyword"], "site_id", "left", fan_out=2 * joins.TASK_ROWS
    )
    assert_same(salted_df, sites.join(trends, "keyword", "left"))


def test_salted_join_spreads_hot_key_across_partitions(sites, trends, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 20)
    joined_df = joins.salted_join(
        sites.coalesce(1), trends, ["keyword"], "site_id", fan_out=3
    )
    partition_sizes = to_pandas(joined_df.groupBy(F.spark_partition_id()).count())[
        "count"
    ]
    assert partition_sizes.max() < partition_sizes.sum() / 4


def test_salted_join_supports_different_join_key_types(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 5)
    sites_df = make_df(
        spark,
        "site_id bigint, station_id bigint",
        [(site_id, 7) for site_id in range(30)],
    )
    stations_df = make_df(spark, "station_id int, name string", [(7, "harbour")])
    assert (
        joins.salted_join(sites_df, stations_df, ["station_id"], "site_id").count()
        == 30
    )


def test_salted_join_rejects_full_outer_join(sites, trends):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(sites, trends, ["keyword"], "site_id", "full")


def test_queries_match_reference_sql_when_all_shared_keys_are_hot(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "TASK_ROWS", 1)
    monkeypatch.setattr(joins, "is_small", lambda _table: False)

    def assert_matches_sql(query, sql: str) -> None:
        assert_same(query(spark, odd_dir), run_sql(odd_dir, sql))

    run_concurrently(
        spark,
        *(
            partial(assert_matches_sql, *case)
            for case in QUERIES_WITH_SHARED_KEYS.items()
        )
    )
