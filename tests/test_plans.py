"""Check the physical plans of the queries that matter most at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.odd_tables import AS_OF
from tillcast.models import linear
from tillcast.operators import features, grid, layouts, locations
from tillcast.operators.sales import deduplicate_sales
from tillcast.plans import covariates, forecasts, history, sales
from tillcast.runtime import build_range_filter
from tillcast.sources.inputs import Inputs
from tillcast.sources.store import StoredTable


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, small_dir) -> Inputs:
    return Inputs(spark, small_dir)


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.M))


def test_training_features_use_one_shuffle_and_one_sort(plan_of, data):
    plan = plan_of(features.build_training_features(data["site_history"]))
    assert (count(plan, "Scan"), count(plan, "Exchange"), count(plan, "Sort")) == (
        1,
        1,
        1,
    )


def test_fit_shuffles_history_once_then_only_summaries(plan_of, data):
    plan = plan_of(
        linear.fit_models(features.build_training_features(data["site_history"]))
    )
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.M)
    assert ["factor" in columns for columns in shuffle_inputs] == [False, True]


def test_forecast_time_range_is_pushed_down_to_grid_scan(plan_of, data):
    plan = plan_of(grid.point_forecast(data["forecast_grid"], data["sites"], AS_OF))
    assert "LessThanOrEqual(run_time" in plan and "GreaterThanOrEqual(times" in plan


def test_batch_range_filter_is_pushed_down_to_scan(spark, plan_of, data):
    batch_df = spark.range(3, 5).toDF("request_id")
    filtered_df = data["forecast_requests"].where(
        build_range_filter(batch_df, "request_id")
    )
    assert "GreaterThanOrEqual(request_id" in plan_of(filtered_df)


@pytest.mark.parametrize(
    "query",
    [
        sales.export_manifest,
        sales.site_locations,
        covariates.aligned_hours,
        covariates.nearest_grid_cell,
        history.approx_feature_bins,
        forecasts.scenario_forecasts,
        forecasts.request_forecasts,
    ],
)
def test_plan_has_no_cartesian_join_python_udf_or_global_window(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
    )
    # An unpartitioned window spec has a sort order or a frame as its first argument.
    assert not re.search(
        r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_stored_table_read_prunes_partitions(spark, plan_of, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", key=["id"], part="id div 10")
    table.replace(spark.range(100))
    for start_id in (20, 80):
        table.append(spark.range(0), removed=spark.range(start_id, start_id + 5))
    pruned_df = table.read(spark.range(25, 35))
    plan = plan_of(pruned_df)
    assert len(
        re.findall(r"PartitionFilters: \[part#\d+L IN \((?:2,3|3,2)\)", plan)
    ) == count(plan, "Scan")
    assert sorted(row.id for row in pruned_df.collect()) == list(range(25, 40))


def test_merged_exports_counts_duplicates_and_files_in_one_shuffle(
    spark, odd_dir, plan_of
):
    assert count(plan_of(sales.merged_exports(spark, odd_dir)), "Exchange") == 1


def test_sales_deduplication_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("tillcast.runtime.GROUPING_TASK_ROWS", 100)
    # Undated sales from a single till, each appearing twice.
    sale_exprs = (
        "id div 2 * 10000 AS receipt_no",
        "'' AS date_text",
        "'JA' AS apd",
        "1D AS price",
        "'' AS remark",
    )
    deduplicated_df = deduplicate_sales(
        spark.range(3_000).selectExpr("'Details' AS file_name", *sale_exprs)
    )
    partition_sizes = [
        size
        for _, size in deduplicated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_500 and max(partition_sizes) <= 100


def test_sale_units_avoids_map_side_aggregation(spark, odd_dir, plan_of):
    _, map_stage = plan_of(sales.sale_units(spark, odd_dir), "simple").split("Exchange")
    assert "Aggregate" not in map_stage


def test_merge_deliveries_uses_one_shuffle_without_map_side_aggregation(
    spark, odd_dir, plan_of
):
    exports_df = Inputs(spark, odd_dir)["export_rows"]
    merged_df = layouts.merge_deliveries(
        [exports_df, exports_df.withColumn("neighbourhood", F.lit(2))]
    )
    _, map_stage = plan_of(merged_df, "simple").split("Exchange")
    assert "Aggregate" not in map_stage
    assert (
        merged_df.where("neighbourhood = 2").count()
        == deduplicate_sales(exports_df).count()
        == merged_df.count() / 2
    )


def test_calendar_joins_do_not_shuffle_hourly_rows(spark, odd_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(covariates.aligned_hours(session, odd_dir))
    assert not re.search(r"hashpartitioning\(times#\d+, \d+\)", plan)


def test_alignment_losses_does_not_shuffle_weather_by_keyword(spark, odd_dir, plan_of):
    plan = plan_of(covariates.alignment_losses(spark, odd_dir))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.M)
    assert shuffle_inputs and not any(
        "keyword" in columns and "temp_vals" in columns for columns in shuffle_inputs
    )


def test_stored_rows_before_appended_time_range_bypass_join(
    spark, plan_of, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillcast.sources.store.MAX_REPLACED_BYTES", 0)
    table = StoredTable(
        spark, str(tmp_path), "times timestamp, sales bigint", key=["times"]
    )
    table.replace(
        spark.range(10).selectExpr(
            "timestamp_seconds(nullif(id, 0)) AS times", "id AS sales"
        )
    )
    table.append(
        spark.range(8, 12).selectExpr(
            "timestamp_seconds(id) AS times", "id + 100 AS sales"
        )
    )
    assert re.search(r"Condition : .*NOT coalesce\(+times", plan_of(table.read()))
    assert sorted(row.sales for row in table.read().collect()) == [
        *range(8),
        *range(108, 112),
    ]


def test_join_with_small_sites_table_avoids_shuffle(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sites_df = session.range(3).selectExpr(
        "id AS site_id", "IF(id > 0, 'ja', NULL) AS apd_code"
    )
    joined_df = locations.join_sites_by_code(
        session.range(4).selectExpr("IF(id < 2, 'JA', 'JB') AS code", "id AS hour"),
        sites_df,
    )
    assert count(plan_of(joined_df), "Exchange") == 0
    assert sorted(joined_df.collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]
