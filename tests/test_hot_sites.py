"""Splitting hot sites into segments bounds task size without changing results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, to_pandas
from tillcast.operators import segments
from tillcast.plans import fitting, forecasts, history
from tillcast.sources.inputs import Inputs


def test_segment_size_is_bounded_by_limit_plus_overlap(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(segments, "SEGMENT_ROWS", 250)
    history_df = Inputs(spark, odd_dir)["site_history"]
    duplicates_df = (
        history_df.where("site_id = 78")
        .withColumn("n", F.expr("explode(sequence(1, 50))"))
        .drop("n")
    )
    segmented_df = segments.split_hot_sites(history_df.union(duplicates_df), overlap=10)
    sizes = to_pandas(
        segmented_df.groupBy(*segments.get_segment_key(segmented_df))
        .count()
        .orderBy("segment")
    )
    assert sizes[sizes.site_id == 1]["count"].tolist() == [250, 260, 260, 260]
    assert sizes[sizes.site_id == 78]["count"].tolist() == [40]
    assert sizes["count"].max() == 260


@pytest.mark.parametrize(
    ("query", "segment_rows"),
    [
        (history.history_features, 70),
        (history.weather_trailing_means, 300),
        (forecasts.saved_model_scores, 300),
        (forecasts.request_forecasts, 70),
        (fitting.mean_baseline_holdout, 70),
        (fitting.linear_holdout_metrics, 300),
        (fitting.best_model_per_site, 70),
        (fitting.rolling_origin_backtest, 300),
    ],
)
def test_segmentation_preserves_query_results(
    spark, odd_dir, monkeypatch, query, segment_rows
):
    expected = to_pandas(query(spark, odd_dir))
    monkeypatch.setattr(segments, "SEGMENT_ROWS", segment_rows)
    assert_same(query(spark, odd_dir), expected, rtol=1e-7)
