"""Tests for input drift: future feature values outside the range seen in training."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from tillcast.models.drift import input_drift
from tillcast.operators.features import COMPACT_FEATURES


def make_feature_rows(spark, rows):
    df = make_df(spark, "site_id bigint, temp_vals double, utc_month int", rows)
    return df.withColumns(
        {name: F.lit(1) for name in COMPACT_FEATURES if name not in df.columns}
    )


def test_flags_out_of_range_weather_and_unseen_month_but_tolerates_rounding(spark):
    train_df = make_feature_rows(spark, [(1, 2.0, 9), (1, 6.0, 10), (2, 0.0, 10)])
    future_df = make_feature_rows(
        spark, [(1, 6.0000005, 10), (1, -3.0, 11), (1, 0.0, 11), (3, 0.0, 11)]
    )
    drift_by_feature = {
        row.feature: row for row in input_drift(train_df, future_df).collect()
    }
    assert len(drift_by_feature) == 73 and {
        row.site_id for row in drift_by_feature.values()
    } == {1}
    assert drift_by_feature["temp_vals"][2:] == pytest.approx((2, 6, 4, 1, -1.5, 3, 2))
    assert drift_by_feature["m_11"][2:] == pytest.approx((0, 0, 0, 2 / 3, None, 3, 2))
    assert drift_by_feature["m_9"][2:] == (0, 1, 0.5, 0, -1, 3, 0)
    assert drift_by_feature["trend"][2:] == (1, 1, 1, 1, None, 3, 0)
