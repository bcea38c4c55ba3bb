"""Detect feature drift between each site's training data and its forecast inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.features import FEATURES, indicator_expressions

# Differences within this tolerance are treated as rounding error, not drift.
TOLERANCE = 1e-6


def _unpivot_features(df: DataFrame) -> DataFrame:
    explode_expr = f"posexplode(array({', '.join(f'double({name})' for name in FEATURES)})) AS (feature_no, value)"
    return df.selectExpr("*", *indicator_expressions()).selectExpr(
        "site_id", explode_expr
    )


def input_drift(past: DataFrame, future: DataFrame) -> DataFrame:
    """Compute drift statistics from compact feature rows, for all 73 features of each site present in both inputs.

    ``mean_shift`` is the change in the mean, in standard deviations of ``past``, or null if ``past`` is constant.
    ``n_outside`` counts the future rows outside the historical range, where a model has to extrapolate.
    ``past`` is aggregated map-side to one row per site and feature.
    """
    keys = ["site_id", "feature_no"]
    past_stats = (
        _unpivot_features(past)
        .groupBy(*keys)
        .agg(
            F.min("value").alias("past_min"),
            F.max("value").alias("past_max"),
            F.avg("value").alias("past_mean"),
            F.stddev_pop("value").alias("deviation"),
        )
    )
    # collect_list is safe here because a horizon has at most 97 hours.
    future_stats = (
        _unpivot_features(future)
        .groupBy(*keys)
        .agg(
            F.avg("value").alias("future_mean"), F.collect_list("value").alias("ahead")
        )
    )
    is_out_of_range = (
        f"value < past_min - {TOLERANCE} OR value > past_max + {TOLERANCE}"
    )
    return (
        past_stats.join(future_stats, keys)
        .withColumn("feature", F.lit(FEATURES)[F.col("feature_no")])
        .selectExpr(
            "site_id",
            "feature",
            "past_min",
            "past_max",
            "past_mean",
            "future_mean",
            f"IF(past_max - past_min > {TOLERANCE}, (future_mean - past_mean) / deviation, NULL) AS mean_shift",
            "size(ahead) AS n_future",
            f"size(filter(ahead, value -> {is_out_of_range})) AS n_outside",
        )
    )
