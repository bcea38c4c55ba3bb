"""Aggregates and sketches for profiling sales and features.

Sketches have a fixed size and are merged across tasks, so a skewed group costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.operators.features import WINDOW_COLUMNS
from tillcast.operators.sales import EXPORT_COLUMNS

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# A KLL sketch of this size has a rank error of about 0.04 percent, a tenth of one bin.
BIN_SKETCH_SIZE = 8_192
_MERGE_GROUPS = 256
# HyperLogLog with 2^14 registers estimates distinct counts with a standard error of 0.8 percent.
DISTINCT_PRECISION = 14

SUMMARY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
CONTINUOUS_FEATURES = [
    "temp_vals",
    "precip_vals",
    "trend",
    "hours_open",
    *WINDOW_COLUMNS,
]


def _quantiles(value: Column | str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return named approximate quantile columns, which Spark computes from one shared sketch."""
    sketch = F.percentile_approx(value, list(probabilities.values()), QUANTILE_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]


def daily_totals(hours: DataFrame, timezones: Sequence[str]) -> DataFrame:
    """Sum ``sales`` per site, time zone and local date, with the observed hour count and the day's length."""
    local_dates = [
        F.struct(
            F.lit(timezone).alias("zone_name"),
            clock.date_of("times", timezone).alias("sale_date"),
        )
        for timezone in timezones
    ]
    day_lengths = [
        F.when(
            F.col("zone_name") == timezone, clock.hours_in_day("sale_date", timezone)
        )
        for timezone in timezones
    ]
    return (
        hours.select("site_id", "sales", F.inline(F.array(*local_dates)))
        .groupBy("site_id", "zone_name", "sale_date")
        .agg(F.sum("sales").alias("sales"), F.count("*").cast("int").alias("n_hours"))
        .withColumn("day_hours", F.coalesce(*day_lengths))
    )


def price_quantiles(sales: DataFrame) -> DataFrame:
    """Compute price quantiles per location over deduplicated sales with a positive price."""
    return (
        sales.filter(F.col("price") > 0)
        .groupBy("apd")
        .agg(F.count("*").alias("n_sales"), *_quantiles("price", SUMMARY_QUANTILES))
    )


def estimate_distinct_sales(exports: DataFrame) -> DataFrame:
    """Estimate distinct sales per location from null-filled export rows, without shuffling the rows."""
    sketch = F.hll_sketch_agg(F.xxhash64(*EXPORT_COLUMNS), DISTINCT_PRECISION)
    n_rows = F.count("*")
    return exports.groupBy("apd").agg(
        n_rows.alias("n_rows"),
        F.least(F.hll_sketch_estimate(sketch), n_rows).alias("est_sales"),
    )


def peak_demand(hours: DataFrame, timezone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Compute the quantiles and maximum of hourly sales across all sites for each local hour of the week."""
    return hours.groupBy(
        clock.weekday_of("times", timezone).alias("local_weekday"),
        clock.hour_of("times", timezone).alias("local_hour"),
    ).agg(
        F.count("*").alias("n_hours"),
        F.max("sales").alias("max_sales"),
        *_quantiles("sales", SUMMARY_QUANTILES),
    )


def error_bands(predictions: DataFrame) -> DataFrame:
    """Compute the median and central 90% interval of each site's residuals."""
    residual = F.col("sales") - F.col("prediction")
    return predictions.groupBy("site_id").agg(
        F.count("*").alias("n_hours"),
        *_quantiles(residual, {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
    )


def feature_bins(features: DataFrame, num_bins: int = 255) -> DataFrame:
    """Compute the cut points that divide each continuous feature into equal-frequency bins.

    This is a global aggregation, so the sketches are merged in two stages rather than in one task.
    """
    partial_sketches = features.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).agg(
        F.count("*").alias("n_rows"),
        *(
            F.expr(f"kll_sketch_agg_double({f}, {BIN_SKETCH_SIZE}) AS {f}")
            for f in CONTINUOUS_FEATURES
        ),
    )
    merged_sketches = partial_sketches.selectExpr(
        "sum(n_rows) AS n_rows",
        *(f"kll_merge_agg_double({f}) AS {f}" for f in CONTINUOUS_FEATURES),
    )
    probabilities = ", ".join(f"{cut_no / num_bins}D" for cut_no in range(1, num_bins))
    cut_points_expr = f"kll_sketch_get_quantile_double(sketch, array({probabilities}))"
    return (
        merged_sketches.filter("n_rows > 0")
        .unpivot("n_rows", CONTINUOUS_FEATURES, "feature", "sketch")
        .selectExpr(
            "feature",
            "n_rows",
            f"posexplode({cut_points_expr}) AS (position, cut_value)",
        )
        .selectExpr("feature", "position + 1 AS cut_no", "n_rows", "cut_value")
    )
