"""Error metrics for hourly predictions and their totals per UTC date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import clock

# Maps each holdout metric to (is_test, path of the metric's struct field).
HOLDOUT_METRICS = {
    "daily_train_mse": (False, "daily.mse"),
    "daily_test_mse": (True, "daily.mse"),
    "daily_r2": (True, "daily.r2"),
    "hourly_train_mse": (False, "hourly.mse"),
    "hourly_test_mse": (True, "hourly.mse"),
    "hourly_r2": (True, "hourly.r2"),
}

# R2 is undefined for constant sales (zero variance), so report 1 if the MSE is below this threshold, else 0.
EXACT_FIT_MSE = 1e-12


def _metrics_struct_sql(
    n_points: str, mse: str, mae: str, variance: str, is_constant: str
) -> str:
    r2 = f"IF({is_constant}, IF({mse} < {EXACT_FIT_MSE}, 1D, 0D), 1 - {mse} / ({variance}))"
    return f"struct({n_points} AS n_points, {mse} AS mse, {mae} AS mae, {r2} AS r2)"


def errors_by_grain(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``hourly`` and ``daily`` structs of ``n_points``, ``mse``, ``mae`` and ``r2`` per key.

    The hourly rows are scanned once and aggregated by day. Both grains are derived from those aggregates.
    """
    daily_stats = scored.groupBy(*keys, clock.date_of("times").alias("day")).agg(
        F.expr("count(*) AS hours"),
        F.expr("sum(double(sales)) AS actual"),
        F.expr("var_pop(sales) AS within_day"),
        F.expr("min(sales) AS lowest"),
        F.expr("max(sales) AS highest"),
        F.expr("sum(prediction - sales) AS miss"),
        F.expr("sum(abs(prediction - sales)) AS absolute_miss"),
        F.expr("sum((prediction - sales) * (prediction - sales)) AS squared_miss"),
    )
    # Hourly variance is within-day plus between-day variance. Computing the latter from covariances
    # avoids the catastrophic cancellation of subtracting two large sums of squares.
    between_day_sum_squares = """count(*) * (
        covar_pop(actual, actual / hours) - sum(actual) / sum(hours) * covar_pop(hours, actual / hours)
    )"""
    hourly = _metrics_struct_sql(
        n_points="sum(hours)",
        mse="sum(squared_miss) / sum(hours)",
        mae="sum(absolute_miss) / sum(hours)",
        variance=f"(sum(hours * within_day) + {between_day_sum_squares}) / sum(hours)",
        is_constant="min(lowest) = max(highest)",
    )
    daily = _metrics_struct_sql(
        n_points="count(*)",
        mse="avg(miss * miss)",
        mae="avg(abs(miss))",
        variance="var_pop(actual)",
        is_constant="min(actual) = max(actual)",
    )
    return daily_stats.groupBy(*keys).agg(
        F.expr(hourly).alias("hourly"), F.expr(daily).alias("daily")
    )


def error_table(scored: DataFrame) -> DataFrame:
    """Return error metrics with one row per site and ``grain``."""
    metrics = errors_by_grain(scored, ["site_id"])
    return metrics.unpivot("site_id", ["hourly", "daily"], "grain", "errors").select(
        "site_id", "grain", "errors.*"
    )


def holdout_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the train and test set sizes and the six holdout metrics per key, splitting on ``is_test``.

    Daily totals are computed within each set, so a test day sums only its held-out hours.
    """
    count_metrics = {
        "n_train": (False, "hourly.n_points"),
        "n_test": (True, "hourly.n_points"),
    }
    return (
        errors_by_grain(scored, [*keys, "is_test"])
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"max(IF(is_test = {is_test}, {field}, NULL)) AS {name}")
                for name, (is_test, field) in (count_metrics | HOLDOUT_METRICS).items()
            )
        )
    )
