"""Forecast diagnostics: site coverage, feature contributions and skill against a seasonal naive baseline."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.models import linear
from tillcast.models.forecast import sum_by_local_day
from tillcast.models.selection import FEATURE_GROUPS
from tillcast.operators import features, horizon
from tillcast.operators.features import HOUR_KEY, WARM_UP_ROWS
from tillcast.operators.horizon import ForecastSources
from tillcast.operators.segments import join_by_site
from tillcast.runtime import run_concurrently

WEEK_HOURS = 168


def forecast_coverage(
    sources: ForecastSources, models: DataFrame, as_of: datetime
) -> DataFrame:
    """Report how many hours can be forecast for each site and which inputs are missing.

    ``coverage`` is the first of ``no_model``, ``no_weather``, ``short_history`` and
    ``partial_weather`` that applies, otherwise ``ok``. If the history is ``history_shortfall`` rows
    short of the warm-up period, that many hours are dropped from the start of the horizon.
    """
    start = clock.timestamp_literal(as_of)
    weather, recent_history = run_concurrently(
        models.sparkSession,
        lambda: horizon.get_weather_forecast(sources, as_of),
        lambda: features.get_latest_hours(
            sources.history, sources.sites, start, WARM_UP_ROWS
        ),
    )
    site_counts = sources.sites.select("site_id")
    for name, df in {
        "n_models": models,
        "weather_hours": weather,
        "past_hours": recent_history,
    }.items():
        counts = df.groupBy("site_id").agg(F.count("*").cast("int").alias(name))
        site_counts = site_counts.join(counts, "site_id", "left").na.fill(0, [name])

    has_model = F.col("n_models") > 0
    weather_hours = F.col("weather_hours")
    shortfall = WARM_UP_ROWS - F.col("past_hours")
    horizon_hours = clock.epoch_hour(horizon.horizon_end(start)) - clock.epoch_hour(
        start
    )
    coverage = (
        F.when(~has_model, "no_model")
        .when(weather_hours == 0, "no_weather")
        .when(shortfall > 0, "short_history")
        .when(weather_hours < horizon_hours, "partial_weather")
        .otherwise("ok")
    )
    forecast_hours = F.when(
        has_model & (weather_hours > shortfall), weather_hours - shortfall
    )
    return site_counts.select(
        "site_id",
        coverage.alias("coverage"),
        shortfall.alias("history_shortfall"),
        weather_hours,
        forecast_hours.otherwise(0).alias("forecast_hours"),
    )


def forecast_contributions(
    sources: ForecastSources, models: DataFrame, as_of: datetime
) -> DataFrame:
    """Decompose each daily forecast into its ``intercept`` and one ``contribution`` per feature group.

    A contribution is how much the forecast would decrease if the group's features were all 0, so it is
    easiest to interpret for flags. For the other groups, compare it across dates.
    """
    hourly_df = join_by_site(
        horizon.future_hours(sources, as_of), models.select(*linear.MODEL_COLUMNS)
    )
    scored = features.with_time_features(hourly_df).withColumn(
        "prediction", linear.prediction()
    )
    contributions = {"intercept": F.col("intercept")}
    contributions |= {
        group: linear.weighted_sum(names) for group, names in FEATURE_GROUPS.items()
    }
    daily_df = sum_by_local_day(
        scored,
        ["site_id"],
        *(F.sum(expr).alias(name) for name, expr in contributions.items())
    )
    id_columns = ["site_id", "forecast_date", "forecast"]
    return daily_df.unpivot(
        id_columns, list(contributions), "feature_group", "contribution"
    )


def skill_vs_seasonal_naive(history: DataFrame, models: DataFrame) -> DataFrame:
    """Compare each site's hourly model MSE with a baseline that predicts the sales of one week earlier.

    Both are evaluated on the hours that have a baseline value. ``skill`` is the relative reduction
    in MSE: negative if the model is worse than the baseline, and null if the baseline MSE is zero.
    """
    week_later = clock.add_hours("times", WEEK_HOURS).alias("times")
    baseline = features.deduplicate_hours(
        history.select("site_id", week_later, F.expr("sales AS repeated"))
    )
    return (
        linear.score(features.build_training_features(history), models)
        .join(baseline.hint("merge"), HOUR_KEY)
        .groupBy("site_id")
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("avg(pow(prediction - sales, 2)) AS model_mse"),
            F.expr("avg(pow(repeated - sales, 2)) AS last_week_mse"),
        )
        .withColumn("skill", 1 - F.try_divide("model_mse", "last_week_mse"))
    )
