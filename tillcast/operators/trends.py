"""Search interest trends. Each fetch is scaled independently, so values from different fetches are never mixed."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.functions.values import nan_to_null
from tillcast.operators.joins import salted_join
from tillcast.runtime import repartition_by_hash

Period = tuple[date, date]

# Inclusive date range covered by a trend series.
TREND_PERIOD: Period = (date(2025, 1, 1), date(2025, 12, 31))


def _starts_within(period: Period) -> Column:
    start_date, end_date = period
    return F.expr(f"period_start BETWEEN DATE'{start_date}' AND DATE'{end_date}'")


def get_latest_fetch(interest: DataFrame) -> DataFrame:
    """Return the distinct rows of each keyword's latest fetch.

    Partial aggregation drops duplicates and older fetches before the shuffle, leaving one row per
    keyword and period.
    """
    latest_per_period = interest.groupBy("keyword", "period_start").agg(
        F.max_by("interest", "fetched_at").alias("interest"),
        F.max("fetched_at").alias("fetched_at"),
    )
    max_fetched_at = F.max("fetched_at").over(Window.partitionBy("keyword"))
    return (
        latest_per_period.withColumn("newest", max_fetched_at)
        .filter("fetched_at = newest")
        .drop("newest")
    )


def build_trend_series(interest: DataFrame, period: Period = TREND_PERIOD) -> DataFrame:
    """Return each keyword's latest-fetch samples within ``period``, at 00:00 UTC. Partial weeks are kept."""
    return (
        get_latest_fetch(interest)
        .filter(_starts_within(period))
        .select(
            "keyword",
            clock.day_start("period_start").alias("times"),
            nan_to_null("interest").alias("trend"),
        )
    )


def forward_fill_daily(samples: DataFrame) -> DataFrame:
    """Forward-fill samples to each UTC ``day``, with the last hour covered on that day.

    Each sample, even a null one, is carried forward until the next. The last sample covers only its
    own hour. Joining by day needs 1/24 of the rows of an hourly join.
    """
    keyword_window = Window.partitionBy("keyword").orderBy("times")
    day = clock.date_of("times")
    spans = samples.select(
        "keyword",
        "trend",
        day.alias("first_day"),
        F.lead(day).over(keyword_window).alias("next_day"),
    )
    return spans.selectExpr(
        "keyword",
        "explode(sequence(first_day, coalesce(date_sub(next_day, 1), first_day))) AS day",
        "IF(next_day IS NULL, 0, 23) AS last_hour",
        "trend",
    )


def forward_fill_hourly(samples: DataFrame) -> DataFrame:
    """Forward-fill samples to every hour from a keyword's first sample to its last."""
    daily = repartition_by_hash(forward_fill_daily(samples), "keyword", "day")
    hourly = daily.withColumn("hour", F.expr("explode(sequence(0, last_hour))"))
    times = clock.from_epoch_hour(F.expr("unix_date(day) * 24L + hour"))
    return hourly.select("keyword", times.alias("times"), "trend")


def get_fresh_trends(interest: DataFrame, period: Period = TREND_PERIOD) -> DataFrame:
    """Return the latest valid value per keyword and fetch as ``fresh_trend``, or null if there is none."""
    value = nan_to_null("interest")
    is_valid = value.isNotNull() & _starts_within(period)
    return interest.groupBy("keyword", "fetched_at").agg(
        F.max_by(value, F.when(is_valid, F.col("period_start"))).alias("fresh_trend")
    )


def get_site_fresh_trends(
    sites: DataFrame,
    interest: DataFrame,
    as_of: datetime,
    period: Period = TREND_PERIOD,
) -> DataFrame:
    """Return each site's ``fresh_trend`` from its keyword's latest fetch up to ``as_of``, or null."""
    available_interest = interest.filter(
        F.col("fetched_at") <= clock.timestamp_literal(as_of)
    )
    latest_trends = (
        get_fresh_trends(available_interest, period)
        .groupBy("keyword")
        .agg(F.max_by("fresh_trend", "fetched_at").alias("fresh_trend"))
    )
    return salted_join(sites, latest_trends, ["keyword"], "site_id", "left").select(
        "site_id", "fresh_trend"
    )


def get_latest_trend(
    sites: DataFrame,
    interest: DataFrame,
    history: DataFrame,
    as_of: datetime,
    period: Period = TREND_PERIOD,
) -> DataFrame:
    """Return each site's trend for forecasting and its source: ``fresh``, else ``history``, else ``none``."""
    past_hours = history.filter(F.col("times") <= clock.timestamp_literal(as_of))
    return with_history_fallback(
        get_site_fresh_trends(sites, interest, as_of, period), past_hours
    )


def with_history_fallback(fresh_trends: DataFrame, history: DataFrame) -> DataFrame:
    """Fill null trends from ``get_site_fresh_trends`` using ``history``. Only each site's latest hour is needed."""
    stored_trends = history.groupBy("site_id").agg(
        F.max_by("trend", "times").alias("stored_trend")
    )
    source = (
        F.when(F.col("fresh_trend").isNotNull(), "fresh")
        .when(F.col("stored_trend").isNotNull(), "history")
        .otherwise("none")
    )
    trend = F.coalesce("fresh_trend", "stored_trend").alias("trend")
    return fresh_trends.join(stored_trends, "site_id", "left").select(
        "site_id", trend, source.alias("trend_source")
    )
