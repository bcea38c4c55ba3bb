"""Queries that derive features and aggregates from hourly site history."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.clock import LOCAL_ZONE, UTC
from tillcast.jobs import bucketed, training
from tillcast.operators import features, profiles
from tillcast.runtime import run_concurrently, new_workspace_path
from tillcast.sources.inputs import Inputs


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["site_history"]


def _select_window_features(
    spark: SparkSession, data_dir: str, window_type: str
) -> DataFrame:
    columns = [name for name in features.WINDOW_COLUMNS if window_type in name]
    return features.build_windowed_hours(_read_history(spark, data_dir)).select(
        "site_id", "times", *columns
    )


def training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training table from the raw sources, and return it in compact form."""
    training_df = training.training_table(
        Inputs(spark, data_dir), new_workspace_path(spark)
    )
    return features.from_training_table(training_df).drop("origin")


def bucketed_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training features from demand and covariate tables bucketed by site to avoid a shuffle."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_workspace_path(spark)
    run_concurrently(
        spark,
        lambda: bucketed.bucket_demand(inputs, output_dir),
        lambda: bucketed.bucket_covariates(inputs, output_dir),
    )
    return bucketed.bucketed_features(inputs, output_dir).select(
        *features.FEATURE_ROW_COLUMNS
    )


def workbook_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training table from the Excel exports, and return it in compact form."""
    training_df = training.workbook_training_table(
        Inputs(spark, data_dir), new_workspace_path(spark)
    )
    return features.from_training_table(training_df).drop("origin")


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compact model features for each site's hourly history, excluding the warm-up period."""
    features_df = features.build_training_features(_read_history(spark, data_dir))
    return features_df.selectExpr(*features.FEATURE_ROW_COLUMNS)


def calendar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO week, elapsed time and one-hot calendar indicators for each hour of history."""
    return features.calendar_indicators(_read_history(spark, data_dir))


def weather_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged temperature and precipitation for each hour of history."""
    return _select_window_features(spark, data_dir, "lag")


def weather_trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing means of temperature and precipitation for each hour of history."""
    return _select_window_features(spark, data_dir, "roll")


def history_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the training table through CSV and return the columns needed for forecasting."""
    reloaded_df = training.training_csv(
        Inputs(spark, data_dir), new_workspace_path(spark)
    )
    return reloaded_df.select(
        "site_id", "times", "sales", "temp_vals", "precip_vals", "trend"
    )


def daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's sales by UTC day and by local day."""
    hourly_df = features.deduplicate_hours(_read_history(spark, data_dir))
    return profiles.daily_totals(hourly_df, [UTC, LOCAL_ZONE])


def approx_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and peak demand across all sites for each local hour of the week."""
    return profiles.peak_demand(
        features.deduplicate_hours(_read_history(spark, data_dir))
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 255 quantile bins for each continuous feature."""
    return profiles.feature_bins(
        features.build_training_features(_read_history(spark, data_dir))
    )
