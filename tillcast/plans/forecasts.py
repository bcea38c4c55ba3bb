"""Queries that forecast with the saved models or evaluate them against historical sales."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import forecasting
from tillcast.models import backtest, diagnostics, forecast, linear, metrics
from tillcast.operators import features, horizon, profiles, requests
from tillcast.plans.dates import FORECAST_AS_OF
from tillcast.runtime import new_workspace_path
from tillcast.sources.inputs import Inputs


def _load_sources(inputs: Inputs) -> horizon.ForecastSources:
    return horizon.ForecastSources(*(inputs[name] for name in horizon.FORECAST_TABLES))


def _load_models(inputs: Inputs) -> DataFrame:
    return linear.from_saved_models(inputs["saved_models"])


def daily_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's daily sales for the rest of the as-of day and the following days."""
    return forecasting.daily_forecast(
        Inputs(spark, data_dir), new_workspace_path(spark), FORECAST_AS_OF
    )


def exports_to_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models on the raw exports and return their daily forecasts."""
    inputs = Inputs(spark, data_dir)
    return forecasting.exports_to_forecast(
        inputs, new_workspace_path(spark), FORECAST_AS_OF
    )


def csv_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily backtests and forecasts from stages that share only a CSV training table and saved models."""
    return forecasting.csv_handover(
        Inputs(spark, data_dir), new_workspace_path(spark), FORECAST_AS_OF
    )


def forecast_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each site's training data and forecast inputs."""
    return forecasting.input_drift(
        Inputs(spark, data_dir), new_workspace_path(spark), FORECAST_AS_OF
    )


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly predictions underlying each site's daily forecast, for shift planning."""
    inputs = Inputs(spark, data_dir)
    hourly_df = forecast.hourly_forecast(
        _load_sources(inputs), _load_models(inputs), FORECAST_AS_OF
    )
    return hourly_df.select("site_id", "times", "prediction")


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's feature rows for the four-day forecast horizon."""
    return horizon.future_features(
        _load_sources(Inputs(spark, data_dir)), FORECAST_AS_OF
    )


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each site's daily forecast as a text report for staff."""
    inputs = Inputs(spark, data_dir)
    daily_df = forecast.daily_forecast(
        _load_sources(inputs), _load_models(inputs), FORECAST_AS_OF
    )
    return forecast.render_reports(daily_df, ["site_id"])


def scenario_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily forecasts for the construction and no-promotion scenarios with the base forecast."""
    inputs = Inputs(spark, data_dir)
    return forecast.scenario_forecasts(
        _load_sources(inputs), _load_models(inputs), FORECAST_AS_OF
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily forecast with actual sales."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_accuracy(
        _load_sources(inputs), _load_models(inputs), FORECAST_AS_OF
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many hours can be forecast per site and which input is missing for the rest."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.forecast_coverage(
        _load_sources(inputs), inputs["saved_models"], FORECAST_AS_OF
    )


def forecast_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature group's contribution to each daily forecast."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.forecast_contributions(
        _load_sources(inputs), _load_models(inputs), FORECAST_AS_OF
    )


def request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast horizon and required weather time range for each request."""
    return requests.request_windows(Inputs(spark, data_dir)["forecast_requests"])


def request_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily forecast for each logged request, using the data available at request time."""
    inputs = Inputs(spark, data_dir)
    return forecast.request_forecasts(
        inputs["forecast_requests"], _load_sources(inputs), _load_models(inputs)
    )


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site's hourly history with its saved model, returning actual and predicted sales."""
    inputs = Inputs(spark, data_dir)
    scored_df = linear.score(
        features.build_training_features(inputs["site_history"]), _load_models(inputs)
    )
    return scored_df.select("site_id", "times", "sales", "prediction")


def saved_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved models' coefficients, validated against the 73 expected features."""
    return linear.audit_saved_models(Inputs(spark, data_dir)["saved_models"])


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's hourly and daily error metrics over its site's full history."""
    return metrics.error_table(saved_model_scores(spark, data_dir))


def saved_model_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's hourly skill score against a weekly seasonal naive baseline."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.skill_vs_seasonal_naive(
        inputs["site_history"], _load_models(inputs)
    )


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 90% prediction interval for each saved model's hourly predictions."""
    return profiles.error_bands(saved_model_scores(spark, data_dir))


def recent_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted daily sales over each site's latest 600 hours."""
    return forecasting.recent_backtest(
        Inputs(spark, data_dir), new_workspace_path(spark)
    )


def backtest_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's mean absolute error on recent daily totals."""
    inputs = Inputs(spark, data_dir)
    models_df = _load_models(inputs)
    return backtest.backtest_mae(
        backtest.recent_backtest(inputs["site_history"], models_df), models_df
    )
