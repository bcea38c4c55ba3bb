"""Jobs that merge an incremental batch into stored tables. The input tables contain the batch."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillcast.incremental.demand import DemandStore
from tillcast.incremental.features import TrainingTableStore
from tillcast.incremental.models import MAX_MODEL_AGE_HOURS, ModelStore
from tillcast.incremental.training import RefreshedTrainingTable
from tillcast.incremental.trends import TrendStore
from tillcast.incremental.weather import WeatherStore
from tillcast.operators.alignment import (
    COVARIATE_TABLES,
    CovariateSources,
    recorded_flags,
)
from tillcast.operators.sales import DEFAULT_RULES, SalesRules
from tillcast.operators.trends import TREND_PERIOD, Period
from tillcast.sources.inputs import Inputs


def merge_demand(
    inputs: Inputs, output: str, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Merge new, late-arriving and redelivered export files into the hourly demand."""
    export_rows, sites = inputs.checked("export_rows", "sites")
    store = DemandStore(sites, output, rules)
    store.merge(export_rows)
    return store.hourly.read()


def merge_weather(inputs: Inputs, output: str) -> DataFrame:
    """Merge new downloads and corrections into the hourly weather."""
    store = WeatherStore(inputs.spark, output)
    store.merge(*inputs.checked("station_readings"))
    return store.hourly.read()


def merge_trends(
    inputs: Inputs, output: str, trend_period: Period = TREND_PERIOD
) -> DataFrame:
    """Replace the trend series of every refetched keyword."""
    store = TrendStore(inputs.spark, output, trend_period)
    store.merge(*inputs.checked("search_interest"))
    return store.read()


def append_features(inputs: Inputs, output: str) -> DataFrame:
    """Extend the training table with new site hours."""
    store = TrainingTableStore(inputs.spark, output)
    store.merge(*inputs.checked("site_history"))
    return store.table.read()


def refresh_training_table(
    inputs: Inputs,
    output: str,
    rules: SalesRules = DEFAULT_RULES,
    trend_period: Period = TREND_PERIOD,
) -> DataFrame:
    """Propagate new and late exports, weather corrections and trend fetches to the training table."""
    export_rows, *tables = inputs.checked("export_rows", *COVARIATE_TABLES)
    sources = CovariateSources(*tables)
    store = RefreshedTrainingTable(
        sources.sites, recorded_flags(sources), output, rules, trend_period
    )
    store.merge(export_rows, sources.readings, sources.interest)
    return store.table.read()


def retrain_models(
    inputs: Inputs,
    output: str,
    as_of: datetime,
    max_age_hours: int = MAX_MODEL_AGE_HOURS,
) -> DataFrame:
    """Retrain stale and missing models. A new store is initialised from the saved models."""
    history, saved_models = inputs.checked("site_history", "saved_models")
    store = ModelStore(inputs.spark, output)
    store.start_from(saved_models)
    store.retrain(history, as_of, max_age_hours)
    return store.table.read()
